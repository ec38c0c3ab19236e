"""Jobs that run each corpus operator on a full input table with its production parameters."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    crc32,
    isnull,
    length,
    lit,
    printf,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlens import files
from reviewlens.llm import (
    bpe,
    chat,
    decontamination,
    jaccard,
    pseudo_likelihood,
    quality,
    sharding,
    token_counts,
    toxicity,
    url_rules,
)
from reviewlens.llm.corpus import (
    prepare_for_text_kernels,
    read_table,
    materialize_and_clean_shuffle,
    get_tokenizer_path,
)
from reviewlens.llm.kernels import digests
from reviewlens.operators.joins import join_lookup

BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
SCORED_PIECES = "piece_bpe_32k.model"
N_SHARDS = 64

# Allow and block rules for pages, by host and path prefix.
URL_RULES = """
VALUES ('org', '/', 'allow'),
       ('example.org', '/es/', 'block'),
       ('example.org', '/en/1', 'block'),
       ('com', '/fr/', 'allow'),
       ('com', '/de/', 'block') AS rules(host, path, verdict)
"""


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = bpe.load_vocabulary(get_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir))
    decoded = bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        bpe.ids_sha256("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to a new directory as 64 shards and return the written rows."""
    sharded_docs = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    )
    return sharding.write_shards(
        sharded_docs, out_dir or files.new_scratch_path(spark, "shards")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a ten-word benchmark window."""
    index = decontamination.build_index(_read_documents(spark, data_dir))
    windows = decontamination.build_item_windows(
        read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.summarize_matches(
        index, decontamination.find_matches(index, windows)
    ).select(
        col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in the highest-scoring segmentation of each document."""
    vocabulary = token_counts.load_vocabulary(
        get_tokenizer_path(SCORED_PIECES, tokenizer_dir)
    )
    return token_counts.count_tokens(_read_documents(spark, data_dir), vocabulary).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = _read_documents(spark, data_dir)
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def masked_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and use it to score each one."""
    docs = _read_documents(spark, data_dir)
    scored = pseudo_likelihood.score(docs, pseudo_likelihood.train(docs))
    return scored.withColumnRenamed("key", "doc_id")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text with its loss mask spans."""
    return chat.render_conversations(read_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return counts and digests of the result.

    Spark's built-in SHA-256 needs the full text in memory, so conversations with more turns than
    fit in one formatted row are hashed incrementally in Python. All others use the built-in.
    """
    # Serialize the id as JSON to get a null-safe join key.
    join_key = to_json(struct("conv_id")).alias("key")
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_keys = materialize_and_clean_shuffle(
        turn_counts.where(col("count") > chat.TURNS_PER_PART).select(join_key)
    )
    if long_conv_keys.isEmpty():
        return _compute_digests_in_memory(_parse_formatted_turns(turns))

    keyed_turns = turns.select("conv_id", "turn", "role", "text", join_key)
    short_conv_digests = _compute_digests_in_memory(
        _parse_formatted_turns(
            join_lookup(keyed_turns, long_conv_keys, "key", "left_anti")
        )
    )
    long_conv_chunks = _parse_formatted_turns(
        join_lookup(keyed_turns, long_conv_keys, "key", "inner")
    )
    return short_conv_digests.unionByName(
        _compute_digests_incrementally(long_conv_chunks, short_conv_digests.schema)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document, with cutoffs rejecting at most 5% of good ones per language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    metrics = quality.compute_metrics(docs)
    cutoffs = quality.calibrate_cutoffs(metrics, read_table(spark, data_dir, "labels"))
    return quality.apply_quality_rules(metrics, cutoffs).drop("text", "lang")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.apply_url_rules(pages, spark.sql(URL_RULES)).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents with Jaccard similarity >= 0.85 on four-word shingles."""
    groups = jaccard.find_similarity_groups(
        _read_documents(spark, data_dir), width=4, threshold=0.85
    )
    return groups.withColumnsRenamed({"key": "doc_id", "component": "component_id"})


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _parse_formatted_turns(turns: DataFrame) -> DataFrame:
    """Return each formatted row's counts, parsed ``transcript`` and loss text (``trained``)."""
    text = col("text")
    parts = chat.render_conversations(turns).withColumn("turns", chat.parse(text))
    lines = transform(
        "turns", lambda turn: printf(lit("%s\n%s\n"), turn.role, turn.text)
    )
    return parts.select(
        "conv_id",
        "part",
        "section",
        size("turns").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        array_join(chat.extract_span_texts(text, col("loss_spans")), "").alias(
            "trained"
        ),
        length(text).alias("formatted_chars"),
        "n_escaped",
    )


def _compute_digests_in_memory(chunks: DataFrame) -> DataFrame:
    def concat_in_order(name: str) -> Column:
        sort_struct = struct(isnull("part"), "part", "section", name)
        return array_join(sort_array(collect_list(sort_struct))[name], "").alias(name)

    sums = (
        F.sum(name).alias(name) for name in ("n_turns", "formatted_chars", "n_escaped")
    )
    conversations = chunks.groupBy("conv_id").agg(
        concat_in_order("transcript"), concat_in_order("trained"), *sums
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
    )


def _compute_digests_incrementally(chunks: DataFrame, schema: StructType) -> DataFrame:
    with_loss_chars = prepare_for_text_kernels(
        chunks.withColumn("loss_chars", length("trained"))
    )
    sort_keys = ["conv_id", asc_nulls_last("part"), "section"]
    sorted_chunks = with_loss_chars.repartition("conv_id").sortWithinPartitions(
        *sort_keys
    )
    return sorted_chunks.mapInArrow(
        partial(digests.of_pieces, to_arrow_schema(schema)), schema
    )

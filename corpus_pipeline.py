"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous one. ``sf_dir`` is the input directory containing
the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from reviewlens.execution import release, run_with_cleanup
from reviewlens.llm import bpe, decontamination, jaccard, quality, toxicity
from reviewlens.llm.corpus import (
    read_table,
    materialize_and_clean_shuffle,
    get_tokenizer_path,
)
from reviewlens.llm.jobs import BYTE_PAIR_RANKS


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the calibrated cutoffs for their language."""
    metrics_df = quality.compute_metrics(docs)
    cutoffs = quality.calibrate_cutoffs(metrics_df, read_table(spark, sf_dir, "labels"))
    return quality.drop_rejected(metrics_df, cutoffs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled subset and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping the first of each group."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its ``token_ids`` and token count, ``n_tokens``."""
    encoded_df = bpe.encode(
        docs, bpe.load_vocabulary(get_tokenizer_path(BYTE_PAIR_RANKS))
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs, docs = docs, run_with_cleanup(
            lambda: materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
        )
        release(previous_docs)
    return docs

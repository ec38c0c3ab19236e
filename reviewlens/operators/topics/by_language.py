"""Per-language topic models, fitted for all languages together in a few passes.

Co-occurrence within a sentence reflects grammar, while co-occurrence across adjacent sentences
mostly reflects the topic. Initial topics are therefore fitted to pairs of frequent terms in
adjacent sentences. Comments are then assigned to these topics to estimate weights for all terms.

Each comment is stored and shuffled as one row. Its terms are exploded only within a task.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    desc,
    exp,
    explode,
    flatten,
    get,
    lit,
    log,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    zeroifnull,
    zip_with,
)

from reviewlens.execution import fits_broadcast, materialize, release
from reviewlens.functions import text
from reviewlens.functions.evaluation import evaluate_once
from reviewlens.functions.keys import fingerprint
from reviewlens.functions.labels import UNKNOWN_LANGUAGE, topic_name
from reviewlens.kernels.term_pairs import factorize
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.ordering import top_per_key
from reviewlens.operators.topics.fitting import N_TOPICS, SEED

# Number of frequent terms per language. All their pairs are processed in a single task.
FREQUENT_TERMS = 500
# Number of terms to broadcast when the full model is too large. They cover nearly all tokens.
HEAVY_TERMS = 2**16

_TERM = ["langue", "term"]
_SENTENCE_END = rf"[.!?؟][{text.WHITESPACE_CHARS}]|\n"
# Weight of same-sentence pairs, kept low so they dominate only when comments are single sentences.
_OWN_SENTENCE = 0.02
_SMOOTHING = 0.2
# A term is a stop word unless its probability in some topic is at least this multiple of its mean.
_TELLING = 2.0
# Spark map lookups are linear scans, so each language's frequent terms are hashed into small maps.
_BUCKETS = 64


def fit_by_language(
    reviews: DataFrame, n_frequent_terms: int = FREQUENT_TERMS
) -> DataFrame:
    """Fit topics and return ``weights``, the per-topic probabilities, by ``langue`` and ``term``."""
    documents = _tokenize_distinct_comments(reviews)
    term_counts = (
        documents.withColumn("term", explode(flatten("sentences")))
        .groupBy(_TERM)
        .count()
    )
    ranked = top_per_key(
        term_counts, ["langue"], [desc("count"), "term"], n_frequent_terms
    )
    frequent_terms = materialize(ranked.drop("count"))

    def factorize_pairs(pairs: pa.Table) -> pa.Table:
        return factorize(pairs, N_TOPICS, SEED)

    by_language = _compute_cooccurrence_weights(documents, frequent_terms).groupBy(
        "langue"
    )
    factors = by_language.applyInArrow(
        factorize_pairs, "langue STRING, rank INT, weights ARRAY<DOUBLE>"
    )
    initial_model = materialize(
        factors.join(frequent_terms, ["langue", "rank"]).drop("rank")
    )

    term_mixtures = _explode_distinct_terms(
        documents.join(
            materialize(_compute_topic_probabilities(documents, initial_model)),
            "text_key",
            "left",
        )
    )
    topic_sums = (F.sum(col("mixture")[topic_id]) for topic_id in range(N_TOPICS))
    smoothed_counts = array(*(zeroifnull(total) + _SMOOTHING for total in topic_sums))
    expected_counts = materialize(
        term_mixtures.groupBy(_TERM).agg(smoothed_counts.alias("counts"))
    )
    release(documents, frequent_terms, initial_model)
    totals = array(
        *(F.sum(col("counts")[topic_id]) for topic_id in range(N_TOPICS))
    ).alias("totals")
    with_totals = join_lookup(
        expected_counts, expected_counts.groupBy("langue").agg(totals), "langue"
    )
    return with_totals.select(
        *_TERM, zip_with("counts", "totals", try_divide).alias("weights")
    )


def with_topic(
    reviews: DataFrame, model: DataFrame, heavy_terms: int = HEAVY_TERMS
) -> DataFrame:
    """Set the most probable ``topic`` in the review's language, and its ``probability``.

    Ties go to the lowest topic id. Without a known language or token, the topic is ``Inconnu``.
    """
    mixtures = _compute_topic_probabilities(
        _tokenize_distinct_comments(reviews), model, heavy_terms
    )
    keyed_reviews = reviews.withColumn("text_key", fingerprint("langue", "commentaire"))
    max_probability = array_max("mixture")
    topic_columns = {
        "topic": topic_name(array_position("mixture", max_probability) - 1),
        "probability": max_probability,
    }
    return (
        join_lookup(keyed_reviews, mixtures, "text_key")
        .withColumns(topic_columns)
        .drop("text_key", "mixture")
    )


def get_top_terms(model: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the highest-weighted terms per language and topic, ranking stop words last."""
    is_stop_word = col("weight") * N_TOPICS < _TELLING * _array_sum("weights")
    topic_weights = model.select("*", posexplode("weights").alias("topic_id", "weight"))
    sort_keys = [is_stop_word, desc("weight"), "term"]
    ranked = top_per_key(topic_weights, ["langue", "topic_id"], sort_keys, top_n)
    return ranked.select("langue", "topic_id", "rank", "term", "weight")


def _tokenize_distinct_comments(reviews: DataFrame) -> DataFrame:
    """Split distinct comments with a known language into ``sentences`` of distinct terms."""
    comments = reviews.filter(col("langue") != UNKNOWN_LANGUAGE).select(
        "langue", "commentaire"
    )
    text_key = fingerprint("langue", "commentaire")
    raw_sentences = split("commentaire", _SENTENCE_END)
    sentences = transform(
        raw_sentences, lambda sentence: array_distinct(text.tokens(sentence))
    )
    documents = comments.distinct().select(
        "langue", text_key.alias("text_key"), sentences.alias("sentences")
    )
    return materialize(documents)


def _explode_distinct_terms(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``term``."""
    terms = explode(array_distinct(flatten("sentences")))
    return documents.withColumn("term", terms).drop("sentences")


def _compute_cooccurrence_weights(
    documents: DataFrame, frequent_terms: DataFrame
) -> DataFrame:
    """Sum ``weight`` per term rank pair (``a``, ``b``), discounting long sentences and comments."""

    def get_bucket(term: Column) -> Column:
        return pmod(F.hash(term), _BUCKETS)

    def build_bucket_map(bucket_id: Column) -> Column:
        return map_from_entries(
            F.filter("entries", lambda entry: get_bucket(entry["term"]) == bucket_id)
        )

    def lookup_ranks(terms: Column) -> Column:
        ranks = transform(
            terms, lambda term: try_element_at(get("maps", get_bucket(term)), term)
        )
        return array_compact(ranks)

    rank_entries = frequent_terms.groupBy("langue").agg(
        collect_list(struct("term", "rank")).alias("entries")
    )
    rank_maps = transform(sequence(lit(0), lit(_BUCKETS - 1)), build_bucket_map).alias(
        "maps"
    )
    sentence_ranks = F.filter(
        transform("sentences", lookup_ranks), lambda ranks: size(ranks) > 0
    )
    sentence_pairs = (
        join_lookup(
            documents, rank_entries.select("langue", rank_maps), "langue", "inner"
        )
        .select("langue", evaluate_once(sentence_ranks).alias("ranked"))
        .select("*", posexplode("ranked").alias("sentence", "own"))
        .withColumn("next", get("ranked", col("sentence") + 1))
        .withColumn("n_sentences", size("ranked").cast("bigint"))
        .selectExpr(
            "*", f"stack(2, next, 1D, own, {_OWN_SENTENCE}D) AS (others, worth)"
        )
    )
    weight = col("worth") / sqrt(size("own") * size("others") * col("n_sentences"))
    return (
        sentence_pairs.withColumn("weight", weight)
        .withColumn("b", explode("others"))
        .withColumn("a", explode("own"))
        .groupBy("langue", "a", "b")
        .agg(F.sum("weight").alias("weight"))
    )


def _compute_topic_probabilities(
    documents: DataFrame, model: DataFrame, heavy_terms: int = HEAVY_TERMS
) -> DataFrame:
    """Compute posterior topic probabilities per ``text_key``, assuming one topic per document."""
    log_likelihoods = array(
        *(F.sum(log(col("weights")[topic_id])) for topic_id in range(N_TOPICS))
    )
    return (
        _join_term_weights(_explode_distinct_terms(documents), model, heavy_terms)
        .groupBy("text_key")
        .agg(log_likelihoods.alias("logs"))
        .withColumn("odds", transform("logs", lambda x: exp(x - array_max("logs"))))
        .select(
            "text_key",
            transform("odds", lambda x: x / _array_sum("odds")).alias("mixture"),
        )
    )


def _join_term_weights(
    document_terms: DataFrame, model: DataFrame, heavy_terms: int
) -> DataFrame:
    """Inner-join document terms to the model, shuffling at most the rows with low-weight terms."""
    if fits_broadcast(model):
        return document_terms.join(broadcast(model), _TERM)
    sorted_model = model.orderBy(array_max("weights").desc(), *_TERM)
    top_terms = broadcast(materialize(sorted_model.limit(heavy_terms)))
    unmatched_terms = materialize(document_terms.join(top_terms, _TERM, "left_anti"))
    return document_terms.join(top_terms, _TERM).unionByName(
        join_lookup(unmatched_terms, model, _TERM, "inner")
    )


def _array_sum(column: str) -> Column:
    return aggregate(column, lit(0.0), lambda acc, x: acc + x)

"""Compare topic models with each other and with previously assigned topics."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, get, try_divide, zeroifnull

from reviewlens.execution import materialize
from reviewlens.functions.labels import TOPIC_PREFIX
from reviewlens.kernels.mixtures import completion
from reviewlens.operators.classifier import held_out
from reviewlens.operators.topics.fitting import fit_topic_models
from reviewlens.operators.topics.model import TopicModel
from reviewlens.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, layout
from reviewlens.session import create_local_dataframe, run_concurrently

log = logging.getLogger(__name__)

TOPIC_COUNTS = (3, 4, 5, 6, 7, 8)


def perplexity(model: TopicModel, reviews: DataFrame) -> tuple[int, float | None]:
    """Return the held-out token count and the document-completion perplexity (lower is better).

    The topic mixture is inferred from every second token of a comment and scored on the rest, so
    larger models gain nothing by overfitting the evaluated tokens. Unknown terms are skipped.
    """
    scored = model.with_measure(reviews.select("commentaire"), "hidden", completion)
    n_tokens = F.sum(get("hidden", 0))
    log_likelihood = F.sum(get("hidden", 1))
    metrics = zeroifnull(n_tokens).cast("bigint"), exp(
        -try_divide(log_likelihood, n_tokens)
    )
    return tuple(scored.agg(*metrics).first())


def compare_topic_counts(
    reviews: DataFrame,
    candidates: Sequence[int] = TOPIC_COUNTS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit a model per candidate topic count and measure its `perplexity` on held-out comments.

    The smallest model within ``tolerance`` of the best is recommended, as each topic needs a label.
    ``at_limit`` is set if it is also the largest candidate, so the search range may be too narrow.
    """
    spark = reviews.sparkSession
    topic_counts = sorted(set(candidates))
    is_held_out = held_out(reviews)
    models = fit_topic_models(reviews.filter(~is_held_out), topic_counts)
    test_reviews = materialize(reviews.filter(is_held_out))
    results = run_concurrently(
        spark, *(partial(perplexity, model, test_reviews) for model in models)
    )

    perplexities = {
        n_topics: value
        for n_topics, (_, value) in zip(topic_counts, results)
        if value is not None
    }
    threshold = min(perplexities.values(), default=0) * (1 + tolerance)
    recommended_count = next(
        (n_topics for n_topics, value in perplexities.items() if value <= threshold),
        None,
    )
    if recommended_count == topic_counts[-1]:
        log.warning(
            "perplexity is still falling at %d topics; try larger candidates",
            recommended_count,
        )
    schema = layout(
        n_topics=INT, n_test_tokens=BIGINT, perplexity=DOUBLE, recommended=BOOLEAN
    )
    rows = [
        (n_topics, *result, n_topics == recommended_count)
        for n_topics, result in zip(topic_counts, results)
    ]
    at_limit = col("recommended") & (col("n_topics") == topic_counts[-1])
    return create_local_dataframe(spark, schema, rows).withColumn("at_limit", at_limit)


def match_stored_topics(reviews: DataFrame, model: TopicModel) -> DataFrame:
    """Cross-tabulate reviews by stored and new topic; match topics one-to-one for maximum overlap."""
    topic_ids = range(len(model.topics))
    topic_names = [f"{TOPIC_PREFIX}{topic_id}" for topic_id in topic_ids]
    labelled_reviews = reviews.filter(col("topic").isin(topic_names)).withColumnRenamed(
        "topic", "stored_topic"
    )
    count_rows = (
        model.with_topic(labelled_reviews)
        .groupBy("stored_topic", "topic_id")
        .count()
        .collect()
    )
    counts = {(name, topic_id): n_reviews for name, topic_id, n_reviews in count_rows}
    overlap = [
        [counts.get((name, topic_id), 0) for topic_id in topic_ids]
        for name in topic_names
    ]
    assignment = find_optimal_assignment(overlap)
    return create_local_dataframe(
        reviews.sparkSession,
        layout(
            stored_topic=STRING, new_topic_id=INT, n_reviews=BIGINT, matched=BOOLEAN
        ),
        [
            (topic_names[i], j, overlap[i][j], assignment[i] == j)
            for i in topic_ids
            for j in topic_ids
        ],
    )


def find_optimal_assignment(weights: Sequence[Sequence[int]]) -> tuple[int, ...]:
    """Solve the maximum-weight assignment problem on a square matrix; return each row's column."""
    best_by_subset = {frozenset(): (0, ())}
    for row in weights:
        next_by_subset = {}
        for used_columns, (total, assignment) in best_by_subset.items():
            for column in set(range(len(row))) - used_columns:
                candidate = (total + row[column], (*assignment, column))
                next_by_subset[used_columns | {column}] = max(
                    candidate, next_by_subset.get(used_columns | {column}, candidate)
                )
        best_by_subset = next_by_subset
    return max(best_by_subset.values())[1]

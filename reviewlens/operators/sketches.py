"""Single-pass approximate aggregations that shuffle bounded-size sketches instead of raw values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    year,
)

from reviewlens.functions import text
from reviewlens.functions.dates import to_epoch_seconds
from reviewlens.operators.joins import join_lookup
from reviewlens.operators.staging import get_place_banks

# Exact up to 2^14 authors; beyond that the standard error is 0.8%.
_AUTHOR_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# With this many counters, the error in a term's count is below 0.03% of the total token count.
_MAX_TERMS_TRACKED = 10_000


def estimate_distinct_authors(reviews: DataFrame, branches: DataFrame) -> DataFrame:
    """Count rows and estimate distinct authors per bank, by year and across all years.

    A merged theta sketch depends only on the set of authors, not on row order or duplicates.
    """
    authors = reviews.select(
        "id", "banque_id", "auteur", year("date_review").alias("year")
    )
    yearly_sketches = (
        join_lookup(authors, get_place_banks(branches), "banque_id")
        .groupBy("bank_name", "year")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(
                when(isnotnull("auteur"), xxhash64("auteur")), _AUTHOR_SKETCH_BITS
            ).alias("authors"),
        )
    )
    merged_sketch = theta_union_agg("authors", _AUTHOR_SKETCH_BITS)
    return (
        yearly_sketches.withColumn("scope", explode(lit(["all", "year"])))
        .withColumn("review_year", when(col("scope") == "year", col("year")))
        .groupBy("bank_name", "scope", "review_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            theta_sketch_estimate(merged_sketch).alias("n_reviewers"),
        )
    )


def estimate_fetch_delay_percentiles(lookups: DataFrame) -> DataFrame:
    """Estimate per-batch percentiles of the delay, in seconds, from review publication to fetch."""
    fetches = lookups.withColumn("fetched", to_epoch_seconds("fetched_at"))
    review_times = fetches.withColumn("published", explode("elements.time"))
    delay = col("fetched") - col("published")
    percentiles = percentile_approx(delay, [0.5, 0.9, 0.99], _RANK_ACCURACY)
    return (
        review_times.filter(isnotnull("published"))
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_reviews"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(("p50", "p90", "p99"))
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def estimate_frequent_terms(reviews: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate counts of the terms that make up at least ``min_share`` of a language's tokens.

    The threshold is 10% below ``min_share`` so that underestimates do not drop qualifying terms.
    """
    threshold = 0.9 * min_share
    top_terms = expr(
        f"approx_top_k(term, {math.ceil(1 / threshold)}, {_MAX_TERMS_TRACKED})"
    )
    return (
        reviews.select("langue", explode(text.tokens("commentaire")).alias("term"))
        .groupBy("langue")
        .agg(top_terms.alias("top"), count("*").alias("n_tokens"))
        .select("langue", inline("top").alias("term", "n_estimate"), "n_tokens")
        .filter(col("n_estimate") >= col("n_tokens") * threshold)
    )

"""Dashboard metrics computed from staged reviews and branches.

Reviews are pre-aggregated per place before the join to branches, so heavily reviewed places do
not skew the join. Means are kept as sums and counts until the final step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    lower,
    sqrt,
    stddev,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from reviewlens.functions.dates import period_start
from reviewlens.functions.labels import SENTIMENTS, sentiment_from_rating
from reviewlens.operators.ordering import top_per_key
from reviewlens.operators.staging import get_place_banks
from reviewlens.operators.star import with_topic_label

GRAINS = ("day", "week", "month", "quarter", "year")


def rating_totals() -> list[Column]:
    """Return the additive aggregates ``n_reviews``, ``n_rated`` and ``stars``."""
    return [
        F.count("*").alias("n_reviews"),
        F.count("note").alias("n_rated"),
        F.sum("note").alias("stars"),
    ]


def sentiment_totals() -> list[Column]:
    """Return the aggregates ``n_positive``, ``n_neutral`` and ``n_negative``."""
    return [
        count_if(lower("sentiment") == label).alias(f"n_{label}")
        for label in SENTIMENTS
    ]


def avg_rating() -> Column:
    """Return the mean rating from `rating_totals`, or null if there are no ratings."""
    return try_divide("stars", "n_rated").alias("avg_rating")


def sum_by_key(totals: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = (F.sum(name).alias(name) for name in totals.columns if name not in keys)
    return totals.groupBy(*keys).agg(*sums)


def sum_by_bank(place_totals: DataFrame, branches: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals per ``banque_id`` and key to bank level; unmatched places get a null bank."""
    with_bank = place_totals.join(get_place_banks(branches), "banque_id", "left")
    return sum_by_key(with_bank.drop("banque_id"), "bank_name", *keys)


def bank_ratings(reviews: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute the review count and mean rating of each bank."""
    totals = sum_by_bank(reviews.groupBy("banque_id").agg(*rating_totals()), branches)
    return totals.select("bank_name", "n_reviews", "n_rated", avg_rating())


def rating_trend(
    reviews: DataFrame, branches: DataFrame, grain: str = "month"
) -> DataFrame:
    """Compute the mean rating per period and its change from the previous period with data."""
    valid_reviews = reviews.dropna(subset=["note", "date_review"])
    period = period_start("date_review", grain).alias("period")
    per_place = valid_reviews.groupBy("banque_id", period).agg(*rating_totals())
    series = _add_overall_totals(sum_by_bank(per_place, branches, "period"), "period")
    previous = lag("avg_rating").over(
        Window.partitionBy("scope", "bank_name").orderBy("period")
    )
    means = series.select("scope", "bank_name", "period", "n_rated", avg_rating())
    return means.withColumn("change", col("avg_rating") - previous)


def sentiment_shares(reviews: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute the count and share of each sentiment label, treating null as a separate label."""
    label = "sentiment_label"
    by_place = reviews.groupBy("banque_id", lower("sentiment").alias(label))
    per_bank = sum_by_bank(
        by_place.agg(F.count("*").alias("n_reviews")), branches, label
    )
    return _add_overall_totals(per_bank, label).withColumn(
        "share", _share_of_group("scope", "bank_name")
    )


def count_reviews_by_period(
    reviews: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Count reviews per period at each grain by rolling up a single daily aggregation."""
    by_day = reviews.groupBy(to_date("date_review").alias("day"))
    periods = [
        struct(lit(grain).alias("grain"), period_start("day", grain).alias("period"))
        for grain in grains
    ]
    daily = by_day.agg(F.count("*").alias("n_reviews"))
    return sum_by_key(
        daily.select(inline(array(*periods)), "n_reviews"), "grain", "period"
    )


def compute_monthly_totals(reviews: DataFrame, *keys: str) -> DataFrame:
    """Compute rating and sentiment totals per key and month."""
    by_month = reviews.groupBy(
        *keys, period_start("date_review", "month").alias("period")
    )
    return by_month.agg(*rating_totals(), *sentiment_totals())


def compute_monthly_metrics(bank_totals: DataFrame) -> DataFrame:
    """Derive volume, mean rating and sentiment counts from bank-level `compute_monthly_totals`."""
    count_columns = (f"n_{label}" for label in SENTIMENTS)
    return bank_totals.select(
        "bank_name", "period", "n_reviews", avg_rating(), *count_columns
    )


def bank_months(reviews: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute review volume, mean rating and sentiment counts per bank and month."""
    per_place = compute_monthly_totals(reviews, "banque_id")
    return compute_monthly_metrics(sum_by_bank(per_place, branches, "period"))


def build_review_cube(reviews: DataFrame, branches: DataFrame) -> DataFrame:
    """Build a cube of counts and mean ratings over bank, year and sentiment.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for bank, 2 for year, 1 for sentiment.
    Each place has one bank, so place counts are additive across banks and need no distinct count.
    """
    year = F.year("date_review").alias("year")
    label = lower("sentiment").alias("label")
    base_totals = reviews.groupBy("banque_id", year, label).agg(*rating_totals())
    dimensions = {
        "review_year": when(col("rolled_up").isin(0, 1), col("year")),
        "sentiment_label": when(col("rolled_up").isin(0, 2), col("label")),
    }
    # Each place has few rows after aggregation, and its subtotals and the join share one shuffle.
    grouping_sets = (
        base_totals.repartition("banque_id")
        .withColumn("rolled_up", explode(lit([0, 1, 2, 3])))
        .withColumns(dimensions)
        .drop("year", "label")
    )
    per_place = sum_by_key(
        grouping_sets, "banque_id", "rolled_up", *dimensions
    ).withColumn("n_places", lit(1))
    per_bank = sum_by_bank(per_place, branches, "rolled_up", *dimensions)
    bank_bit = when(col("scope") == "all", 4).otherwise(0)
    return _add_overall_totals(per_bank, "rolled_up", *dimensions).select(
        (col("rolled_up") + bank_bit).alias("rolled_up"),
        "bank_name",
        *dimensions,
        "n_reviews",
        "n_places",
        avg_rating(),
    )


def compute_rolling_ratings(reviews: DataFrame) -> DataFrame:
    """Compute trailing 90-day and cumulative mean ratings per place and day with rated reviews.

    Reviews are pre-aggregated, so the windows process one row per day regardless of volume.
    """
    daily = (
        reviews.dropna(subset=["note", "date_review"])
        .groupBy("banque_id", to_date("date_review").alias("review_day"))
        .agg(F.count("*").alias("n_day"), F.sum("note").alias("stars"))
    )
    place_window = Window.partitionBy("banque_id").orderBy(unix_date("review_day"))
    trailing_window = place_window.rangeBetween(-89, Window.currentRow)
    cumulative_window = place_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count, stars = F.sum("n_day"), F.sum("stars")
    return daily.select(
        "banque_id",
        "review_day",
        "n_day",
        count.over(trailing_window).alias("n_90d"),
        (stars.over(trailing_window) / count.over(trailing_window)).alias("avg_90d"),
        (stars.over(cumulative_window) / count.over(cumulative_window)).alias(
            "avg_to_date"
        ),
    )


def compute_rating_shifts(
    reviews: DataFrame, since: Column, min_ratings: int = 5
) -> DataFrame:
    """Compare each place's mean rating before ``since`` with its mean on or after that date.

    Both periods must have at least ``min_ratings`` ratings. ``z_score`` is the difference in
    standard errors, or null if all the place's ratings are equal.
    """
    is_recent = col("is_recent")
    rating = col("note")
    before = when(~is_recent, rating)
    recent = when(is_recent, rating)
    std_error = stddev(rating) * sqrt(
        try_divide(F.count(rating), F.count(before) * F.count(recent))
    )
    return (
        reviews.filter(isnotnull("date_review"))
        .withColumn("is_recent", to_date("date_review") >= since)
        .groupBy("banque_id")
        .agg(
            F.count(before).alias("n_before"),
            avg(before).alias("avg_before"),
            F.count(recent).alias("n_recent"),
            avg(recent).alias("avg_recent"),
            try_divide(avg(recent) - avg(before), std_error).alias("z_score"),
        )
        .filter(least("n_before", "n_recent") >= min_ratings)
    )


def rank_best_and_worst_places(
    reviews: DataFrame, branches: DataFrame, limit: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Rank each bank's best and worst places among those with at least ``min_ratings`` ratings."""
    places = (
        reviews.groupBy("banque_id")
        .agg(*rating_totals())
        .filter(col("n_rated") >= min_ratings)
        .join(get_place_banks(branches), "banque_id")
        .select("*", avg_rating(), explode(lit(["best", "worst"])).alias("side"))
    )
    rating = col("avg_rating")
    sort_key = when(col("side") == "best", -rating).otherwise(rating)
    order_by = [sort_key, desc("n_rated"), "banque_id"]
    ranked = top_per_key(places, ["bank_name", "side"], order_by, limit)
    return ranked.select(
        "bank_name", "side", "rank", "banque_id", "n_rated", "avg_rating"
    )


def summarize_topic_sentiment(
    reviews: DataFrame, branches: DataFrame, topic_labels: DataFrame
) -> DataFrame:
    """Compute review share, negative share and mean rating per bank and topic label."""
    by_place = with_topic_label(reviews, topic_labels).groupBy(
        "banque_id", "topic_label"
    )
    per_place = by_place.agg(*rating_totals(), *sentiment_totals())
    return sum_by_bank(per_place, branches, "topic_label").select(
        "bank_name",
        "topic_label",
        "n_reviews",
        _share_of_group("bank_name").alias("topic_share"),
        try_divide("n_negative", "n_reviews").alias("negative_share"),
        avg_rating(),
    )


def compute_agreement_by_language(reviews: DataFrame) -> DataFrame:
    """Compute each language's review share and agreement rate between sentiment and rating."""
    sentiment = lower("sentiment")
    implied = sentiment_from_rating(col("note"))
    is_opposite = (
        (sentiment != implied)
        & sentiment.isin("positive", "negative")
        & (implied != "neutral")
    )
    totals = reviews.groupBy("langue").agg(
        F.count("*").alias("n_reviews"),
        F.count(sentiment == implied).alias("n_compared"),
        count_if(sentiment == implied).alias("n_agree"),
        count_if(is_opposite).alias("n_opposite"),
    )
    return totals.select(
        "langue",
        "n_reviews",
        _share_of_group().alias("share"),
        "n_compared",
        "n_agree",
        "n_opposite",
        try_divide("n_agree", "n_compared").alias("agreement"),
    )


def _add_overall_totals(bank_totals: DataFrame, *keys: str) -> DataFrame:
    """Return per-bank totals (scope ``bank``) plus overall totals (scope ``all``, null bank)."""
    scoped = bank_totals.withColumn("scope", explode(lit(["all", "bank"])))
    bank = when(col("scope") == "bank", col("bank_name"))
    return sum_by_key(scoped.withColumn("bank_name", bank), "scope", "bank_name", *keys)


def _share_of_group(*partition_keys: str) -> Column:
    """Return an aggregated row's share of its group's reviews; the window has one row per label."""
    return col("n_reviews") / F.sum("n_reviews").over(
        Window.partitionBy(*partition_keys)
    )

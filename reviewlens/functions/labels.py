"""Labels assigned to reviews during enrichment."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

# Stored label values, and the absolute score above which a review is no longer neutral.
UNKNOWN_LANGUAGE = "unknown"
UNKNOWN_TOPIC = "Inconnu"
TOPIC_PREFIX = "Topic "
SENTIMENTS = ("positive", "neutral", "negative")
NEUTRAL_THRESHOLD = 0.1


def sentiment_from_score(score: Column) -> Column:
    """Map a score to ``Positive``, ``Negative`` or ``Neutral``. Boundary scores are neutral."""
    return (
        when(score > NEUTRAL_THRESHOLD, "Positive")
        .when(score < -NEUTRAL_THRESHOLD, "Negative")
        .otherwise("Neutral")
    )


def sentiment_from_rating(rating: Column) -> Column:
    """Map a star rating to a lowercase sentiment label, or null if the rating is missing."""
    return (
        when(rating > 3, "positive")
        .when(rating == 3, "neutral")
        .when(rating < 3, "negative")
    )


def topic_name(topic_id: Column) -> Column:
    """Format a topic ID as ``Topic 0``, ``Topic 1`` and so on, or ``Inconnu`` if it is null."""
    return coalesce(
        concat(lit(TOPIC_PREFIX), topic_id.cast("string")), lit(UNKNOWN_TOPIC)
    )

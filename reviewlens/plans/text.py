"""Jobs for rule-based text analysis of review comments."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.execution import repartition_small_input
from reviewlens.operators import sentiment, star, terms
from reviewlens.plans import inputs
from reviewlens.sources.inputs import read_input


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and tokenize each comment, flagging blank ones.

    Tokens are lowercase words without punctuation, in any script. They are not stemmed or filtered.
    """
    return terms.tokenized(read_input(spark, data_dir, "reviews"))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary of term ids and frequencies from the deduplicated reviews.

    Ids start at 0, in descending order of frequency. Duplicate reviews do not affect the result.
    """
    return terms.dictionary(inputs.distinct_reviews(spark, data_dir, "commentaire"))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vocabulary terms in each review.

    Returns one row per review and distinct term, with the term's id from `vocabulary`.
    """
    return terms.build_bags_of_words(
        read_input(spark, data_dir, "reviews"), vocabulary(spark, data_dir)
    )


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every raw comment with the English lexicon.

    Scores range from -1 to 1, and those in [-0.1, 0.1] are ``Neutral``. The raw text is used
    because capitalization and punctuation add emphasis.
    """
    reviews = repartition_small_input(read_input(spark, data_dir, "reviews"))
    scored = sentiment.with_sentiment(reviews, read_input(spark, data_dir, "lexicon"))
    return scored.select("id", "score", "sentiment")


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each enriched review with the lexicon for its language.

    The English lexicon scores other languages as neutral, so it is only used as a fallback for
    languages without their own lexicon.
    """
    reviews = repartition_small_input(read_input(spark, data_dir, "enriched_reviews"))
    scored = sentiment.with_sentiment_by_language(
        reviews, read_input(spark, data_dir, "lexicon")
    )
    return scored.select("id", "lexicon_lang", "score", "sentiment")


def label_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each enriched review's topic to its business label.

    Unmapped topics, such as ``Inconnu``, get a null label.
    """
    reviews = read_input(spark, data_dir, "enriched_reviews").select("id", "topic")
    labelled = star.with_topic_label(
        reviews, read_input(spark, data_dir, "topic_labels")
    )
    return labelled.select("id", "topic", "topic_label")


def complaint_terms_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten terms per bank that best distinguish negative reviews from positive ones.

    Terms are ranked by the ``ratio`` of their document frequency in reviews below three stars to
    that in reviews above three stars, with add-one smoothing on both counts.
    """
    enriched = read_input(spark, data_dir, "enriched_reviews")
    return terms.find_complaint_terms(
        enriched, inputs.read_staged_branches(spark, data_dir)
    )


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest twenty opinion terms per language that are missing from the sentiment lexicon.

    Candidates are the terms whose review ratings deviate most from the language's mean. The sign of
    ``lift`` indicates the likely sign of the valence.
    """
    reviews = inputs.read_staged_reviews(
        spark, data_dir, "langue", "note", "commentaire"
    )
    return terms.find_lexicon_candidates(
        reviews, read_input(spark, data_dir, "lexicon")
    )

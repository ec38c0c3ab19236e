"""Jobs that train language, sentiment and topic classifiers on labelled reviews."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from reviewlens.execution import materialize, repartition_small_input
from reviewlens.functions.labels import SENTIMENTS
from reviewlens.operators import classifier, language
from reviewlens.operators.classifier import CommentClassifier
from reviewlens.operators.joins import join_lookup
from reviewlens.plans import inputs
from reviewlens.session import run_concurrently
from reviewlens.sources.inputs import read_input
from reviewlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LANGUAGE_MODEL = "models/language"


def detect_language(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a language classifier on the enriched reviews, save it, and label every raw review.

    Only blank comments are ``unknown``; all others get the most likely language seen in training.
    """
    model = train_language_model(Warehouse(spark, out_dir), data_dir)
    reviews = repartition_small_input(read_input(spark, data_dir, "reviews"))
    return language.with_language(reviews, model).select("id", "langue")


def evaluate_language_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate language detection on a holdout set of labelled comments.

    20% of the distinct comments are marked ``held_out``. Returns every labelled staged review with
    its prediction, and logs and saves the accuracy per language.
    """
    reviews = inputs.read_staged_reviews(spark, data_dir, "id", "commentaire", "langue")
    examples = language.language_examples(reviews)
    return _fit_and_report(examples, language.FEATURE_SET, out_dir, "language_trial")


def learn_sentiment_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a multilingual sentiment classifier and evaluate it on held-out comments.

    This is an alternative to lexicon-based scoring. It uses only the comment text, not the rating.
    """
    reviews = inputs.read_staged_reviews(
        spark, data_dir, "id", "commentaire", "sentiment"
    )
    labelled_reviews = reviews.withColumn("label", lower("sentiment"))
    examples = labelled_reviews.filter(col("label").isin(*SENTIMENTS))
    return _fit_and_report(examples, "phrases", out_dir, "sentiment_labels")


def learn_topic_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a topic classifier so new reviews can be labelled without refitting the topic model.

    Reviews whose topic has no label are excluded. Accuracy is measured on held-out comments.
    """
    reviews = inputs.read_staged_reviews(spark, data_dir, "id", "commentaire", "topic")
    examples = join_lookup(
        reviews, read_input(spark, data_dir, "topic_labels"), "topic", "inner"
    )
    return _fit_and_report(examples, "words", out_dir, "topic_labels")


def train_language_model(warehouse: Warehouse, data_dir: str) -> CommentClassifier:
    """Train a language classifier on the enriched input reviews and save it."""
    model = language.fit_language_model(
        read_input(warehouse.spark, data_dir, "enriched_reviews")
    )
    warehouse.table(LANGUAGE_MODEL).replace(model.rows())
    return model


def _fit_and_report(
    examples: DataFrame, feature_set: str, out_dir: str | None, name: str
) -> DataFrame:
    """Fit a model, save it with its predictions and holdout accuracy, and return predictions."""
    warehouse = Warehouse(examples.sparkSession, out_dir)
    dataset = materialize(examples.select("id", "commentaire", "label"))
    model, predictions = classifier.fit_and_test(dataset, feature_set)
    saved_predictions, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(f"{name}_predictions").replace(predictions),
        lambda: warehouse.table(f"models/{name}").replace(model.rows()),
    )
    report = warehouse.table(f"{name}_accuracy").replace(
        classifier.accuracy(saved_predictions)
    )
    for label, n_held_out, accuracy in report.collect():
        log.info(
            "%s, %s: accuracy %.3f on %d rows",
            name,
            label or "all",
            accuracy,
            n_held_out,
        )
    return saved_predictions

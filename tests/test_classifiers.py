"""Tests for the classifiers: accuracy on held-out comments, and saved models."""

from collections import Counter

import pytest
from pyspark.sql.functions import isnull
from reviewlens.plans import learning
from reviewlens.sources.inputs import read_input
from reviewlens.sources.warehouse import Warehouse
from tests.support.comparing import assert_rows
from tests.support.tables import make_comments_df


@pytest.mark.parametrize(
    ("job", "name", "lead", "floor"),
    [
        (learning.evaluate_language_model, "language_trial", 0.0, 0.95),
        (learning.learn_sentiment_labels, "sentiment_labels", 0.08, 0.0),
        (learning.learn_topic_labels, "topic_labels", 0.3, 0.0),
    ],
)
def test_accuracy_on_held_out_comments(
    spark, sample_dir, out_dir, job, name, lead, floor
):
    comments_df = read_input(spark, sample_dir, "enriched_reviews").select(
        "id", "commentaire"
    )
    rows = job(spark, sample_dir, out_dir).join(comments_df, "id").collect()

    predictions = {(row.commentaire, row.held_out, row.predicted) for row in rows}
    assert len(predictions) == len({row.commentaire for row in rows})
    assert (
        0.15
        <= sum(held_out for _, held_out, _ in predictions) / len(predictions)
        <= 0.25
    )

    held_out_rows = [row for row in rows if row.held_out]
    accuracy = sum(row.predicted == row.label for row in held_out_rows) / len(
        held_out_rows
    )
    majority_baseline = max(Counter(row.label for row in held_out_rows).values()) / len(
        held_out_rows
    )
    assert accuracy >= max(majority_baseline + lead, floor)

    report_df = Warehouse(spark, out_dir).table(f"{name}_accuracy").read()
    assert_rows(
        report_df.filter(isnull("label")), [(None, len(held_out_rows), accuracy)]
    )

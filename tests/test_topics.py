"""Topic models: quality, numerical correctness and independence from data partitioning."""

import itertools
import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reviewlens.functions.text import tokens
from reviewlens.operators.topics import by_language, comparison
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import make_comments_df, settings

TOPIC_VOCABULARIES = [
    [f"{topic}{n}" for n in range(12)] for topic in ("queue", "loan", "card")
]


def generate_topic_texts(count: int = 300) -> list[str]:
    """Generate synthetic comments, cycling through the three topic vocabularies."""
    rng = Random(1)
    return [
        " ".join(rng.choices(TOPIC_VOCABULARIES[n % 3], k=8 + n % 20))
        for n in range(count)
    ]


def test_topics_by_language_do_not_materialize_per_token_rows_for_large_model(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = by_language.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(by_language, "materialize", materialize_spy)
    texts = [*generate_topic_texts(100), "seldom", "queue1. seldom"]
    reviews_df = make_comments_df(spark, texts).withColumn("langue", lit("en"))
    model_df = original_materialize(by_language.fit_by_language(reviews_df))
    expected = collect_rows(by_language.with_topic(reviews_df, model_df))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(
            by_language.with_topic(reviews_df, model_df, heavy_terms=35), expected
        )
    assert max(row_counts) == len(texts)


def test_optimal_assignment_beats_greedy_matching():
    assert comparison.find_optimal_assignment([[9, 8, 0], [8, 0, 0], [0, 0, 1]]) == (
        1,
        0,
        2,
    )

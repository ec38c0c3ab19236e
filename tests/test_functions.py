"""Tests that compare column expressions with plain Python reference implementations."""

import hashlib
import re
import string
import sys
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reviewlens.functions import dates, geo, keys, labels, text
from reviewlens.kernels.tokens import tokenize
from tests.support.awkward import COMMENTS
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import make_comments_df, make_dataframe, settings

WHITE_SPACE = [
    chr(code_point) for code_point in range(sys.maxunicode) if chr(code_point).isspace()
]
TEXTS = [
    *COMMENTS,
    "İ ΟΔΟΣ 𐐀𝒜",
    "a\u200bb\u180ec",
    *(f"{c}a{c}b{c}" for c in WHITE_SPACE),
]


def python_tokens(comment: str | None) -> list[str]:
    return re.sub(r"[^\w\s]", "", (comment or "").lower()).split()


@pytest.mark.parametrize(
    ("expression", "in_python"),
    [
        (text.tokens, python_tokens),
        (text.strip, lambda comment: (comment or "").strip()),
        (text.is_blank, lambda comment: not (comment or "").strip()),
        (
            text.clean,
            lambda comment: comment and re.sub(r"[^\w\s]", "", comment).lower(),
        ),
    ],
    ids=["tokens", "strip", "is_blank", "clean"],
)
def test_text_functions_match_python_unicode_handling(spark, expression, in_python):
    result_df = make_comments_df(spark, TEXTS).select("id", expression("commentaire"))
    assert_rows(result_df, enumerate(map(in_python, TEXTS)))


def test_extract_raw_words_splits_on_whitespace_and_strips_only_surrounding_punctuation(
    spark,
):
    def expected_words(comment: str | None) -> list[str]:
        stripped = (
            token.strip(string.punctuation) for token in (comment or "").split()
        )
        return [word for word in stripped if len(word) > 1]

    texts = [
        *TEXTS,
        *(f"{c}ab{c}cd{c} {c}{c}" for c in [*map(chr, range(256)), *WHITE_SPACE]),
    ]
    result_df = make_comments_df(spark, texts).select(
        "id", text.extract_raw_words("commentaire")
    )
    assert_rows(result_df, enumerate(map(expected_words, texts)))


def test_model_tokenizer_matches_python_tokens():
    tokens = tokenize(pa.array([comment and comment.lower() for comment in TEXTS]))
    actual = list(zip(tokens.rows, tokens.vocabulary.take(tokens.terms).to_pylist()))
    assert actual == [
        (row, term)
        for row, comment in enumerate(TEXTS)
        for term in python_tokens(comment)
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_epoch_seconds_are_independent_of_session_time_zone(spark, zone):
    expected = [
        (dates.MIN_EPOCH_SECONDS, datetime(1, 1, 1)),
        (-1, datetime(1969, 12, 31, 23, 59, 59)),
        (1_710_037_800, datetime(2024, 3, 10, 2, 30)),
        (dates.MAX_EPOCH_SECONDS, datetime(9999, 12, 31, 23, 59, 59)),
    ]
    seconds_df = make_dataframe(
        spark, "s BIGINT", [*expected, (dates.MAX_EPOCH_SECONDS + 1,)]
    )
    timestamp = dates.from_epoch_seconds(col("s"))
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = seconds_df.select(dates.to_epoch_seconds(timestamp), timestamp)
        assert_rows(result_df, [*expected, (None, None)])


def test_week_starts_on_monday_across_year_boundary(spark):
    timestamps_df = make_dataframe(
        spark, "moment TIMESTAMP_NTZ", [(datetime(2021, 1, 3, 23, 59),)]
    )
    assert_rows(
        timestamps_df.select(dates.period_start("moment", "week")),
        [(date(2020, 12, 28),)],
    )


def test_surrogate_key_concatenates_values_with_null_as_empty(spark):
    df = make_dataframe(spark, "a STRING, b INT, c INT", [("é", None, 7)])
    expected = hashlib.md5("é--7".encode()).hexdigest()
    assert_rows(df.select(keys.surrogate_key("a", "b", "c")), [(expected,)])


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        (None, "x"),
        ("x", None),
        ("", "x"),
        ("x", ""),
        ("a|1:b", None),
        ("a", "b|"),
    ]
    df = make_dataframe(spark, "a STRING, b STRING", pairs)
    assert len(set(collect_rows(df.select(keys.fingerprint("a", "b"))))) == len(pairs)


def test_score_at_threshold_is_neutral(spark):
    expected = [
        (0.1, "Neutral"),
        (-0.1, "Neutral"),
        (0.1001, "Positive"),
        (-0.1001, "Negative"),
    ]
    scores_df = make_dataframe(spark, "score DOUBLE", expected)
    assert_rows(
        scores_df.select("score", labels.sentiment_from_score(col("score"))), expected
    )


def test_distance_along_equator_is_correct_across_antimeridian(spark):
    endpoints_df = make_dataframe(
        spark, "lat DOUBLE, a DOUBLE, b DOUBLE", [(0.0, 0.0, 1.0), (0.0, 179.5, -179.5)]
    )
    assert_rows(
        endpoints_df.select(geo.distance_m("lat", "a", "lat", "b")),
        [(111_194.926_644_56,)] * 2,
    )

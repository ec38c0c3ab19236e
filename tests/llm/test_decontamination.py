"""Tests that the decontamination index finds the same matches as a brute-force scan."""

import itertools
import re
from random import Random

import pytest

from reviewlens.llm import decontamination, jobs, jobs_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SMALL_ARROW_BATCH_CONF,
    documents,
    ids,
    with_extra_columns,
)
from tests.support.comparing import assert_matches_sql, assert_rows
from tests.support.tables import make_dataframe, settings

TEN_WORDS = "one two three four five six seven eight nine ten"


def items(spark, rows):
    return make_dataframe(spark, "item_id BIGINT, text STRING", rows)


def summarize_contamination(docs, benchmark):
    index = decontamination.build_index(docs)
    matches = decontamination.find_matches(
        index, decontamination.build_item_windows(benchmark)
    )
    return decontamination.summarize_matches(index, matches)


@pytest.mark.parametrize("slop, block_bytes", [(0, 10**6), (2, 2_000)])
def test_phrase_and_proximity_search_matches_brute_force(spark, slop, block_bytes):
    rng = Random(slop)
    texts = ["".join(rng.choices("aaabbcd", k=rng.randrange(30))) for _ in range(60)]
    benchmark_texts = [
        "".join(rng.choices("aabcde", k=rng.randrange(8))) for _ in range(25)
    ]
    windows = {
        (item_id, text[start : start + 4]): start
        for item_id, text in enumerate(benchmark_texts)
        for start in reversed(range(max(len(text) - 3, 1)))
        if text
    }
    expected = [
        (doc_id, match.start(), len(match[1]), item_id, start)
        for (doc_id, text), ((item_id, ngram), start) in itertools.product(
            enumerate(texts), windows.items()
        )
        for match in re.finditer(f"(?=({'.*?'.join(ngram)}))", text)
        if len(match[1]) <= len(ngram) + slop
    ]

    with settings(spark, SMALL_ARROW_BATCH_CONF):
        index = decontamination.build_index(
            documents(spark, [" ".join(text) for text in texts])
        )
    benchmark = items(
        spark,
        [
            (item_id, ", ".join(text.upper()))
            for item_id, text in enumerate(benchmark_texts)
        ],
    )
    windows = decontamination.build_item_windows(benchmark, 4)
    matches = decontamination.find_matches(index, windows, slop, block_bytes)
    assert index.select("segment").distinct().count() > 5 and len(expected) > 100
    assert_rows(matches.drop("segment", "document"), expected)


def test_matches_are_counted_once_and_never_span_documents(spark):
    rows = [
        (1, f"zero {TEN_WORDS.upper()} eleven, twelve"),
        (2, "one two three four five"),
        (3, "six seven eight nine ten"),
        (4, "x_É y É"),
        (4, "x_É y É"),
        (None, "x é"),
        (5, None),
        (6, f"{'filler ' * 200_000}{TEN_WORDS}"),
    ]
    benchmark_rows = [
        (10, f"{TEN_WORDS} eleven"),
        (9, TEN_WORDS),
        (9, TEN_WORDS),
        (8, "x É"),
        (None, "é"),
        (7, None),
        (6, "!"),
    ]
    docs = with_extra_columns(
        make_dataframe(spark, "doc_id BIGINT, text STRING", rows), "term", "segment"
    )
    expected = [
        (1, 13, 11, [9, 10]),
        (2, 5, 0, []),
        (3, 5, 0, []),
        (None, 2, 1, []),
        (5, 0, 0, []),
    ]
    expected += [(4, 4, 2, [8]), (4, 4, 2, [8]), (6, 200_010, 10, [9, 10])]
    assert_rows(
        summarize_contamination(
            docs, with_extra_columns(items(spark, benchmark_rows), "words")
        ),
        expected,
    )


def test_empty_inputs_produce_no_matches(spark):
    assert summarize_contamination(
        documents(spark, []), items(spark, [(1, TEN_WORDS)])
    ).isEmpty()
    assert_rows(
        summarize_contamination(
            documents(spark, [None]), items(spark, [(1, TEN_WORDS)])
        ),
        [(0, 0, 0, [])],
    )
    assert_rows(
        summarize_contamination(documents(spark, [TEN_WORDS]), items(spark, [])),
        [(0, 10, 0, [])],
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_drops_only_contaminated_documents_when_most_are_contaminated(spark):
    docs = with_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *[f"So: {TEN_WORDS}."] * 200])
    )
    clean_docs = decontamination.drop_contaminated(docs, items(spark, [(1, TEN_WORDS)]))
    assert clean_docs.columns == docs.columns and ids(clean_docs) == list(
        range(len(EDGE_CASE_TEXTS))
    )


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(result, jobs_sql.BENCHMARK_OVERLAP, sample_dir)
    assert result.filter("contaminated").count() > 0

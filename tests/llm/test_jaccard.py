"""Tests that the Jaccard similarity join finds the same links as an all-pairs comparison."""

from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reviewlens.llm import jaccard, jobs, jobs_sql
from reviewlens.llm.kernels import set_relations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SMALL_ARROW_BATCH_CONF,
    documents,
    ids,
    get_physical_plan,
    generate_words,
    with_extra_columns,
)
from tests.support.comparing import assert_matches_sql, assert_rows
from tests.support.tables import make_dataframe, settings

DOCS_SCHEMA = "doc_id BIGINT, text STRING"


def cluster_by_brute_force(texts, width: int, threshold_percent: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    adjacency = np.array(
        [
            [
                100 * len(a & b) >= threshold_percent * len(a | b) > 0
                for a in shingle_sets
            ]
            for b in shingle_sets
        ]
    )
    np.fill_diagonal(adjacency, True)
    component_ids = np.arange(len(shingle_sets))
    for _ in shingle_sets:
        component_ids = np.where(adjacency, component_ids, len(shingle_sets)).min(
            axis=1
        )
    n_links = (adjacency.sum(axis=1) - 1).tolist()
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            component_ids.tolist(),
            n_links,
        )
    )


def generate_near_duplicates(rng: Random) -> list[str | None]:
    """Generate edit chains, a near-duplicate cluster, exact duplicates and shared boilerplate."""

    def apply_random_edit(words: list[str]) -> list[str]:
        pos = rng.randrange(len(words) + 1)
        return (
            words[:pos]
            + generate_words(rng, rng.randrange(3))
            + words[pos + rng.randrange(3) :]
        )

    texts = []
    for length in [*range(1, 8), *range(10, 100, 6)]:
        texts.append(generate_words(rng, length))
        texts.extend(apply_random_edit(texts[-1]) for _ in range(8))
    original = generate_words(rng, 70)
    boilerplate = generate_words(rng, 40)
    texts += [apply_random_edit(apply_random_edit(original)) for _ in range(120)] + [
        texts[-1]
    ] * 30
    texts += [boilerplate + generate_words(rng, rng.randrange(15)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + EDGE_CASE_TEXTS + ["ONE", " one\n"]


def test_links_and_groups_match_brute_force(spark):
    texts = generate_near_duplicates(Random(0))
    actual = jaccard.find_similarity_groups(documents(spark, texts))
    assert_rows(actual, cluster_by_brute_force(texts, 5, 80))


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("width, percent, max_frequent", [(4, 85, 0), (2, 50, 100)])
def test_splitting_posting_lists_and_families_preserves_links(
    spark, monkeypatch, width, percent, max_frequent
):
    monkeypatch.setattr(jaccard, "TILE_ENTRIES", 25)
    monkeypatch.setattr(jaccard, "FAMILY_SETS", 5)
    monkeypatch.setattr(jaccard, "MAX_FREQUENT", max_frequent)
    texts = generate_near_duplicates(Random(width))
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        actual = jaccard.find_similarity_groups(
            documents(spark, texts), width, percent / 100
        )
    assert_rows(actual, cluster_by_brute_force(texts, width, percent))


def test_tree_prelinking_of_large_groups_matches_brute_force(spark, monkeypatch):
    for name, value in {
        "TILE_ENTRIES": 10,
        "FAMILY_SETS": 5,
        "LEADING_FAMILIES": 1,
    }.items():
        monkeypatch.setattr(jaccard, name, value)
    texts = generate_near_duplicates(Random(3))
    actual = jaccard.find_similarity_groups(documents(spark, texts), count_links=False)
    assert_rows(actual, [row[:-1] for row in cluster_by_brute_force(texts, 5, 80)])


def test_comparisons_in_large_group_scale_linearly(spark, monkeypatch):
    original_links, pair_counts = jaccard._links, []

    def links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    for name, value in {
        "FAMILY_SETS": 4,
        "LEADING_FAMILIES": 2,
        "_links": links_spy,
    }.items():
        monkeypatch.setattr(jaccard, name, value)
    base_text = " ".join(generate_words(Random(4), 100))
    docs = documents(spark, [f"{base_text} {n}" for n in range(2_000)])
    assert ids(jaccard.drop_near_duplicates(docs)) == [0]
    # An all-pairs comparison of the 500 families would produce about 125,000 pairs.
    assert sum(pair_counts) < 10_000


def test_similarity_threshold_is_inclusive(spark):
    spans = [
        ("a", 0, 20),
        ("a", 0, 17),
        ("b", 0, 200),
        ("b", 0, 169),
        ("c", 0, 37),
        ("c", 3, 40),
    ]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(start, stop))
        for prefix, start, stop in spans
    ]
    actual = jaccard.find_similarity_groups(
        documents(spark, texts), width=1, threshold=0.85
    )
    assert_rows(actual.select("key", "component"), list(enumerate([0, 0, 2, 3, 4, 4])))


def test_position_and_size_filters_prune_candidates():
    # Sets of size 100 must share 89 shingles, so the first shared one is at position 11 or earlier.
    entries = [
        (100, 0, 1),
        (100, 11, 2),
        (100, 12, 3),
        (100, 20, 4),
        (79, 0, 5),
        (126, 0, 6),
    ]
    entries_type = pa.list_(
        pa.struct(dict.fromkeys(["size", "position", "family", "side"], pa.int64()))
    )
    batch = pa.record_batch(
        {
            "entries": pa.array(
                [[(*entry, entry[-1]) for entry in entries]], entries_type
            )
        }
    )
    (candidates,) = set_relations.probe_lists([batch], Fraction(4, 5))
    assert candidates.to_pylist() == [{"a": 1, "b": 2}]


@pytest.mark.usefixtures("without_broadcasts")
def test_keeps_one_document_per_group_with_null_and_duplicate_keys(spark):
    long_text = " ".join(generate_words(Random(1), 200_000))
    expected = [
        (1, long_text),
        (3, "a b"),
        (3, "c d"),
        (None, "e"),
        (5, None),
        (6, None),
        (7, ""),
    ]
    duplicates = [
        (2, f"{long_text} and more"),
        (None, "a b"),
        (4, "A  B"),
        (3, "a b"),
        (None, "e"),
    ]
    docs = with_extra_columns(
        make_dataframe(spark, DOCS_SCHEMA, duplicates + expected),
        "component",
        "origin",
        "size",
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert get_physical_plan(deduplicated).count("Exchange hashpartitioning") == 2
    assert_rows(deduplicated.select("doc_id", "text"), expected)


def test_reports_all_rows_with_null_and_duplicate_keys(spark):
    rows = [(None, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "c"), (None, None)]
    expected = [(None, 1, 2, 2), (2, 1, 2, 2), (2, 1, 2, 2), (2, 1, 2, 0)]
    expected += [(None, 1, None, 0), (None, 0, None, 0)]
    assert_rows(
        jaccard.find_similarity_groups(make_dataframe(spark, DOCS_SCHEMA, rows)),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(result, jobs_sql.NEAR_DUPLICATE_GROUPS, sample_dir)

"""Tests that byte-pair encoding matches tiktoken and round-trips through decoding."""

import base64
import hashlib
import struct
import sys
import unicodedata
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.llm import bpe, jobs
from reviewlens.llm.corpus import read_table, get_tokenizer_path
from reviewlens.llm.kernels.byte_pairs import BytePairTokenizer, MinSegmentTrees
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    get_physical_plan,
    with_extra_columns,
)
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import make_dataframe

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks: dict[bytes, int]):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> BytePairTokenizer:
    return bpe.load_vocabulary(get_tokenizer_path(jobs.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def expected():
    lines = map(
        bytes.split, get_tokenizer_path(jobs.BYTE_PAIR_RANKS).read_bytes().splitlines()
    )
    return build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab' \n\t1.é"), max_size=5))
def test_arbitrary_text_matches_tiktoken_and_round_trips(vocabulary, expected, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [expected(text) for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_for_all_assigned_characters(vocabulary, expected):
    # Whether a newer character is a letter depends on each library's Unicode version.
    chars = map(chr, range(sys.maxunicode + 1))
    texts = [
        f"{char}'s {char}1"
        for char in chars
        if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, token_ids in zip(texts, actual) if token_ids != expected(text)
    ][:5] == []


def test_merges_leftmost_pair_on_ties_and_matches_whole_tokens():
    vocabulary = BytePairTokenizer(
        SINGLE_BYTE_RANKS | {b"aa": 256, b"xyz": 257}, bpe.SPLIT_PATTERN
    )
    actual = vocabulary.encode(pa.array(["aaa", "xyz", "xyzz"])).to_pylist()
    assert actual == [[256, 97], [257], [120, 121, 122, 122]]


def test_merges_match_tiktoken_for_arbitrary_rank_order():
    rng = Random(1)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(80)
    )
    ranks = SINGLE_BYTE_RANKS | {
        token: 300 + 2 * rank for rank, token in enumerate(tokens)
    }
    texts = ["".join(rng.choices("ab", k=length)) for length in range(300)]
    actual = (
        BytePairTokenizer(ranks, bpe.SPLIT_PATTERN).encode(pa.array(texts)).to_pylist()
    )
    assert actual == list(map(build_reference_encoder(ranks), texts))


def test_segment_trees_return_leftmost_minimum_after_updates():
    rng, rows = np.random.default_rng(0), np.arange(3)
    values = rng.integers(5, size=(3, 16))
    trees = MinSegmentTrees(values)
    for positions, new_values in zip(
        rng.integers(16, size=(200, 3)), rng.integers(9, size=(200, 3))
    ):
        values[rows, positions] = new_values
        trees.update(rows, positions, new_values)
        assert np.array_equal(
            trees.leftmost_minimum(rows), [values.min(1), values.argmin(1)]
        )


def test_round_trips_edge_case_long_and_duplicate_texts(spark, vocabulary, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "one",
        "ab" * 10_000,
        "many words, " * 100_000,
    ]
    docs = with_extra_columns(documents(spark, texts), "token_ids", "decoded")
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert result.columns == docs.columns
    assert collect_column(result, "token_ids") == [
        expected(text or "") for text in texts
    ]
    assert collect_column(result, "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [], [64, 65], [64, None], [-1], [10**9]]
    df = make_dataframe(
        spark, "doc_id INT, token_ids ARRAY<INT>", list(enumerate(id_lists))
    )
    assert collect_column(bpe.decode(df, vocabulary), "decoded") == [
        None,
        b"",
        b"ab",
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, vocabulary):
    result = bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)
    assert result.isEmpty() and "Exchange" not in get_physical_plan(result)


def test_job_digests_match_reference_on_sample_data(spark, sample_dir, expected):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = expected(text)
        payloads = (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert_rows(
        jobs.byte_pair_round_trip(spark, sample_dir),
        [build_expected_row(*doc) for doc in docs],
    )

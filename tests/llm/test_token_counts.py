"""Tests that unigram token counts match SentencePiece and Hugging Face Tokenizers."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from reviewlens.llm import jobs, token_counts
from reviewlens.llm.corpus import read_table, get_tokenizer_path
from reviewlens.llm.kernels.viterbi import PieceCounter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    get_physical_plan,
    with_extra_columns,
)

# Appending these protobuf bytes to a model file sets its model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


def build_reference_counter(scores, byte_fallback):
    min_score = min(scores.values())
    fallback_pieces = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    model = Unigram(
        [("<unknown piece>", min_score), *fallback_pieces, *scores.items()],
        0,
        byte_fallback,
    )
    return lambda text: len(model.tokenize(text))


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.load_vocabulary(get_tokenizer_path(jobs.SCORED_PIECES))


def test_viterbi_breaks_ties_by_longest_last_piece():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -2.0, "cd": -1.0}
    assert PieceCounter(scores, False).count("abcd") == len(["a", "b", "cd"])
    assert PieceCounter(scores | {"abc": -1.9}, False).count("abcd") == len(
        ["abc", "d"]
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("inner_chars", ["abé", "abé▁"])
def test_counts_match_reference_for_ties_and_unknown_characters(
    byte_fallback, inner_chars
):
    rng = Random(0)
    for _ in range(20):
        suffixes = (
            "".join(rng.choices(inner_chars, k=rng.randint(1, 3))) for _ in range(25)
        )
        pieces = ["a", "b", "▁", *(rng.choice("abé▁") + suffix for suffix in suffixes)]
        scores = {piece: -float(rng.randint(1, 4)) for piece in pieces}
        texts = ["".join(rng.choices("aabbé▁😀", k=length)) for length in range(60)]
        counter = PieceCounter(scores, byte_fallback)
        assert counter.words_apart == ("▁" not in inner_chars)
        expected = map(build_reference_counter(scores, byte_fallback), texts)
        assert list(map(counter.count, texts)) == list(expected)


def test_counts_match_sentencepiece_for_edge_case_texts(spark, vocabulary):
    model_proto = (
        get_tokenizer_path(jobs.SCORED_PIECES).read_bytes() + UNIGRAM_TRAINER_SPEC
    )
    encode = SentencePieceProcessor(model_proto=model_proto).encode
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "<s> stays text </s>",
        "The counting of tokens, done exactly.",
    ]
    docs = with_extra_columns(documents(spark, texts), "n_tokens")
    result = token_counts.count_tokens(docs, vocabulary)
    assert result.columns == docs.columns
    assert collect_column(result, "n_tokens") == [
        len(encode(text or "")) for text in texts
    ]


def test_counts_long_texts_without_truncation(spark):
    vocabulary = token_counts.UnigramVocabulary({"a": -2.0, "aa": -3.0, "▁": -1.0})
    docs = documents(spark, ["a" * 1_000_001, "▁aaa" * 250_000])
    assert collect_column(token_counts.count_tokens(docs, vocabulary), "n_tokens") == [
        500_001,
        750_000,
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, vocabulary):
    result = token_counts.count_tokens(documents(spark, []), vocabulary)
    assert result.isEmpty() and "Exchange" not in get_physical_plan(result)


def test_job_counts_match_reference_on_sample_data(spark, sample_dir, vocabulary):
    reference_counter = build_reference_counter(
        vocabulary.scores, vocabulary.byte_fallback
    )
    texts = collect_column(read_table(spark, sample_dir, "documents"), "text")
    expected = [reference_counter(vocabulary.normalize(text)) for text in texts]
    assert (
        collect_column(jobs.unigram_token_counts(spark, sample_dir), "n_tokens")
        == expected
    )

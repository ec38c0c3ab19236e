"""Tests that the masked language model is normalized and uses bidirectional context."""

import dataclasses
import math
import string
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import jobs, pseudo_likelihood
from reviewlens.llm.corpus import read_table
from reviewlens.llm.kernels import window_network as network
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    with_extra_columns,
)
from tests.support.comparing import collect_rows
from tests.support.tables import make_dataframe

WORDS = [
    stem + suffix for stem in ("ba", "ke", "li") for suffix in string.ascii_lowercase
]


def generate_text(rng: Random) -> str:
    """Generate text where each of eight opening words is followed by its matching closing word."""
    pairs = (
        f"open{n} close{n} {rng.choice(WORDS)}" for n in rng.choices(range(8), k=40)
    )
    return " ".join(pairs)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    return documents(spark, [generate_text(rng) for _ in range(200)])


@pytest.fixture(scope="module")
def model(corpus):
    return pseudo_likelihood.train(corpus)


def compute_log_likelihoods(spark, model, texts):
    return collect_column(
        pseudo_likelihood.score(documents(spark, texts), model), "log_likelihood", "key"
    )


def test_loss_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    weights = rng.normal(
        0, 0.3, len(network.init_weights(np.ones(network.N_CLASSES), 0))
    )
    neighbours = rng.integers(40, size=(50, 4))
    classes = rng.integers(64, size=50)
    windows = network.ContextWindows(
        neighbours, classes, words=None, counts=None, offsets=None
    )
    perturbation = rng.normal(0, 1e-7, len(weights))
    losses = [
        -network.class_log_probabilities(weights + delta, windows).mean()
        for delta in (0, perturbation)
    ]
    predicted_change = (
        network.loss_gradient(weights, neighbours, classes) @ perturbation
    )
    assert predicted_change == pytest.approx(losses[1] - losses[0], rel=1e-3)


def test_word_probabilities_sum_to_one_for_fixed_context(spark, model):
    known_words = [
        *WORDS,
        *(f"{prefix}{n}" for prefix in ("open", "close") for n in range(8)),
    ]
    classes = model.vocabulary.value.ending_classes
    suffix_by_class = {
        classes[byte]: chr(byte)
        for byte in range(128)
        if not chr(byte).encode().isspace()
    }
    unseen_words = [f"unseen{suffix}" for suffix in suffix_by_class.values()]
    assert sum(
        map(math.exp, compute_log_likelihoods(spark, model, known_words + unseen_words))
    ) == pytest.approx(1, 1e-5)


def test_predictions_use_bidirectional_context(spark, model):
    matched_text = generate_text(Random(2))
    mismatched_words = matched_text.translate(
        str.maketrans("01234567", "12345670")
    ).split()
    mismatched_words[::3] = matched_text.split()[::3]
    matched_score, mismatched_score = compute_log_likelihoods(
        spark, model, [matched_text, " ".join(mismatched_words)]
    )
    # With context from only one side, one word in each pair has eight equally likely values.
    assert (
        matched_score > -40 * (math.log(len(WORDS)) + math.log(8) / 2)
        and mismatched_score < matched_score - 100
    )


def test_joined_and_broadcast_counts_produce_same_scores(spark, corpus, model):
    vocabulary = model.vocabulary.value
    counts = np.where(vocabulary.ranks < 40, vocabulary.counts, 0)
    broadcast_vocabulary = spark.sparkContext.broadcast(
        dataclasses.replace(vocabulary, counts=counts)
    )
    join_model = dataclasses.replace(model, vocabulary=broadcast_vocabulary)
    texts = [generate_text(Random(3)), "never seen"]
    assert compute_log_likelihoods(spark, join_model, texts) == pytest.approx(
        compute_log_likelihoods(spark, model, texts)
    )

    capped_model = pseudo_likelihood.train(corpus, n_slices=1, common_words=40)
    assert 16 <= len(capped_model.vocabulary.value.words) <= 40
    assert collect_rows(capped_model.counts.groupBy().sum("n")) == [(200 * 120,)]


def test_scores_edge_case_long_and_duplicate_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b"),
        (20, "a b"),
        (20, "A B"),
        (21, "open1 " * 10**6),
    ]
    docs = with_extra_columns(
        make_dataframe(spark, "doc_id BIGINT, text STRING", rows), "word", "n_words"
    )
    scored = collect_rows(pseudo_likelihood.score(docs, model).orderBy("key"))
    assert [row[1] for row in scored] == [2, 0, 0, 0, 1, 1, 1, 2, 2, 3, 2, 2, 10**6]
    assert scored[1][2:] == (0.0, None) and scored[0][2] == pytest.approx(scored[-2][2])
    assert all(
        -math.inf < log_likelihood < 0 and perplexity > 1
        for _, n_words, log_likelihood, perplexity in scored
        if n_words
    )


def test_empty_corpus_produces_usable_model(spark):
    empty_docs = documents(spark, [])
    model = pseudo_likelihood.train(empty_docs)
    assert pseudo_likelihood.score(empty_docs, model).isEmpty()
    assert compute_log_likelihoods(spark, model, ["a"]) == pytest.approx(
        [-math.log(network.N_CLASSES)]
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    trained_model = pseudo_likelihood.train(docs.filter("doc_id % 5 > 0"))
    class_priors = trained_model.class_totals / trained_model.class_totals.sum()
    baseline_model = dataclasses.replace(
        trained_model, weights=network.init_weights(class_priors, 0)
    )
    mean_log_likelihood = F.sum("log_likelihood") / F.sum("n_words")
    trained_score, baseline_score = (
        pseudo_likelihood.score(docs.filter("doc_id % 5 = 0"), model)
        .agg(mean_log_likelihood)
        .first()[0]
        for model in (trained_model, baseline_model)
    )
    assert trained_score > baseline_score + 0.3


def test_job_scores_every_word_in_sample_data(spark, sample_dir):
    texts = collect_column(read_table(spark, sample_dir, "documents"), "text")
    scored = jobs.masked_likelihoods(spark, sample_dir).filter("log_likelihood < 0")
    assert collect_column(scored, "n_words") == [
        len(text.encode().split()) for text in texts
    ]

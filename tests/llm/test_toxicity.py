"""Tests that the string kernel matches its definition and the toxicity classifier generalizes."""

import itertools
import math
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from reviewlens.llm import jobs, svm, toxicity
from reviewlens.llm.corpus import read_table
from reviewlens.llm.kernels.string_kernel import LandmarkIndex, SubsequenceKernel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    ids,
    get_physical_plan,
    generate_words,
    with_extra_columns,
)
from tests.support.comparing import collect_rows
from tests.support.tables import make_dataframe

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
# Placeholder insults, and obfuscated variants that never appear in the training data.
INSULTS = ["blockhead", "dimwitted", "numbskull"]
OBFUSCATED_INSULTS = [
    "bloockhead",
    "dimwxitted",
    "n.u.m.b.s.k.u.l.l",
    "b l o c k h e a d",
    "DIM*WITTED",
]


def generate_text(rng: Random, *insults: str) -> str:
    sentences = [generate_words(rng, rng.randint(4, 10)) for _ in range(6)]
    for insult, sentence in zip(insults, rng.sample(sentences, len(insults))):
        sentence.insert(2, insult)
    return " ".join(" ".join(sentence) + "." for sentence in sentences)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    insult_counts = [rng.choice([0, 0, 0, 1, 2]) for _ in range(500)]
    texts = [generate_text(rng, *rng.sample(INSULTS, count)) for count in insult_counts]
    labels = [(doc_id, int(count > 0)) for doc_id, count in enumerate(insult_counts)]
    edge_case_labels = [
        *labels[:9],
        (None, 1),
        (0, None),
        (500, 1),
        (501, 0),
        (10**9, 1),
    ]
    docs = with_extra_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), "toxic", "document"
    )
    return toxicity.train(
        docs,
        with_extra_columns(
            make_dataframe(spark, LABELS_SCHEMA, labels + edge_case_labels), "text"
        ),
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    def vectorize(word: str) -> dict[str, float]:
        weights, padded = Counter(), f" {word} "
        for positions in itertools.combinations(range(len(padded)), 3):
            if (gaps := positions[-1] - positions[0] - 2) <= 2:
                weights["".join(padded[pos] for pos in positions)] += 0.5**gaps
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    words = ["", "a", "banana", "bandana", "ananas", "aaaaaaa", "été", "étés", "你好吗"]
    vectors = list(map(vectorize, words))
    expected = [
        [sum(a[key] * b.get(key, 0) for key in a) ** 2 for b in vectors]
        for a in vectors
    ]
    (actual,) = LandmarkIndex(words, SubsequenceKernel(decay=0.5)).similarities(words)
    assert np.allclose(actual, expected)


def test_svm_is_exact_when_every_word_is_a_landmark():
    words = ["blockhead", "blocked", "head", "kind", "day"]
    sentences = [
        ("blockhead", "day"),
        ("blockhead",),
        ("blocked", "head"),
        ("kind", "day"),
    ]
    labels = np.array([1, 1, -1, -1])
    landmarks = LandmarkIndex(words, toxicity.KERNEL)
    classifier = svm.fit(sentences, labels > 0, landmarks, cost=5)
    margins = np.array(
        [
            classifier.word_scores()(sentence).sum() + classifier.bias
            for sentence in sentences
        ]
    )
    dual_coefficients = 5 * labels * np.maximum(1 - labels * margins, 0)
    term_matrix = np.array(
        [[word in sentence for word in words] for sentence in sentences]
    )
    assert np.allclose(
        classifier.coefficients, dual_coefficients @ term_matrix, atol=1e-3
    )
    assert classifier.bias == pytest.approx(dual_coefficients.sum(), abs=1e-3)


def test_classifies_unseen_texts_including_obfuscated_insults(spark, model):
    rng = Random(1)
    toxic_texts = [
        generate_text(rng, insult) for insult in INSULTS + OBFUSCATED_INSULTS
    ]
    clean_texts = [
        generate_text(rng, word)
        for word in ["block", "head", "number", *generate_words(rng, 50)]
    ]
    scores = collect_column(
        toxicity.score(documents(spark, toxic_texts + clean_texts), model), "score"
    )
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)


def test_edge_case_texts_are_not_flagged_and_long_texts_are_not_truncated(spark, model):
    long_text = " ".join(generate_words(Random(2), 100_000))
    texts = [
        f"{long_text}. You blockhead, you numbskull",
        "x" * 10**6,
        "a " * 10**5,
        *EDGE_CASE_TEXTS,
        "one",
    ]
    docs = with_extra_columns(documents(spark, texts), "score")
    scored = toxicity.score(docs, model)
    scores = dict(zip(texts, collect_column(scored, "score"), strict=True))
    assert scored.columns == docs.columns and scores[None] == scores[""] > 0
    clean_docs = toxicity.drop_toxic(docs, model)
    assert clean_docs.dtypes == docs.dtypes and ids(clean_docs) == list(
        range(1, len(texts))
    )
    assert get_physical_plan(clean_docs).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_flags_nothing_when_trained_without_toxic_examples(spark, labels):
    docs = documents(spark, ["a blockhead", None])
    model = toxicity.train(docs, make_dataframe(spark, LABELS_SCHEMA, labels))
    assert all(
        0 < score < 0.5
        for score in collect_column(toxicity.score(docs, model), "score")
    )
    assert toxicity.score(documents(spark, []), model).isEmpty()


def test_downsampling_does_not_increase_false_positives(spark):
    rng = Random(3)

    def generate_text_with_insults(n_insults: int) -> str:
        """Append insults as separate sentences so neighbouring words cannot leak the label."""
        clean_text = generate_text(rng)
        return clean_text + "".join(
            f" You {insult}." for insult in rng.sample(INSULTS, n_insults)
        )

    # A quarter of the texts with one insult are labelled toxic, as are all texts with two.
    examples = [(0, 0)] * 1_500 + [(1, 0)] * 300 + [(1, 1)] * 100 + [(2, 1)] * 100
    docs = documents(spark, [generate_text_with_insults(n) for n, _ in examples])
    labels = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)],
    )
    insult_counts = [0, 1, 2] * 50
    held_out_docs = documents(
        spark, [generate_text_with_insults(n) for n in insult_counts]
    )

    def count_flagged(max_documents: int) -> Counter:
        scored = toxicity.score(
            held_out_docs, toxicity.train(docs, labels, max_documents=max_documents)
        )
        return Counter(
            n
            for n, score in zip(insult_counts, collect_column(scored, "score"))
            if score >= 0.5
        )

    full_counts = count_flagged(len(examples))
    sampled_counts = count_flagged(200)
    assert sampled_counts[0] + sampled_counts[1] <= full_counts[0] + full_counts[1] + 2
    assert sampled_counts[2] >= full_counts[2] - 2 >= 45


def test_orphan_labels_do_not_count_toward_sample_limit(spark):
    rng = Random(4)
    docs = documents(
        spark, [generate_text(rng, *INSULTS[: n % 2 * 2]) for n in range(60)]
    )
    labels = make_dataframe(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(20_000)]
    )
    model = toxicity.train(docs, labels, max_documents=30)
    assert ids(toxicity.drop_toxic(docs, model)) == list(range(0, 60, 2))


def test_job_is_accurate_on_held_out_labels(spark, sample_dir, monkeypatch):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    original_train = toxicity.train
    train_ids = set()

    def train_spy(docs, labels):
        train_ids.update(ids(labels))
        return original_train(docs, labels)

    monkeypatch.setattr(toxicity, "train", train_spy)
    scored = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    labelled = scored.join(read_table(spark, data_dir, "labels"), "doc_id")
    rows = collect_rows(labelled.select("doc_id", "toxic", col("predicted")))
    assert all(zlib.crc32(str(doc_id).encode()) % 5 for doc_id in train_ids)
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _, _ in rows)
    confusion_matrix = Counter(row[1:] for row in rows)
    assert (
        confusion_matrix[1, 1] > 6 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )

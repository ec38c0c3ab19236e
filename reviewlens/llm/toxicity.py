"""Toxicity classification with a sentence-level string-kernel support vector machine.

Labels are per document, but most sentences in a toxic document are harmless, so training uses
multiple-instance learning (Andrews et al., 2002). Each iteration labels the top-scoring sentences
of each toxic document as toxic and the top-scoring sentence of each clean document as clean, then
fits an SVM that selects the next candidates. Initial scores come from words typical of toxic
documents. Logistic regression then maps a document's two highest sentence margins to its score.
"""

import math
import random
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    isnotnull,
    max_by,
    xxhash64,
)

from reviewlens.execution import release
from reviewlens.llm import svm
from reviewlens.llm.corpus import (
    prepare_for_text_kernels,
    pack_columns,
    materialize_and_clean_shuffle,
    unpack_columns,
    sanitize_text,
)
from reviewlens.llm.kernels import sentences
from reviewlens.llm.kernels.string_kernel import LandmarkIndex, SubsequenceKernel
from reviewlens.operators.joins import union_all

# Maximum number of labelled training documents per class.
MAX_DOCUMENTS = 5_000
KERNEL = SubsequenceKernel()

_TURNS = 3
_SUSPECTS, _DECISIVE = 3, 2
_MARGIN_LIMIT = 1.5
# Assumed factor by which an insult raises the odds that a document is toxic.
_INSULT_ODDS = 100
# Log-likelihood ratio threshold for assuming a sentence has an insult, and the cap on scored words.
_CONVINCING, _MAX_TELLING_WORDS = 8.0, 50_000
# Every Nth toxic sentence is augmented by inserting a character into its highest-scoring word.
_DISGUISED = 4


@dataclass(frozen=True)
class ToxicityModel:
    """The sentence SVM, plus logistic weights for a document's top margins and the intercept."""

    machine: svm.SentenceSVM
    curve: np.ndarray


class _CandidateSentence(NamedTuple):
    """A sentence from a training document; ``rank`` 0 has the document's highest margin."""

    document: int
    toxic: bool
    rank: int
    margin: float
    worst: str
    words: tuple[str, ...]


def train(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    max_documents: int = MAX_DOCUMENTS,
    n_landmarks: int = 512,
    kernel: SubsequenceKernel = KERNEL,
    cost: float = 1.0,
) -> ToxicityModel:
    """Train on the full text of up to ``max_documents`` labelled documents per class.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Null IDs and labels are ignored. Documents
    are deduplicated by ID and text, and count as toxic if any of their labels is. Sampling uses a
    hash of the ID, and only three short sentences per document are collected to the driver. Scores
    are calibrated to the class balance of all labelled ``docs`` rather than that of the sample. If
    there are no toxic documents, every score is below 0.5.
    """
    labelled = _get_labelled_documents(docs, labels, text)
    class_sizes = dict(labelled.groupBy("toxic").count().collect())
    sample = _sample_documents(docs, labelled, text, max_documents)
    release(labelled)
    candidates = _select_candidate_sentences(
        sample,
        partial(sentences.listed_scores, _compute_word_log_ratios(sample)),
        -_CONVINCING,
    )
    confident_toxic = {c.words: c.worst for c in candidates if c.toxic and c.margin > 0}
    clean = {c.words for c in candidates if not c.toxic and c.rank == 0}
    hard_negative_words = Counter()

    for _ in range(_TURNS):
        likely_toxic = (
            c for c in candidates if c.toxic and (c.rank == 0 or c.margin > 0)
        )
        toxic = {c.words: c.worst for c in likely_toxic} | confident_toxic
        landmark_words = (
            _top_words(weights, n_landmarks // 2)
            for weights in (Counter(toxic.values()), hard_negative_words)
        )
        landmarks = LandmarkIndex(sorted(set().union(*landmark_words)), kernel)
        positives = [*sorted(toxic), *_augment_toxic_examples(toxic)]
        is_toxic = [True] * len(positives) + [False] * len(clean)
        classifier = svm.fit([*positives, *sorted(clean)], is_toxic, landmarks, cost)

        candidates = _select_candidate_sentences(
            sample, classifier.word_scores(), classifier.bias
        )
        for hard_negative in (
            c for c in candidates if not c.toxic and c.rank == 0 and c.margin > -1
        ):
            clean.add(hard_negative.words)
            hard_negative_words[hard_negative.worst] += hard_negative.margin + 1
    release(sample)
    return ToxicityModel(classifier, _fit_logistic_regression(candidates, class_sizes))


def score(
    rows: DataFrame, model: ToxicityModel, text: str = "text", output_col: str = "score"
) -> DataFrame:
    """Add a score from 0 to 1 for each full text, without a shuffle. 0.5 or higher means toxic.

    Scores depend only on the text, so duplicates score the same. Null and empty texts score as one
    harmless sentence. Preserves all rows, and all columns that do not collide with ``output_col``.
    """
    # Workers reuse a broadcast variable across tasks, which preserves the word score cache.
    ranker = sentences.SentenceRanker(model.machine.word_scores(), model.machine.bias)
    broadcast_ranker = rows.sparkSession.sparkContext.broadcast(ranker)
    coefs = model.curve

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        margins = broadcast_ranker.value.highest_margins(texts, _DECISIVE).clip(
            -_MARGIN_LIMIT, _MARGIN_LIMIT
        )
        return pa.array(
            1 / (1 + np.exp(-(margins * coefs[:-1]).sum(axis=1) - coefs[-1]))
        )

    # Mark the UDF nondeterministic so the optimizer does not repeat it for each use of the column.
    return prepare_for_text_kernels(rows).withColumn(
        output_col, score_udf.asNondeterministic()(sanitize_text(text))
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Return the documents with a `score` below 0.5, with all their original columns."""
    return unpack_columns(
        score(pack_columns(docs, text=col(text)), model).filter("score < 0.5")
    )


def _get_labelled_documents(docs: DataFrame, labels: DataFrame, text: str) -> DataFrame:
    """Return the hash (``document``), label and one ID for each distinct labelled text."""
    valid_labels = labels.filter(isnotnull("doc_id") & isnotnull("toxic"))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        bool_or(col("toxic") == 1).alias("toxic")
    )
    doc_hashes = docs.groupBy("doc_id").agg(
        F.max(xxhash64(sanitize_text(text))).alias("document")
    )
    by_hash = doc_hashes.join(doc_labels, "doc_id").groupBy("document")
    return materialize_and_clean_shuffle(
        by_hash.agg(bool_or("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    )


def _sample_documents(
    docs: DataFrame, labelled: DataFrame, text: str, max_documents: int
) -> DataFrame:
    """Sample distinct labelled texts per class. ``max_documents`` caps the broadcast size."""
    sampled_ids = union_all(
        labelled.filter(col("toxic") == toxic)
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
        for toxic in (True, False)
    )
    texts = docs.select("doc_id", sanitize_text(text).alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    by_document = texts.groupBy("document", "toxic")
    return materialize_and_clean_shuffle(
        by_document.agg(max_by("text", xxhash64("text")).alias("text"))
    )


def _compute_word_log_ratios(sample: DataFrame) -> dict[str, float]:
    """Return log-likelihood ratios for likely insults, which must occur in 2+ toxic documents."""
    n_toxic, n_total = sample.agg(count_if("toxic"), F.count("*")).first()
    log_lift = math.log(1 + (_INSULT_ODDS - 1) * n_toxic / max(n_total, 1))
    log_ratio = (F.sum("n_toxic") - 1) * (math.log(_INSULT_ODDS) - log_lift) - F.sum(
        "n_clean"
    ) * log_lift
    word_ratios = (
        prepare_for_text_kernels(sample)
        .mapInArrow(
            sentences.documents_per_word, "word STRING, n_toxic LONG, n_clean LONG"
        )
        .groupBy("word")
        .agg(log_ratio.alias("evidence"))
        .filter("evidence > 0")
    )
    return dict(
        word_ratios.orderBy(desc("evidence"), "word")
        .limit(_MAX_TELLING_WORDS)
        .collect()
    )


def _select_candidate_sentences(
    sample: DataFrame, word_scorer: sentences.WordScorer, bias: float
) -> list[_CandidateSentence]:
    """Collect the highest-margin sentences of each document, in deterministic order."""

    def extract_top_sentences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ranker = sentences.SentenceRanker(word_scorer, bias)
        for batch in batches:
            row_indices, sentence_columns = ranker.worst_sentences(
                batch["text"], _SUSPECTS
            )
            doc_columns = {
                name: batch[name].take(row_indices) for name in ("document", "toxic")
            }
            yield pa.record_batch(doc_columns | sentence_columns)

    schema = "document LONG, toxic BOOLEAN, rank LONG, margin DOUBLE, worst STRING, words STRING"
    table = (
        prepare_for_text_kernels(sample)
        .mapInArrow(extract_top_sentences, schema)
        .toArrow()
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        _CandidateSentence(*fields, tuple(words.split(" "))) for *fields, words in rows
    )


def _top_words(weights: Mapping[str, float], count: int) -> list[str]:
    return sorted(weights, key=lambda word: (-weights[word], word))[:count]


def _augment_toxic_examples(
    toxic: Mapping[tuple[str, ...], str],
) -> Iterator[tuple[str, ...]]:
    """Yield obfuscated copies of toxic sentences to widen the margin around each insult."""
    rng = random.Random(0)
    for words, top_word in sorted(toxic.items())[::_DISGUISED]:
        pos = rng.randrange(1, max(len(top_word), 2))
        yield tuple(
            f"{word[:pos]}*{word[pos:]}" if word == top_word else word for word in words
        )


def _fit_logistic_regression(
    candidates: list[_CandidateSentence], class_sizes: Mapping[bool, int]
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, adding one synthetic clean document.

    The sample weights of each class sum to its full size in ``class_sizes``.
    """
    doc_index = {
        document: row
        for row, document in enumerate({c.document: None for c in candidates})
    }
    margins = np.full((len(doc_index) + 1, _DECISIVE), -np.inf)
    labels = np.zeros(len(doc_index) + 1)
    sample_sizes = Counter(c.toxic for c in candidates if c.rank == 0)
    weights = np.ones(len(labels))
    for c in candidates:
        if c.rank < _DECISIVE:
            margins[doc_index[c.document], c.rank], labels[doc_index[c.document]] = (
                c.margin,
                c.toxic,
            )
            weights[doc_index[c.document]] = (
                class_sizes[c.toxic] / sample_sizes[c.toxic]
            )

    features = np.column_stack(
        [margins.clip(-_MARGIN_LIMIT, _MARGIN_LIMIT), np.ones(len(labels))]
    )

    def loss(coefs: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ coefs))
            + coefs @ coefs / 2
        )

    coefs = np.zeros(_DECISIVE + 1)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ coefs))
        hessian = (features.T * weights * probs * (1 - probs)) @ features + np.eye(
            len(coefs)
        )
        step = np.linalg.solve(
            hessian, features.T @ (weights * (probs - labels)) + coefs
        )
        # Use a line search, since a full step can overshoot with highly imbalanced weights.
        coefs = min((coefs - step / 2**halvings for halvings in range(20)), key=loss)
    return coefs

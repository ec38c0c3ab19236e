"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from the two words on either side, and the
log-probabilities are summed. To scale to every word of a large corpus, the prediction uses a
class-based factorisation (Goodman, 2001). A network predicts the word's *class*: the word itself
if it is one of the most frequent, and otherwise its ending. Corpus counts give the probability of
the word within its class, so no word is mapped to an unknown token.

Words are split on ASCII whitespace, ASCII lower-cased and stored as 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from reviewlens.llm.corpus import (
    prepare_for_text_kernels,
    filter_most_frequent,
    materialize_and_clean_shuffle,
    sanitize_text,
)
from reviewlens.llm.kernels import arrays
from reviewlens.llm.kernels import window_network as network

# Maximum number of word counts to broadcast. The rest are looked up by join, with the same result.
MAX_COMMON_WORDS = 2**20
# Additive smoothing, applied to every word count and to one unseen word per class.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class MaskedLanguageModel:
    """The ``counts`` of all words, the smoothed total of each class, and the network's weights."""

    counts: DataFrame
    vocabulary: Broadcast[network.Vocabulary]
    class_totals: np.ndarray
    weights: np.ndarray


def train(
    docs: DataFrame,
    text_col: str = "text",
    n_slices: int = 4,
    seed: int = 0,
    common_words: int = MAX_COMMON_WORDS,
) -> MaskedLanguageModel:
    """Count all words, then train the network for one epoch over all documents.

    Documents are hashed into ``n_slices`` slices, processed in sequence. For each slice, every
    task runs gradient descent on its partition from the same starting weights, and Spark averages
    the results. The weights therefore depend slightly on the partitioning. If the corpus has no
    words, the network keeps its initial weights.
    """
    texts = prepare_for_text_kernels(docs.select(sanitize_text(text_col).alias("text")))
    batch_counts = texts.mapInArrow(
        network.word_counts, "word LONG, ending INT, n LONG"
    )
    counts = materialize_and_clean_shuffle(
        batch_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )
    vocabulary, class_totals = _build_word_classes(counts, common_words)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    weights = network.init_weights(class_totals / class_totals.sum(), seed)
    for slice_idx in range(n_slices):
        slice_texts = texts.filter(pmod(xxhash64("text"), lit(n_slices)) == slice_idx)
        weights = _train_and_average_weights(
            slice_texts, broadcast_vocab, weights, seed + slice_idx
        )
    return MaskedLanguageModel(counts, broadcast_vocab, class_totals, weights)


def score(
    docs: DataFrame,
    model: MaskedLanguageModel,
    key_col: Column | str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``n_words``, ``log_likelihood`` (nats) and per-word ``perplexity``.

    A text that is null or has no words gets a log-likelihood of 0 and a null perplexity. Every
    row is scored, even if its key is null or duplicated. Other columns are ignored.
    """
    vocabulary = model.vocabulary
    weights = model.weights
    log_totals = np.log(model.class_totals)

    def compute_partial_scores(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows = vocabulary.value.windows(batch["text"])
        is_rare = windows.counts == 0
        n_words = np.diff(windows.offsets)
        log_probs = (
            network.class_log_probabilities(weights, windows)
            - log_totals[windows.classes]
        )
        log_probs += np.where(is_rare, 0, np.log(windows.counts + _SMOOTHING))
        log_likelihoods = np.bincount(
            arrays.parent_indices(n_words), log_probs, len(batch)
        ).astype(float)
        rare_words = arrays.make_list_array(
            arrays.lengths_to_offsets(is_rare)[windows.offsets], windows.words[is_rare]
        )
        columns = {
            "n_words": n_words,
            "log_likelihood": log_likelihoods,
            "rare": rare_words,
        }
        return pa.record_batch({"key": batch["key"], **columns})

    texts = prepare_for_text_kernels(
        docs.select(key_col, sanitize_text(text_col)).toDF("key", "text")
    )
    schema = f"key {texts.dtypes[0][1]}, n_words LONG, log_likelihood DOUBLE, rare ARRAY<LONG>"
    scored = texts.mapInArrow(partial(map, compute_partial_scores), schema)
    scored = materialize_and_clean_shuffle(
        scored.withColumn("row", monotonically_increasing_id())
    )
    rare_log_counts = (
        scored.select("row", explode("rare").alias("word"))
        .join(model.counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(log(coalesce("n", lit(0)) + _SMOOTHING)).alias("rare_terms"))
    )
    log_likelihood = col("log_likelihood") + coalesce("rare_terms", lit(0.0))
    return scored.join(rare_log_counts, "row", "left").select(
        "key",
        "n_words",
        log_likelihood.alias("log_likelihood"),
        exp(try_divide(-log_likelihood, "n_words")).alias("perplexity"),
    )


def _build_word_classes(
    counts: DataFrame, common_words: int
) -> tuple[network.Vocabulary, np.ndarray]:
    """Build the vocabulary and the smoothed total count of each class.

    The most frequent words and endings each get their own class; all other endings share one.
    """
    common_counts = filter_most_frequent(counts, common_words).toArrow().sort_by("word")
    words, endings, frequencies = (
        column.to_numpy() for column in common_counts.columns
    )
    rank_order = np.argsort(-frequencies, kind="stable")
    top_word_idx = rank_order[: network.N_CLASS_WORDS]

    ending_totals = np.zeros(256)
    for ending, total in (
        counts.groupBy("ending").agg(F.sum(col("n") + _SMOOTHING)).collect()
    ):
        ending_totals[ending] = total
    np.subtract.at(
        ending_totals, endings[top_word_idx], frequencies[top_word_idx] + _SMOOTHING
    )
    ending_ranks = np.argsort(np.argsort(-ending_totals, kind="stable"))
    ending_classes = np.minimum(
        network.N_CLASS_WORDS + ending_ranks, network.N_CLASSES - 1
    )

    class_totals = np.bincount(ending_classes, ending_totals) + _SMOOTHING
    class_totals[: len(top_word_idx)] = frequencies[top_word_idx] + _SMOOTHING
    return (
        network.Vocabulary(words, frequencies, np.argsort(rank_order), ending_classes),
        class_totals,
    )


def _train_and_average_weights(
    texts: DataFrame,
    vocabulary: Broadcast[network.Vocabulary],
    weights: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Train on each partition independently and average the results, weighted by word count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (vocabulary.value.windows(batch["text"]) for batch in batches)
        local_weights, n_words = network.train_epoch(weights, windows, seed)
        if n_words:
            indices = np.arange(len(local_weights))
            word_counts = np.full(len(local_weights), float(n_words))
            yield pa.record_batch(
                {"index": indices, "weight": local_weights, "share": word_counts}
            )

    weighted_mean = F.sum(col("weight") * col("share")) / F.sum("share")
    partition_weights = texts.mapInArrow(
        train_partition, "index LONG, weight FLOAT, share DOUBLE"
    )
    averaged = (
        partition_weights.groupBy("index")
        .agg(weighted_mean.cast("float").alias("weight"))
        .toArrow()
    )
    return averaged.sort_by("index")["weight"].to_numpy() if len(averaged) else weights

"""Incremental hashing of conversations that are split into chunks."""

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa

_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_escaped")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "trained"}


def of_pieces(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield counts and SHA-256 digests per group of consecutive rows with the same ``conv_id``.

    Only one batch is held in memory at a time.
    """
    chunks = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    for conv_id, conv_chunks in itertools.groupby(chunks, itemgetter("conv_id")):
        sums, hashers = Counter(), {
            name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS
        }
        for chunk in conv_chunks:
            sums.update({name: chunk[name] for name in _SUM_COLUMNS})
            for name, source in _DIGEST_SOURCE_COLUMNS.items():
                hashers[name].update(chunk[source].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **sums, **digests}], schema
        )

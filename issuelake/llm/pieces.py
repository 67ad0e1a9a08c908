"""Texts as flat byte buffers, and encoding each distinct piece of text once.

A batch of texts arrives from Spark as one Arrow binary column: a single byte
buffer with offsets. Cutting it into pieces means choosing start positions in
that buffer, so a batch of millions of words needs no Python string per word.
Pieces repeat heavily in natural text, so tokenisers only see each distinct
piece once per worker; the pieces of all texts are then looked up by number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that a worker handles at a time.
SLICE_BYTES = 1 << 20
#: Distinct pieces a worker remembers before it starts afresh.
CACHED_PIECES = 500_000
#: Pieces handed to a tokeniser in one call.
ENCODED_AT_ONCE = 4_096


def text_bytes(text: str) -> Column:
    """The UTF-8 bytes of a text column, with null as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column end to end, and the offsets of its values (one more than values)."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliced(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = flat(batch.column(text))[1]
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop


def from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over ``data`` without copying it."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    )


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between consecutive offsets; zero for an empty stretch."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


class PieceCache:
    """Token ids of distinct pieces, each encoded once while it is remembered."""

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]], limit: int = CACHED_PIECES):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.ids = np.zeros(0, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def _add(self, new: pa.Array) -> None:
        ids, lengths = [self.ids], []
        for at in range(0, len(new), ENCODED_AT_ONCE):
            encoded = self.encode(new.slice(at, ENCODED_AT_ONCE).to_pylist())
            lengths += map(len, encoded)
            ids.append(np.fromiter((i for e in encoded for i in e), dtype=np.uint32))
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths, dtype=np.int64)))
        self.known = pa.concat_arrays([self.known, new])

    def _look_up(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of every piece in the order in which pieces were first met."""
        if len(self.known) > self.limit:
            self._forget()
        coded = from_offsets(data, np.append(starts, len(data))).dictionary_encode()
        numbers = pc.index_in(coded.dictionary, value_set=self.known)
        if numbers.null_count:
            first = len(self.known)
            self._add(coded.dictionary.filter(numbers.is_null()))
            numbers = numbers.to_numpy(zero_copy_only=False)
            numbers[np.isnan(numbers)] = np.arange(first, len(self.known))
        return np.asarray(numbers).astype(np.int64)[coded.indices.to_numpy(zero_copy_only=False)]

    def counts(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens of each text, given where its pieces start."""
        if not len(starts):
            return np.zeros(len(offsets) - 1, dtype=np.int64)
        numbers = self._look_up(data, starts)
        return sums(np.diff(self.ends)[numbers], np.searchsorted(starts, offsets))

    def tokens(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and the offsets of each text among them."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        numbers = self._look_up(data, starts)
        lengths = np.diff(self.ends)[numbers]
        before = np.concatenate(([0], np.cumsum(lengths)))
        at = np.repeat(self.ends[:-1][numbers] - before[:-1], lengths) + np.arange(before[-1])
        return self.ids[at], before[np.searchsorted(starts, offsets)]


def starts_of(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions set in ``mask`` together with the start of every text that has bytes."""
    mask[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(mask)

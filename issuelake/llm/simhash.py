"""Near-duplicate texts by SimHash, compared around the anchors of a covering code.

The fingerprint's first 46 bits form two blocks of 23. The words of the
binary Golay code cover such a block perfectly: every value lies within three
bits of exactly one code word. A pair of code words is an anchor. Each
fingerprint has a home at its nearest anchor, and goes as a visitor to every
anchor that a fingerprint within the allowed distance could have as its home.
Two fingerprints that differ in few enough bits therefore meet at an anchor,
and fingerprints are only compared with those they meet. With 2^24 anchors a
meeting is rare unless the texts are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelake.llm.pieces import sliced, text_bytes
from issuelake.operators.graph import component_roots
from issuelake.session import written

SHINGLE_WORDS = 3
MAX_BITS = 2
#: The generator polynomial of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011
BLOCK_BITS, CHECK_BITS, COVERING_RADIUS = 23, 11, 3
#: Shingle hashes whose bits are counted at a time.
COUNTED_AT_ONCE = 1 << 18
#: Fingerprints whose visits a worker lists at a time.
VISITORS_AT_ONCE = 4_096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in more than half of the XXH64 hashes (seed 42) of the text's shingles.

    ASCII letters are lower-cased and words split at ASCII blanks. A text with
    fewer words than a shingle counts as one shingle, one without words is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at : at + COUNTED_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Remainder of block values by the generator; code words have remainder 0."""
    left = values.copy()
    for bit in range(BLOCK_BITS - 1, CHECK_BITS - 1, -1):
        left ^= np.where(left >> bit & 1, GOLAY << (bit - CHECK_BITS), 0)
    return left


@lru_cache(maxsize=1)
def steps_to_words(extra: int) -> list[list[np.ndarray]]:
    """For every syndrome, the bit changes that lead to a code word, by how far they exceed the covering radius.

    Entry 0 holds the single change of at most the radius, to the nearest
    word; entry i holds those of radius + i bits, up to ``extra``.
    """
    rings = []
    for weights in [range(COVERING_RADIUS + 1), *([COVERING_RADIUS + i + 1] for i in range(extra))]:
        steps = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(BLOCK_BITS), w)])
        syndromes = _syndrome(steps)
        order = np.argsort(syndromes, kind="stable")
        rings.append(np.split(steps[order], np.searchsorted(syndromes[order], np.arange(1, 1 << CHECK_BITS))))
    return [list(of_syndrome) for of_syndrome in zip(*rings, strict=True)]


def _blocks(values: np.ndarray) -> list[np.ndarray]:
    return [values >> shift & ((1 << BLOCK_BITS) - 1) for shift in (64 - BLOCK_BITS, 64 - 2 * BLOCK_BITS)]


def homes(values: np.ndarray) -> np.ndarray:
    """The nearest anchor of each fingerprint (signed 64-bit)."""
    nearest = np.array([rings[0][0] for rings in steps_to_words(MAX_BITS)])
    first, second = (block ^ nearest[_syndrome(block)] for block in _blocks(values))
    return first << BLOCK_BITS | second


def visited(values: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """For each fingerprint, every anchor that is home to some value within ``max_bits`` bits of it."""
    steps = steps_to_words(max(max_bits, MAX_BITS))
    first, second = _blocks(values)
    found = []
    for a, b, to_a, to_b in zip(first, second, _syndrome(first), _syndrome(second), strict=True):
        ring_a, ring_b = [a ^ r for r in steps[to_a]], [b ^ r for r in steps[to_b]]
        pairs = [np.bitwise_or.outer(ring_a[i] << BLOCK_BITS, ring_b[j]).ravel() for i in range(max_bits + 1) for j in range(max_bits + 1 - i)]
        found.append(np.concatenate(pairs))
    return found


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint every text as a signed 64-bit number ``fp``; a null text has no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fp"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text")).mapInArrow(measure, f"id {id_type}, fp long")


def close_pairs(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, that differ in at most ``max_bits`` bits.

    ``values`` has one column ``fp`` without repeats.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(homes(batch.column("fp").to_numpy())), batch.column("fp")], ["anchor", "a"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, VISITORS_AT_ONCE):
                part = batch.column("fp").slice(at, VISITORS_AT_ONCE).to_numpy()
                found = visited(part, max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)), pa.array(np.repeat(part, [len(f) for f in found]))], ["anchor", "b"]
                )

    at_home = values.mapInArrow(settle, "anchor long, a long")
    visitors = values.mapInArrow(visit, "anchor long, b long")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # A fingerprint makes dozens of visits, but Spark takes the visitors for as few as the values and would broadcast them.
    return at_home.join(visitors.hint("merge"), "anchor").where((F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``
    (the least id of the group), one row per input row. Texts with the same
    fingerprint are one node, so copies cost nothing beyond their own row.

    Texts without words (null ones too) share fingerprint zero and link like
    any other. Null ids are no group's least id unless all are null. Other
    columns are not read, whatever their names.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = written(prints.groupBy("fp").agg(F.min("id").alias("least")), "fingerprint-classes")
    roots = component_roots(close_pairs(classes.select("fp"), max_bits))
    # These tables grow with the texts, so joins merge them at every size.
    roots = roots.hint("merge")
    linked = classes.join(roots, classes["fp"] == roots["node"], "left").select("fp", F.coalesce("root", "fp").alias("root"), "least")
    components = linked.join(linked.groupBy("root").agg(F.min("least").alias("component")).hint("merge"), "root").select("fp", "component")
    return prints.join(components.hint("merge"), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )

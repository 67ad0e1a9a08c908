"""Byte-level BPE over whole texts, in overlapping chunks.

Texts are pre-tokenised chunk by chunk. A text of one chunk has no seam and is
encoded where it is read. The chunks of a longer one overlap and go to
different tasks. A chunk may begin in the middle of a word, but its pre-tokens
fall in step with those of the chunk before as soon as both have a boundary at
the same place. There the text is stitched together again, and the stretches
between these places are encoded, again by different tasks. Decoding looks up
the bytes of each id and joins them.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelake.llm.pieces import PieceCache, flat, from_offsets, list_column, sliced, text_bytes
from issuelake.llm.token_files import bpe_pieces

#: Splits a text into the pre-tokens that merges stay within.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 32_768
OVERLAP_BYTES = 1_024
#: Distinct pre-tokens that a task remembers. This tokenizer is quick to encode one again.
CACHED_PIECES = 200_000


def merge_ranks(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}


@lru_cache(maxsize=2)
def encoder(ranks_file: bytes) -> Callable[[str], list[int]]:
    """Turns a pre-token into ids."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merge_ranks(ranks_file), special_tokens={}).encode_ordinary


@lru_cache(maxsize=2)
def token_bytes(ranks_file: bytes) -> pa.Array:
    """The bytes of every id."""
    by_id = {rank: token for token, rank in merge_ranks(ranks_file).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())


def cut(text: bytes, chunk: int, overlap: int) -> list[tuple[int, int]]:
    """Start and end of chunks that overlap by ``overlap`` bytes on either side of each cut, at whole characters."""

    def whole(at: int) -> int:
        while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
            at -= 1
        return min(max(at, 0), len(text))

    cuts = range(chunk, max(len(text) - overlap, 1), chunk)
    return list(zip([0, *(whole(c - overlap) for c in cuts)], [*(whole(c + overlap) for c in cuts), len(text)], strict=True))


def pre_tokenised_chunks(texts: DataFrame, chunk_bytes: int, overlap_bytes: int) -> DataFrame:
    """Cut texts (text_key, text) into chunks, and find the pre-token boundaries where chunks overlap.

    Returns (text_key, start, chunk, bounds), with places counted in bytes from
    the start of the text. Copies of a text are cut alike, so each chunk is kept once.
    """

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("text_key"), batch.column("text"), strict=True):
                whole = text.as_py()
                spans = cut(whole, chunk_bytes, overlap_bytes)
                starts, chunks = [low for low, _ in spans], [whole[low:high] for low, high in spans]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(spans), pa.string()), pa.array(starts, pa.int64()), pa.array(chunks, pa.binary())],
                    ["text_key", "start", "chunk"],
                )

    def find_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Chunk ends are moved to whole characters, by up to three bytes.
        edge = 2 * overlap_bytes + 4
        for batch in sliced(batches, "chunk"):
            data, offsets = flat(batch.column("chunk"))
            found = bpe_pieces(data, offsets)
            bounds = []
            for start, low, high in zip(batch.column("start").to_pylist(), offsets, offsets[1:], strict=False):
                own = found[np.searchsorted(found, low) : np.searchsorted(found, high)] - low
                bounds.append(start + own[(own <= edge) | (own >= high - low - edge)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bounds, pa.list_(pa.int64()))], [*batch.schema.names, "bounds"])

    schema = "text_key string, start long, chunk binary"
    chunks = texts.mapInArrow(to_chunks, schema).dropDuplicates(["text_key", "start"])
    return chunks.mapInArrow(find_bounds, f"{schema}, bounds array<long>")


def stitched(chunks: DataFrame) -> DataFrame:
    """Stretches of text (text_key, number, text) that begin and end with pre-tokens and don't overlap.

    Neighbouring chunks part at the first boundary that both have. Where they
    have none in common (a word or a blank longer than the overlap), they
    become one stretch.
    """
    order = Window.partitionBy("text_key").orderBy("start")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    meeting = F.array_min(F.array_intersect("bounds", F.lead("bounds").over(order)))
    parts = (
        chunks.withColumn("meeting", meeting)
        .withColumn("stop", F.coalesce("meeting", F.col("start") + F.octet_length("chunk")))
        .withColumn("begin", F.coalesce(F.lag("stop").over(order), F.lit(0)))
        .withColumn("number", F.count("meeting").over(earlier))
    )
    own = F.substring("chunk", (F.col("begin") - F.col("start") + 1).cast("int"), (F.col("stop") - F.col("begin")).cast("int"))
    in_order = F.array_sort(F.collect_list(F.struct("begin", own.cast("string").alias("part"))))
    return parts.groupBy("text_key", "number").agg(F.array_join(in_order["part"], "").cast("binary").alias("text"))


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Encode every text by merge ranks; returns ``id_col`` and ``ids`` (array of int), a row per input row.

    A null text counts as empty and gets no ids. Repeated rows stay repeated;
    a long text is encoded once for all its copies. Special tokens are neither
    added nor recognised. ``chunk_bytes`` must be more than twice
    ``overlap_bytes``. Other columns are not read, whatever their names.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept for one task only, as the worker lives on to run other stages.
        ids_of = encoder(shared.value)
        cache = PieceCache(lambda found: [ids_of(piece.decode()) for piece in found], CACHED_PIECES)
        for batch in sliced(batches, "text"):
            data, offsets = flat(batch.column("text"))
            ids, ends = cache.tokens(data, offsets, bpe_pieces(data, offsets))
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), list_column(ids.astype(np.int32), ends)], [*kept, "ids"])
        del cache
        pa.default_memory_pool().release_unused()

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    one_chunk = F.octet_length("text") <= chunk_bytes + overlap_bytes
    short = rows.where(one_chunk).mapInArrow(encode, f"id {id_type}, ids array<int>")

    long = rows.where(~one_chunk).withColumn("text_key", F.sha2("text", 256))
    stretches = stitched(pre_tokenised_chunks(long.select("text_key", "text"), chunk_bytes, overlap_bytes))
    encoded = stretches.repartition("text_key", "number").mapInArrow(encode, "text_key string, number long, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("number", "ids")))
    whole = encoded.groupBy("text_key").agg(F.flatten(in_order["ids"]).alias("ids"))
    return short.unionByName(long.select("id", "text_key").join(whole, "text_key").select("id", "ids")).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Turn ids back into bytes; returns ``id_col``, ``ids_col`` and ``decoded`` (binary).

    A null id array decodes to null, an empty one to no bytes.
    """
    with open(ranks_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(shared.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 2_000):
                part = batch.slice(row, 2_000)
                ids = part.column("ids")
                lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                data, ends = flat(tokens.take(ids.flatten()))
                decoded = from_offsets(data, ends[np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))])
                if ids.null_count:
                    decoded = pa.array([None if not ok else x for ok, x in zip(ids.is_valid().to_pylist(), decoded.to_pylist(), strict=True)], pa.large_binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), ids, decoded.cast(pa.binary())], ["id", "ids", "decoded"])

    id_type = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return rows.mapInArrow(decode, f"id {id_type}, ids array<int>, decoded binary").withColumnsRenamed({"id": id_col, "ids": ids_col})

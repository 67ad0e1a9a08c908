"""Packed files of token ids with random access to short documents.

Documents are stored in ascending id order. Each one's ids are compressed on
their own with a zstandard dictionary shared by all, so that a short document
packs as well as a long one and can be read alone. A block holds the frames of
neighbouring documents end to end, with an index of where each ends and the
hash of the dictionary that opens them.

A folder holds three Parquet tables, so any store that Spark writes to will do:
``blocks``, ``dictionary`` (its bytes and hash) and ``index`` (where each
block's first token stands among all tokens).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelake.llm.pieces import PieceCache, flat, sliced, starts_of, text_bytes

DICTIONARY_BYTES = 65_536
#: Texts (about) that the dictionary is trained on, and the longest that may be among them.
DICTIONARY_TEXTS, DICTIONARY_TEXT_BYTES = 2_000, 16_384
LEVEL = 3
#: This tokenizer is slow to start on a piece, so a worker remembers more of them than others do.
CACHED_PIECES = 1_500_000


@lru_cache(maxsize=2)
def token_cache(tokenizer: bytes) -> PieceCache:
    """The worker's cache for a byte-level BPE tokenizer in JSON form."""
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_buffer(tokenizer)
    loaded.no_padding()
    loaded.no_truncation()

    def encode(pieces: list[bytes]) -> list[list[int]]:
        return [e.ids for e in loaded.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]

    return PieceCache(encode, CACHED_PIECES)


def bpe_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a pre-token surely begins, so that texts can be encoded in pieces.

    These are: a space right before a visible character, a full stop or comma
    right behind a letter, and a letter behind a single line feed. All but
    sure cases (blanks beyond ASCII, runs of blanks) stay within a piece.
    """
    visible = (data > 32) & (data < 127) | (data >= 0xC3) & ~np.isin(data, [0xE1, 0xE2, 0xE3])
    letter = (data | 0x20) - ord("a") < 26
    begins = np.zeros(len(data), dtype=bool)
    begins[:-1] = (data[:-1] == 32) & visible[1:]
    begins[offsets[1:][np.diff(offsets) > 0] - 1] = False
    begins[1:] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & letter[:-1]
    begins[2:] |= letter[2:] & (data[1:-1] == 10) & (data[:-2] > 32) & (data[:-2] < 127)
    return starts_of(begins, offsets)


def _encoded(batch: pa.RecordBatch, cache: PieceCache, end_id: int | None, width: str) -> tuple[memoryview, np.ndarray]:
    """The ids of a batch's texts as bytes end to end, and the number of ids of each text."""
    data, offsets = flat(batch.column("text"))
    ids, ends = cache.tokens(data, offsets, bpe_pieces(data, offsets))
    if end_id is not None:
        ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
    return memoryview(ids.astype(width).tobytes()), np.diff(ends)


def train_dictionary(docs: DataFrame, tokenizer: bytes, end_id: int | None, width: str) -> bytes:
    """A zstandard dictionary for serialized ids, from a sample drawn by a hash of the text.

    Where a corpus is too small to train on, the sample itself serves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            data, counts = _encoded(batch, token_cache(shared.value), end_id, width)
            ends = np.concatenate(([0], np.cumsum(counts))) * np.dtype(width).itemsize
            yield pa.RecordBatch.from_arrays([pa.array([bytes(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)])], ["ids"])

    short = docs.where(F.octet_length("text") <= DICTIONARY_TEXT_BYTES)
    share = DICTIONARY_TEXTS / max(1, docs.count())
    drawn = short.where(F.pmod(F.xxhash64("text", "id"), F.lit(1_000_000)) < share * 1_000_000)
    samples = sorted(r[0] for r in drawn.select("text").mapInArrow(serialize, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text and store the ids in ``folder``, in ascending order of ``id_col``.

    ``end_id`` is put behind every document. A null text counts as empty.
    Null ids come first and rows that repeat an id are stored side by side.
    Special strings inside texts are treated as the tokenizer file says. Other
    columns are not read, whatever their names.
    """
    with open(tokenizer_path, "rb") as file:
        tokenizer = file.read()
    from tokenizers import Tokenizer

    width = "<u2" if Tokenizer.from_buffer(tokenizer).get_vocab_size() <= 1 << 16 and (end_id or 0) < 1 << 16 else "<u4"
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    dictionary = train_dictionary(rows, tokenizer, end_id, width)
    name = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, dictionary = shared.value
        trained = zstandard.ZstdCompressionDict(dictionary)
        trained.precompute_compress(level=LEVEL)
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained)
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(sliced(batches, "text", 4 << 20)):
            data, counts = _encoded(batch, token_cache(tokenizer), end_id, width)
            ends = np.concatenate(([0], np.cumsum(counts))) * np.dtype(width).itemsize
            frames = [press.compress(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": part,
                        "number": number,
                        "dictionary": name,
                        "width": width,
                        "n_tokens": int(counts.sum()),
                        "ids": batch.column("id").to_pylist(),
                        "counts": counts.tolist(),
                        "frame_ends": np.cumsum([len(f) for f in frames]).tolist(),
                        "frames": b"".join(frames),
                    }
                ],
                schema=block,
            )

    block = pa.schema(
        [("part", pa.int32()), ("number", pa.int64()), ("dictionary", pa.string()), ("width", pa.string()), ("n_tokens", pa.int64())]
        + [("ids", pa.list_(_arrow_type(docs, id_col))), ("counts", pa.list_(pa.int64())), ("frame_ends", pa.list_(pa.int64())), ("frames", pa.binary())]
    )
    schema = f"part int, number long, dictionary string, width string, n_tokens long, ids array<{id_type}>, counts array<long>, frame_ends array<long>, frames binary"
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(pack, schema).write.option("compression", "none").parquet(f"{folder}/blocks")
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, content binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    blocks = spark.read.parquet(f"{folder}/blocks").select("part", "number", "n_tokens")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(parts, "part")
    starts.select("part", "number", (F.col("part_start") + F.col("before")).alias("block_start")).write.parquet(f"{folder}/index")


def _arrow_type(docs: DataFrame, id_col: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(docs.schema[id_col].dataType)


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Unpack every document of ``folder``.

    Returns ``id_col``, ``part``, ``number`` (its block), ``offset`` (tokens before it in
    the block) and ``token_bytes`` (its ids as little-endian unsigned 32-bit numbers).
    """
    return _unpacked(spark.read.parquet(f"{folder}/blocks"), folder, id_col)


def read_documents(spark: SparkSession, folder: str, ids: list, id_col: str = "doc_id") -> DataFrame:
    """Unpack only the documents with the given ids, as :func:`read_token_files` returns them.

    Blocks without any of them are passed over, and in the others only their
    frames are opened. Ids that are not stored give no rows.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    wanted = F.array(*[F.lit(i) for i in ids]).cast(blocks.schema["ids"].dataType)
    return _unpacked(blocks.where(F.arrays_overlap("ids", wanted)), folder, id_col, frozenset(ids))


def _unpacked(blocks: DataFrame, folder: str, id_col: str, wanted: frozenset | None = None) -> DataFrame:
    """Open the frames of blocks: all of them, or those of the ``wanted`` ids."""
    spark = blocks.sparkSession
    names = spark.read.parquet(f"{folder}/dictionary").collect()
    shared = spark.sparkContext.broadcast({r["dictionary"]: bytes(r["content"]) for r in names})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        openers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(v)) for k, v in shared.value.items()}
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i] for name in batch.schema.names}
                frames, ends = memoryview(block["frames"].as_buffer()), block["frame_ends"].as_py()
                opener, width = openers[block["dictionary"].as_py()], block["width"].as_py()
                counts = np.array(block["counts"].as_py(), dtype=np.int64)
                ids, starts = block["ids"].values, [0, *ends]
                at = range(len(ids)) if wanted is None else [k for k, one in enumerate(ids.to_pylist()) if one in wanted]
                found = [np.frombuffer(opener.decompress(frames[starts[k] : ends[k]]), dtype=width).astype("<u4").tobytes() for k in at]
                n = len(found)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids if wanted is None else ids.take(pa.array(at, pa.int64())),
                        pa.array([block["part"].as_py()] * n, pa.int32()),
                        pa.array([block["number"].as_py()] * n, pa.int64()),
                        pa.array((np.cumsum(counts) - counts)[list(at)]),
                        pa.array(found, pa.binary()),
                    ],
                    ["id", "part", "number", "offset", "token_bytes"],
                )

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    rows = blocks.select("part", "number", "dictionary", "width", "ids", "counts", "frame_ends", "frames")
    schema = f"id {id_type}, part int, number long, offset long, token_bytes binary"
    return rows.mapInArrow(unpack, schema).withColumnRenamed("id", id_col)


def with_starts(tokens: DataFrame, folder: str) -> DataFrame:
    """Add ``start``, the number of tokens in all documents before, to rows of ``read_token_files``."""
    index = tokens.sparkSession.read.parquet(f"{folder}/index")
    return tokens.join(index, ["part", "number"]).withColumn("start", F.col("block_start") + F.col("offset")).drop("block_start")

"""Token counts and ids under a SentencePiece vocabulary, one encoding per distinct pre-token.

The vocabularies meant here mark a word start with a leading space sign and
have no piece that holds a space after another character. No merge can then
cross the point where a run of spaces begins, so the tokens of a text are the
tokens of its space-led pre-tokens, one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelake.llm.pieces import PieceCache, flat, sliced, starts_of, text_bytes

#: The sign that stands for a space inside the vocabulary.
SPACE_SIGN = "▁"


@lru_cache(maxsize=2)
def piece_cache(model: bytes) -> PieceCache:
    """The worker's pre-token cache for a serialized model."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    lone_space = [processor.piece_to_id(SPACE_SIGN)]

    def encode(pieces: list[bytes]) -> list[list[int]]:
        # The library puts the leading space back, save before an empty text.
        found = processor.encode([p[1:].decode() for p in pieces], num_threads=1)
        return [lone_space if p == b" " else ids for p, ids in zip(pieces, found, strict=True)]

    return PieceCache(encode)


def check_model(model: bytes) -> None:
    """Refuse a vocabulary whose merges could cross a pre-token boundary."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in range(processor.vocab_size()):
        if SPACE_SIGN in processor.id_to_piece(i).lstrip(SPACE_SIGN):
            raise ValueError("the vocabulary has pieces that span words; pre-tokens cannot be counted apart")


def spaced_text(text: str) -> Column:
    """UTF-8 bytes of a text behind the space that the vocabulary puts before every text but an empty one."""
    return F.when(F.octet_length(text_bytes(text)) > 0, F.concat(F.lit(b" "), text_bytes(text))).otherwise(F.lit(b""))


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start positions of pre-tokens: each run of spaces begins one, unless a space sign stands before it."""
    space = data == 32
    first = space.copy()
    first[1:] &= ~space[:-1]
    sign = SPACE_SIGN.encode()
    first[3:] &= ~((data[:-3] == sign[0]) & (data[1:-2] == sign[1]) & (data[2:-1] == sign[2]))
    return starts_of(first, offsets)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every text without keeping its ids.

    Returns ``id_col``, ``n_bytes`` (UTF-8 length) and ``n_tokens``, one row
    per input row. Every task cuts its texts into pre-tokens, counts the
    pieces of each distinct pre-token once, joins those counts to the
    pre-tokens of each text and sums them, so nothing is shuffled. Begin, end
    and other control tokens are not added; their strings are ordinary text.

    A null text counts as empty (0 bytes, 0 tokens); null ids, repeated rows
    and rows of an empty table give as many rows out as in. Other columns are
    not read, whatever their names.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    check_model(model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = piece_cache(shared.value)
        for batch in sliced(batches, "spaced"):
            data, offsets = flat(batch.column("spaced"))
            counts = cache.counts(data, offsets, pre_tokens(data, offsets))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts)], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.octet_length(text_bytes(text_col)).cast("long").alias("n_bytes"),
        spaced_text(text_col).alias("spaced"),
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)

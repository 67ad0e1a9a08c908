"""Token counts, byte-level BPE and packed token files against the tokenizer libraries themselves."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import pytest

from issuelake.llm import byte_bpe, pieces, queries, sentence_pieces, token_files

SCHEMA = "doc_id long, text string, id string, ids string, n_tokens string, start string"
#: Made-up texts with the odd cases that splitting a text could get wrong.
TEXTS = [
    None, "", " ", "   ", "a  b", " lead and trail ", "line\n\nline\n next\n", "x▁y ▁ z", "<s> </s> <unk> <|endoftext|>.",
    "it's we're they'll I'd 'tis", "tab\tand\x00nul, and　wide blank", "naïve Größe 中文 emoji 🙂🙂 ok",
    "word " * 9_000, "z" * 70_000, " " * 40_000 + "end", "one, two. three\nFour\n\nFive.\n" * 2_500, "é" * 30_000 + " " + "ß1" * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(12, TEXTS[12]), (None, "no id, but text"), (3, "repeated id")]
    return spark.createDataFrame([(i, text, "x", "y", "z", "s") for i, text in rows], SCHEMA)


def texts_of(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def sort_key(row):
    return tuple((value is not None, value) for value in row)


def ranks_encoding():
    import tiktoken

    with open(queries.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def table_docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_token_counts_equal_the_library(spark, docs, odd):
    import sentencepiece

    path = queries.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for df in (docs, table_docs(spark, odd), docs.limit(0)):
        got = sorted(map(tuple, sentence_pieces.count_tokens(df, path).collect()), key=sort_key)
        want = [(i, len(t.encode()), len(library.encode(t))) for i, t in texts_of(df)]
        assert got == sorted(want, key=sort_key)


def test_a_full_piece_cache_starts_afresh():
    import numpy as np

    cache = pieces.PieceCache(lambda found: [list(p) for p in found], limit=2)
    for text in (b" a bb a", b" ccc dd e", b" a bb"):
        data, offsets = np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)])
        ids, ends = cache.tokens(data, offsets, sentence_pieces.pre_tokens(data, offsets))
        assert bytes(ids.astype(np.uint8)) == text and ends.tolist() == [0, len(text)]


def test_bpe_ids_equal_the_library_and_decode_to_the_text(spark, docs, odd):
    library = ranks_encoding()
    path = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    for df, chunk, overlap in ((docs, 4_000, 200), (table_docs(spark, odd), 2_000, 100), (docs.limit(0), 4_000, 200)):
        decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(df, path, chunk_bytes=chunk, overlap_bytes=overlap), path)
        got = [(r.doc_id, list(r.ids), bytes(r.decoded)) for r in decoded.collect()]
        want = [(i, library.encode_ordinary(t), t.encode()) for i, t in texts_of(df)]
        assert sorted(got, key=sort_key) == sorted(want, key=sort_key)


def test_texts_split_anywhere_encode_like_whole_ones(spark):
    """Made-up texts of characters that split in odd ways, cut every few bytes."""
    draw = random.Random(5)
    signs = ["a", "Bc", "é", "中", "🙂", "7", "²", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "'", "'s", "'ll", ".", ",", "!?", "_", "\r\n"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(400))) for _ in range(1_500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = byte_bpe.encode_texts(df, queries.tokenizer_file("byte_bpe_50k.tiktoken"), chunk_bytes=50, overlap_bytes=12)
    library = ranks_encoding()
    assert {r.doc_id: list(r.ids) for r in encoded.collect()} == {i: library.encode_ordinary(t) for i, t in enumerate(texts)}


def test_decoding_keeps_null_and_empty_ids(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [64, 65])], "doc_id long, ids array<int>")
    got = {r.doc_id: r.decoded for r in byte_bpe.decode_ids(rows, queries.tokenizer_file("byte_bpe_50k.tiktoken")).collect()}
    assert got[1] is None and got[2] == b"" and len(got[3]) == 2


def test_digests_of_ids_and_text(spark, odd):
    library = ranks_encoding()
    for row, (i, text) in zip(
        sorted(queries.bpe_round_trip(spark, odd).collect()), sorted(texts_of(table_docs(spark, odd))), strict=True
    ):
        ids = library.encode_ordinary(text)
        digests = [hashlib.sha256(b).hexdigest() for b in (" ".join(map(str, ids)).encode(), text.encode())]
        assert tuple(row) == (i, len(ids), *digests)


def test_packed_files_hold_every_id_in_order(spark, docs, odd, tmp_path):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for name, df in (("made", docs), ("table", table_docs(spark, odd)), ("empty", docs.limit(0))):
        folder = os.path.join(tmp_path, name)
        token_files.write_token_files(df, path, folder, end_id=2)
        read = token_files.with_starts(token_files.read_token_files(spark, folder), folder)
        got = sorted(((r.doc_id, r.start, bytes(r.token_bytes)) for r in read.collect()), key=lambda r: r[1])
        want = {}
        for i, text in texts_of(df):
            ids = [*library.encode(text, add_special_tokens=False).ids, 2]
            want.setdefault(i, []).append(b"".join(n.to_bytes(4, "little") for n in ids))
        at = 0
        assert [r[0] for r in got] == sorted((i for i, found in want.items() for _ in found), key=lambda i: (i is not None, i))
        for i, start, found in got:
            assert start == at
            want[i].remove(found)
            at += len(found) // 4
        assert not any(want.values())


def test_checksums_of_packed_files(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    at, want = 0, []
    for i, text in sorted(texts_of(table_docs(spark, odd))):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        want.append((i, at, len(ids), zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids))))
        at += len(ids)
    assert sorted(map(tuple, queries.packed_tokens(spark, odd, folder=str(tmp_path / "files")).collect())) == want


def test_chosen_documents_are_read_alone(spark, docs, odd, tmp_path):
    for name, df in (("made", docs), ("table", table_docs(spark, odd))):
        folder = os.path.join(tmp_path, name)
        token_files.write_token_files(df, queries.tokenizer_file("byte_bpe_50k.json"), folder)
        everything = [tuple(r) for r in token_files.read_token_files(spark, folder).collect()]
        ids = [r[0] for r in everything if r[0] is not None][::7]
        found = token_files.read_documents(spark, folder, [*ids, 10**12]).collect()
        assert sorted(map(tuple, found)) == sorted(r for r in everything if r[0] in ids)
        assert len(found) >= len(ids) > 0

"""The operators of this package applied to the tables of a corpus folder.

Every function takes a session and the folder holding ``documents``,
``pages``, ``benchmark`` and the other tables, and returns one row per row of
the table it judges. Tokenizer files are read from ``tokenizer_dir``, by
default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelake.llm import byte_bpe, chat, conversation_trie, decontamination, hard_negatives, language, line_dedup, neighbours, quality, sentence_pieces, simhash, token_files, url_filter
from issuelake.session import new_run_dir
from issuelake.sources.tables import read_table

#: Most tokens that a training sequence takes.
TOKEN_LIMIT = 4_096
END_OF_DOCUMENT = 2
#: Rows with ids divisible by these are anchors, or queries of the neighbour search.
ANCHOR_STEP, QUERY_STEP = 50, 20
#: Sites and folders with a standing decision.
SITE_RULES = [
    url_filter.site_rule("block", "net"),
    url_filter.site_rule("allow", "example.net", "/en/"),
    url_filter.site_rule("block", "example.com", "/de/"),
    url_filter.site_rule("allow", "org", "/fr/"),
]


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the sequence limit."""
    counts = sentence_pieces.count_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return bpe_digests(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def bpe_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode texts; returns the number of ids and the SHA-256 of ids and decoded bytes."""
    return bpe_ids(docs, tokenizer_dir).drop("ids")


def bpe_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of texts, with their number and the SHA-256 of the ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return quality.judge_texts(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def boilerplate_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    cleaned = line_dedup.remove_boilerplate(read_table(spark, tables_dir, "documents"))
    removed = F.when(F.col("removed_lines").isNull(), 0).otherwise(F.size("removed_lines"))
    return cleaned.select("doc_id", "text", removed.cast("long").alias("n_removed_lines"), "removed_lines")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text), and digest what is read back from the output."""
    formatted = chat.format_records(chat.records_of_turns(turns))
    read = chat.read_back(formatted)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        _sha256(F.col("loss_text")).alias("loss_sha256"),
        "formatted_chars",
    )


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct opening of conversations, what sharing it saves, and a digest of the conversations that end there."""
    trie = conversation_trie.build_trie(turns, conversations)
    digests = conversation_trie.digest_ends(trie.ends)
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return trie.nodes.join(digests, "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth row of embeddings."""
    return hard_negatives.hard_negatives(embeddings, F.col("vec_id") % ANCHOR_STEP == 0)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth row of embeddings."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and which items they come from."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", _sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated"
    )


def packed_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, folder: str | None = None) -> DataFrame:
    """Write all documents as packed token files, and read each one's place, length and checksum back."""
    folder = folder or new_run_dir(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), folder, END_OF_DOCUMENT)
    read = token_files.read_token_files(spark, folder).select(
        "doc_id",
        "part",
        "number",
        "offset",
        (F.octet_length("token_bytes") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_bytes").alias("ids_crc32"),
    )
    return token_files.with_starts(read, folder).select("doc_id", "start", "n_tokens", "ids_crc32")

"""Clean a corpus and turn it into token ids, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables_dir)
and returns a DataFrame; all but the last return the columns of ``documents``.
``run`` applies them to the documents of a corpus folder and writes every
stage's result as a table before the next one reads it.

Every stage takes an empty table, texts of any length, and null or repeated
ids, as it tells rows apart by id and text. Further columns are carried along,
whatever their names; only ``__row_key`` is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelake.llm import decontamination, line_dedup, quality, queries, simhash
from issuelake.session import written
from issuelake.sources.tables import read_table

#: Tells rows apart where ids are null or repeated.
KEY = "__row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    key: Column = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.xxhash64("text").cast("string"))
    return docs.withColumn(KEY, key)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The keyed rows of ``docs`` whose key isn't in ``rejected``.

    The rejected keys grow with the corpus, so both sides are merged by key at
    every size.
    """
    return docs.join(written(rejected.select(KEY).distinct(), "rejected").hint("merge"), KEY, "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules.

    Null and empty texts have too few words and go. Repeated rows share their verdict.
    """
    keyed = _keyed(docs)
    verdicts = quality.judge_texts(keyed, queries.tokenizer_file("piece_bpe_32k.model"), id_col=KEY)
    return _without(keyed, verdicts.where(~F.col("kept"))).drop(KEY)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that many sites share out of the texts; ``n_chars`` follows.

    Null texts stay null, and every row stays, even if no line of it is left.
    """
    cleaned = line_dedup.remove_boilerplate(docs)
    n_chars = F.when(F.col("removed_lines").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the least id and text hash.

    Repeated rows count as copies. So do texts without words, null ones too.
    """
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed.withColumn(KEY, F.struct("doc_id", KEY)), id_col=KEY)
    others = groups.where(F.col(KEY) != F.col("component_id")).select(F.col(f"{KEY}.{KEY}").alias(KEY))
    # Repeated rows share their key, and the join has already brought them together.
    return _without(keyed, others).dropDuplicates([KEY]).drop(KEY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark passage; null and empty texts hold none."""
    keyed = _keyed(docs)
    found = decontamination.contamination(keyed, read_table(spark, tables_dir, "benchmark"), id_col=KEY)
    return _without(keyed, found.where("contaminated")).drop(KEY)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every remaining document, with digests of the ids and of what they decode to.

    Null and empty texts have no ids. Repeated rows stay repeated.
    """
    return queries.bpe_ids(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

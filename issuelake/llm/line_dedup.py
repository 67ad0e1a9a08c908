"""Removal of boilerplate: lines that many sites share.

A line's spread is the number of distinct sites it stands on. Each line hash
gets a HyperLogLog sketch of its sites; sketches merge, so partial ones are
built where the lines are read and a line found everywhere never meets in one
task. Only lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelake.session import written

MIN_SITES = 5
#: Every blank of Unicode, taken off the ends of lines before they are compared.
BLANKS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
SKETCH_LG_K = 10
#: Standard errors of a sketch within which a line is counted exactly.
NEAR_ERRORS = 4


def _row(id_col: str, text_col: str) -> Column:
    """Tells texts apart where ids are null or repeated; null ids sort last."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def _lines(docs: DataFrame, id_col: str, site_col: str, text_col: str) -> DataFrame:
    """One row per line that is not blank: row, site, pos and two independent hashes of the trimmed line."""
    lines = docs.select(
        _row(id_col, text_col).alias("row"), F.col(site_col).alias("site"), F.posexplode(F.split(text_col, "\n")).alias("pos", "line")
    )
    line = F.btrim("line", F.lit(BLANKS))
    return lines.where(line != "").select("row", "site", "pos", F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` sites, by hash, with the place where each is kept.

    The place is the least (row, pos) among all occurrences.
    """
    error = NEAR_ERRORS * 1.04 / 2 ** (SKETCH_LG_K / 2)
    band = max(1.0, error * min_sites)
    spread = lines.groupBy("h1", "h2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LG_K))).alias("sites"),
        F.min(F.struct("row", "pos")).alias("first"),
    )
    spread = written(spread.where(F.col("sites") >= min_sites - band), "line-spread")
    near = spread.where(F.col("sites") <= min_sites + band).select("h1", "h2")
    exact = (
        lines.join(near, ["h1", "h2"], "left_semi")
        .where(F.col("site").isNotNull())
        .select("h1", "h2", "site")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("exact"))
    )
    return spread.join(exact, ["h1", "h2"], "left").where(F.coalesce("exact", "sites") >= min_sites).select("h1", "h2", "first")


def _without(text: Column, removed: Column) -> Column:
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i))
    return F.when(removed.isNull(), text).otherwise(F.array_join(kept, "\n"))


def remove_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    site_col: str = "source",
    text_col: str = "text",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """Take lines that stand on ``min_sites`` sites or more out of every text but the first.

    Returns all input columns with ``text_col`` cleaned, and
    ``removed_lines`` (positions of the lines taken out, null if none). Lines
    compare without blanks at their ends, whatever their length or script;
    blank lines stay. The first occurrence by (id, position) stays, so widely copied
    writing survives once. No row is dropped: a text made of boilerplate alone
    becomes empty.

    Rows with a null text pass unchanged and do not count. A null site is no
    site. Rows are told apart by id and text, so each text under a null or
    repeated id loses its own lines only; rows that repeat both are cleaned alike.
    """
    lines = _lines(docs, id_col, site_col, text_col)
    wide = written(widespread_lines(lines, min_sites), "boilerplate")
    gone = (
        lines.join(wide, ["h1", "h2"])
        .where((F.col("row") != F.col("first.row")) | (F.col("pos") != F.col("first.pos")))
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("pos")).alias("removed_lines"))
    )
    gone = written(gone, "removed-lines")
    # The list of removed lines grows with the corpus, so it is merged by row at every size, never sent to all tasks.
    gone = gone.withColumnRenamed("row", "__row").hint("merge")
    rows = docs.drop("removed_lines").join(gone, _row(id_col, text_col) == F.col("__row"), "left").drop("__row")
    return rows.withColumn(text_col, _without(F.col(text_col), F.col("removed_lines")))

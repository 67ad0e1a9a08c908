"""Benchmark passages inside documents, found by a prefix-filtered join of word shingles.

An item is covered by windows of consecutive words. A window can only occur
where each of its shingles does, so it is enough to look for one of them: its
rarest in the documents. That shingle is the window's prefix; its place in the
window gives the place where the window would have to start, and the bounds of
the document rule out starts that leave no room. The window is then compared
with the document's own shingles from that start on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelake.session import written

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str) -> Column:
    """Words of a text: runs of ASCII letters, digits and other characters beyond ASCII, with A-Z lower-cased."""
    spaced = F.trim(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER + _SEPARATORS, _LOWER + " " * len(_SEPARATORS)))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " +"))


def _shingles(rows: DataFrame, key: str, size: int) -> DataFrame:
    """One row per run of ``size`` words: ``key``, its first position, its size and two independent hashes."""
    # Each copy of the word array starts one word later, so zipping them lines the runs up.
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words") - size + 1, F.lit(0))).alias(f"w{i}") for i in range(size)]
    runs = rows.where(F.size("words") >= size).select(key, F.posexplode(F.arrays_zip(*shifted)).alias("pos", "run"))
    words = [F.col(f"run.w{i}") for i in range(size)]
    return runs.select(key, "pos", F.lit(size).alias("size"), F.xxhash64(*words).alias("h1"), F.xxhash64(F.lit(size), *words).alias("h2"))


def item_windows(items: DataFrame, id_col: str, text_col: str, window_words: int) -> DataFrame:
    """Every run of ``window_words`` words of each item, or the whole item where it has fewer: item_id, words."""
    words = items.select(F.col(id_col).alias("item_id"), words_of(text_col).alias("all_words")).where(F.size("all_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all_words") - window_words + 1, F.lit(1)))
    return words.select("item_id", "all_words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("all_words", F.col("start"), F.lit(window_words)).alias("words")
    )


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Places where windows of items occur in documents, and the items each window belongs to.

    Returns (key, start, size, window) and (item_id, window); ``key`` holds the
    document's id as a struct, so null ids match each other. Rows that share
    an id are taken as one document. ``window_words`` may be at most twice
    ``shingle_words``, so that a window's first and last shingle cover it.
    """
    if window_words > 2 * shingle_words:
        raise ValueError("two shingles must cover a window")
    windows = item_windows(items, item_id_col, item_text_col, window_words).withColumn("window", F.array_join("words", " "))
    windows = written(windows, "item-windows")
    distinct = windows.select("window", "words").distinct()
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(shingle_words))).distinct().collect()]
    of_size = [
        _shingles(distinct.where(F.least(F.size("words"), F.lit(shingle_words)) == size), "window", size) for size in sorted(sizes)
    ]
    if not of_size:
        of_size = [_shingles(distinct, "window", shingle_words)]
    parts = written(reduce(DataFrame.unionByName, of_size), "window-shingles")

    # Where the documents hold any shingle of the items.
    sought = written(parts.select("size", "h1", "h2").distinct(), "sought-shingles")
    rows = docs.select(F.col(id_col).alias("id"), words_of(text_col).alias("words"))
    in_docs = [_shingles(rows, "id", size).join(sought.where(F.col("size") == size).drop("size"), ["h1", "h2"]) for size in sorted(sizes)]
    if not in_docs:
        in_docs = [_shingles(rows.limit(0), "id", shingle_words)]
    found = reduce(DataFrame.unionByName, in_docs).select(F.struct("id").alias("key"), "pos", "size", "h1", "h2")
    found = written(found.distinct(), "found-shingles")

    # A window with all its shingles somewhere in the documents is looked for by the rarest.
    rarity = found.groupBy("size", "h1", "h2").agg(F.count("*").alias("times"))
    prefixes = (
        parts.join(rarity, ["size", "h1", "h2"], "left")
        .groupBy("window")
        .agg(
            F.min(F.coalesce("times", F.lit(0))).alias("least"),
            F.min(F.struct("times", "pos", "size", "h1", "h2")).alias("prefix"),
            F.max("pos").alias("last_pos"),
        )
        .where(F.col("least") > 0)
        .select("window", "last_pos", F.col("prefix.pos").alias("offset"), "prefix.size", "prefix.h1", "prefix.h2")
    )
    candidates = (
        found.join(prefixes, ["size", "h1", "h2"])
        .where(F.col("pos") >= F.col("offset"))
        .select("key", "window", "size", (F.col("pos") - F.col("offset")).alias("start"), "last_pos")
    )
    ends = parts.join(prefixes.select("window", F.col("last_pos").alias("last")), "window")
    first = ends.where(F.col("pos") == 0).select("window", F.col("h1").alias("first1"), F.col("h2").alias("first2"))
    last = ends.where(F.col("pos") == F.col("last")).select("window", F.col("h1").alias("last1"), F.col("h2").alias("last2"))
    places = candidates.join(first.join(last, "window"), "window")
    for at, one, two in ((F.col("start"), "first1", "first2"), (F.col("start") + F.col("last_pos"), "last1", "last2")):
        held = found.select(F.col("key").alias("k"), F.col("pos").alias("p"), F.col("h1").alias("x"), F.col("h2").alias("y"))
        same = (F.col("key") == F.col("k")) & (at == F.col("p")) & (F.col(one) == F.col("x")) & (F.col(two) == F.col("y"))
        places = places.join(held, same, "left_semi")
    places = places.select("key", "start", (F.col("last_pos") + F.col("size")).alias("size"), "window")
    return written(places, "passages"), windows.select("item_id", "window")


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: str | int
) -> DataFrame:
    """How much of every document stands in some item; one row per input row.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside an occurrence of a
    window), ``n_items``, ``items`` (sorted ids of the items found, as strings)
    and ``contaminated``. Null texts have no words and null items no windows;
    an item without words never matches. Rows that share an id are taken as
    one document. Other columns are not read, whatever their names.
    """
    places, windows = find_passages(docs, items, id_col, text_col, **options)
    # Each stretch adds the words behind all that earlier ones have covered.
    before = Window.partitionBy("key").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    stretches = places.select("key", "start", "size").distinct().withColumn("covered", F.coalesce(F.max(end).over(before), F.lit(0)))
    hits = stretches.groupBy("key").agg(F.sum(F.greatest(end - F.greatest("start", "covered"), F.lit(0))).alias("n_hit"))
    held = places.select("key", "window").distinct().join(windows, "window")
    held = held.groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = written(hits.join(held, "key", "left"), "contaminated")
    rows = docs.select(F.struct(F.col(id_col).alias("id")).alias("key"), F.size(words_of(text_col)).cast("long").alias("n_words"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(found, "key", "left").select(
        F.col("key.id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        items_found.alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )

"""Open issues whose title repeats that of an earlier issue.

Issues with the same set of title words are compared as one class, so a title
that thousands of issues share costs one comparison. Two sets can only be
similar enough if they share one of their rarest words, so classes meet on
those words alone instead of on every word they have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelake.session import written

#: Least share of common words, as a ratio of whole numbers so that the bound is exact.
SIMILAR, OF = 3, 5
_CLASS = ["repo_name", "title_words"]


def title_words(title: Column) -> Column:
    """The distinct runs of letters and digits of a lower-cased title, in text order of the words."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def _rarest_words(classes: DataFrame) -> DataFrame:
    """One row per class and word that a similar class must share one of.

    Of n words, a similar class lacks at most n - ceil(3n/5), so it holds at
    least one of the n - ceil(3n/5) + 1 rarest.
    """
    words = classes.select(*_CLASS, F.explode("title_words").alias("word"))
    frequency = words.groupBy("repo_name", "word").agg(F.count("*").alias("uses"))
    ranked = words.join(frequency, ["repo_name", "word"]).groupBy(*_CLASS).agg(
        F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("ranked")
    )
    n = F.size("ranked")
    needed = (n - F.ceil(n * SIMILAR / OF) + 1).cast("int")
    return ranked.select(*_CLASS, F.explode(F.slice("ranked", F.lit(1), needed)).alias("rare")).select(
        *_CLASS, F.col("rare.word").alias("word")
    )


def likely_duplicate_issues(current_issues: DataFrame) -> DataFrame:
    """For each open plain issue, the most similar earlier plain issue of its repository.

    Similarity is the share of title words that both have, at least 3/5. Among
    equally similar issues the smallest number wins. Titles without words
    resemble nothing.
    """
    plain = current_issues.where(F.col("pull_request_number").isNull())
    issues = written(
        plain.select("repo_name", "number", F.lower("state").alias("state"), title_words(F.col("title")).alias("title_words"))
        .where(F.size("title_words") > 0),
        "issue-titles",
    )
    classes = issues.groupBy(*_CLASS).agg(F.min("number").alias("first_number"))
    keys = written(_rarest_words(classes).join(classes, _CLASS), "title-keys")
    others = keys.select("repo_name", "word", F.col("title_words").alias("other_words"), F.col("first_number").alias("duplicate_of"))
    common = F.size(F.array_intersect("title_words", "other_words"))
    either = F.size("title_words") + F.size("other_words") - common
    similar = (
        keys.join(others, ["repo_name", "word"])
        .where(F.size("title_words") * OF >= F.size("other_words") * SIMILAR)
        .where(F.size("other_words") * OF >= F.size("title_words") * SIMILAR)
        .where(common * OF >= either * SIMILAR)
        .groupBy(*_CLASS, (common / either).alias("similarity"))
        .agg(F.min("duplicate_of").alias("duplicate_of"))
    )
    # A class has one row per degree of similarity, so each issue meets only a few.
    best = F.max(F.struct("similarity", (-F.col("duplicate_of")).alias("negated")))
    return (
        issues.where(F.col("state") == "open")
        .join(similar, _CLASS)
        .where(F.col("duplicate_of") < F.col("number"))
        .groupBy("repo_name", "number")
        .agg(best.alias("best"))
        .select("repo_name", "number", (-F.col("best.negated")).alias("duplicate_of"), F.col("best.similarity").alias("similarity"))
    )

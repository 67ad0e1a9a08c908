"""URL rules found through their rarest literal token.

A rule is a regular expression over a URL's host and path that needs certain
whole tokens (runs of letters and digits) to be there. Each rule is filed under the one of
its tokens that the URLs at hand hold least often. A URL's tokens fetch the
rules filed under them, and only those expressions run. URLs that share a
token are dealt over several tasks, each with its copy of the token's rules.

Long lists of sites come as a table, see :func:`site_rule_table`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs that match ``pattern`` and hold all ``tokens``; the longest rule that matches wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host with all its subdomains, where the path starts with ``path``.

    ``path`` should begin and end with a slash, so that its names are whole tokens.
    """
    tokens = tuple(re.findall("[a-z0-9]+", f"{host}{path}".lower()))
    return UrlRule(f"{host}{path}", verdict, rf"^(?:[^/]*\.)?{re.escape(host)}\n{re.escape(path)}", tokens)


def word_rule(verdict: str, *words: str) -> UrlRule:
    """A rule for URLs with ``words`` next to each other in host or path, whatever signs stand between them."""
    between = "[^A-Za-z0-9]+"
    return UrlRule("-".join(words), verdict, f"(?i)(?<![a-z0-9]){between.join(words)}(?![a-z0-9])", words)


#: Names of sites and folders that carry no text worth reading.
UNWANTED_WORDS = (
    word_rule("block", "cheap", "pills"),
    word_rule("block", "casino"),
    word_rule("block", "porn"),
    word_rule("block", "xxx"),
    word_rule("block", "payday", "loans"),
    word_rule("block", "doubleclick"),
    word_rule("block", "wp", "login"),
)


#: Tasks that the URLs of one token are dealt over.
DEALT_OVER = 32


def rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Rules as a table: rule, verdict, pattern, tokens."""
    rows = [(r.name, r.verdict, r.pattern, list(r.tokens)) for r in rules]
    return spark.createDataFrame(rows, "rule string, verdict string, pattern string, tokens array<string>")


def site_rule_table(sites: DataFrame) -> DataFrame:
    """Rules for the sites and folders of a table (rule, verdict), where a rule reads ``host/`` or ``host/path/``.

    This is :func:`site_rule` for lists of any length. The whole tokens that a
    URL must hold are read off the rule; a last name without a slash behind it
    may go on in the URL, so it is none. Null rules are left out, and of
    repeated ones the greatest verdict counts.
    """
    sites = sites.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    host = F.lower(F.substring_index("rule", "/", 1))
    path = F.when(F.contains("rule", F.lit("/")), F.expr("substring(rule, instr(rule, '/'))")).otherwise("/")
    quoted = [F.regexp_replace(part, "([^A-Za-z0-9])", r"\\$1") for part in (host, path)]
    whole = F.concat(host, F.regexp_replace(path, "[A-Za-z0-9]+$", ""))
    return sites.select(
        "rule",
        "verdict",
        F.concat(F.lit(r"^(?:[^/]*\.)?"), quoted[0], F.lit("\n"), quoted[1]).alias("pattern"),
        F.array_remove(F.split(F.lower(whole), "[^a-z0-9]+"), "").alias("tokens"),
    )


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that matches each distinct (host, path): host, path, rule, verdict.

    Rules without a token are tried on every URL.
    """
    every = F.array(F.lit(""))
    words = F.split(F.lower(F.concat_ws("/", "host", "path")), "[^a-z0-9]+")
    deal = F.pmod(F.xxhash64("host", "path"), F.lit(DEALT_OVER)).cast("int").alias("deal")
    tokens = urls.select("host", "path", deal, F.explode(F.array_union(every, words)).alias("token"))
    literals = rules.select("rule", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(every)).alias("token"))
    times = tokens.groupBy("token").agg(F.count("*").alias("times"))
    filed = literals.join(times, "token").groupBy("rule").agg(F.min_by("token", F.struct("times", "token")).alias("token"))
    index = filed.join(rules.drop("tokens"), "rule").withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALT_OVER - 1))))
    return (
        tokens.join(index, ["token", "deal"])
        .where(F.expr("concat(host, '\n', path) RLIKE pattern"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def judge_urls(
    pages: DataFrame,
    site_rules: DataFrame | list[UrlRule],
    word_rules: DataFrame | Sequence[UrlRule] = UNWANTED_WORDS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Allow or block every URL by lists or tables of rules; one row per input row.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (the longest site rule
    that fits, else null), ``word_rule`` (the longest word rule, else null) and
    ``verdict``. A site rule decides before a word rule; without either the URL
    is allowed. A null URL, or one without ``://``, has an empty host and path,
    so no site rule fits it. Other columns are not read, whatever their names.
    """
    rows = pages.select(F.col(id_col).alias("id"), host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    urls = rows.select("host", "path").distinct()
    by_site, by_word = (
        matching_rules(urls, rules if isinstance(rules, DataFrame) else rule_table(pages.sparkSession, rules)) for rules in (site_rules, word_rules)
    )
    by_site = by_site.withColumnsRenamed({"verdict": "site_verdict"})
    by_word = by_word.withColumnsRenamed({"rule": "word_rule", "verdict": "word_verdict"})
    return (
        rows.join(by_site, ["host", "path"], "left")
        .join(by_word, ["host", "path"], "left")
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            "rule",
            F.coalesce("site_verdict", "word_verdict", F.lit("allow")).alias("verdict"),
            "word_rule",
        )
    )

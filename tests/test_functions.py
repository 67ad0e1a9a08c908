"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from issuelake.functions import (
    linked_issue_number,
    minutes_between,
    parse_instant,
    percentage,
    pr_number_from_url,
    repo_from_repository_url,
    repo_from_resource_url,
    round_ratio,
)


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_parse_instant_accepts_iso_forms_and_rejects_the_rest(spark):
    values = [
        "2024-03-02T08:15:00Z",
        "2024-03-02T08:15:00.000Z",
        "2024-03-02T08:15:00+00:00",
        "2024-03-02T10:15:00+02:00",
        "2024-01-01T01:00:00.5+02:00",
        "",
        "0000-00-00T00:00:00Z",
        "junk",
        "2024-03-02",
        None,
    ]
    got = [r[0] for r in _one_col(spark, values).select(parse_instant("v")).collect()]
    eight = dt.datetime(2024, 3, 2, 8, 15)
    assert got[:4] == [eight, eight, eight, eight]
    assert got[4] == dt.datetime(2023, 12, 31, 23, 0, 0, 500000)
    assert got[5:] == [None] * 5


def test_repository_names_from_urls(spark):
    rows = [
        ("https://api.forge.example/repos/acme/api", "https://api.forge.example/repos/acme/api/pulls/3"),
        ("https://api.forge.example/repos/myrepos/x", "https://api.forge.example/repos/myrepos/x/pulls/31"),
        ("a b", "a b"),
        ("https://api.forge.example/users/acme", "https://api.forge.example/repos/acme"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "repo string, pr string")
    got = df.select(repo_from_repository_url("repo"), repo_from_resource_url("pr"), pr_number_from_url("pr")).collect()
    assert [tuple(r) for r in got] == [
        ("acme/api", "acme/api", 3),
        ("myrepos/x", "myrepos/x", 31),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_closing_keywords(spark):
    bodies = [
        "Fixes #12",
        "CLOSED  #7 and resolves #8",
        "prefix #3",
        "fixes: #4",
        "fixes#5",
        "fixes acme/api#9",
        "fixes #123456789012345678901",
        "",
        None,
        "Resolved\t#44",
        "see #2, then close #9",
    ]
    df = _one_col(spark, bodies)
    got = df.select(linked_issue_number("v"), linked_issue_number("v", strict=True)).collect()
    loose = [r[0] for r in got]
    strict = [r[1] for r in got]
    assert loose == [12, 7, 3, None, None, None, None, None, None, 44, 9]
    assert strict == [12, 7, None, None, None, None, None, None, None, 44, 9]


def test_rounding_is_exact_half_up(spark):
    df = spark.createDataFrame([(1005, 1000), (1, 3), (2, 3), (-1005, 1000), (5, 0), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [1.01, 0.33, 0.67, -1.01, None, 0.13]
    pct = [r[0] for r in df.select(percentage(F.col("n"), F.col("d"))).collect()]
    assert pct[:3] == [100.5, 33.33, 66.67]


def test_minutes_between(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 1, 40)),
            (dt.datetime(2024, 1, 1, 0, 1, 0), dt.datetime(2024, 1, 1, 0, 0, 0)),
            (dt.datetime(2024, 1, 1), None),
        ],
        "a timestamp, b timestamp",
    )
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [1.67, -1.0, None]


def test_ratios_are_exact_at_any_size(spark):
    rows = [(2_410_476_411_152_841, 607_488_273 * 3600, 1102.21), (6 * 10**16, 5 * 10**10 * 3600, 333.33), (-1, 200, -0.01), (1, 0, None)]
    df = spark.createDataFrame(rows, "n long, d long, want double")
    assert [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()] == [r[2] for r in rows]


def test_every_iso_form_of_an_instant_is_read(spark):
    same = ["2024-03-02T08:15:00Z", "2024-03-02T10:15:00+0200", "2024-03-02T10:15+02", "20240302T081500Z", "20240302T0815Z", "20240302T081500.000+00:00"]
    df = spark.createDataFrame([(t,) for t in [*same, "2024-13-02T08:15:00Z", "2024-03-02", ""]], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_instant("t"))).collect()]
    assert got == [1709367300] * len(same) + [None] * 3

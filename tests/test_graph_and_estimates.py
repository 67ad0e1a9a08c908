"""Reference clusters against a brute-force union-find; estimates within their stated error."""

from __future__ import annotations

from builders import issue, issues_df, pr, prs_df

from issuelake import jobs
from issuelake.operators.graph import connected_components
from issuelake.plans import analysis, silver


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g}


def test_connected_components_match_union_find(spark):
    edges = [("r", 1, 2), ("r", 2, 3), ("r", 7, 6), ("r", 10, 10), ("s", 1, 5), ("r", 3, 1)]
    nodes = [("r", n) for n in (1, 2, 3, 6, 7, 10, 11)] + [("s", 1), ("s", 5)]
    got = connected_components(
        spark.createDataFrame(nodes, "g string, n long"),
        spark.createDataFrame(edges, "g string, src long, dst long"),
        "g",
        "n",
    ).collect()
    labels = {(r.g, r.n): r.component for r in got}
    assert labels[("r", 3)] == 1 and labels[("r", 7)] == 6 and labels[("r", 10)] == 10 and labels[("s", 5)] == 1


def test_reference_components_on_bodies(spark):
    prs = prs_df(
        spark,
        [
            pr("2024-03-02", 10, body="Fixes #1, see also #2 and foo#3 and a/#4"),
            pr("2024-03-02", 11, body="relates to #10"),
            pr("2024-03-02", 20, body="#999 unknown and #21"),
            pr("2024-03-02", 30, repo="acme/web", body="#1"),
        ],
    )
    iss = issues_df(spark, [issue("2024-03-02", n) for n in (1, 2, 3, 4, 21)] + [issue("2024-03-02", 1, repo="acme/web")])
    sp, si = silver.silver_pull_requests(prs), silver.silver_issues(iss)
    got = {(r.repo_name, r.number): (r.component_min_number, r.component_size)
           for r in analysis.reference_components(silver.current_pull_requests(sp), analysis.known_numbers(sp, si)).collect()}
    nodes = [("acme/api", n) for n in (1, 2, 3, 4, 10, 11, 20, 21)] + [("acme/web", n) for n in (1, 30)]
    edges = [(("acme/api", 10), ("acme/api", 1)), (("acme/api", 10), ("acme/api", 2)),
             (("acme/api", 11), ("acme/api", 10)), (("acme/api", 20), ("acme/api", 21)),
             (("acme/web", 30), ("acme/web", 1))]
    brute = {k: (v[0][1], v[1]) for k, v in _brute_components(nodes, edges).items()}
    assert got == brute


def test_estimates_within_stated_error(spark, sf001):
    exact = {(r.label_id, r.label_name): r.nb_pull_requests for r in jobs.build_label_metrics(spark, sf001).collect()}
    est = {(r.label_id, r.label_name): r.nb_pull_requests_estimate
           for r in jobs.approx_distinct_prs_per_label(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= (1 if v < 20 else 0.05 * v)
    authors = jobs.approx_distinct_authors(spark, sf001).collect()
    raw = jobs.tables.pr_exports(spark, sf001)
    from pyspark.sql import functions as F

    from issuelake.functions import repo_from_resource_url

    truth = {
        r[0]: (r[1], r[2])
        for r in raw.select(repo_from_resource_url("url").alias("repo"), F.col("user.login").alias("login"))
        .where("repo IS NOT NULL AND login IS NOT NULL")
        .groupBy("repo")
        .agg(F.count(F.lit(1)), F.count_distinct("login"))
        .collect()
    }
    for r in authors:
        records, distinct = truth[r.repo_name]
        assert r.records == records
        assert abs(r.authors_estimate - distinct) <= (1 if distinct < 20 else 0.05 * distinct)
    exact_p = {r.repo_name: r for r in jobs.lead_time_percentiles(spark, sf001).collect()}
    values = {}
    for r in jobs.pr_metrics(spark, sf001).where("pull_request_lead_time_mins IS NOT NULL").collect():
        values.setdefault(r.repo_name, []).append(r.pull_request_lead_time_mins / 60)
    for r in jobs.approx_lead_time_quantiles(spark, sf001).collect():
        xs = sorted(values[r.repo_name])
        assert r.closed_prs == exact_p[r.repo_name].closed_prs == len(xs)
        for p, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - v) < 1e-9]
            # Within 0.01 of p, or within one rank step when the group is too small for 0.01.
            tol = max(0.01, 1 / len(xs)) + 1e-9
            ok = any(min(abs(k / len(xs) - p), abs((k - 1) / len(xs) - p)) <= tol for k in ranks)
            assert ok, (r.repo_name, p, v, ranks, len(xs))


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 1000).selectExpr("'r' AS repo", "id AS src", "id + 1 AS dst")
    nodes = spark.range(1, 1003).selectExpr("'r' AS repo", "id AS number")
    sizes = connected_components(nodes, chain, "repo", "number").groupBy("component").count().collect()
    assert sorted(map(tuple, sizes)) == [(1, 1000), (1001, 1), (1002, 1)]


def test_components_are_never_broadcast(spark):
    nodes = spark.createDataFrame([("acme/api", n) for n in range(5)], "repo_name string, number long")
    edges = spark.createDataFrame([("acme/api", 1, 2), ("acme/api", 2, 4)], "repo_name string, src long, dst long")
    found = connected_components(nodes, edges, "repo_name", "number")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.number: r.component for r in found.collect()} == {0: 0, 1: 1, 2: 1, 3: 3, 4: 1}

"""Review latency and author retention on hand-written rows."""

from __future__ import annotations

import random
import re

from builders import pr, prs_df

from issuelake.plans import analysis, people, silver

REVIEWS = "id long, pull_request_id long, user struct<id: long>, submitted_at string, state string"
URL = "https://api.forge.example/repos/acme/api/pulls/1"


def test_first_review_by_someone_else_counts(spark):
    current = spark.sql(
        "SELECT id, 'acme/api' AS repo_name, timestamp'2024-03-01 00:00:00Z' AS created_at FROM VALUES (1), (2), (3), (4) AS t(id)"
    )
    raw = spark.createDataFrame([(i, (i * 10,)) for i in range(1, 5)], "id long, user struct<id: long>")
    reviews = [
        (1, (10,), "2024-03-01T01:00:00Z"), (1, (99,), "2024-03-01T04:00:00Z"), (1, (98,), "2024-03-01T02:00:00Z"),
        (2, None, "2024-03-01T05:00:00Z"), (3, (99,), None), (4, (99,), "2024-02-29T23:00:00Z"), (77, (1,), "2024-03-01T05:00:00Z"),
    ]
    rows = people.pr_review_latency(
        current, raw, spark.createDataFrame(reviews, "pull_request_id long, user struct<id: long>, submitted_at string")
    ).collect()
    assert [tuple(r) for r in rows] == [("acme/api", 4, 3, 2.0, 2.0)]


def test_months_without_activity_are_listed(spark):
    made = [(1, "2023-12-05"), (2, "2023-12-06"), (1, "2024-02-01"), (1, "2024-02-01"), (3, "2024-02-09"), (None, "2024-06-09")]
    raw = spark.createDataFrame([(URL, (i,), f"{d}T00:00:00Z") for i, d in made], "url string, user struct<id: long>, created_at string")
    got = sorted(tuple(r) for r in people.contributor_retention(raw).collect())
    assert got == [
        ("acme/api", "2023-12", 0, 2, 2, 1.0), ("acme/api", "2023-12", 1, 2, 0, 0.0), ("acme/api", "2023-12", 2, 2, 1, 0.5),
        ("acme/api", "2024-02", 0, 1, 1, 1.0),
    ]


def test_suggested_reviewers_know_the_labels(spark):
    labels = {1: [(1, "bug")], 2: [(1, "Bug"), (2, "docs")], 3: [(2, "docs")], 4: None}
    raw = prs_df(spark, [pr("2024-03-01", n, labels=of, state="open" if n in (1, 4) else "closed") for n, of in labels.items()] + [pr("2024-03-01", 9, repo="acme/web")])
    # Reviewer 20 saw both labelled ones, 21 the documentation twice, 22 the bug in question, 7 is the author of all.
    given = [(2, 20), (3, 20), (3, 21), (3, 21), (1, 22), (2, 22), (4, 23), (2, 7), (3, None), (9, 30)]
    reviews = spark.createDataFrame([(i, 1_000_000 + n, (who,), "2024-03-02T09:00:00Z", "COMMENTED") for i, (n, who) in enumerate(given)], REVIEWS)
    current = silver.current_pull_requests(silver.silver_pull_requests(raw))
    found = people.suggest_reviewers(current, raw, reviews).collect()
    assert sorted((r.number, r["rank"], r.reviewer_id, r.similar_prs, r.reviewed_prs) for r in found) == [
        (1, 1, 20, 1, 2), (1, 2, 21, 0, 1), (1, 3, 23, 0, 1), (4, 1, 20, 0, 2), (4, 2, 22, 0, 2), (4, 3, 21, 0, 1),
    ]


def test_reviewers_are_ranked_only_as_far_as_needed(spark):
    draw = random.Random(4)
    labels = {n: draw.sample(range(1, 7), draw.randrange(3)) for n in range(1, 41)}
    raw = prs_df(spark, [pr("2024-03-01", n, labels=[(i, "x") for i in of], state="open" if n % 2 else "closed") for n, of in labels.items()])
    seen = {(draw.randrange(1, 41), int(100 + 25 * draw.random() ** 2)) for _ in range(150)}
    reviews = spark.createDataFrame([(i, 1_000_000 + n, (who,), "2024-03-02T09:00:00Z", "COMMENTED") for i, (n, who) in enumerate(sorted(seen))], REVIEWS)
    found = people.suggest_reviewers(silver.current_pull_requests(silver.silver_pull_requests(raw)), raw, reviews)
    want = []
    for n in range(1, 41, 2):
        of = {who: [m for m, w in seen if w == who] for _, who in seen if (n, who) not in seen}
        best = sorted((-sum(bool({*labels[n]} & {*labels[m]}) for m in ms), -len(ms), who) for who, ms in of.items())[:3]
        want += [(n, i, who, -similar, -reviewed) for i, (similar, reviewed, who) in enumerate(best, 1)]
    assert sorted((r.number, r["rank"], r.reviewer_id, r.similar_prs, r.reviewed_prs) for r in found.collect()) == want
    # Joining by repository alone would pair all of its labels with all of its people.
    assert not re.search(r"Join \[repo_name#\d+\], \[repo_name#\d+\]", found._jdf.queryExecution().executedPlan().toString())


def test_stages_add_up_and_end_with_the_merge(spark):
    merged = {"created_at": "2024-03-01T10:00:00Z", "merged_at": "2024-03-02T10:00:00Z", "state": "closed"}
    raw = prs_df(spark, [pr("2024-03-02", 1, **merged), pr("2024-03-02", 2, **merged), pr("2024-03-02", 3)])
    given = [(1, "commented", "01T12"), (1, "approved", "01T16"), (1, "APPROVED", "01T20"), (2, "APPROVED", "02T11"), (3, "APPROVED", "01T11")]
    reviews = spark.createDataFrame([(i, 1_000_000 + n, (20,), f"2024-03-{at}:00:00Z", state) for i, (n, state, at) in enumerate(given)], REVIEWS)
    current = silver.current_pull_requests(silver.silver_pull_requests(raw))
    assert [tuple(r) for r in people.pr_cycle_time_stages(current, raw, reviews).collect()] == [("acme/api", "2024-03", 2, 1, 2.0, 4.0, 18.0, 24.0)]


def test_few_people_made_half_of_the_merges(spark):
    rows = [(1, "User"), (1, "User"), (2, None), (3, "User"), (4, "User"), (9, "Bot"), (9, "Bot"), (None, "User")]
    current = spark.createDataFrame([("acme/api", who, "2024-03-02") for who in rows] + [("acme/web", (1, "User"), None)], "repo_name string, user struct<id: long, type: string>, merged_at string")
    assert [tuple(r) for r in people.contributor_absence_factor(current).collect()] == [("acme/api", 5, 4, 2)]


def test_release_notes_list_merged_titles(spark):
    merged = {"merged_at": "2024-03-02T10:00:00Z", "milestone": (1, "9.5")}
    rows = [pr("2024-03-02", 12, title="Two\r\nlines", body="Fixes #3", **merged), pr("2024-03-02", 2, title="First", body="prefix #4", **merged), pr("2024-03-02", 3, milestone=(1, "9.5"))]
    found = analysis.milestone_release_notes(silver.current_pull_requests(silver.silver_pull_requests(prs_df(spark, rows)))).collect()
    assert [tuple(r) for r in found] == [("acme/api", 1, "9.5", 2, "- First (#2)\n- Two lines (#12), closes #3")]

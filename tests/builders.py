"""Raw export rows built for tests, in the shape of the bronze export tables."""

from __future__ import annotations

import datetime as dt

PR_SCHEMA = (
    "export_day date, export_file string, id bigint, node_id string, number bigint, state string, "
    "title string, body string, user struct<login:string,id:bigint,type:string>, url string, "
    "created_at string, updated_at string, closed_at string, merged_at string, "
    "labels array<struct<default:boolean,id:bigint,name:string>>, milestone struct<number:bigint,title:string>, "
    "draft boolean, merged boolean, mergeable_state string, additions bigint, deletions bigint, "
    "changed_files bigint, commits bigint, comments bigint, head struct<ref:string,sha:string>, "
    "base struct<ref:string,sha:string>, merge_commit_sha string"
)
ISSUE_SCHEMA = (
    "export_day date, export_file string, id bigint, node_id string, number bigint, title string, body string, "
    "user struct<login:string,id:bigint,type:string>, state string, state_reason string, repository_url string, "
    "created_at string, updated_at string, closed_at string, pull_request struct<url:string,merged_at:string>, "
    "milestone struct<number:bigint,title:string>, labels array<struct<default:boolean,id:bigint,name:string>>, "
    "comments bigint"
)
API = "https://api.forge.example/repos"


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def pr(
    export_day: str,
    number: int,
    repo: str = "acme/api",
    id: int | None = None,
    state: str = "open",
    title: str | None = "A change",
    body: str | None = None,
    created_at: str | None = "2024-03-01T10:00:00Z",
    updated_at: str | None = "2024-03-01T10:00:00Z",
    closed_at: str | None = None,
    merged_at: str | None = None,
    labels: list[tuple[int, str]] | None = None,
    milestone: tuple[int, str] | None = None,
    additions: int | None = 10,
    deletions: int | None = 2,
    draft: bool | None = False,
    login: str = "dev",
    user_type: str = "User",
    url: str | None = "",
    mergeable_state: str | None = "clean",
    export_file: str | None = None,
    no_id: bool = False,
):
    """One raw pull-request export row as a tuple in PR_SCHEMA order."""
    pr_url = f"{API}/{repo}/pulls/{number}" if url == "" else url
    return (
        day(export_day),
        export_file or f"pull_requests_{export_day}_001.json",
        None if no_id else (id if id is not None else 1_000_000 + number),
        "node",
        number,
        state,
        title,
        body,
        (login, 7, user_type),
        pr_url,
        created_at,
        updated_at,
        closed_at,
        merged_at,
        None if labels is None else [(i < 3, i, n) for i, n in labels],
        None if milestone is None else milestone,
        draft,
        merged_at is not None,
        mergeable_state,
        additions,
        deletions,
        1,
        1,
        0,
        ("feature", "abc"),
        ("main", "def"),
        None,
    )


def issue(
    export_day: str,
    number: int,
    repo: str = "acme/api",
    id: int | None = None,
    state: str = "open",
    state_reason: str | None = None,
    title: str | None = "An issue",
    created_at: str | None = "2024-03-01T09:00:00Z",
    updated_at: str | None = "2024-03-01T09:00:00Z",
    closed_at: str | None = None,
    pr_number: int | None = None,
    pr_merged_at: str | None = None,
    labels: list[tuple[int, str]] | None = None,
):
    """One raw issue export row as a tuple in ISSUE_SCHEMA order."""
    pull_request = None if pr_number is None else (f"{API}/{repo}/pulls/{pr_number}", pr_merged_at)
    return (
        day(export_day),
        f"issues_{export_day}_001.json",
        id if id is not None else 2_000_000 + number,
        "node",
        number,
        title,
        "body",
        ("dev", 7, "User"),
        state,
        state_reason,
        f"{API}/{repo}",
        created_at,
        updated_at,
        closed_at,
        pull_request,
        None,
        None if labels is None else [(i < 3, i, n) for i, n in labels],
        0,
    )


def prs_df(spark, rows):
    return spark.createDataFrame(rows, PR_SCHEMA)


def issues_df(spark, rows):
    return spark.createDataFrame(rows, ISSUE_SCHEMA)

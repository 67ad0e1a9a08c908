"""The same queries written as DuckDB SQL over the raw export tables.

Each constant states, independently of the Spark plans, what one query
returns; the tests run both over the same tables and compare the rows. The
tables are registered as views under their own names (pr_exports,
issue_exports). The shared common table expressions restate the silver
rules: ISO-8601 instants, repository from URL, closing keywords, quarantine
and one version per key and day.
"""

from __future__ import annotations

# ISO-8601 instant with 'Z' or an offset, as accepted by the loads.
_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"


def _instant(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_ISO}') THEN timezone('UTC', try_cast({c} AS TIMESTAMPTZ)) END"


def _path(c: str) -> str:
    return f"regexp_extract({c}, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1)"


_KEYWORDS = "fix|fixes|fixed|close|closes|closed|resolve|resolves|resolved"


def _linked(body: str) -> str:
    return (
        f"try_cast(nullif(regexp_extract(lower({body}), '({_KEYWORDS})\\s+#([0-9]+)', 2), '') AS BIGINT)"
    )


def _linked_strict(body: str) -> str:
    return (
        f"try_cast(nullif(regexp_extract(lower({body}), "
        f"'(^|[^\\p{{L}}\\p{{Nd}}_])({_KEYWORDS})\\s+#([0-9]+)', 3), '') AS BIGINT)"
    )


def _secs(c: str) -> str:
    return f"CAST(floor(epoch({c})) AS BIGINT)"


# Content columns that order rows tying on key, update time and id.
_PR_TIES = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "additions",
        "deletions",
        "title",
        "state",
        "mergeable_state",
        "draft",
        "merged",
        "closed_at",
        "merged_at",
        "milestone_number",
        "milestone_title",
        "created_at",
    ]
)

_ISSUE_TIES = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["pull_request_number", "pull_request_merged_at", "title", "state", "state_reason", "closed_at", "created_at"]
)

#: The metrics of a pull request p and its issue record i.
_METRICS = f"""p.id AS pull_requests_id, p.repo_name, p.title AS pull_request_title,
    p.created_at AS pull_request_created_at, i.id AS issue_id, i.number AS issue_number,
    p.number AS pull_request_number, i.created_at AS issue_created_at, p.merged_at AS pull_request_merged_at,
    p.state AS pull_request_state, i.state AS issue_state, p.milestone_number, p.milestone_title,
    p.additions AS lines_additions, p.deletions AS lines_deletions,
    CAST(p.additions + p.deletions AS INTEGER) AS total_lines_changed,
    round(({_secs('p.closed_at')} - {_secs('p.created_at')}) / 60.0, 2) AS pull_request_lead_time_mins,
    round(({_secs('p.merged_at')} - {_secs('i.created_at')}) / 60.0, 2) AS merge_interval,
    p.updated_at"""

PARSED_CTES = f"""
pr_parsed AS (
  SELECT export_day, export_file, id, number,
    nullif(regexp_extract({_path('url')}, '^/repos/([^/]+/[^/]+)(/|$)', 1), '') AS repo_name,
    state, title, body, "user" AS author,
    {_instant('created_at')} AS created_at, {_instant('updated_at')} AS updated_at,
    {_instant('closed_at')} AS closed_at, {_instant('merged_at')} AS merged_at,
    created_at AS raw_created_at, updated_at AS raw_updated_at,
    labels, milestone.number AS milestone_number, milestone.title AS milestone_title,
    draft, merged, mergeable_state, additions, deletions,
    {_linked('body')} AS linked_issue_number_in_comments
  FROM pr_exports
),
iss_parsed AS (
  SELECT export_day, export_file, number, id, title, body,
    nullif(regexp_extract({_path('repository_url')}, '^/repos/([^/]+/[^/]+)/?$', 1), '') AS repo_name,
    milestone, labels,
    try_cast(nullif(regexp_extract({_path('pull_request.url')}, '/pulls/([0-9]+)$', 1), '') AS BIGINT)
      AS pull_request_number,
    {_instant('pull_request.merged_at')} AS pull_request_merged_at,
    {_instant('created_at')} AS created_at, state, state_reason,
    {_instant('closed_at')} AS closed_at, {_instant('updated_at')} AS updated_at,
    created_at AS raw_created_at, updated_at AS raw_updated_at
  FROM issue_exports
),
pr_silver AS (
  SELECT id, CAST(number AS INTEGER) AS number, repo_name, state, title, body, created_at, updated_at,
    closed_at, merged_at, coalesce(to_json(labels), '{{}}') AS labels, milestone_number, milestone_title,
    draft, merged, mergeable_state, CAST(additions AS INTEGER) AS additions,
    CAST(deletions AS INTEGER) AS deletions, linked_issue_number_in_comments, export_day AS integrated_at
  FROM pr_parsed
  WHERE id IS NOT NULL AND number IS NOT NULL AND repo_name IS NOT NULL AND title IS NOT NULL
    AND state IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY export_day, repo_name, number
    ORDER BY updated_at DESC NULLS LAST, id DESC, {_PR_TIES}, export_file DESC NULLS LAST) = 1
),
iss_silver AS (
  SELECT CAST(number AS INTEGER) AS number, id, title, repo_name, coalesce(to_json(milestone), '{{}}') AS milestone,
    coalesce(to_json(labels), '{{}}') AS labels, pull_request_number, pull_request_merged_at, created_at, state,
    state_reason, closed_at, updated_at, export_day AS integrated_at
  FROM iss_parsed
  WHERE id IS NOT NULL AND number IS NOT NULL AND repo_name IS NOT NULL AND title IS NOT NULL
    AND state IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY export_day, repo_name, number
    ORDER BY updated_at DESC NULLS LAST, id DESC, {_ISSUE_TIES}, export_file DESC NULLS LAST) = 1
),
label_silver AS (
  SELECT id AS pull_requests_id, CAST(number AS INTEGER) AS pull_request_number,
    nullif(regexp_extract({_path('url')}, '^/repos/([^/]+/[^/]+)(/|$)', 1), '') AS repo_name,
    CAST(l.id AS VARCHAR) AS label_id, l.name AS label_name, l."default" AS label_default,
    export_day AS integrated_at
  FROM (SELECT *, unnest(labels) AS l FROM pr_exports)
),
labels_ok AS (
  SELECT * FROM label_silver
  WHERE pull_requests_id IS NOT NULL AND pull_request_number IS NOT NULL AND repo_name IS NOT NULL
    AND label_id IS NOT NULL AND label_name IS NOT NULL
),
pr_current AS (
  SELECT * FROM pr_silver
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, integrated_at DESC, {_PR_TIES}) = 1
),
iss_current AS (
  SELECT * FROM iss_silver
  QUALIFY row_number() OVER (
    PARTITION BY repo_name, number ORDER BY updated_at DESC NULLS LAST, integrated_at DESC, id DESC,
      {_ISSUE_TIES}) = 1
),
pr_issue_records AS (
  SELECT * FROM iss_silver WHERE pull_request_number IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY repo_name, pull_request_number
    ORDER BY updated_at DESC NULLS LAST, integrated_at DESC, id DESC, {_ISSUE_TIES}) = 1
),
metrics AS (
  SELECT {_METRICS}
  FROM pr_current p
  LEFT JOIN pr_issue_records i ON p.repo_name = i.repo_name AND CAST(p.number AS BIGINT) = i.pull_request_number
),
pr_raw_current AS (
  SELECT * FROM pr_parsed
  WHERE id IS NOT NULL AND repo_name IS NOT NULL AND number IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, export_day DESC, {_PR_TIES},
      export_file DESC NULLS LAST) = 1
),
both_raw AS (
  SELECT 'pull_requests' AS entity, export_day, export_file, id, number, repo_name, title, state, created_at,
    updated_at, closed_at, raw_created_at, raw_updated_at FROM pr_parsed
  UNION ALL
  SELECT 'issues', export_day, export_file, id, number, repo_name, title, state, created_at, updated_at,
    closed_at, raw_created_at, raw_updated_at FROM iss_parsed
)
"""


def _q(body: str) -> str:
    return f"WITH {PARSED_CTES.strip()}\n{body.strip()}\n"


def _pct(n: str, d: str) -> str:
    """100 * n / d rounded half up to 2 decimals, in whole numbers (n, d >= 0)."""
    return f"CAST((CAST({n} AS BIGINT) * 20000 + {d}) // (2 * {d}) AS DOUBLE) / 100"


LAST_DAY = "(SELECT max(export_day) FROM pr_exports)"

LOAD_PULL_REQUESTS_DAY_SQL = _q(f"SELECT * FROM pr_silver WHERE integrated_at = {LAST_DAY}")
LOAD_ISSUES_DAY_SQL = _q(f"SELECT * FROM iss_silver WHERE integrated_at = {LAST_DAY}")
LOAD_PR_LABELS_DAY_SQL = _q(f"SELECT * FROM labels_ok WHERE integrated_at = {LAST_DAY}")
SNAPSHOTS_ALL_DAYS_SQL = _q("SELECT * FROM pr_silver")
BUILD_PR_METRICS_SQL = _q("SELECT * FROM metrics")
METRICS_CHANGE_FEED_SQL = _q(
    f""", days AS (SELECT export_day AS day FROM pr_exports UNION SELECT export_day FROM issue_exports),
known_prs AS (
  SELECT * FROM days JOIN pr_silver ON integrated_at <= day
  QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY updated_at DESC NULLS LAST, integrated_at DESC, {_PR_TIES}) = 1
),
known_issues AS (
  SELECT * FROM days JOIN iss_silver ON integrated_at <= day WHERE pull_request_number IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY day, repo_name, pull_request_number
    ORDER BY updated_at DESC NULLS LAST, integrated_at DESC, id DESC, {_ISSUE_TIES}) = 1
),
known AS (
  SELECT p.day, {_METRICS}
  FROM known_prs p
  LEFT JOIN known_issues i ON p.day = i.day AND p.repo_name = i.repo_name AND CAST(p.number AS BIGINT) = i.pull_request_number
),
whole AS (SELECT *, row(*COLUMNS(* EXCLUDE day)) AS content FROM known),
compared AS (SELECT *, lag(content) OVER (PARTITION BY pull_requests_id ORDER BY day) AS before FROM whole)
SELECT day AS export_day, CASE WHEN before IS NULL THEN 'insert' ELSE 'update' END AS change_type,
  * EXCLUDE (day, content, before)
FROM compared WHERE content IS DISTINCT FROM before"""
)


def _lost(entity: str, table: str, field: str, raw: str, kept: str) -> str:
    return (
        f"SELECT '{entity}' AS entity, export_day, export_file, id, '{field}' AS field_name, CAST({raw} AS VARCHAR) AS raw_value "
        f"FROM {table} WHERE {raw} IS NOT NULL AND ({kept}) IS NULL"
    )


_ISSUE_TIMES = {"created_at": "created_at", "updated_at": "updated_at", "closed_at": "closed_at", "pull_request_merged_at": "pull_request.merged_at"}
LOST_FIELD_VALUES_SQL = "\nUNION ALL\n".join(
    [_lost("pull_requests", "pr_exports", c, c, _instant(c)) for c in ("created_at", "updated_at", "closed_at", "merged_at")]
    + [_lost("pull_requests", "pr_exports", c, c, f"TRY_CAST({c} AS INTEGER)") for c in ("number", "additions", "deletions")]
    + [_lost("issues", "issue_exports", name, c, _instant(c)) for name, c in _ISSUE_TIMES.items()]
    + [_lost("issues", "issue_exports", "number", "number", "TRY_CAST(number AS INTEGER)")]
)
BUILD_LABEL_METRICS_SQL = _q(
    f"""SELECT label_id, label_name, count(DISTINCT pull_request_number) AS nb_pull_requests,
      {LAST_DAY} AS integrated_at FROM labels_ok GROUP BY label_id, label_name"""
)
MERGE_CURRENT_PULL_REQUESTS_SQL = _q(
    """SELECT * FROM pr_silver QUALIFY row_number() OVER (
      PARTITION BY repo_name, number ORDER BY updated_at DESC NULLS LAST, integrated_at DESC, id DESC) = 1"""
)
MERGE_CURRENT_ISSUES_SQL = _q(
    """SELECT * FROM iss_silver QUALIFY row_number() OVER (
      PARTITION BY repo_name, number ORDER BY updated_at DESC NULLS LAST, integrated_at DESC, id DESC) = 1"""
)
BACKFILL_ROW_COUNTS_SQL = _q(
    """SELECT integrated_at, 'issues' AS table_name, count(*) AS row_count FROM iss_silver GROUP BY 1
    UNION ALL SELECT integrated_at, 'pull_requests', count(*) FROM pr_silver GROUP BY 1
    UNION ALL SELECT integrated_at, 'pull_requests_labels', count(*) FROM labels_ok GROUP BY 1"""
)

REPORT_OPEN_HOURS_SQL = _q(
    """SELECT CASE WHEN count(pull_request_lead_time_mins) > 0 THEN CAST(round(
      sum(CAST(round(pull_request_lead_time_mins * 100) AS BIGINT))
      / (count(pull_request_lead_time_mins) * 6000.0)) AS DOUBLE) END AS pull_requests_stay_open_hours
    FROM metrics"""
)
REPORT_ISSUE_TO_MERGE_HOURS_SQL = _q(
    """SELECT CASE WHEN count(merge_interval) > 0 THEN CAST(round(
      sum(CAST(round(merge_interval * 100) AS BIGINT)) / (count(merge_interval) * 6000.0)) AS DOUBLE) END
      AS issue_to_merge_hours
    FROM metrics"""
)
REPORT_LABEL_DISTRIBUTION_SQL = _q(
    f"""SELECT repo_name, label_name, count, {_pct('count', 'total')}
      AS distribution_percentage
    FROM (SELECT repo_name, label_name, count(pull_request_number) AS count,
      sum(count(pull_request_number)) OVER (PARTITION BY repo_name) AS total
      FROM labels_ok GROUP BY repo_name, label_name)"""
)


def _mean2(c: str) -> str:
    """Mean of a non-negative whole-number column rounded half up to 2 decimals."""
    return (
        f"CASE WHEN count({c}) > 0 THEN CAST((sum(CAST({c} AS BIGINT)) * 200 + count({c})) "
        f"// (2 * count({c})) AS DOUBLE) / 100 END"
    )


REPORT_MILESTONE_LINES_SQL = _q(
    f"""SELECT milestone_number, milestone_title, {_mean2('total_lines_changed')} AS avg_total_lines_changed,
      CAST(median(total_lines_changed) AS DOUBLE) AS median_total_lines_changed
    FROM metrics GROUP BY milestone_number, milestone_title"""
)
MILESTONE_LINES_BY_REPO_SQL = _q(
    f"""SELECT repo_name, milestone_number, milestone_title,
      {_mean2('total_lines_changed')} AS avg_total_lines_changed,
      CAST(median(total_lines_changed) AS DOUBLE) AS median_total_lines_changed
    FROM metrics GROUP BY repo_name, milestone_number, milestone_title"""
)

VALIDATE_REQUIRED_FIELDS_SQL = _q(
    """SELECT entity, export_day, field_name, missing_rows FROM (
      SELECT entity, export_day, 'id' AS field_name, count_if(id IS NULL) AS missing_rows FROM both_raw GROUP BY 1, 2
      UNION ALL SELECT entity, export_day, 'number', count_if(number IS NULL) FROM both_raw GROUP BY 1, 2
      UNION ALL SELECT entity, export_day, 'repo_name', count_if(repo_name IS NULL) FROM both_raw GROUP BY 1, 2
      UNION ALL SELECT entity, export_day, 'title', count_if(title IS NULL) FROM both_raw GROUP BY 1, 2
      UNION ALL SELECT entity, export_day, 'state', count_if(state IS NULL) FROM both_raw GROUP BY 1, 2
      UNION ALL SELECT entity, export_day, 'created_at', count_if(created_at IS NULL) FROM both_raw GROUP BY 1, 2
    ) WHERE missing_rows > 0"""
)
FIND_DUPLICATE_KEYS_SQL = _q(
    """SELECT entity, export_day, repo_name, number, count(*) AS records,
      count(DISTINCT raw_updated_at) AS versions
    FROM both_raw WHERE repo_name IS NOT NULL AND number IS NOT NULL
    GROUP BY entity, export_day, repo_name, number HAVING count(*) > 1"""
)
CHECK_EXPORT_DAY_BOUNDS_SQL = _q(
    f"""SELECT entity, export_day, export_file, id, number, 'future_update' AS rule FROM both_raw
      WHERE {_secs('updated_at')} >= (CAST(export_day - DATE '1970-01-01' AS BIGINT) + 1) * 86400
    UNION ALL SELECT entity, export_day, export_file, id, number, 'created_after_update' FROM both_raw
      WHERE created_at > updated_at
    UNION ALL SELECT entity, export_day, export_file, id, number, 'closed_before_created' FROM both_raw
      WHERE closed_at < created_at"""
)
QUARANTINE_BAD_RECORDS_SQL = _q(
    """SELECT entity, export_day, export_file, id, number, raw_created_at, reason FROM (
      SELECT *, CASE WHEN id IS NULL THEN 'missing_id' WHEN number IS NULL THEN 'missing_number'
        WHEN repo_name IS NULL THEN 'missing_repo_name' WHEN title IS NULL THEN 'missing_title'
        WHEN state IS NULL THEN 'missing_state' WHEN created_at IS NULL THEN 'bad_created_at' END AS reason
      FROM both_raw) WHERE reason IS NOT NULL"""
)
STATE_CONSISTENCY_VIOLATIONS_SQL = _q(
    """SELECT integrated_at, repo_name, number, 'closed_without_time' AS rule FROM pr_silver
      WHERE lower(state) = 'closed' AND closed_at IS NULL
    UNION ALL SELECT integrated_at, repo_name, number, 'open_with_close_time' FROM pr_silver
      WHERE lower(state) = 'open' AND closed_at IS NOT NULL
    UNION ALL SELECT integrated_at, repo_name, number, 'merged_without_time' FROM pr_silver
      WHERE merged IS TRUE AND merged_at IS NULL
    UNION ALL SELECT integrated_at, repo_name, number, 'merge_time_not_merged' FROM pr_silver
      WHERE merged_at IS NOT NULL AND merged IS NOT TRUE
    UNION ALL SELECT integrated_at, repo_name, number, 'merged_after_close' FROM pr_silver
      WHERE merged_at > closed_at"""
)
NEGATIVE_MERGE_INTERVALS_SQL = _q(
    """SELECT pull_requests_id, repo_name, pull_request_number, issue_created_at, pull_request_merged_at,
      merge_interval FROM metrics WHERE merge_interval < 0"""
)
EXACT_DUPLICATE_RECORDS_SQL = _q(
    """SELECT r.entity, r.export_day, r.records, d.distinct_records, r.records - d.distinct_records AS duplicate_records
    FROM (SELECT 'pull_requests' AS entity, export_day, count(*) AS records FROM pr_exports GROUP BY export_day
      UNION ALL SELECT 'issues', export_day, count(*) FROM issue_exports GROUP BY export_day) r
    JOIN (SELECT 'pull_requests' AS entity, export_day, count(*) AS distinct_records
        FROM (SELECT DISTINCT * FROM pr_exports) GROUP BY export_day
      UNION ALL SELECT 'issues', export_day, count(*) FROM (SELECT DISTINCT * FROM issue_exports) GROUP BY export_day) d
      ON r.entity = d.entity AND r.export_day IS NOT DISTINCT FROM d.export_day"""
)
LATE_STALE_RECORDS_SQL = _q(
    """SELECT entity, export_day, count(*) AS records,
      count_if(export_day > CAST(updated_at AS DATE)) AS late_records,
      count_if(coalesce(prev_max > updated_at, false)) AS stale_records
    FROM (SELECT *, max(updated_at) OVER (PARTITION BY entity, repo_name, number ORDER BY export_day
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prev_max
      FROM both_raw WHERE repo_name IS NOT NULL AND number IS NOT NULL AND updated_at IS NOT NULL)
    GROUP BY entity, export_day"""
)
LABEL_NAME_CONFLICTS_SQL = _q(
    """SELECT label_id, count(DISTINCT name) AS name_count, list_sort(list(DISTINCT name)) AS names
    FROM (SELECT l.id AS label_id, l.name AS name FROM (SELECT unnest(labels) AS l FROM pr_exports)
      UNION ALL SELECT l.id, l.name FROM (SELECT unnest(labels) AS l FROM issue_exports))
    WHERE label_id IS NOT NULL AND name IS NOT NULL
    GROUP BY label_id HAVING count(DISTINCT name) >= 2"""
)
EXTRACT_LINKED_ISSUES_SQL = _q(
    f"""SELECT id, repo_name, number, linked_issue_number_in_comments AS linked_issue_number,
      {_linked_strict('body')} AS linked_issue_number_strict FROM pr_current"""
)
LINK_PRS_TO_CLOSING_ISSUES_SQL = _q(
    f"""SELECT p.id AS pull_requests_id, p.repo_name, p.number AS pull_request_number,
      p.linked_issue_number_in_comments AS linked_issue_number, i.id AS issue_id, i.state AS issue_state,
      i.created_at AS issue_created_at, p.merged_at AS pull_request_merged_at,
      round(({_secs('p.merged_at')} - {_secs('i.created_at')}) / 60.0, 2) AS merge_interval
    FROM pr_current p LEFT JOIN iss_current i
      ON p.repo_name = i.repo_name AND p.linked_issue_number_in_comments = i.number
    WHERE p.linked_issue_number_in_comments IS NOT NULL"""
)
LABEL_DISTRIBUTION_CURRENT_SQL = _q(
    f"""SELECT repo_name, label_name, count,
      {_pct('count', 'total')} AS distribution_percentage
    FROM (SELECT repo_name, label_name, count(*) AS count, sum(count(*)) OVER (PARTITION BY repo_name) AS total
      FROM (SELECT repo_name, unnest(labels).name AS label_name FROM pr_raw_current)
      GROUP BY repo_name, label_name)"""
)
_CURRENT_LABEL_PAIRS = """(SELECT DISTINCT id, repo_name, created_at, closed_at, label_name
  FROM (SELECT id, repo_name, created_at, closed_at, unnest(labels).name AS label_name FROM pr_raw_current)
  WHERE label_name IS NOT NULL)"""
LABEL_USAGE_BY_MONTH_SQL = _q(
    f"""SELECT repo_name, label_name, strftime(created_at, '%Y-%m') AS month, count(DISTINCT id) AS prs
    FROM {_CURRENT_LABEL_PAIRS} WHERE created_at IS NOT NULL GROUP BY ALL"""
)


def _mean_hours2(start: str, end: str) -> str:
    secs = f"({_secs(end)} - {_secs(start)})"
    cond = f"{start} IS NOT NULL AND {end} IS NOT NULL"
    return (
        f"CASE WHEN count_if({cond}) > 0 THEN CAST((sum(CASE WHEN {cond} THEN {secs} END) * 200 "
        f"+ count_if({cond}) * 3600) // (2 * count_if({cond}) * 3600) AS DOUBLE) / 100 END"
    )


BOT_VS_HUMAN_LEAD_TIME_SQL = _q(
    f"""SELECT author.type AS author_type, count(*) AS prs,
      count_if(created_at IS NOT NULL AND closed_at IS NOT NULL) AS closed_prs,
      {_mean_hours2('created_at', 'closed_at')} AS mean_open_hours
    FROM pr_raw_current GROUP BY author.type"""
)
LABEL_LEAD_TIME_SQL = _q(
    f"""SELECT repo_name, label_name, count(*) AS prs,
      count_if(created_at IS NOT NULL AND closed_at IS NOT NULL) AS closed_prs,
      {_mean_hours2('created_at', 'closed_at')} AS mean_open_hours
    FROM {_CURRENT_LABEL_PAIRS} GROUP BY repo_name, label_name"""
)
LABEL_COOCCURRENCE_SQL = _q(
    f"""SELECT a.label_name AS label_a, b.label_name AS label_b, count(*) AS prs
    FROM {_CURRENT_LABEL_PAIRS} a JOIN {_CURRENT_LABEL_PAIRS} b ON a.id = b.id AND a.label_name < b.label_name
    GROUP BY 1, 2"""
)
TOP_LABELS_PER_REPO_SQL = _q(
    f"""SELECT repo_name, CAST(rank AS INTEGER) AS rank, label_name, prs FROM (
      SELECT repo_name, label_name, count(*) AS prs,
        row_number() OVER (PARTITION BY repo_name ORDER BY count(*) DESC, label_name) AS rank
      FROM {_CURRENT_LABEL_PAIRS} GROUP BY repo_name, label_name) WHERE rank <= 3"""
)
TOP_AUTHORS_BY_REPO_SQL = _q(
    """SELECT repo_name, CAST(rank AS INTEGER) AS rank, author, prs FROM (
      SELECT repo_name, author.login AS author, count(*) AS prs,
        row_number() OVER (PARTITION BY repo_name ORDER BY count(*) DESC, author.login) AS rank
      FROM pr_raw_current WHERE author.login IS NOT NULL GROUP BY repo_name, author.login) WHERE rank <= 5"""
)
AUTHOR_MERGE_RATES_SQL = _q(
    """SELECT author.login AS author, count(*) AS prs, count(merged_at) AS merged_prs,
      count(merged_at) / count(*) AS merge_rate, count(DISTINCT repo_name) AS repositories
    FROM pr_raw_current WHERE author.login IS NOT NULL GROUP BY author.login"""
)
LEAD_TIME_BY_REPO_SQL = _q(
    """SELECT repo_name, count(*) AS prs, count(pull_request_lead_time_mins) AS closed_prs,
      avg(pull_request_lead_time_mins / 60) AS mean_open_hours,
      median(pull_request_lead_time_mins / 60) AS median_open_hours
    FROM metrics GROUP BY repo_name"""
)
LEAD_TIME_PERCENTILES_SQL = _q(
    """SELECT repo_name, count(*) AS closed_prs,
      quantile_cont(pull_request_lead_time_mins / 60, 0.5) AS p50_hours,
      quantile_cont(pull_request_lead_time_mins / 60, 0.9) AS p90_hours,
      quantile_cont(pull_request_lead_time_mins / 60, 0.99) AS p99_hours
    FROM metrics WHERE pull_request_lead_time_mins IS NOT NULL GROUP BY repo_name"""
)
MERGE_RATE_BY_REPO_MONTH_SQL = _q(
    """SELECT repo_name, strftime(pull_request_created_at, '%Y-%m') AS month, count(*) AS created,
      count(pull_request_merged_at) AS merged, count(pull_request_merged_at) / count(*) AS merge_rate
    FROM metrics WHERE pull_request_created_at IS NOT NULL GROUP BY ALL"""
)
WEEKLY_PR_THROUGHPUT_SQL = _q(
    """SELECT repo_name, week_start, count_if(kind = 'opened') AS opened, count_if(kind = 'merged') AS merged,
      count_if(kind = 'closed_unmerged') AS closed_unmerged
    FROM (SELECT repo_name, CAST(date_trunc('week', ts) AS DATE) AS week_start, kind FROM (
        SELECT repo_name, 'opened' AS kind, created_at AS ts FROM pr_current
        UNION ALL SELECT repo_name, 'merged', merged_at FROM pr_current
        UNION ALL SELECT repo_name, 'closed_unmerged', closed_at FROM pr_current WHERE merged_at IS NULL) e
      WHERE ts IS NOT NULL) w
    GROUP BY repo_name, week_start"""
)
STALE_OPEN_PRS_SQL = _q(
    f"""SELECT id, repo_name, number, title, updated_at,
      CAST(floor((as_of - {_secs('updated_at')}) / 86400) AS BIGINT) AS idle_days
    FROM (SELECT *, (CAST((SELECT max(export_day) FROM pr_exports) - DATE '1970-01-01' AS BIGINT) + 1) * 86400
        AS as_of FROM pr_current)
    WHERE lower(state) = 'open' AND updated_at IS NOT NULL AND as_of - {_secs('updated_at')} > 14 * 86400"""
)
PR_SIZE_BUCKETS_SQL = _q(
    """SELECT repo_name, CASE WHEN total_lines_changed IS NULL THEN 'unknown' WHEN total_lines_changed < 10 THEN 'XS'
      WHEN total_lines_changed < 50 THEN 'S' WHEN total_lines_changed < 250 THEN 'M'
      WHEN total_lines_changed < 1000 THEN 'L' ELSE 'XL' END AS size_bucket, count(*) AS prs
    FROM metrics GROUP BY ALL"""
)
MILESTONE_PROGRESS_SQL = _q(
    """SELECT repo_name, milestone_number,
      arg_max(milestone_title, (coalesce(epoch_us(updated_at), -4611686018427387904), id)) AS milestone_title,
      count(*) AS prs, count_if(lower(state) = 'open') AS open_prs, count(merged_at) AS merged_prs,
      count_if(lower(state) = 'closed' AND merged_at IS NULL) AS closed_unmerged_prs
    FROM pr_current WHERE milestone_number IS NOT NULL GROUP BY repo_name, milestone_number"""
)
ISSUE_CLOSE_REASONS_SQL = _q(
    f"""SELECT repo_name, state_reason, issues,
      {_pct('issues', 'total')} AS share_percentage
    FROM (SELECT repo_name, state_reason, count(*) AS issues,
      sum(count(*)) OVER (PARTITION BY repo_name) AS total
      FROM iss_current WHERE pull_request_number IS NULL AND lower(state) = 'closed'
      GROUP BY repo_name, state_reason)"""
)
ISSUE_TIME_TO_CLOSE_SQL = _q(
    f"""SELECT repo_name, count(*) AS closed_issues,
      avg(({_secs('closed_at')} - {_secs('created_at')}) / 3600.0) AS mean_close_hours,
      median(({_secs('closed_at')} - {_secs('created_at')}) / 3600.0) AS median_close_hours
    FROM iss_current WHERE pull_request_number IS NULL AND lower(state) = 'closed'
      AND created_at IS NOT NULL AND closed_at IS NOT NULL GROUP BY repo_name"""
)
ISSUES_WITHOUT_PR_SQL = _q(
    """SELECT i.repo_name, i.number, i.id, i.state, i.created_at FROM iss_current i
    WHERE i.pull_request_number IS NULL AND NOT EXISTS (
      SELECT 1 FROM pr_current p WHERE p.repo_name = i.repo_name AND p.linked_issue_number_in_comments = i.number)"""
)
PRS_WITHOUT_ISSUE_RECORD_SQL = _q(
    """SELECT pull_requests_id, repo_name, pull_request_number, pull_request_created_at FROM metrics
    WHERE issue_id IS NULL"""
)
DANGLING_ISSUE_REFERENCES_SQL = _q(
    """SELECT p.id, p.repo_name, p.number, p.linked_issue_number_in_comments AS linked_issue_number
    FROM pr_current p WHERE p.linked_issue_number_in_comments IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM (SELECT repo_name, number FROM pr_silver UNION SELECT repo_name, number FROM iss_silver) k
      WHERE k.repo_name = p.repo_name AND k.number = p.linked_issue_number_in_comments)"""
)
DRAFT_AND_MERGEABLE_MIX_SQL = _q(
    """SELECT repo_name, draft, mergeable_state, count(*) AS prs, count_if(lower(state) = 'open') AS open_prs
    FROM pr_current GROUP BY ALL"""
)
REPO_ACTIVITY_RANKING_SQL = _q(
    """SELECT repo_name, prs, merged_prs, plain_issues,
      CAST(dense_rank() OVER (ORDER BY prs DESC) AS INTEGER) AS activity_rank
    FROM (SELECT coalesce(m.repo_name, i.repo_name) AS repo_name, coalesce(m.prs, 0) AS prs,
        coalesce(m.merged_prs, 0) AS merged_prs, coalesce(i.plain_issues, 0) AS plain_issues
      FROM (SELECT repo_name, count(*) AS prs, count(pull_request_merged_at) AS merged_prs FROM metrics
        GROUP BY repo_name) m
      FULL OUTER JOIN (SELECT repo_name, count(*) AS plain_issues FROM iss_current
        WHERE pull_request_number IS NULL GROUP BY repo_name) i ON m.repo_name = i.repo_name)"""
)
REPO_MONTH_ROLLUP_SQL = _q(
    """SELECT CASE grouping(repo_name, month) WHEN 0 THEN 'repo_month' WHEN 1 THEN 'repo' ELSE 'total' END
      AS level, repo_name, month, count(*) AS created, count(pull_request_merged_at) AS merged
    FROM (SELECT *, strftime(pull_request_created_at, '%Y-%m') AS month FROM metrics
      WHERE pull_request_created_at IS NOT NULL)
    GROUP BY ROLLUP (repo_name, month)"""
)
ISSUE_LINK_COVERAGE_SQL = _q(
    """SELECT repo_name, count(*) AS merged_prs, count(linked_issue_number_in_comments) AS linked_prs,
      count(linked_issue_number_in_comments) / count(*) AS coverage
    FROM pr_current WHERE merged_at IS NOT NULL GROUP BY repo_name"""
)
MISSING_FROM_RECENT_EXPORTS_SQL = _q(
    """SELECT m.pull_requests_id, m.repo_name, m.pull_request_number, s.last_seen_day FROM metrics m
    LEFT JOIN (SELECT id, max(export_day) AS last_seen_day FROM pr_exports WHERE id IS NOT NULL GROUP BY id) s
      ON m.pull_requests_id = s.id
    WHERE lower(m.pull_request_state) = 'open' AND NOT coalesce(
      s.last_seen_day > (SELECT max(export_day) FROM pr_exports) - INTERVAL 7 DAY, false)"""
)
INGESTION_LATENCY_SQL = _q(
    """SELECT repo_name, export_day, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS versions FROM (
      SELECT id, updated_at, min(export_day) AS export_day, arg_min(repo_name, export_day) AS repo_name,
        min(export_day) - CAST(updated_at AS DATE) AS lag_days
      FROM pr_parsed WHERE repo_name IS NOT NULL AND updated_at IS NOT NULL AND id IS NOT NULL
      GROUP BY id, updated_at)
    GROUP BY ALL"""
)
PR_SIZE_OUTLIERS_SQL = _q(
    """SELECT s.pull_requests_id, s.repo_name, s.total_lines_changed,
      (s.total_lines_changed - med.m) / (1.4826 * mad.mad) AS robust_z
    FROM metrics s
    JOIN (SELECT repo_name, median(total_lines_changed) AS m FROM metrics WHERE total_lines_changed IS NOT NULL
      GROUP BY repo_name HAVING count(*) >= 5) med USING (repo_name)
    JOIN (SELECT x.repo_name, median(abs(x.total_lines_changed - y.m)) AS mad
      FROM metrics x JOIN (SELECT repo_name, median(total_lines_changed) AS m FROM metrics
        WHERE total_lines_changed IS NOT NULL GROUP BY repo_name) y USING (repo_name)
      WHERE x.total_lines_changed IS NOT NULL GROUP BY x.repo_name) mad USING (repo_name)
    WHERE s.total_lines_changed IS NOT NULL AND mad.mad > 0
      AND abs((s.total_lines_changed - med.m) / (1.4826 * mad.mad)) > 3.5"""
)
_VERSIONS = """(SELECT * FROM pr_silver WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY integrated_at DESC) = 1)"""
PR_STATE_HISTORY_SQL = _q(
    f"""SELECT id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
      state, merged, draft,
      lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current
    FROM (SELECT id, updated_at, lower(state) AS state, merged, draft,
        lag(lower(state)) OVER w AS ps, lag(merged) OVER w AS pm, lag(draft) OVER w AS pd,
        row_number() OVER w AS rn
      FROM {_VERSIONS} WINDOW w AS (PARTITION BY id ORDER BY updated_at))
    WHERE rn = 1 OR ps IS DISTINCT FROM state OR pm IS DISTINCT FROM merged OR pd IS DISTINCT FROM draft"""
)
REOPENED_PULL_REQUESTS_SQL = _q(
    f"""SELECT id, count(*) AS reopen_count, min(valid_from) AS first_reopened_at FROM (
      SELECT *, lag(state) OVER (PARTITION BY id ORDER BY valid_from) AS prev_state FROM (
        SELECT id, updated_at AS valid_from, state FROM (
          SELECT id, updated_at, lower(state) AS state, merged, draft,
            lag(lower(state)) OVER w AS ps, lag(merged) OVER w AS pm, lag(draft) OVER w AS pd,
            row_number() OVER w AS rn
          FROM {_VERSIONS} WINDOW w AS (PARTITION BY id ORDER BY updated_at))
        WHERE rn = 1 OR ps IS DISTINCT FROM state OR pm IS DISTINCT FROM merged OR pd IS DISTINCT FROM draft))
    WHERE prev_state = 'closed' AND state = 'open' GROUP BY id"""
)
LABEL_CHANGE_EVENTS_SQL = _q(
    f"""SELECT id, updated_at AS event_at, label_id, 'added' AS action FROM (
        SELECT id, updated_at, unnest(list_filter(cur, lambda x: NOT list_contains(coalesce(prev, []), x))) AS label_id
        FROM (SELECT id, updated_at, cur, lag(cur) OVER (PARTITION BY id ORDER BY updated_at) AS prev FROM (
          SELECT id, updated_at, list_distinct(list_filter(
            coalesce(list_transform(try_cast(labels AS STRUCT("default" BOOLEAN, id BIGINT, name VARCHAR)[]),
              lambda x: x.id), []), lambda x: x IS NOT NULL)) AS cur FROM {_VERSIONS})))
      UNION ALL
      SELECT id, updated_at, label_id, 'removed' FROM (
        SELECT id, updated_at, unnest(list_filter(coalesce(prev, []), lambda x: NOT list_contains(cur, x))) AS label_id
        FROM (SELECT id, updated_at, cur, lag(cur) OVER (PARTITION BY id ORDER BY updated_at) AS prev FROM (
          SELECT id, updated_at, list_distinct(list_filter(
            coalesce(list_transform(try_cast(labels AS STRUCT("default" BOOLEAN, id BIGINT, name VARCHAR)[]),
              lambda x: x.id), []), lambda x: x IS NOT NULL)) AS cur FROM {_VERSIONS})))"""
)
_AS_OF = """(SELECT d.export_day, v.id, arg_max(v.repo_name, (coalesce(epoch_us(v.updated_at), -4611686018427387904),
    v.integrated_at)) AS repo_name,
  arg_max(v.number, (coalesce(epoch_us(v.updated_at), -4611686018427387904), v.integrated_at)) AS number,
  arg_max(v.state, (coalesce(epoch_us(v.updated_at), -4611686018427387904), v.integrated_at)) AS state,
  arg_max(v.updated_at, (coalesce(epoch_us(v.updated_at), -4611686018427387904), v.integrated_at)) AS updated_at
  FROM (SELECT DISTINCT integrated_at AS export_day FROM pr_silver) d
  JOIN pr_silver v ON v.integrated_at <= d.export_day
  GROUP BY d.export_day, v.id)"""
OPEN_BACKLOG_BY_DAY_SQL = _q(
    f"""SELECT export_day, repo_name, count(*) AS open_prs FROM {_AS_OF}
    WHERE lower(state) = 'open' GROUP BY export_day, repo_name"""
)
DAILY_CHANGE_FEED_SQL = _q(
    f"""SELECT export_day, id, repo_name, number, CASE WHEN prev_day IS NULL THEN 'insert' ELSE 'update' END
      AS change_type, state, updated_at FROM (
      SELECT *, lag(updated_at) OVER w AS prev_updated, lag(export_day) OVER w AS prev_day
      FROM {_AS_OF} WINDOW w AS (PARTITION BY id ORDER BY export_day))
    WHERE prev_day IS NULL OR prev_updated IS DISTINCT FROM updated_at"""
)
LABEL_REJECTIONS_SQL = _q(
    """SELECT integrated_at, pull_requests_id, pull_request_number, repo_name, label_id, label_name,
      CASE WHEN pull_requests_id IS NULL THEN 'missing_pull_requests_id'
        WHEN pull_request_number IS NULL THEN 'missing_pull_request_number'
        WHEN repo_name IS NULL THEN 'missing_repo_name' WHEN label_id IS NULL THEN 'missing_label_id'
        WHEN label_name IS NULL THEN 'missing_label_name' WHEN integrated_at IS NULL THEN 'missing_integrated_at'
      END AS reason
    FROM label_silver
    WHERE pull_requests_id IS NULL OR pull_request_number IS NULL OR repo_name IS NULL OR label_id IS NULL
      OR label_name IS NULL OR integrated_at IS NULL"""
)

_DAY_COUNTS = """(SELECT entity, export_day, count(*) AS read_rows, count_if(bad) AS quarantined_rows,
    count(DISTINCT CASE WHEN NOT bad THEN (repo_name, number) END) AS stored_rows
  FROM (SELECT *, id IS NULL OR number IS NULL OR repo_name IS NULL OR title IS NULL OR state IS NULL
    OR created_at IS NULL AS bad FROM both_raw) GROUP BY ALL)"""
_AUDITED_DAYS = f"""(SELECT r.entity, r.export_day, coalesce(read_rows, 0) AS read_rows,
    coalesce(quarantined_rows, 0) AS quarantined_rows, coalesce(stored_rows, 0) AS stored_rows
  FROM (SELECT entity, CAST(unnest(generate_series(min(export_day), max(export_day), INTERVAL 1 DAY)) AS DATE) AS export_day
    FROM both_raw GROUP BY entity) r
  LEFT JOIN {_DAY_COUNTS} c ON r.entity = c.entity AND r.export_day = c.export_day)"""
AUDIT_DAILY_LOADS_SQL = _q(
    f"""SELECT entity, export_day, read_rows, quarantined_rows,
      read_rows - quarantined_rows - stored_rows AS superseded_rows, stored_rows, usual_rows,
      coalesce(read_rows < usual_rows / 2 OR read_rows > usual_rows * 2, false) AS suspicious
    FROM (SELECT a.*, (SELECT median(b.read_rows) FROM {_AUDITED_DAYS} b WHERE b.entity = a.entity
        AND b.export_day < a.export_day AND b.export_day >= a.export_day - INTERVAL 7 DAY) AS usual_rows
      FROM {_AUDITED_DAYS} a)"""
)
HEADLINE_METRICS_HISTORY_SQL = _q(
    f"""SELECT d.export_day, count(p.id) AS prs, count(p.lead) AS closed_prs, avg(p.lead / 60) AS stay_open_hours,
      count(wait) AS merged_prs, avg(wait / 60) AS issue_to_merge_hours
    FROM (SELECT export_day FROM pr_exports UNION SELECT export_day FROM issue_exports) d
    LEFT JOIN (
      SELECT p.*, round(({_secs('p.closed_at')} - {_secs('p.created_at')}) / 60.0, 2) AS lead,
        round(({_secs('p.merged_at')} - {_secs('i.created_at')}) / 60.0, 2) AS wait
      FROM (SELECT d.export_day, s.* FROM (SELECT export_day FROM pr_exports UNION SELECT export_day FROM issue_exports) d
          JOIN pr_silver s ON s.integrated_at <= d.export_day
          QUALIFY row_number() OVER (PARTITION BY d.export_day, id
            ORDER BY updated_at DESC NULLS LAST, integrated_at DESC, {_PR_TIES}) = 1) p
      LEFT JOIN (SELECT d.export_day, s.* FROM (SELECT export_day FROM pr_exports UNION SELECT export_day FROM issue_exports) d
          JOIN iss_silver s ON s.integrated_at <= d.export_day WHERE pull_request_number IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY d.export_day, repo_name, pull_request_number
            ORDER BY updated_at DESC NULLS LAST, integrated_at DESC, id DESC, {_ISSUE_TIES}) = 1) i
        ON i.export_day = p.export_day AND i.repo_name = p.repo_name AND i.pull_request_number = p.number
    ) p ON p.export_day = d.export_day
    GROUP BY d.export_day"""
)
MERGES_WITHOUT_APPROVAL_SQL = _q(
    f"""SELECT p.id, p.repo_name, p.number, p.merged_at, count(v.who) AS reviewers,
      count(*) FILTER (v.verdict = 'CHANGES_REQUESTED') AS changes_requested
    FROM pr_current p LEFT JOIN (
      SELECT pull_request_id, who, arg_max(upper(state), (submitted, id))
        FILTER (upper(state) IN ('APPROVED', 'CHANGES_REQUESTED', 'DISMISSED')) AS verdict
      FROM (SELECT r.*, {_instant('r.submitted_at')} AS submitted,
          coalesce('user ' || r."user".id, 'review ' || r.id) AS who FROM pr_reviews r) r
      JOIN (SELECT id AS pr_id, merged_at FROM pr_current) m ON m.pr_id = r.pull_request_id AND submitted <= m.merged_at
      WHERE NOT EXISTS (SELECT 1 FROM pr_exports a WHERE a.id = r.pull_request_id AND a."user".id = r."user".id)
      GROUP BY pull_request_id, who) v ON v.pull_request_id = p.id
    WHERE p.merged_at IS NOT NULL
    GROUP BY ALL HAVING count(*) FILTER (v.verdict = 'APPROVED') = 0"""
)


#: Reviews that have a time and a reviewer other than the authors.
_COUNTED_REVIEWS = f"""SELECT r.pull_request_id AS pr, r."user".id AS reviewer, upper(r.state) AS state, {_instant('r.submitted_at')} AS at
  FROM pr_reviews r
  WHERE {_instant('r.submitted_at')} IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM pr_exports a WHERE a.id = r.pull_request_id AND a."user".id = r."user".id)"""

PR_CYCLE_TIME_STAGES_SQL = _q(
    f""", steps AS (
  SELECT p.id, p.repo_name, p.created_at, p.merged_at, min(r.at) AS first, min(r.at) FILTER (r.state = 'APPROVED') AS approved
  FROM pr_current p LEFT JOIN ({_COUNTED_REVIEWS}) r ON r.pr = p.id AND r.at <= p.merged_at
  WHERE p.merged_at IS NOT NULL GROUP BY ALL
)
SELECT repo_name, strftime(merged_at, '%Y-%m') AS merge_month, count(*) AS merged_prs, count(approved) AS approved_prs,
  avg({_secs('first')} - {_secs('created_at')}) FILTER (approved IS NOT NULL) / 3600 AS mean_hours_to_first_review,
  avg({_secs('approved')} - {_secs('first')}) / 3600 AS mean_hours_to_approval,
  avg({_secs('merged_at')} - {_secs('approved')}) / 3600 AS mean_hours_to_merge,
  avg({_secs('merged_at')} - {_secs('created_at')}) FILTER (approved IS NOT NULL) / 3600 AS mean_hours_total
FROM steps GROUP BY ALL"""
)
CONTRIBUTOR_ABSENCE_FACTOR_SQL = _q(
    f""", of_day AS (
  SELECT * FROM pr_parsed
  WHERE id IS NOT NULL AND number IS NOT NULL AND repo_name IS NOT NULL AND title IS NOT NULL AND state IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY export_day, repo_name, number ORDER BY updated_at DESC NULLS LAST, id DESC, {_PR_TIES}, export_file DESC NULLS LAST) = 1
),
newest AS (
  SELECT * FROM of_day
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, export_day DESC, {_PR_TIES}) = 1
),
shares AS (
  SELECT repo_name, author.id AS who, count(*) AS prs FROM newest
  WHERE merged_at IS NOT NULL AND author.id IS NOT NULL AND author.type IS DISTINCT FROM 'Bot' GROUP BY ALL
),
added AS (SELECT *, sum(prs) OVER (PARTITION BY repo_name ORDER BY prs DESC, who ROWS UNBOUNDED PRECEDING) AS together FROM shares),
totals AS (SELECT repo_name, sum(prs) AS total, count(*) AS people FROM shares GROUP BY ALL)
SELECT repo_name, CAST(total AS BIGINT) AS merged_prs, people AS contributors, 1 + count(*) FILTER (2 * together < total) AS absence_factor
FROM added JOIN totals USING (repo_name) GROUP BY ALL"""
)
MILESTONE_RELEASE_NOTES_SQL = _q(
    f"""SELECT repo_name, milestone_number,
  arg_max(milestone_title, (coalesce(epoch_us(updated_at), -4611686018427387904), id)) AS milestone_title, count(merged_at) AS merged_prs,
  string_agg('- ' || regexp_replace(title, '\\r\\n|\\r|\\n', ' ', 'g') || ' (#' || number || ')' || coalesce(', closes #' || {_linked_strict('body')}, ''),
    chr(10) ORDER BY number, id) FILTER (merged_at IS NOT NULL) AS notes
FROM pr_current WHERE milestone_number IS NOT NULL GROUP BY ALL HAVING count(merged_at) > 0"""
)


def _stored_label_ids(c: str) -> str:
    return (
        f"list_sort(list_distinct(list_filter(coalesce(list_transform("
        f"try_cast({c} AS STRUCT(\"default\" BOOLEAN, id BIGINT, name VARCHAR)[]), lambda x: x.id), []), "
        f"lambda x: x IS NOT NULL)))"
    )


_PAIR_FIELDS = {
    "title": ("p.title", "i.title"),
    "state": ("lower(p.state)", "lower(i.state)"),
    "closed_at": ("p.closed_at", "i.closed_at"),
    "merged_at": ("p.merged_at", "i.pull_request_merged_at"),
    "milestone": ("p.milestone_number", "CAST(i.milestone ->> '$.number' AS BIGINT)"),
    "labels": (_stored_label_ids("p.labels"), _stored_label_ids("i.labels")),
}
RECONCILE_PRS_WITH_ISSUE_RECORDS_SQL = _q(
    " UNION ALL ".join(
        f"""SELECT p.repo_name, p.number, '{field}' AS field, p.id AS pull_requests_id, i.id AS issue_id,
      p.updated_at AS pr_updated_at, i.updated_at AS issue_updated_at,
      CASE WHEN p.updated_at > i.updated_at THEN 'pull_request' WHEN p.updated_at < i.updated_at THEN 'issue'
        WHEN p.updated_at = i.updated_at THEN 'same' END AS newer
    FROM (SELECT * FROM pr_silver QUALIFY row_number() OVER (PARTITION BY repo_name, number
        ORDER BY updated_at DESC NULLS LAST, integrated_at DESC, id DESC, {_PR_TIES}) = 1) p
      JOIN iss_current i ON p.repo_name = i.repo_name AND p.number = i.number
    WHERE {pr_value} IS DISTINCT FROM {issue_value}"""
        for field, (pr_value, issue_value) in _PAIR_FIELDS.items()
    )
)
_TITLES = r"""(SELECT repo_name, number, lower(state) AS state,
    list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS words
  FROM iss_current WHERE pull_request_number IS NULL)"""
LIKELY_DUPLICATE_ISSUES_SQL = _q(
    f"""SELECT repo_name, number, duplicate_of, common / (n - common) AS similarity FROM (
      SELECT a.repo_name, a.number, b.number AS duplicate_of, len(list_intersect(a.words, b.words)) AS common,
        len(a.words) + len(b.words) AS n
      FROM {_TITLES} a JOIN {_TITLES} b ON a.repo_name = b.repo_name AND b.number < a.number
      WHERE a.state = 'open')
    WHERE common > 0 AND common * 5 >= (n - common) * 3
    QUALIFY row_number() OVER (PARTITION BY repo_name, number ORDER BY common / (n - common) DESC, duplicate_of) = 1"""
)


def _report(name: str, sql: str, columns: str) -> str:
    return f"SELECT '{name}' AS report, {columns} FROM ({sql})"


REPORTS_FROM_STORED_TABLES_SQL = " UNION ALL ".join(
    [
        _report(
            "label_distribution",
            REPORT_LABEL_DISTRIBUTION_SQL,
            "repo_name, label_name, NULL::BIGINT AS milestone_number, NULL::VARCHAR AS milestone_title, NULL::DOUBLE AS hours, "
            "count, distribution_percentage, NULL::DOUBLE AS avg_total_lines_changed, NULL::DOUBLE AS median_total_lines_changed",
        ),
        _report("open_hours", REPORT_OPEN_HOURS_SQL, "NULL, NULL, NULL, NULL, pull_requests_stay_open_hours, NULL, NULL, NULL, NULL"),
        _report("issue_to_merge_hours", REPORT_ISSUE_TO_MERGE_HOURS_SQL, "NULL, NULL, NULL, NULL, issue_to_merge_hours, NULL, NULL, NULL, NULL"),
        _report(
            "milestone_lines",
            REPORT_MILESTONE_LINES_SQL,
            "NULL, NULL, milestone_number, milestone_title, NULL, NULL, NULL, avg_total_lines_changed, median_total_lines_changed",
        ),
    ]
)


SUGGEST_REVIEWERS_SQL = _q(
    f""", labelled AS (SELECT id, repo_name, number, lower(state) = 'open' AS is_open, {_stored_label_ids('labels')} AS labels FROM pr_current),
reviewed AS (SELECT DISTINCT l.*, r.reviewer FROM labelled l JOIN ({_COUNTED_REVIEWS}) r ON r.pr = l.id WHERE r.reviewer IS NOT NULL)
SELECT p.id, CAST(row_number() OVER (
    PARTITION BY p.id ORDER BY count(*) FILTER (list_has_any(r.labels, p.labels)) DESC, count(*) DESC, r.reviewer) AS INTEGER) AS rank,
  p.repo_name, p.number, r.reviewer AS reviewer_id, count(*) FILTER (list_has_any(r.labels, p.labels)) AS similar_prs, count(*) AS reviewed_prs
FROM labelled p JOIN reviewed r ON r.repo_name = p.repo_name
WHERE p.is_open AND NOT EXISTS (SELECT 1 FROM reviewed x WHERE x.id = p.id AND x.reviewer = r.reviewer)
  AND NOT EXISTS (SELECT 1 FROM pr_exports a WHERE a.id = p.id AND a."user".id = r.reviewer)
GROUP BY p.id, p.repo_name, p.number, r.reviewer QUALIFY rank <= 3"""
)


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {
        "load_pull_requests_day": LOAD_PULL_REQUESTS_DAY_SQL,
        "load_issues_day": LOAD_ISSUES_DAY_SQL,
        "load_pr_labels_day": LOAD_PR_LABELS_DAY_SQL,
        "build_label_metrics": BUILD_LABEL_METRICS_SQL,
        "build_pr_metrics": BUILD_PR_METRICS_SQL,
        "pr_cycle_time_stages": PR_CYCLE_TIME_STAGES_SQL,
        "contributor_absence_factor": CONTRIBUTOR_ABSENCE_FACTOR_SQL,
        "milestone_release_notes": MILESTONE_RELEASE_NOTES_SQL,
        "suggest_reviewers": SUGGEST_REVIEWERS_SQL,
        "metrics_change_feed": METRICS_CHANGE_FEED_SQL,
        "lost_field_values": LOST_FIELD_VALUES_SQL,
        "run_daily_batch": BUILD_PR_METRICS_SQL,
        "metrics_from_bucketed_tables": BUILD_PR_METRICS_SQL,
        "report_open_hours": REPORT_OPEN_HOURS_SQL,
        "report_issue_to_merge_hours": REPORT_ISSUE_TO_MERGE_HOURS_SQL,
        "report_label_distribution": REPORT_LABEL_DISTRIBUTION_SQL,
        "report_milestone_lines": REPORT_MILESTONE_LINES_SQL,
        "backfill_all_days": BACKFILL_ROW_COUNTS_SQL,
        "snapshots_in_range": SNAPSHOTS_ALL_DAYS_SQL,
        "merge_current_pull_requests": MERGE_CURRENT_PULL_REQUESTS_SQL,
        "merge_current_issues": MERGE_CURRENT_ISSUES_SQL,
        "incremental_label_metrics": BUILD_LABEL_METRICS_SQL,
        "validate_required_fields": VALIDATE_REQUIRED_FIELDS_SQL,
        "find_duplicate_keys": FIND_DUPLICATE_KEYS_SQL,
        "check_export_day_bounds": CHECK_EXPORT_DAY_BOUNDS_SQL,
        "quarantine_bad_records": QUARANTINE_BAD_RECORDS_SQL,
        "state_consistency_violations": STATE_CONSISTENCY_VIOLATIONS_SQL,
        "negative_merge_intervals": NEGATIVE_MERGE_INTERVALS_SQL,
        "exact_duplicate_records": EXACT_DUPLICATE_RECORDS_SQL,
        "late_stale_records": LATE_STALE_RECORDS_SQL,
        "label_name_conflicts": LABEL_NAME_CONFLICTS_SQL,
        "extract_linked_issues": EXTRACT_LINKED_ISSUES_SQL,
        "link_prs_to_closing_issues": LINK_PRS_TO_CLOSING_ISSUES_SQL,
        "label_distribution_current": LABEL_DISTRIBUTION_CURRENT_SQL,
        "milestone_lines_by_repo": MILESTONE_LINES_BY_REPO_SQL,
        "label_usage_by_month": LABEL_USAGE_BY_MONTH_SQL,
        "pr_state_history": PR_STATE_HISTORY_SQL,
        "daily_change_feed": DAILY_CHANGE_FEED_SQL,
        "reopened_pull_requests": REOPENED_PULL_REQUESTS_SQL,
        "bot_vs_human_lead_time": BOT_VS_HUMAN_LEAD_TIME_SQL,
        "pr_size_outliers": PR_SIZE_OUTLIERS_SQL,
        "lead_time_by_repo": LEAD_TIME_BY_REPO_SQL,
        "lead_time_percentiles": LEAD_TIME_PERCENTILES_SQL,
        "merge_rate_by_repo_month": MERGE_RATE_BY_REPO_MONTH_SQL,
        "weekly_pr_throughput": WEEKLY_PR_THROUGHPUT_SQL,
        "open_backlog_by_day": OPEN_BACKLOG_BY_DAY_SQL,
        "stale_open_prs": STALE_OPEN_PRS_SQL,
        "pr_size_buckets": PR_SIZE_BUCKETS_SQL,
        "label_cooccurrence": LABEL_COOCCURRENCE_SQL,
        "label_lead_time": LABEL_LEAD_TIME_SQL,
        "top_labels_per_repo": TOP_LABELS_PER_REPO_SQL,
        "milestone_progress": MILESTONE_PROGRESS_SQL,
        "issue_close_reasons": ISSUE_CLOSE_REASONS_SQL,
        "issue_time_to_close": ISSUE_TIME_TO_CLOSE_SQL,
        "issues_without_pr": ISSUES_WITHOUT_PR_SQL,
        "prs_without_issue_record": PRS_WITHOUT_ISSUE_RECORD_SQL,
        "dangling_issue_references": DANGLING_ISSUE_REFERENCES_SQL,
        "draft_and_mergeable_mix": DRAFT_AND_MERGEABLE_MIX_SQL,
        "repo_activity_ranking": REPO_ACTIVITY_RANKING_SQL,
        "repo_month_rollup": REPO_MONTH_ROLLUP_SQL,
        "top_authors_by_repo": TOP_AUTHORS_BY_REPO_SQL,
        "author_merge_rates": AUTHOR_MERGE_RATES_SQL,
        "issue_link_coverage": ISSUE_LINK_COVERAGE_SQL,
        "missing_from_recent_exports": MISSING_FROM_RECENT_EXPORTS_SQL,
        "ingestion_latency": INGESTION_LATENCY_SQL,
        "label_change_events": LABEL_CHANGE_EVENTS_SQL,
        "label_rejections": LABEL_REJECTIONS_SQL,
        "audit_daily_loads": AUDIT_DAILY_LOADS_SQL,
        "headline_metrics_history": HEADLINE_METRICS_HISTORY_SQL,
        "merges_without_approval": MERGES_WITHOUT_APPROVAL_SQL,
        "reconcile_prs_with_issue_records": RECONCILE_PRS_WITH_ISSUE_RECORDS_SQL,
        "likely_duplicate_issues": LIKELY_DUPLICATE_ISSUES_SQL,
        "reports_from_stored_tables": REPORTS_FROM_STORED_TABLES_SQL,
    }

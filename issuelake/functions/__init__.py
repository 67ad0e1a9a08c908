"""Column expressions: parsing raw export fields and exact arithmetic."""

from issuelake.functions.arith import (
    hours_between,
    minutes_between,
    percentage,
    round_ratio,
    seconds_between,
)
from issuelake.functions.parsing import (
    CLOSING_KEYWORDS,
    labels_json,
    linked_issue_number,
    parse_instant,
    pr_number_from_url,
    repo_from_repository_url,
    repo_from_resource_url,
    url_path,
)

__all__ = [
    "CLOSING_KEYWORDS",
    "hours_between",
    "labels_json",
    "linked_issue_number",
    "minutes_between",
    "parse_instant",
    "percentage",
    "pr_number_from_url",
    "repo_from_repository_url",
    "repo_from_resource_url",
    "round_ratio",
    "seconds_between",
    "url_path",
]

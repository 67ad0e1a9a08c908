"""Column expressions that read the raw export fields.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Parsing never raises under ANSI mode: malformed input gives
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time with optional fraction, then 'Z' or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# Its rarer forms: without signs between the parts, without seconds, with a short offset.
SHORT_INSTANT = r"^\d{4}-?\d{2}-?\d{2}T\d{2}:?\d{2}(:?\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"

# Closing keywords recognised in pull-request bodies.
CLOSING_KEYWORDS = ["fix", "fixes", "fixed", "close", "closes", "closed", "resolve", "resolves", "resolved"]

_KEYWORD_ALTERNATION = "|".join(CLOSING_KEYWORDS)
# Keyword, whitespace, '#', digits. The keyword may end a longer word ('prefix #3').
CLOSING_REFERENCE = rf"({_KEYWORD_ALTERNATION})\s+#([0-9]+)"
# The same, but the keyword may not directly follow a letter, digit or underscore.
CLOSING_REFERENCE_STRICT = rf"(?<![\p{{L}}\p{{Nd}}_])({_KEYWORD_ALTERNATION})\s+#([0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """Parse an ISO-8601 instant string to a timestamp.

    'Z', numeric offsets (``+02:00``, ``+0200``, ``+02``) and fractional seconds
    are honoured, and the basic form (``20240302T081500Z``) is read too; empty,
    invalid or impossible values (such as month 00) give NULL.
    """
    s = _col(c)
    signs = F.regexp_replace(s, r"^(\d{4})-?(\d{2})-?(\d{2})T(\d{2}):?(\d{2}):?", "$1-$2-$3T$4:$5:")
    full = F.regexp_replace(signs, r":(?=[Z+-])", ":00")
    return F.when(s.rlike(ISO_INSTANT), F.try_to_timestamp(s)).when(s.rlike(SHORT_INSTANT), F.try_to_timestamp(full))


def url_path(c: Column | str) -> Column:
    """The path of a URL, NULL when the URL does not parse."""
    return F.try_parse_url(_col(c), F.lit("PATH"))


def repo_from_resource_url(c: Column | str) -> Column:
    """'owner/repo' from a URL whose path starts /repos/<owner>/<repo>, else NULL."""
    name = F.regexp_extract(url_path(c), r"^/repos/([^/]+/[^/]+)(/|$)", 1)
    return F.nullif(name, F.lit(""))


def repo_from_repository_url(c: Column | str) -> Column:
    """'owner/repo' from a repository URL with path /repos/<owner>/<repo>, else NULL."""
    name = F.regexp_extract(url_path(c), r"^/repos/([^/]+/[^/]+)/?$", 1)
    return F.nullif(name, F.lit(""))


def pr_number_from_url(c: Column | str) -> Column:
    """The trailing number of a URL path ending /pulls/<digits>, in any repository."""
    digits = F.regexp_extract(url_path(c), r"/pulls/([0-9]+)$", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def linked_issue_number(body: Column | str, strict: bool = False) -> Column:
    """The issue number a body claims to close.

    The body is lower-cased and the first closing keyword followed by
    whitespace, '#' and digits wins. The number is NULL when there is no such
    reference or when it does not fit a bigint. With ``strict`` the keyword
    must not directly follow a letter, digit or underscore.
    """
    pattern = CLOSING_REFERENCE_STRICT if strict else CLOSING_REFERENCE
    digits = F.regexp_extract(F.lower(_col(body)), pattern, 2)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def labels_json(c: Column | str) -> Column:
    """Serialise a nested value to JSON text, with NULL written as '{}'."""
    return F.coalesce(F.to_json(_col(c)), F.lit("{}"))

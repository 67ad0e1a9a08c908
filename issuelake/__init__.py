"""issuelake: a Spark warehouse for issue and pull-request exports.

Daily API exports of issues and pull requests land as raw (bronze) rows. The
package cleans them into typed, deduplicated day snapshots (silver), rebuilds
metrics tables from every loaded day (gold), and answers questions about how
long pull requests stay open, how issues link to merges, how labels are used
and how much code changes per milestone.

Layout:

- ``functions``: column expressions (time parsing, URL parsing, closing
  keywords, exact rounding).
- ``operators``: reusable DataFrame steps (latest version per key, JSON
  shaping, quality checks, exact statistics, connected components).
- ``sources``: reading export tables and landed files, unzipping archives,
  snapshot storage and JDBC.
- ``plans``: silver loads, gold builds, reports and analyses.
- ``streaming``: Structured Streaming versions of the ingest jobs.
- ``jobs``: one runnable job per question, taking a session and the folder of
  export tables.
"""

__version__ = "0.1.0"

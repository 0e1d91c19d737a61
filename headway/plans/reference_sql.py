"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``sql/<query>.sql`` file computes the query's rows over the input
tables registered as views under their own names.  The SQL is written
independently of the Spark plans (windows where Spark aggregates, joins
where Spark picks by key) so that a test comparing the two checks both.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every file in the sql folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}

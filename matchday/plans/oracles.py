"""Reference SQL (DuckDB dialect) for some queries, used to test them independently.

Each file in ``sql/`` states a query's result directly from the landing tables,
registered as views under their table names, sharing no code with the Spark
plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

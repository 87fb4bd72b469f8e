"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/NAME.sql`` file beside the plans computes query NAME over tables
registered as views under their own names (``page_captures``,
``search_terms``, ...).  The test suite runs them with DuckDB and compares
the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

"""Each query with reference SQL gives the same rows as the SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from shelfwise import jobs
from shelfwise.plans.oracle import oracle_queries

TABLES = ["search_terms", "bestseller_categories", "page_captures", "image_fetches", "legacy_sheet_rows"]
SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, tables):
    root = f"{data_dir}/{tables}"
    df = getattr(jobs, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck_connection(root, TABLES), SQL[name], df.columns)
    assert got == want, diff(got, want)

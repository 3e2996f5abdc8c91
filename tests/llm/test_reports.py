"""Check that reports with a SQL equivalent return the same rows as that SQL run in DuckDB."""

import duckdb
import pytest

from stakebook.llm import queries
from tests.support import assert_same_rows, require_sample_data

SQL_BY_QUERY = {
    queries.content_sort_dedup: queries.CONTENT_SORT_DEDUP_SQL,
    queries.bottom_k_near_dedup: queries.BOTTOM_K_NEAR_DEDUP_SQL,
    queries.backoff_lm_scores: queries.BACKOFF_LM_SCORES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, query):
    folder = require_sample_data("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        sql_result = connection.sql(SQL_BY_QUERY[query])
        columns = sql_result.columns
        expected = sql_result.fetchall()
    actual = query(spark, folder)
    assert actual.columns == columns
    assert_same_rows(actual, expected)
    flag_index = columns.index("kept" if "kept" in columns else "held_out")
    assert {row[flag_index] for row in expected} == {True, False}

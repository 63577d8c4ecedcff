"""Compare corpus queries that can be expressed in SQL against their reference SQL run in DuckDB."""

import duckdb
import pytest

from punctuality.llm import queries
from tests.support.results import assert_same_result


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.license_findings, queries.BASE_LICENSE_PLACES_SQL),
    ],
    ids=["repeated_passages", "base_license_places"],
)
def test_query_matches_reference_sql(spark, sample_archive, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_archive}/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(statement).to_arrow_table()
    assert_same_result(
        query(spark, sample_archive).select(expected.column_names), expected
    )

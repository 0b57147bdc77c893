"""Test that queries with a SQL equivalent return the same rows as that SQL run in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from seesaw.llm import queries, sql
from tests.support import assert_same_rows

QUERY_SQL_PAIRS = [
    (queries.embedding_dedup, sql.EMBEDDING_GROUPS),
    (queries.minhash_dedup, sql.SHINGLE_GROUPS),
    (queries.top_k_search, sql.HIGHEST_INNER_PRODUCTS),
    (queries.vector_compression, sql.PRODUCT_CODES),
    (queries.filter_interactions, sql.FILTER_STEPS),
]


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        assert_same_rows(query(spark, sample_dir), pa.table(connection.sql(statement)))

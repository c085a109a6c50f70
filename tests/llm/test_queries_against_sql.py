"""Tests that CLI queries match their SQL equivalents on sample data with added duplicates."""

import duckdb
import pytest
from pyspark.sql.functions import col

from orderloom.llm import queries_sql
from orderloom.llm.__main__ import main
from orderloom.llm.queries import read_table
from tests.helpers import multiset, collect_multiset


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        ("near_duplicates", "documents", queries_sql.NEAR_DUPLICATE_GROUPS),
        ("similar_embeddings", "embeddings", queries_sql.SIMILAR_VECTOR_GROUPS),
        ("archived_pages", "pages", queries_sql.ARCHIVE_RECORDS),
    ],
    ids=["near_duplicates", "similar_embeddings", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample, tmp_path, query, table, sql):
    input_df = read_table(spark, sample.folder, table)
    key_column = input_df.columns[0]
    duplicates_df = input_df.filter(col(key_column) % 3 == 0).withColumn(
        key_column, -1 - col(key_column)
    )
    input_df.union(duplicates_df).write.parquet(f"{tmp_path}/{table}.parquet")
    main([query, str(tmp_path), f"{tmp_path}/result"])

    result_df = spark.read.parquet(f"{tmp_path}/result")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/{table}.parquet/*.parquet").create_view(
            table
        )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert collect_multiset(result_df) == multiset(*expected.fetchall())

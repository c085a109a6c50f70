"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.queries.shared_sql import SALES_CTE
from orderloom.sources.shop import ShopReader
from orderloom.sources.topic import ParquetTopic
from tests.awkward_shop import COLUMNS, to_arrow_table

CSV_HEADER = "ProductID,Name,Description,Price,Category"

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str):
    """Set a session config and unset it on exit. Any previous value is not restored."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the given shop table."""
    return spark.createDataFrame(
        to_arrow_table(table, rows), getattr(schemas, table.upper())
    )


def make_catalog(
    spark: SparkSession, *products: tuple[int | None, str | None]
) -> DataFrame:
    """Create a products DataFrame from (product ID, category) pairs."""
    return frame(
        spark, "products", [(id_, None, None, None, name) for id_, name in products]
    )


def make_csv_records(spark: SparkSession, *files) -> DataFrame:
    """Create a catalog CSV export from one record list per file, prepending a header to each."""
    rows = [
        (file_id, record_no, text)
        for file_id, records in enumerate(files)
        for record_no, text in enumerate([CSV_HEADER, *records], start=1)
    ]
    return frame(spark, "product_csv", rows)


def make_order_payload(
    product_id=1, quantity=1, price=10.0, timestamp="2024-07-15-09-00-00"
) -> bytes:
    """Build the JSON-encoded payload of an order message."""
    values = (product_id, quantity, price, timestamp)
    return json.dumps(dict(zip(COLUMNS["order_items"], values))).encode()


def make_message(
    offset: int,
    value: bytes | None,
    arrived_at: str = "2024-07-15 01:00",
    partition: int = 0,
):
    """Build a topic message row. ``arrived_at`` is in UTC."""
    return (partition, offset, datetime.fromisoformat(arrived_at), None, value)


def write_topic_batches(topic_dir: Path, *batches: list[tuple]) -> ParquetTopic:
    """Append message batches to a Parquet-backed topic that streams each as one micro-batch."""
    topic_dir.mkdir(exist_ok=True)
    for batch in batches:
        file_index = len(list(topic_dir.iterdir()))
        path = topic_dir / f"{file_index}.parquet"
        pq.write_table(to_arrow_table("order_messages", batch), path)
        os.utime(path, (1_700_000_000 + file_index,) * 2)
    return ParquetTopic(str(topic_dir), files_per_batch=1)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of ``df`` as a multiset of tuples, optionally selecting ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def multiset(*rows: tuple) -> Counter:
    """Build a multiset of expected rows to compare with :func:`collect_multiset`."""
    return Counter(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as printed by ``explain("formatted")``."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def connect_shop_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB with views for the shop tables and any other tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in {*COLUMNS, *(path.stem for path in Path(data_dir).glob("*.parquet"))}:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(shop: ShopReader, query: str) -> list[tuple]:
    """Fetch the rows of a DuckDB query that may use the ``items``, ``sales`` or ``listed`` CTEs."""
    with connect_shop_database(shop.folder) as connection:
        return connection.sql(f"WITH {SALES_CTE} {query}").fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the columns, types and rows that DuckDB returns for ``sql``."""
    with connect_shop_database(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(type_), str(type_).lower()) for type_ in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        tolerances = [{"float": 2e-7, "double": 1e-9}.get(type_) for type_ in types]
        assert_same_rows(df.collect(), expected.fetchall(), tolerances)


def assert_same_rows(
    actual: list, expected: list, tolerances: list[float | None]
) -> None:
    """Assert that the rows match in any order, with an optional relative tolerance per column."""
    sort_indices = sorted(
        range(len(tolerances)), key=lambda index: -(tolerances[index] or 1)
    )

    def sort_key(row):
        values = (row[index] for index in sort_indices)
        return [(1, str(v)) if v is None or v != v else (0, v) for v in values]

    def values_match(left, right, tolerance) -> bool:
        if tolerance is None or left is None or right is None:
            return left == right
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-7)

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(values_match, left, right, tolerances)
        ), f"{tuple(left)} is not {tuple(right)}"

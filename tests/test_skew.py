"""Test that joins and windows stay correct and balanced when one key has a third of the rows."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, spark_partition_id, struct

from orderloom.operators import joins, ordering
from orderloom.operators.product_analysis import compute_peak_demand
from orderloom.operators.sales import sum_by_category
from tests.helpers import (
    multiset,
    frame,
    get_physical_plan,
    collect_multiset,
    session_setting,
)

NUM_ROWS = 3000


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Prevent AQE from coalescing the small test partitions into one."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture
def facts(spark):
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 50 WHEN id % 100 <> 1 THEN pmod(hash(id), 400) END AS key",
        "id AS place",
        "pmod(hash(id, 1), 3) AS amount",
    )


@pytest.fixture
def dimension(spark):
    return spark.range(450).selectExpr(
        "nullif(int(id % 300), 7) AS key", "string(id) AS label"
    )


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, without_broadcasts, how):
    salted_df = joins.salted_join(facts, dimension, ["key"], how)
    assert collect_multiset(salted_df) == collect_multiset(
        facts.join(dimension, "key", how)
    )


def test_salted_join_distributes_identical_rows(facts, dimension, without_broadcasts):
    joined_df = joins.salted_join(facts.select("key"), dimension, ["key"], "left_semi")
    assert max_partition_size(joined_df) < NUM_ROWS / 4


def test_salted_join_is_correct_with_misidentified_hot_keys(
    facts, dimension, without_broadcasts
):
    unrelated_keys_df = facts.selectExpr("int(amount) AS key")
    salted_df = joins.salted_join(
        facts, dimension, ["key"], "left", key_spread=unrelated_keys_df
    )
    assert collect_multiset(salted_df) == collect_multiset(
        facts.join(dimension, "key", "left")
    )


def test_dimension_is_broadcast_only_below_size_threshold(spark, facts):
    # Both dimensions have the same row count and compress equally well, but differ in size.
    small_df, large_df = (
        spark.range(10).selectExpr("int(id) AS key", f"repeat('x', {length}) AS label")
        for length in (1, 1000)
    )
    with (
        session_setting(spark, joins.BROADCAST_SETTING, "5000"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "0"),
    ):
        assert ") Exchange" not in get_physical_plan(
            joins.join_dimension(facts, small_df, ["key"], "left")
        )
        assert "SortMergeJoin" in get_physical_plan(
            joins.join_dimension(facts, large_df, ["key"], "left")
        )


def test_facts_are_preaggregated_for_large_dimension_join(
    facts, dimension, without_broadcasts
):
    def sum_by_label(df):
        return collect_multiset(df.groupBy("label").sum("amount"))

    joined_df = joins.join_dimension_preaggregated(
        facts, dimension, ["key"], "left", [], ["amount"]
    )
    assert joined_df.filter("key = 50").count() == dimension.filter("key = 50").count()
    assert sum_by_label(joined_df) == sum_by_label(facts.join(dimension, "key", "left"))


def test_incremental_sales_filter_large_catalog_before_shuffle(spark):
    products_df = spark.range(NUM_ROWS).selectExpr(
        "id % 1000 AS product_id", "string(id % 2) AS category"
    )
    sales_df = spark.range(NUM_ROWS).selectExpr("id % 3 AS product_id", "1D AS revenue")
    with session_setting(spark, joins.BROADCAST_SETTING, "5000"):
        totals_df = sum_by_category(sales_df, products_df, by=[], is_increment=True)
    plan = get_physical_plan(totals_df)
    catalog_shuffle = re.search(r"hashpartitioning\(product_id#\w+, category#", plan)
    assert plan.index("Join type: LeftSemi") < catalog_shuffle.start()
    assert collect_multiset(totals_df) == multiset(("0", 6000.0), ("1", 3000.0))


def test_hot_key_is_split_into_balanced_range_buckets(facts):
    assert (
        max_partition_size(ordering.assign_range_buckets(facts, "key", "place"))
        < NUM_ROWS / 5
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("condition", ["amount <> previous.amount", "previous IS NULL"])
def test_lag_across_buckets_matches_standard_window(facts, keys, condition):
    row_struct = struct(*(name for name in facts.columns if name not in keys))
    previous_row = lag(row_struct).over(Window.partitionBy(*keys).orderBy("place"))
    bucketed_df = ordering.assign_range_buckets(facts, *keys, "place")
    actual_df = ordering.filter_with_previous_row(
        bucketed_df, keys, ["place"], expr(condition)
    )
    assert collect_multiset(actual_df) == collect_multiset(
        facts.withColumn("previous", previous_row).filter(condition)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_across_buckets_match_standard_window(facts, keys):
    non_null_df = facts.dropna()
    sort_order = desc("place")
    running_total = F.sum("amount").over(Window.partitionBy(*keys).orderBy(sort_order))
    bucketed_df = ordering.assign_range_buckets(non_null_df, *keys, sort_order)
    actual_df = ordering.with_running_totals(
        bucketed_df, keys, [sort_order], {"total": col("amount")}
    )
    assert collect_multiset(actual_df, "place", "total") == collect_multiset(
        non_null_df.select("place", running_total)
    )


def make_sales(spark, num_rows: int, product_id_expr: str, price_expr: str = "2.5"):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        f"{product_id_expr} AS product_id",
        "2 AS quantity",
        f"float({price_expr}) AS price_per_unit",
        "'2024-07-15-09-00-00' AS timestamp",
    )


def test_peak_demand_shuffles_once_without_skew(spark):
    peaks_df = compute_peak_demand(make_sales(spark, NUM_ROWS, "id DIV 3"))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(peaks_df), re.MULTILINE))
        == 1
    )
    assert collect_multiset(peaks_df, "peak_units", "total_units") == {
        (6, 6): NUM_ROWS // 3
    }


def test_only_hot_products_are_preaggregated_per_second_and_bucketed_by_time(spark):
    rows = [
        (n if n % 3 else -1, 2, 2.5, "2024-07-15-09-00-00") for n in range(NUM_ROWS)
    ]
    plan = get_physical_plan(compute_peak_demand(frame(spark, "order_items", rows)))
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\w+", "", plan)
    )
    assert shuffle_keys == [
        "product_id",
        "product_id, sold_second",
        "product_id, stretch",
        "product_id",
    ]


def test_peak_demand_matches_brute_force_for_hot_and_regular_products(spark):
    rng, one_day = random.Random(0), timedelta(days=1)
    # Many sales share a timestamp or are one day +/- one second apart, some before the Unix epoch.
    timestamps = [
        datetime(1969, 12, 25) + timedelta(hours=hours, seconds=seconds)
        for hours in range(0, 14 * 24, 12)
        for seconds in (-1, 0, 1)
    ]
    sales_by_product = {
        product_id: [
            (rng.choice(timestamps), rng.randint(-4, 5)) for _ in range(num_sales)
        ]
        for product_id, num_sales in enumerate([600, 300, *range(1, 30)])
    }
    # Add synthetic invalid rows. The null product ID is as frequent as a hot key.
    valid_ts = "1970-01-02-09-00-00"
    rows = [(None, 9, 1.0, valid_ts)] * 600 + [(None, None, None, None)]
    for product_id in (0, 5, 99):
        rows += [
            (product_id, None, 1.0, valid_ts),
            (product_id, 9, None, valid_ts),
            (product_id, 9, 1.0, None),
        ]
        rows += [(product_id, 9, float("nan"), valid_ts), (product_id, 9, 1.0, "")]

    expected = []
    for product_id, sales in sales_by_product.items():
        rows += [
            (product_id, units, 1.0, f"{ts:%Y-%m-%d-%H-%M-%S}") for ts, units in sales
        ]
        rolling_units = {
            end: sum(units for ts, units in sales if end - one_day < ts <= end)
            for end, _ in sales
        }
        peak_end = max(sorted(rolling_units), key=rolling_units.get)
        expected.append(
            (
                product_id,
                rolling_units[peak_end],
                peak_end,
                sum(units for _, units in sales),
            )
        )
    assert collect_multiset(
        compute_peak_demand(frame(spark, "order_items", rows))
    ) == multiset(*expected)
    assert compute_peak_demand(frame(spark, "order_items", [])).isEmpty()

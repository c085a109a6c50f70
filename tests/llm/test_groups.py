"""Test that skewed groups are split across partitions and long edge chains form one component."""

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import col, count, spark_partition_id

from orderloom.llm.groups import build_tiles, with_group_aggregates
from orderloom.llm.links import with_connected_components
from tests.helpers import multiset, collect_multiset, session_setting


def test_skewed_group_is_split_across_partitions(spark, without_broadcasts):
    skewed_df = spark.range(9000).selectExpr("id", "IF(id < 6000, -1, id) AS key")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        result_df = with_group_aggregates(
            skewed_df, ["key"], "id", {"size": count("*")}
        )
        rows = result_df.select("size", spark_partition_id()).collect()
    assert Counter(size for size, _ in rows) == {6000: 6000, 1: 3000}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 2500


def test_each_pair_with_an_unsettled_node_appears_in_exactly_one_bounded_tile(spark):
    postings_df = spark.range(101).selectExpr("id AS node", "id DIV 100 AS list")
    rows_by_tile = defaultdict(list)
    for row in build_tiles(
        postings_df, ["list"], 10, is_settled=col("node") >= 30
    ).collect():
        rows_by_tile[row.list, row.low, row.high].append(row)
    pair_counts = Counter(
        tuple(sorted((a.node, b.node)))
        for (_, low, high), rows in rows_by_tile.items()
        for a, b in combinations(rows, 2)
        if low == high or a.block != b.block
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(100), 2) if pair[0] < 30
    )
    assert max(map(len, rows_by_tile.values())) < 40


def test_long_permuted_chain_forms_one_component(spark):
    nodes_df = spark.range(202).selectExpr(
        "id AS node", "nullif(1000 - id, 1000) AS first_id"
    )
    edges_df = spark.range(200).selectExpr(
        "id * 37 % 201 AS node", "(id + 1) * 37 % 201 AS parent"
    )
    actual = collect_multiset(
        with_connected_components(nodes_df, edges_df), "component_id", "is_first"
    )
    assert actual == multiset(*[(800, False)] * 200, (800, True), (799, True))

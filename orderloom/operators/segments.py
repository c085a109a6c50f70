"""Segment products by their hourly sales profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    create_map,
    lit,
    map_from_entries,
    max_by,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from orderloom.operators.sales import extract_sales
from orderloom.workspace import materialize

_HOURS = range(24)


def build_hourly_profiles(items: DataFrame, least_sales: int = 20) -> DataFrame:
    """Return the share of sales per hour of day for products with ``least_sales`` or more sales."""
    hourly_counts = extract_sales(items).groupBy("product_id", "hour_of_day").count()
    counts = map_from_entries(
        collect_list(struct("hour_of_day", "count"))
    )  # Max 24 entries.
    shares = transform(
        lit(list(_HOURS)),
        lambda hour: coalesce(try_element_at("counts", hour), lit(0))
        / col("sale_count"),
    )
    peak_hour = array_position("profile", array_max("profile")) - 1
    return (
        hourly_counts.groupBy("product_id")
        .agg(F.sum("count").alias("sale_count"), counts.alias("counts"))
        .filter(col("sale_count") >= least_sales)
        .withColumn("profile", shares)
        .select(
            "product_id",
            "sale_count",
            peak_hour.cast("int").alias("peak_hour"),
            "profile",
        )
    )


def cluster_hourly_profiles(
    profiles: DataFrame, num_segments: int = 4, max_iterations: int = 100, seed: int = 7
) -> DataFrame:
    """Cluster profiles by k-means, adding ``segment`` and the squared ``distance`` to its centroid.

    No segment is left empty as long as there are enough distinct profiles.
    """
    points = materialize(
        profiles.withColumn("features", array_to_vector(col("profile")))
    )
    if points.isEmpty():
        return profiles.withColumns({"segment": lit(0), "distance": lit(0.0)}).drop(
            "profile"
        )

    k_means = KMeans(
        k=num_segments, maxIter=max_iterations, seed=seed, predictionCol="segment"
    )
    assignments = materialize(k_means.fit(points).transform(points).drop("features"))
    centroids = _compute_centroids(assignments)
    for empty_segment in sorted(set(range(num_segments)) - set(centroids)):
        assignments = _reassign_farthest_profile(assignments, centroids, empty_segment)
        centroids = _compute_centroids(assignments)
    return assignments.withColumn("distance", _squared_distance(centroids)).drop(
        "profile"
    )


def _compute_centroids(assignments: DataFrame) -> dict[int, list[float]]:
    means = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    return dict(assignments.groupBy("segment").agg(means).collect())


def _squared_distance(centroids: dict[int, list[float]]) -> Column:
    centroid_map = create_map(
        *(lit(part) for entry in centroids.items() for part in entry)
    )
    squared_diffs = zip_with(
        "profile", centroid_map[col("segment")], lambda a, b: (a - b) * (a - b)
    )
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _reassign_farthest_profile(
    assignments: DataFrame, centroids: dict[int, list[float]], target_segment: int
) -> DataFrame:
    """Reassign the profile farthest from its centroid to ``target_segment``.

    Only segments with more than one distinct profile are considered.
    """
    segment_flags = assignments.groupBy("segment").agg(
        (F.min("profile") != F.max("profile")).alias("mixed")
    )
    splittable_segments = [
        row.segment for row in segment_flags.filter("mixed").collect()
    ]
    candidates = assignments.filter(col("segment").isin(splittable_segments))
    farthest = candidates.agg(max_by("profile", _squared_distance(centroids))).first()[
        0
    ]
    if farthest is None:
        return assignments
    is_farthest = col("profile") == lit(farthest)
    return assignments.withColumn(
        "segment", when(is_farthest, target_segment).otherwise(col("segment"))
    )

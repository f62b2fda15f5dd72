"""Job that derives a typology of exposed housing using k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from emberline.config import DEFAULT_CONFIG, Config
from emberline.functions.sql import aggregate, double
from emberline.plans.analysis import Analysis
from emberline.runtime import checkpoint, new_scratch_path, create_small_dataframe
from emberline.sources.store import TableSet

FEATURES = {
    "housing": "ln(1D + greatest(0D, exposed_ha))",
    "close_fuel": "ln(1D + greatest(0D, exposure1_fuel_ha))",
    "near_fuel": "ln(1D + greatest(0D, exposure3_fuel_ha))",
    "compactness": "coalesce(isoperimetric_quotient, 0D)",
}
ROWS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 4
_EPSILON = 1e-20

Centroids = Sequence[Sequence[float]]


def exposure_typology(
    spark: SparkSession,
    location: str,
    config: Config = DEFAULT_CONFIG,
    out: str | None = None,
    num_clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster exposed housing by size, nearby fuel and compactness; write the ``scaling`` and ``centres`` tables."""
    tables = TableSet(spark, out or new_scratch_path(spark, "typology"))
    return cluster_exposure(
        Analysis(spark, location, config).interface, tables, num_clusters, seed
    )


def cluster_exposure(
    interface: DataFrame, tables: TableSet, num_clusters: int, seed: int
) -> DataFrame:
    """Assign each row a ``cluster`` and compute its distance to the cluster mean in standardised feature space."""
    feature_exprs = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    unscaled = checkpoint(
        interface.selectExpr("id_polygon", "prevalent_exposure", *feature_exprs)
    )
    row_count, *moments = unscaled.selectExpr(
        "count(*)",
        *(
            f"array(coalesce(avg({f}), 0D), IF(min({f}) < max({f}), stddev_pop({f}), 0D))"
            for f in FEATURES
        ),
    ).first()
    scaling = [
        (name, mean, stddev)
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
    ]
    scaled = unscaled.selectExpr(
        "id_polygon",
        "prevalent_exposure",
        *(
            f"({name} - {double(mean)}) * {double(1 / stddev if stddev else 0)} AS {name}"
            for name, mean, stddev in scaling
        ),
    )
    centroids, means = (
        _fit_centroids(scaled, row_count, num_clusters, seed) if row_count else ([], [])
    )

    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    tables.write_all(
        {
            "scaling": create_small_dataframe(
                tables.spark, scaling, "feature string, mean double, deviation double"
            ),
            "centres": create_small_dataframe(
                tables.spark,
                [(i, *coords) for i, coords in enumerate(means)],
                f"cluster int, {feature_schema}",
            ),
        }
    )
    tables.publish()
    return scaled.selectExpr(
        "*", f"{_nearest_centroid_expr(centroids)} AS cluster"
    ).selectExpr(
        "id_polygon",
        "prevalent_exposure",
        "cluster",
        f"sqrt({_squared_distances_expr(means)}[cluster]) AS centre_distance",
    )


def _fit_centroids(
    scaled: DataFrame, row_count: int, num_clusters: int, seed: int
) -> tuple[Centroids, Centroids]:
    """Fit k-means and return the centroids of the non-empty clusters and the mean of each cluster's rows."""
    # Import lazily: MLlib loads pandas on the driver, which other jobs do not need.
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    # K-means initialisation samples per partition, so partitioning must depend only on the data to be reproducible.
    partitioned = scaled.repartition(
        max(MIN_PARTITIONS, row_count // ROWS_PER_PARTITION), "id_polygon"
    )
    vectors = partitioned.sortWithinPartitions("id_polygon").select(
        array_to_vector(array(*FEATURES)).alias("features")
    )
    centroids = [
        centroid.tolist()
        for centroid in KMeans(k=num_clusters, seed=seed, tol=0.02)
        .fit(vectors)
        .clusterCenters()
    ]
    while True:
        clusters = aggregate(
            scaled.selectExpr("*", f"{_nearest_centroid_expr(centroids)} AS cluster"),
            ["cluster"],
            f"array({', '.join(f'avg({name})' for name in FEATURES)}) AS mean",
            f"max(array(array_min({_squared_distances_expr(centroids)}), {', '.join(FEATURES)})) AS outlier",
        ).collect()
        clusters.sort()
        centroids = [centroids[row["cluster"]] for row in clusters]
        max_squared_distance, *farthest_point = max(row["outlier"] for row in clusters)
        if len(centroids) == num_clusters or max_squared_distance < _EPSILON:
            return centroids, [row["mean"] for row in clusters]
        # Reseed an empty cluster with the point farthest from its nearest centroid.
        centroids.append(farthest_point)


def _squared_distances_expr(centroids: Centroids) -> str:
    def build_distance_expr(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - {double(coord)}, 2D)"
            for name, coord in zip(FEATURES, centroid, strict=True)
        )

    return f"CAST(array({', '.join(map(build_distance_expr, centroids))}) AS array<double>)"


def _nearest_centroid_expr(centroids: Centroids) -> str:
    return f"int(array_position({_squared_distances_expr(centroids)}, array_min({_squared_distances_expr(centroids)})) - 1)"

"""Centroid clustering of embeddings in whole numbers, with built-in expressions only.

Components are rounded down to a grid, so that sums are exact and no result depends on partitioning. The
centroids are literals in the plan: a round is one scan, and shuffles one row of sums per task and cluster.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.llm.columns import evaluate_once, packed, unpacked
from openbell.sources.literals import literal_table
from openbell.sources.scratch import stage

N_CLUSTERS = 16
N_ITERATIONS = 3
SEED = 1

# The square of a larger coordinate is beyond 64 bits anyway, and with this bound sums have room.
_MAX_COORDINATE = 2**32


@dataclass(frozen=True)
class Grid:
    """Which vectors are clustered, and how finely their components are rounded."""

    dimensions: int = 64
    steps_per_unit: int = 64
    vector: str = "embedding"

    def points(self, rows: DataFrame) -> DataFrame:
        """The usable rows, ``packed``, with their point: floor(steps_per_unit * x) for each component x.

        A vector is usable if it has ``dimensions`` components, none of them null, NaN or infinite.
        Coordinates are held within plus and minus 2**32.
        """

        def coordinate(component: Column) -> Column:
            scaled = component * self.steps_per_unit
            return F.floor(
                F.least(
                    F.greatest(scaled, F.lit(-_MAX_COORDINATE)), F.lit(_MAX_COORDINATE)
                )
            )

        vector = F.col(self.vector).cast("array<double>")
        is_usable = (F.size(vector) == self.dimensions) & F.forall(
            vector, lambda x: F.abs(x) < float("inf")
        )
        return packed(
            rows.where(is_usable), F.transform(vector, coordinate).alias("point")
        )


def _centroids_to_literal(centroids: Sequence[Sequence[int]]) -> Column:
    """The centroids, each as its point and squared norm, in one constant, so that the plan does not grow with them."""
    norms = [sum(coordinate**2 for coordinate in centroid) for centroid in centroids]
    listed = [
        {"point": point, "norm": norm if norm < 2**63 else None}
        for point, norm in zip(centroids, norms)
    ]
    return F.from_json(
        F.lit(json.dumps(listed)), "array<struct<point array<bigint>, norm bigint>>"
    )


def _dot(left: Column, right: Column) -> Column:
    """Null if a partial sum does not fit 64 bits."""
    products = F.zip_with(left, right, lambda own, other: F.try_multiply(own, other))
    return F.aggregate(
        products,
        F.lit(0).cast("bigint"),
        lambda total, product: F.try_add(total, product),
    )


def _squared_distance(own: Column, other: Column) -> Column:
    """Between two structs of point and squared norm; null if it does not fit 64 bits.

    With the norms known, a component costs one product. The gaps are squared only where that way overflows.
    """
    overlap = F.try_multiply(_dot(own["point"], other["point"]), F.lit(2))
    gaps = F.zip_with(own["point"], other["point"], lambda left, right: left - right)
    return F.coalesce(
        F.try_subtract(F.try_add(own["norm"], other["norm"]), overlap), _dot(gaps, gaps)
    )


def _find_nearest_centroid(point: str, centroids: Sequence[Sequence[int]]) -> Column:
    """The struct of distance and cluster that is least."""

    def least(own: Column) -> Column:
        def choice(centroid: Column, no: Column) -> Column:
            return F.struct(
                _squared_distance(own, centroid).alias("distance"), no.alias("cluster")
            )

        choices = F.transform(_centroids_to_literal(centroids), choice)
        return F.array_min(F.filter(choices, lambda one: one["distance"].isNotNull()))

    # The copy is decoded from the row once, where the column would be decoded for every centroid.
    decoded = F.transform(point, lambda coordinate: coordinate)
    measured = F.struct(
        decoded.alias("point"), _dot(F.col(point), F.col(point)).alias("norm")
    )
    out_of_reach = F.struct(
        F.lit(None).cast("bigint").alias("distance"), F.lit(0).alias("cluster")
    )
    return F.coalesce(evaluate_once(measured, least), out_of_reach)


@dataclass(frozen=True)
class Clustering:
    """Fitted centroids, numbered from 0, in the coordinates of their grid."""

    grid: Grid
    centroids: Sequence[Sequence[int]]

    @classmethod
    def of_summary(cls, clusters: DataFrame, grid: Grid = Grid()) -> "Clustering":
        """Take the centroids from a stored ``summary``. A ValueError is raised if they do not fit the grid."""
        centroids = [
            row["centroid"]
            for row in clusters.orderBy("cluster").select("centroid").collect()
        ]
        if any(len(centroid) != grid.dimensions for centroid in centroids):
            raise ValueError(f"The centroids do not have {grid.dimensions} dimensions.")
        return cls(grid, centroids)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Keep the rows with a usable vector, and add cluster, the nearest centroid, and the squared distance.

        Ties go to the smaller number, and repeated rows get equal results. A distance beyond 64 bits counts
        as the farthest; a row that has no other is in cluster 0 with a null distance.
        """
        nearest = self.grid.points(rows).withColumn(
            "nearest", _find_nearest_centroid("point", self.centroids)
        )
        return unpacked(
            nearest,
            cluster=F.col("nearest.cluster"),
            distance=F.col("nearest.distance"),
        )

    def summary(self, assigned: DataFrame) -> DataFrame:
        """Per cluster, empty ones too: centroid, n_vectors, cluster_inertia, the sum of their distances, and inertia.

        inertia is the sum over all clusters. A sum that is beyond 64 bits, or has such a part, is null.
        """
        exact = F.when(
            F.count("distance") == F.count("*"),
            F.sum(F.col("distance").cast("decimal(38, 0)")),
        )
        sums = assigned.rollup("cluster").agg(F.count("*"), exact.try_cast("bigint"))
        totals = {
            cluster: (n_vectors, inertia)
            for cluster, n_vectors, inertia in sums.collect()
        }
        _, inertia = totals.get(None, (0, 0))
        rows = [
            (no, centroid, *totals.get(no, (0, 0)), inertia)
            for no, centroid in enumerate(self.centroids)
        ]
        counts = dict.fromkeys(["n_vectors", "cluster_inertia", "inertia"], "bigint")
        return literal_table(
            assigned.sparkSession,
            rows,
            {"cluster": "int", "centroid": "array<bigint>"} | counts,
        )


def _update_centroids(
    points: DataFrame, centroids: Sequence[Sequence[int]]
) -> list[Sequence[int]]:
    """Each centroid at the mean of its points, rounded down; one without points stays."""
    sums = [f"sum(point[{axis}])" for axis in range(len(centroids[0]))]
    assigned = points.select(
        "point", _find_nearest_centroid("point", centroids)["cluster"].alias("cluster")
    )
    clusters = (
        assigned.groupBy("cluster").agg(F.count("*"), *map(F.expr, sums)).collect()
    )
    means = {
        cluster: [total // n_points for total in totals]
        for cluster, n_points, *totals in clusters
    }
    return [means.get(no, centroid) for no, centroid in enumerate(centroids)]


def fit(
    rows: DataFrame,
    n_clusters: int = N_CLUSTERS,
    rounds: int = N_ITERATIONS,
    seed: int = SEED,
    grid: Grid = Grid(),
    key: str = "vec_id",
) -> Clustering:
    """Fit centroids to all usable vectors, by some rounds of assigning them and moving to their means.

    The first centroids are the points with the smallest SHA-256 of ``<seed>:<key>``, in that order; equal keys
    go by their points, and null keys last. Repeated rows count each time. With fewer usable vectors than
    ``n_clusters`` there are as many centroids as vectors, so an empty table gives none.
    """
    points = stage(
        grid.points(rows).select(F.col("row")[key].cast("string").alias("key"), "point")
    )
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), "key"), 256)
    drawn = points.select(draw.alias("draw"), "point").orderBy(
        F.asc_nulls_last("draw"), "point"
    )
    centroids = [row["point"] for row in drawn.take(n_clusters)]
    for _ in range(rounds if centroids else 0):
        centroids, earlier = _update_centroids(points, centroids), centroids
        if centroids == earlier:
            break
    return Clustering(grid, centroids)

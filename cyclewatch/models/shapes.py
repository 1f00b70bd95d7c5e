"""Cluster records by the shape of their six monthly amounts, using k-means."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr, lit, rint, sqrt

from cyclewatch.domain import AMOUNT_COLUMNS
from cyclewatch.operators.frames import create_literal_df, create_empty_df
from cyclewatch.sources.warehouse import open_output, read_table

_COORDINATE_COLUMNS = tuple(f"x{n}" for n in range(len(AMOUNT_COLUMNS)))
_CENTRE_COLUMNS = {"cluster": "int", "centre": "array<double>", "size": "bigint"}

# Grid steps per unit. Shape vectors lie in [-1, 1] on each axis, so there are at most 7^6 grid cells.
_GRID_STEPS = 3

# Convergence tolerance: stop when another iteration would reduce the sum of squared distances by less than this fraction.
_TOLERANCE = 0.005

_NUM_STARTS = 8
_ITERATIONS_PER_START = 25


def ladder_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clusters: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster records with no null amounts by shape, to reveal patterns such as spikes, gaps and credits.

    A shape is the vector of six amounts, oldest first, divided by their maximum absolute value.
    Writes the cluster centres and sizes to ``shape_centres``.
    """
    shapes = _compute_shape_vectors(read_table(spark, data_dir, "billing_data"))
    centres, sizes = _refine_centres(
        shapes, _init_centres(shapes, clusters, seed), clusters
    )
    rows = [
        {"cluster": cluster_id, "centre": centre, "size": lit(size).cast("bigint")}
        for cluster_id, (centre, size) in enumerate(zip(centres, sizes, strict=True))
    ]
    with open_output(spark, data_dir, out_dir).transaction() as txn:
        txn.overwrite(
            "shape_centres",
            (
                create_literal_df(spark, rows)
                if rows
                else create_empty_df(spark, _CENTRE_COLUMNS)
            ),
        )
    assigned = _with_nearest_centre(
        shapes, centres or [[0.0] * len(_COORDINATE_COLUMNS)]
    )
    return assigned.select(
        "record_id",
        array(*_COORDINATE_COLUMNS).alias("shape"),
        "cluster",
        sqrt("squared").alias("distance"),
    )


def _compute_shape_vectors(records: DataFrame) -> DataFrame:
    """Normalize the amounts in whole cents, so that records with the same shape get identical coordinates at any scale."""
    complete = records.dropna(subset=list(AMOUNT_COLUMNS)).filter(
        " OR ".join(f"{name} != 0" for name in AMOUNT_COLUMNS)
    )
    cents = [
        f"rint(double({name}) * 100) AS {axis}"
        for name, axis in zip(AMOUNT_COLUMNS, _COORDINATE_COLUMNS, strict=True)
    ]
    max_abs = f"greatest({', '.join(f'abs({axis})' for axis in _COORDINATE_COLUMNS)})"
    return complete.selectExpr("record_id", *cents).selectExpr(
        "record_id", *(f"{axis} / {max_abs} AS {axis}" for axis in _COORDINATE_COLUMNS)
    )


def _init_centres(shapes: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    """Initialize the centres by binning the shapes on a coarse grid and clustering its cells, weighted by record count.

    This takes one scan and gets close enough to convergence that refinement needs only a few more.
    """
    grid_keys = [rint(col(axis) * _GRID_STEPS) for axis in _COORDINATE_COLUMNS]
    summary = shapes.groupBy(*grid_keys).agg(
        _mean_shape().alias("mean"), count("*").alias("size")
    )
    cells = sorted(summary.select("mean", "size").collect())
    if len(cells) <= clusters:
        return [cell.mean for cell in cells]
    points = np.array([cell.mean for cell in cells])
    weights = np.array([cell.size for cell in cells], float)
    rng = np.random.default_rng(seed)
    return min(
        _weighted_kmeans(points, weights, clusters, rng) for _ in range(_NUM_STARTS)
    )[1]


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means from one k-means++ initialization and return the cost and the centres."""
    centres = np.empty((0, points.shape[1]))
    sampling_weights = weights
    for _ in range(clusters):
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centres).min(axis=1)
    for _ in range(_ITERATIONS_PER_START):
        nearest = _squared_distances(points, centres).argmin(axis=1)
        for cluster in np.unique(nearest):
            centres[cluster] = np.average(
                points[nearest == cluster], axis=0, weights=weights[nearest == cluster]
            )
    return (
        float(weights @ _squared_distances(points, centres).min(axis=1)),
        centres.tolist(),
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centres).sum(axis=2)


def _refine_centres(
    shapes: DataFrame, centres: list[list[float]], clusters: int
) -> tuple[list[list[float]], list[int]]:
    """Run Lloyd's algorithm to convergence, one scan per iteration, and return the centres and cluster sizes.

    Empty clusters are dropped. While there are too few centres, the shape farthest from its
    assigned centre is added as a new one.
    """
    while centres:
        assigned = _with_nearest_centre(shapes, centres)
        aggregations = (
            _mean_shape().alias("mean"),
            count("*").alias("size"),
            F.sum("squared").alias("cost"),
        )
        cluster_stats = sorted(assigned.groupBy("cluster").agg(*aggregations).collect())
        cost = sum(row.cost for row in cluster_stats)
        cost_reduction = sum(
            row.size * np.square(np.subtract(row.mean, centres[row.cluster])).sum()
            for row in cluster_stats
        )
        centres = [centres[row.cluster] for row in cluster_stats]
        if len(centres) < clusters and cost > 0:
            centres.append(
                list(
                    assigned.orderBy(desc("squared"), *_COORDINATE_COLUMNS)
                    .select(*_COORDINATE_COLUMNS)
                    .first()
                )
            )
        elif cost_reduction > _TOLERANCE * cost:
            centres = [row.mean for row in cluster_stats]
        else:
            return centres, [row.size for row in cluster_stats]
    return [], []


def _mean_shape() -> Column:
    """Aggregate the mean shape, clamped to each axis's range so that identical shapes average without rounding error."""
    return expr(
        f"array({', '.join(f'least(greatest(avg({x}), min({x})), max({x}))' for x in _COORDINATE_COLUMNS)})"
    )


def _with_nearest_centre(shapes: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the nearest centre's index as ``cluster`` and the ``squared`` distance to it."""
    distances = ", ".join(
        " + ".join(
            f"pow({axis} - ({value!r}D), 2)"
            for axis, value in zip(_COORDINATE_COLUMNS, centre, strict=True)
        )
        for centre in centres
    )
    return shapes.selectExpr("*", f"array({distances}) AS distances").selectExpr(
        "*",
        "array_min(distances) AS squared",
        "int(array_position(distances, array_min(distances))) - 1 AS cluster",
    )

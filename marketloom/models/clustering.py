"""Weighted k-means whose result does not depend on how its input is partitioned."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.runtime import cached, run_concurrently, materialize

Centres = list[list[float]]

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest cost.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100
# Centres have converged once they move by less than this fraction of a grid cell.
CONVERGENCE_FRACTION = 0.1
CELLS_PER_PARTITION = 50_000

_STEPS_PER_CELL = 1024


def find_centres(
    df: DataFrame,
    coordinates: Sequence[Column],
    weight: Column,
    k: int,
    cell_size: float,
) -> Centres:
    """Return ``k`` centres in ascending order, or one per distinct point if there are fewer.

    Points are pre-aggregated into grid cells of width ``cell_size``, so k-means iterates over
    cells, whose number does not grow with the row count. No returned cluster is empty.
    """
    points = df.select(F.array(*coordinates).alias("point"))
    cells = materialize(_aggregate_to_grid(df, coordinates, weight, cell_size))
    num_cells = cells.count()
    if num_cells == 0:
        return []
    if num_cells <= k:
        return sorted(
            _reseed_empty_clusters(
                points, sorted(point for point, _ in cells.collect()), k
            )
        )

    # Initialization samples each partition, so partitioning and row order must be deterministic.
    partitioned = cells.repartition(num_cells // CELLS_PER_PARTITION + 1, "point")
    with cached(partitioned.sortWithinPartitions("point")) as sorted_cells:
        runs = [
            partial(
                _fit_k_means, sorted_cells, k, cell_size * CONVERGENCE_FRACTION, seed
            )
            for seed in SEEDS
        ]
        _, centres = min(run_concurrently(df.sparkSession, runs))
    return sorted(_reseed_empty_clusters(points, centres, k))


def nearest_centre(point: Column, centres: Centres) -> Column:
    """Return the zero-based index of the centre nearest to a coordinate array."""
    if not centres:
        return F.lit(None).cast("int")
    distances = _squared_distances(point, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _aggregate_to_grid(
    df: DataFrame, coordinates: Sequence[Column], weight: Column, cell_size: float
) -> DataFrame:
    """Return the weighted mean ``point`` and total ``weight`` of each non-empty grid cell.

    Offsets within a cell are quantized to integer steps, so the sums do not depend on row order.
    """
    steps = [F.floor(value / cell_size * _STEPS_PER_CELL) for value in coordinates]
    offsets = [F.pmod(step, _STEPS_PER_CELL) for step in steps]
    origins = [step - offset for step, offset in zip(steps, offsets, strict=True)]
    means = [
        (origin + F.sum(offset * weight) / F.sum(weight))
        * (cell_size / _STEPS_PER_CELL)
        for origin, offset in zip(origins, offsets, strict=True)
    ]
    return (
        df.groupBy(*origins)
        .agg(
            F.array(*means).alias("point"), F.sum(weight).cast("double").alias("weight")
        )
        .select("point", "weight")
    )


def _fit_k_means(
    points: DataFrame, k: int, tolerance: float, seed: int
) -> tuple[float, Centres]:
    estimator = KMeans(
        k=k, seed=seed, tol=tolerance, maxIter=MAX_ITERATIONS, weightCol="weight"
    )
    model = estimator.fit(
        points.withColumn("features", array_to_vector(F.col("point")))
    )
    return model.summary.trainingCost, [
        centre.tolist() for centre in model.clusterCenters()
    ]


def _reseed_empty_clusters(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Drop empty clusters and repeatedly add the farthest point as a centre, up to ``k`` centres."""
    min_distance = F.array_min("distances")
    while True:
        used_positions, (_, farthest_point) = (
            points.withColumn("distances", _squared_distances(F.col("point"), centres))
            .agg(
                F.collect_set(F.array_position("distances", min_distance)),
                F.max(F.struct(min_distance, "point")),
            )
            .first()
        )
        centres = [centres[position - 1] for position in sorted(used_positions)]
        if len(centres) == k or farthest_point in centres:
            return centres
        centres.append(farthest_point)


def _squared_distances(point: Column, centres: Centres) -> Column:
    coordinates = [point[axis] for axis in range(len(centres[0]))]

    def squared_distance(centre: list[float]) -> Column:
        deltas = [x - c for x, c in zip(coordinates, centre, strict=True)]
        return sum(delta * delta for delta in deltas)

    return F.array(*map(squared_distance, centres))

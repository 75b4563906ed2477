"""K-means clustering of 2D points."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.operators.running import Accumulator, running

Centres = Sequence[tuple[float, float]]

_TRIAL_ITERATIONS = 3


def fit_centres(
    points: DataFrame,
    key: str,
    x: str,
    y: str,
    n_clusters: int,
    tolerance: float = 1e-5,
) -> Centres:
    """Fit up to ``n_clusters`` centres, each within ``tolerance`` of the mean of its assigned points.

    Lloyd's algorithm evaluates three initialisations in the same scans and keeps the best after a few iterations:
    equal-frequency buckets on ``x`` (ties broken by the unique ``key``), equal-width buckets on ``x``, and quantile
    buckets on ``y``. Unlike with MLlib's random initialisation, the fit is never worse than these bucketings.
    """
    candidates = _initial_centres(points, key, x, y, n_clusters)
    iteration = 0
    while candidates:
        assignments = [
            nearest_centre(F.col(x), F.col(y), centres) for centres in candidates
        ]
        results = sorted(
            zip(_group_means(points, x, y, assignments), candidates, strict=True)
        )
        (_, best_means), best_centres = results[0]
        iteration += 1
        if iteration < _TRIAL_ITERATIONS:
            candidates = [means for (_, means), _ in results]
        elif (
            len(best_means) == len(best_centres)
            and max(map(math.dist, best_centres, best_means)) <= tolerance
        ):
            return sorted(best_centres)
        else:
            candidates = [best_means]
    return []


def nearest_centre(x: Column, y: Column, centres: Centres) -> Column:
    """Return a struct with the nearest centre's ``squared_distance``, ``cluster`` index, ``x`` and ``y``."""
    candidates = [
        F.struct(
            ((x - centre_x) * (x - centre_x) + (y - centre_y) * (y - centre_y)).alias(
                "squared_distance"
            ),
            F.lit(index).alias("cluster"),
            F.lit(centre_x).alias("x"),
            F.lit(centre_y).alias("y"),
        )
        for index, (centre_x, centre_y) in enumerate(centres or [(math.nan, math.nan)])
    ]
    return F.least(*candidates) if len(candidates) > 1 else candidates[0]


def _initial_centres(
    points: DataFrame, key: str, x: str, y: str, n_clusters: int
) -> list[Centres]:
    fractions = [index / n_clusters for index in range(n_clusters + 1)]
    x_quantiles, y_quantiles = points.agg(
        *[F.percentile_approx(axis, fractions, 100_000) for axis in (x, y)]
    ).first()
    if x_quantiles is None:
        return []
    equal_width_splits = [
        x_quantiles[0] + fraction * (x_quantiles[-1] - x_quantiles[0])
        for fraction in fractions
    ]
    ranked, total = _with_rank(
        points, [x, key], band=_bucket_index(x, x_quantiles[1:-1])
    )
    bucket_size, remainder = divmod(total, n_clusters)
    rank_splits = [
        index * bucket_size + min(index, remainder) for index in range(1, n_clusters)
    ]
    buckets = [
        _bucket_index("rank", rank_splits),
        _bucket_index(x, equal_width_splits[1:-1]),
        _bucket_index(y, y_quantiles[1:-1]),
    ]
    assignments = [
        F.struct(F.lit(0.0).alias("squared_distance"), bucket.alias("cluster"))
        for bucket in buckets
    ]
    return [means for _, means in _group_means(ranked, x, y, assignments)]


def _bucket_index(column: str, splits: Sequence[float]) -> Column:
    return sum(((F.col(column) > split).cast("int") for split in splits), F.lit(0))


def _with_rank(
    points: DataFrame, order_cols: Sequence[str], band: Column
) -> tuple[DataFrame, int]:
    """Add a 1-based global rank, computed in parallel for each ``band`` of the sort order. Also return the row count."""
    banded = points.withColumns({"band": band, "rank": F.lit(1)})
    band_sizes = dict(banded.groupBy("band").count().collect())
    offsets = list(
        accumulate(
            (band_sizes.get(index, 0) for index in range(max(band_sizes) + 1)),
            initial=0,
        )
    )
    ranked = running(banded, ["band"], order_cols, {"rank": Accumulator.SUM})
    return (
        ranked.withColumn("rank", F.col("rank") + F.get(F.lit(offsets), "band")),
        offsets[-1],
    )


def _group_means(
    points: DataFrame, x: str, y: str, assignments: Sequence[Column]
) -> list[tuple[float, Centres]]:
    """Return the total squared distance and the cluster means for each candidate assignment."""
    assigned = points.select(
        x, y, F.posexplode(F.array(*assignments)).alias("grouping", "place")
    )
    cluster_stats = assigned.groupBy("grouping", "place.cluster").agg(
        F.sum("place.squared_distance").alias("cost"),
        F.avg(x).alias("x"),
        F.avg(y).alias("y"),
    )
    rows = sorted(cluster_stats.collect())
    rows_by_assignment = [
        [row for row in rows if row.grouping == index]
        for index in range(len(assignments))
    ]
    return [
        (sum(row.cost for row in group), [(row.x, row.y) for row in group])
        for group in rows_by_assignment
    ]

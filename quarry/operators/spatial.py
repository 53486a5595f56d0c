"""Nearest point on the sphere without comparing every pair.

Both sides are placed on a grid of cubes over their 3-D unit vectors. Each
left point is joined (an equi-join on the cube key) with the right points in
its own cube and the 26 around it. Those hold every right point within a chord
distance of the cube's side, so when the best candidate found is closer than
that, no other point can beat it. Left points not settled this way go to the
next round with cubes of twice the side, which in the end cover the sphere.

Distances are the spherical law of cosines (:func:`great_circle_m`); ties in
distance go to the smallest right-hand id.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.geo import EARTH_RADIUS_M, great_circle_m, unit_vector
from quarry.session import reliable_checkpoint

# Aim for about this many right-hand points per occupied cube.
POINTS_PER_CELL = 4.0


def _cells(df: DataFrame, lat: str, lon: str, h: float) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return (df.withColumn("__cx", F.floor(x / h).cast("int"))
            .withColumn("__cy", F.floor(y / h).cast("int"))
            .withColumn("__cz", F.floor(z / h).cast("int")))


def _candidates(points: DataFrame, cells: DataFrame, h: float) -> DataFrame:
    """Each point with the right-hand points of its cube and the 26 around it, at distance ``__d``."""
    probes = _cells(points, "__llat", "__llon", h)
    for key in ("__cx", "__cy", "__cz"):
        probes = (probes.select("*", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("__o"))
                  .withColumn(key, F.col(key) + F.col("__o")).drop("__o"))
    return (probes.join(cells, ["__cx", "__cy", "__cz"])
            .withColumn("__d", great_circle_m(F.col("__llat"), F.col("__llon"), F.col("__rlat"), F.col("__rlon"))))


def nearest_join(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                 left_lat: str = "latitude", left_lon: str = "longitude",
                 right_lat: str = "latitude", right_lon: str = "longitude",
                 carry: list[str] | None = None, distance: str = "distance_m") -> DataFrame:
    """For each left row with coordinates, the nearest right row.

    Returns ``left_id``, ``right_id``, ``distance`` and the ``carry`` columns
    of the chosen right row. Left rows with NULL coordinates are dropped;
    right rows with NULL coordinates are never candidates.
    """
    carry = carry or []
    lpts = (left.select(left_id, F.col(left_lat).alias("__llat"), F.col(left_lon).alias("__llon"))
            .filter(F.col("__llat").isNotNull() & F.col("__llon").isNotNull()))
    rpts = (right.select(right_id, *carry, F.col(right_lat).alias("__rlat"), F.col(right_lon).alias("__rlon"))
            .filter(F.col("__rlat").isNotNull() & F.col("__rlon").isNotNull()))
    rpts = reliable_checkpoint(rpts)
    n_right = rpts.count()
    if n_right == 0:
        return lpts.select(left_id, F.lit(None).cast(right.schema[right_id].dataType).alias(right_id),
                           F.lit(None).cast("double").alias(distance),
                           *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in carry]).limit(0)
    h = min(2.0, math.sqrt(4 * math.pi * POINTS_PER_CELL / n_right))
    pending = lpts
    results = []
    while True:
        cells = _cells(rpts, "__rlat", "__rlon", h)
        # Least distances need no sorting of all candidates, only those at that distance are then told apart by id.
        least = _candidates(pending, cells, h).groupBy(left_id).agg(F.min("__d").alias("__least"))
        cand = _candidates(pending.join(least, left_id), cells, h).filter(F.col("__d") == F.col("__least"))
        best = cand.groupBy(left_id).agg(F.min_by(F.struct("__d", right_id, *carry), F.struct("__d", right_id)).alias("__b"))
        best = best.select(left_id, "__b.*").withColumnRenamed("__d", distance)
        if h >= 2.0:  # the sphere's diameter
            results.append(best)
            break
        bound = 2 * EARTH_RADIUS_M * math.asin(min(1.0, h / 2.0))
        settled = best.filter(F.col(distance) < F.lit(bound * (1 - 1e-9)))
        results.append(settled)
        pending = reliable_checkpoint(pending.join(settled.select(left_id), left_id, "left_anti"))
        if pending.isEmpty():
            break
        h *= 2
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out.select(left_id, right_id, distance, *carry)

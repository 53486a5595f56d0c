"""Robust locally weighted linear smoothing (LOWESS, Cleveland 1979) of many
series.

For each point, its ``r = max(2, floor(frac * n))`` nearest points in x
(itself included) are weighted by the tricube of distance over the largest of
those distances, and a weighted straight line is evaluated at the point.
Robustifying passes multiply in bisquare weights of the residuals scaled by
six times the series' median absolute residual.

In one dimension the nearest points are a run of consecutive points in x
order, so each series is cut into blocks of consecutive positions, and every
block also receives the ``r`` rows on either side of it (its halo). Each
block is one ``applyInPandas`` group of bounded size. The median absolute
residual of each series is an exact aggregate between passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.series import positions
from quarry.operators.stats import exact_median
from quarry.session import reliable_checkpoint

MIN_BLOCK = 4096


def _fit_points(x: np.ndarray, y: np.ndarray, rw: np.ndarray, own: np.ndarray, r: int) -> np.ndarray:
    """Local linear fit at each index in ``own``; x sorted, neighbours searched in this array."""
    n = len(x)
    out = np.empty(len(own))
    left = 0
    for j, i in enumerate(own):
        # The r nearest points are a run containing i; slide it right while
        # the next point on the right is closer than the leftmost one.
        left = min(max(left, i - r + 1), n - r)
        while left + r < n and left < i and x[left + r] - x[i] < x[i] - x[left]:
            left += 1
        sl = slice(left, left + r)
        xs, ys = x[sl] - x[i], y[sl]  # from the point itself, so that large x keep their digits
        dist = np.abs(xs)
        dmax = dist.max()
        if dmax > 0:
            w = np.clip(1 - (dist / dmax) ** 3, 0, None) ** 3
        else:
            w = np.ones_like(dist)
        w = w * rw[sl]
        sw = w.sum()
        if sw <= 0:
            out[j] = np.nan
            continue
        mx = (w * xs).sum() / sw
        my = (w * ys).sum() / sw
        vx = (w * (xs - mx) ** 2).sum()
        if vx <= 1e-12 * sw * dmax ** 2:
            out[j] = my
        else:
            beta = (w * (xs - mx) * (ys - my)).sum() / vx
            out[j] = my - beta * mx
    return out


def lowess(df: DataFrame, by: Sequence[str], x: str, y: str, frac: float, iterations: int = 3,
           chunk: Column | None = None, name: str = "smoothed") -> DataFrame:
    """Add ``name``, the robust LOWESS fit of ``y`` on ``x`` within each series ``by``.

    ``x`` must be numeric; rows with a NULL ``y`` are dropped. ``chunk`` (an
    order-preserving bucket of ``x``) bounds the groups used to number rows.
    """
    by = list(by)
    pts = df.select("*", F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y"))
    pts = pts.filter(F.col("__y").isNotNull())
    chunk = chunk if chunk is not None else F.floor(F.col("__x") / F.lit(21600.0))
    pts = positions(pts, by, ["__x"], chunk, "__pos")
    sizes = pts.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    sizes = sizes.withColumn("__r", F.greatest(F.lit(2), F.floor(F.col("__n") * frac)).cast("long"))
    sizes = sizes.withColumn("__r", F.least(F.col("__r"), F.col("__n")))
    sizes = sizes.withColumn("__block", F.greatest(F.lit(MIN_BLOCK), F.col("__r")).cast("long"))
    pts = reliable_checkpoint(pts.join(sizes, by).withColumn("__rw", F.lit(1.0)))
    largest = pts.agg(F.max("__n")).first()[0] or 0
    key_fields = [pts.schema[c] for c in by]
    fit_schema = T.StructType(key_fields + [T.StructField("__pos", T.LongType()), T.StructField("__fit", T.DoubleType())])

    def fit_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__pos", kind="stable")
        r = int(pdf["__r"].iloc[0])
        xs = pdf["__x"].to_numpy(float)
        own_mask = (pdf["__home"] == pdf["__blk"]).to_numpy()
        own = np.nonzero(own_mask)[0]
        fit = _fit_points(xs, pdf["__y"].to_numpy(float), pdf["__rw"].to_numpy(float), own, r)
        res = pdf.iloc[own][by + ["__pos"]].copy()
        res["__fit"] = fit
        return res

    current = pts
    for it in range(iterations + 1):
        # Each row goes to its own block and to a neighbour block when within r of its edge.
        home = F.floor(F.col("__pos") / F.col("__block")).cast("long")
        lo_blk = F.floor((F.col("__pos") - F.col("__r")) / F.col("__block")).cast("long")
        hi_blk = F.floor((F.col("__pos") + F.col("__r")) / F.col("__block")).cast("long")
        blocks = F.array_distinct(F.array(lo_blk, home, hi_blk))
        spread = (current.select(*by, "__pos", "__x", "__y", "__rw", "__r", "__block", home.alias("__home"),
                                 F.explode(blocks).alias("__blk")))
        fits = spread.groupBy(*by, "__blk").applyInPandas(fit_block, fit_schema)
        current = reliable_checkpoint(current.drop("__fit").join(fits, [*by, "__pos"]))
        if it == iterations:
            break
        resid = F.abs(F.col("__y") - F.col("__fit"))
        med = exact_median(current.select(*by, resid.alias("__e")), by, "__e", "__s", largest_group=largest)
        u = F.least(F.lit(1.0), resid / (F.lit(6.0) * F.col("__s")))
        weight = (F.when(F.col("__s") > 0, F.pow(1 - u * u, 2))
                  .otherwise(F.when(resid == 0, F.lit(1.0)).otherwise(F.lit(0.0))))
        current = current.join(med, by).withColumn("__rw", weight).drop("__s")
    keep = [c for c in df.columns]
    return current.select(*keep, F.col("__fit").alias(name))

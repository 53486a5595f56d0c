"""Cities, stations, GPS tracks and sensor feeds against DuckDB and brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from quarry.operators.spatial import nearest_join


def _round4(us):
    q, r = divmod(us, 4_000_000)
    if 2 * r > 4_000_000 or (2 * r == 4_000_000 and q % 2 == 1):
        q += 1
    return q * 4_000_000


def test_nearest_join_sorts_only_the_nearest_candidates(spark, capsys):
    points = "{} long, latitude double, longitude double"
    left = spark.createDataFrame([(1, 10.0, 20.0), (2, -40.0, 0.0)], points.format("city"))
    right = spark.createDataFrame([(7, 10.0, 21.0), (5, 10.0, 21.0), (3, -41.0, 0.0)], points.format("place"))
    found = nearest_join(left, right, "city", "place")
    assert sorted((r.city, r.place) for r in found.collect()) == [(1, 5), (2, 3)]
    found.explain()
    assert "partial_min(__d" in capsys.readouterr().out

"""Colour features and colour-naming models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import colours
from tests.compare import assert_same_rows

CASES = [
    (colours.colour_lab_features, colours.COLOUR_LAB_FEATURES_SQL),
    (colours.colour_hsv_features, colours.COLOUR_HSV_FEATURES_SQL),
    (colours.min_max_scale_colour, colours.MIN_MAX_SCALE_COLOUR_SQL),
    (colours.colour_bayes, colours.COLOUR_BAYES_SQL),
    (colours.knn_colour_predict, colours.KNN_COLOUR_PREDICT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), duck, sql)


def test_hsv_of_greys_black_and_white(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (1.0, 1.0, 1.0), (0.5, 0.5, 0.5), (1.0, 0.0, 0.0), (1.0, 0.0, 0.01)],
                               "r double, g double, b double")
    h, s, v = colours.hsv_columns(F.col("r"), F.col("g"), F.col("b"))
    got = [tuple(round(x, 6) for x in r) for r in df.select(h, s, v).collect()]
    assert got[:3] == [(0.0, 0.0, 0.0), (0.0, 0.0, 1.0), (0.0, 0.0, 0.5)]
    assert got[3] == (0.0, 1.0, 1.0) and 0.99 < got[4][0] < 1.0


def test_lab_round_trip(spark):
    df = spark.createDataFrame([(0.2, 0.4, 0.6), (0.9, 0.1, 0.3), (0.0, 0.0, 0.0)], "r double, g double, b double")
    L, a, b = colours.lab_columns(F.col("r"), F.col("g"), F.col("b"))
    back = df.select(*colours.lab_to_rgb_columns(L, a, b)).collect()
    for src, dst in zip(df.collect(), back):
        assert all(abs(x - y) < 1e-4 for x, y in zip(src, dst))


def test_split_is_repeatable_and_near_fraction(spark, sf):
    a = {r.sample_id: r.split for r in colours.train_valid_split(spark, sf).collect()}
    b = {r.sample_id: r.split for r in colours.train_valid_split(spark, sf).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.65 < share < 0.85


def test_models_beat_majority_on_held_out_rows(spark, data_root):
    sf = f"{data_root}/sf0.1"
    acc = {r.model: r for r in colours.colour_naming(spark, sf).collect()}
    assert set(acc) == {"bayes_rgb", "bayes_lab", "knn_rgb", "knn_hsv", "forest_rgb", "forest_hsv"}
    for r in acc.values():
        assert 0 <= r.train_accuracy <= 1 and 0 <= r.valid_accuracy <= 1
    # The most common label holds about a quarter of labelled rows.
    assert acc["forest_rgb"].valid_accuracy > 0.5 and acc["knn_rgb"].valid_accuracy > 0.5


def test_tree_uses_at_most_four_labels(spark, sf):
    got = colours.colour_decision_tree(spark, sf).select("predicted").distinct().count()
    assert 1 <= got <= 4


def test_knn_exact_for_query_far_outside_reference_box(spark):
    import numpy as np
    from quarry.operators.neighbours import knn_join
    rng = np.random.default_rng(2)
    ref = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(0, 1, (200, 2)))],
                                "ref_id long, x double, y double")
    query = spark.createDataFrame([(1, 50.0, -40.0), (2, 0.5, 0.5)], "qid long, x double, y double")
    got = knn_join(query, ref, "qid", "ref_id", ["x", "y"], 3).collect()
    pts = np.array([(r.x, r.y) for r in ref.orderBy("ref_id").collect()])
    for qid, qx, qy in ((1, 50.0, -40.0), (2, 0.5, 0.5)):
        d = np.hypot(pts[:, 0] - qx, pts[:, 1] - qy)
        want = sorted(np.argsort(d, kind="stable")[:3].tolist())
        assert sorted(r.ref_id for r in got if r.qid == qid) == want


def test_knn_with_flat_axis_equal_points_and_far_queries(spark):
    import random
    from quarry.operators.neighbours import knn_join
    pick = random.Random(2)
    refs = [(i, pick.random(), 1.0, 1e-7 * pick.random()) for i in range(300)] + [(i, 0.5, 1.0, 0.0) for i in range(300, 900)]
    asked = [(i, pick.random(), pick.random(), 0.0) for i in range(20)] + [(20, 40.0, -3.0, 9.0), (21, 0.5, 1.0, 0.0)]
    got = knn_join(spark.createDataFrame(asked, "q long, x double, y double, z double"),
                   spark.createDataFrame(refs, "r long, x double, y double, z double"), "q", "r", ["x", "y", "z"], 4).collect()
    for q, *at in asked:
        want = sorted((sum((a - b) ** 2 for a, b in zip(at, ref[1:])) ** 0.5, ref[0]) for ref in refs)[:4]
        assert [r.r for r in sorted((r for r in got if r.q == q), key=lambda r: r["rank"])] == [ref for _, ref in want]


def test_knn_in_many_leaves_and_dimensions(spark, monkeypatch):
    import numpy as np
    from quarry.operators import neighbours
    monkeypatch.setattr(neighbours, "LEAF_POINTS", 20)
    monkeypatch.setattr(neighbours, "QUERIES", 7)
    rng = np.random.default_rng(4)
    names = [f"x{i}" for i in range(61)]
    for dims in (2, 61):
        refs = np.round(rng.normal(size=(700, 3)) @ rng.normal(size=(3, dims)), 1)
        refs[:200] = refs[0]  # equal points, of which the smallest ids count
        asked = np.vstack([refs[::50] + 0.01, refs[:3], np.full((1, dims), 1e4)])
        tables = [spark.createDataFrame([(f"{i:04}", *map(float, row)) for i, row in enumerate(rows)],
                                        ", ".join([f"{key} string", *(f"{name} double" for name in names[:dims])]))
                  for key, rows in (("q", asked), ("r", refs))]
        got = neighbours.knn_join(*tables, "q", "r", names[:dims], 5).orderBy("q", "rank").collect()
        want = [np.argsort([np.sqrt(sum((a - b)**2 for a, b in zip(one, ref))) for ref in refs], kind="stable")[:5] for one in asked]
        assert [int(row.r) for row in got] == np.concatenate(want).tolist()
        none = neighbours.knn_join(tables[0], tables[1].limit(0), "q", "r", names[:dims], 5)
        assert none.count() == 0
        assert neighbours.knn_join(tables[0], tables[1].filter("r >= '0697'"), "q", "r", names[:dims], 5).count() == 3 * len(asked)

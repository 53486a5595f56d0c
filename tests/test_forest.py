"""Forests fitted in parts: the trees don't depend on where their nodes are cut."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import forest


@pytest.fixture(scope="module")
def points(spark):
    # Made-up points: the label tells the quarter of the square, and one in twenty is wrong.
    pick = np.random.default_rng(3)
    at = pick.uniform(0, 1, (3000, 2)).round(2)
    label = np.where(pick.uniform(size=3000) < 0.05, "odd", np.char.add("q", (2 * (at[:, 0] > 0.5) + (at[:, 1] > 0.3)).astype(str)))
    rows = [(i, str(name), float(x), float(y)) for i, (name, (x, y)) in enumerate(zip(label, at))]
    return spark.createDataFrame(rows, "id long, label string, x double, y double")


def test_forest_is_the_same_when_large_nodes_are_cut_by_counts(points, monkeypatch):
    def votes():
        found = forest.forest_predict(points.filter("id < 2000"), points, "id", "label", ["x", "y"], trees=5, depth=6)
        return {row.id: row.predicted for row in found.collect()}

    whole = votes()
    monkeypatch.setattr(forest, "NODE_ROWS", 600)
    monkeypatch.setattr(forest, "TASK_ROWS", 700)
    assert votes() == whole
    right = [whole[row.id] == row.label for row in points.filter("id >= 2000").collect()]
    assert len(whole) == 3000 and np.mean(right) > 0.9


def test_best_cut_is_the_one_of_all_that_leaves_the_purest_halves():
    pick = np.random.default_rng(5)
    place, value, label, weight = (pick.integers(low, high, 400) for low, high in ((0, 6), (0, 9), (0, 4), (1, 4)))
    gain, cut = forest.best_cuts(place, value, label, weight, 7)

    def purity(side):
        return sum(weight[side & (label == name)].sum()**2 for name in range(4)) / weight[side].sum()

    for one in range(6):
        gains = {at: purity((place == one) & (value <= at)) + purity((place == one) & (value > at)) - purity(place == one) for at in range(8)}
        assert gain[one] == pytest.approx(max(gains.values())) and gains[cut[one]] == pytest.approx(gain[one])
    assert gain[6] == 0


def test_forest_of_few_or_no_rows(points):
    def labels(train):
        return {row.predicted for row in forest.forest_predict(train, points.limit(50), "id", "label", ["x", "y"], trees=5).collect()}

    one = points.filter("id = 1")
    assert labels(one) == {one.first().label} and labels(points.limit(0)) == {None}

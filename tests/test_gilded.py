"""Gilded-comment features, the threshold rule's scores and the boosted models."""

from __future__ import annotations

import pytest

from quarry.plans import gilded
from tests.compare import assert_same_rows

CASES = [
    (gilded.gilded_features, gilded.GILDED_FEATURES_SQL),
    (gilded.one_hot_distinguished, gilded.ONE_HOT_DISTINGUISHED_SQL),
    (gilded.classification_report, gilded.CLASSIFICATION_REPORT_SQL),
    (gilded.prediction_accuracy, gilded.PREDICTION_ACCURACY_SQL),
    (gilded.misclassified, gilded.MISCLASSIFIED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), duck, sql)


def test_latest_copy_wins(spark):
    rows = [("a", 10, 5, "x", None), ("a", 12, 3, "y", None), ("a", 12, None, "z", None),
            ("b", 1, None, "p", "moderator")]
    df = spark.createDataFrame(rows, "id string, retrieved_on bigint, score bigint, body string, distinguished string")
    got = {r.id: (r.body, r.score) for r in gilded.latest_comments(df).collect()}
    assert got == {"a": ("y", 3), "b": ("p", None)}


def test_balance_is_exact_and_repeatable(spark, sf):
    a = gilded.balance_gilded_classes(spark, sf)
    counts = {r.gilded_flag: r["count"] for r in a.groupBy("gilded_flag").count().collect()}
    assert counts[0] == counts[1] > 0
    b = gilded.balance_gilded_classes(spark, sf)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_boosting_fits_comments_alike_in_all_bins_as_one_weighted_row(spark, monkeypatch):
    # Made-up comments: long ones with a high score are gilded.
    rows = spark.range(3000).selectExpr("string(id) AS id", "double(id % 300) AS score", "0d AS controversiality",
                                        "if(id % 7 = 0, NULL, double(id % 11)) AS body_chars", "double(id % 2) AS edited_flag",
                                        "if(id % 5 = 0, 'moderator', 'none') AS distinguished") \
        .selectExpr("*", "double(score >= 200 AND coalesce(body_chars, 5) > 3) AS label")
    fitted = []
    monkeypatch.setattr(gilded, "reliable_checkpoint", lambda df: fitted.append(df.cache()) or fitted[-1])
    found = gilded.fit_boosting(rows).transform(rows)
    assert fitted[0].count() < 2500 and fitted[0].agg({"weight": "sum"}).first()[0] == 3000
    assert found.filter("prediction = label").count() > 2850

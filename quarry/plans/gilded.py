"""Predicting the rare "gilded" comments: one feature row per comment,
category encodings, class balancing, a fixed threshold rule with its scores,
and boosted-tree classifiers fitted with and without balancing.

A comment fetched several times keeps the copy with the latest
``retrieved_on`` (then the highest score, NULL lowest).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.forest import cut_points
from quarry.operators.sampling import balance_classes, train_valid_split
from quarry.session import reliable_checkpoint
from quarry.sources.tables import read_table

SEED = 42
THRESHOLD = 40
NUMERIC = ["score", "controversiality", "body_chars", "edited_flag"]
# Ranges of each number that boosted trees tell apart.
BINS = 32
TIE_BREAK = ["controversiality", "gilded", "edited", "distinguished", "body"]
# Ordinal levels of the distinguished mark.
DISTINGUISHED_LEVELS = {"none": 0, "moderator": 1, "admin": 2}


def latest_comments(df: DataFrame) -> DataFrame:
    """One row per comment id: the latest retrieval, then the highest score (NULL lowest)."""
    cols = [c for c in df.columns if c != "id"]
    # NULL retrieval times and scores rank lowest; copies tied on both are
    # told apart by their other columns (non-NULL first) so the pick is stable.
    keys = ["retrieved_on", "score"] + [c for c in TIE_BREAK if c in cols]
    order = F.struct(*[x for c in keys for x in (F.col(c).isNotNull(), F.col(c))])
    best = df.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("__c"))
    return best.select("id", "__c.*")


def features_of(df: DataFrame) -> DataFrame:
    """Feature columns and the gilded label of each distinct comment."""
    latest = latest_comments(df.select("id", "retrieved_on", "score", "controversiality", "body", "edited",
                                       "distinguished", "gilded"))
    return latest.select(
        "id",
        F.coalesce(F.col("score"), F.lit(0)).cast("bigint").alias("score"),
        F.col("controversiality").cast("bigint").alias("controversiality"),
        F.char_length("body").cast("int").alias("body_chars"),
        F.when(F.col("edited") == "false", 0).otherwise(1).cast("int").alias("edited_flag"),
        F.coalesce(F.col("distinguished"), F.lit("none")).alias("distinguished"),
        F.when(F.col("gilded") > 0, 1).otherwise(0).cast("int").alias("gilded_flag"))


def comment_features(spark: SparkSession, folder: str) -> DataFrame:
    return features_of(read_table(spark, folder, "forum_comments"))


def gilded_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature row per distinct comment, with the distinguished mark as an ordinal."""
    f = comment_features(spark, folder)
    level = F.lit(None).cast("int")
    for name, value in DISTINGUISHED_LEVELS.items():
        level = F.when(F.col("distinguished") == name, F.lit(value)).otherwise(level)
    return f.select("id", "score", "controversiality", "body_chars", "edited_flag",
                    level.cast("int").alias("distinguished_level"), "gilded_flag")


LATEST_SQL = """
WITH c AS (SELECT id, arg_max(row(score, controversiality, body, edited, distinguished, gilded),
                              row(retrieved_on IS NOT NULL, retrieved_on, score IS NOT NULL, score,
                                  controversiality IS NOT NULL, controversiality, gilded IS NOT NULL, gilded,
                                  edited IS NOT NULL, edited, distinguished IS NOT NULL, distinguished,
                                  body IS NOT NULL, body)) AS r
           FROM forum_comments GROUP BY id),
f AS (SELECT id, CAST(coalesce(r[1], 0) AS BIGINT) AS score, CAST(r[2] AS BIGINT) AS controversiality,
             CAST(length(r[3]) AS INTEGER) AS body_chars,
             CAST(CASE WHEN r[4] = 'false' THEN 0 ELSE 1 END AS INTEGER) AS edited_flag,
             coalesce(r[5], 'none') AS distinguished,
             CAST(CASE WHEN r[6] > 0 THEN 1 ELSE 0 END AS INTEGER) AS gilded_flag,
             CAST(CASE WHEN coalesce(r[1], 0) > 40 THEN 1 ELSE 0 END AS INTEGER) AS predicted FROM c)
"""

GILDED_FEATURES_SQL = LATEST_SQL + """
SELECT id, score, controversiality, body_chars, edited_flag,
       CAST(CASE distinguished WHEN 'none' THEN 0 WHEN 'moderator' THEN 1 WHEN 'admin' THEN 2 END AS INTEGER)
         AS distinguished_level, gilded_flag FROM f
"""


def one_hot_distinguished(spark: SparkSession, folder: str) -> DataFrame:
    """One indicator per distinguished category (NULL read as ``none``), every row kept."""
    df = read_table(spark, folder, "forum_comments").select(
        "id", F.coalesce(F.col("distinguished"), F.lit("none")).alias("cat"))
    found = df.agg(F.array_sort(F.collect_set("cat")).alias("found")).select("found").scalar()
    indicators = F.transform("categories", lambda name: (name == F.col("cat")).cast("int"))
    return df.withColumn("categories", found).select("id", indicators.alias("indicators"), "categories")


ONE_HOT_DISTINGUISHED_SQL = """
WITH d AS (SELECT id, coalesce(distinguished, 'none') AS cat FROM forum_comments),
c AS (SELECT list_sort(list(DISTINCT cat)) AS cats FROM d)
SELECT d.id, [CAST(CASE WHEN x = d.cat THEN 1 ELSE 0 END AS INTEGER) FOR x IN c.cats] AS indicators,
       c.cats AS categories
FROM d, c
"""


def balance_gilded_classes(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Every gilded comment and an equal-size seeded sample of the others."""
    f = comment_features(spark, folder).select("id", "gilded_flag")
    return balance_classes(f, "gilded_flag", ["id"], seed)


# ---------------------------------------------------------------- threshold rule

def threshold_predictions(spark: SparkSession, folder: str, threshold: int = THRESHOLD) -> DataFrame:
    f = comment_features(spark, folder)
    return f.withColumn("predicted", F.when(F.col("score") > threshold, 1).otherwise(0).cast("int"))


def report_of(pred: DataFrame, label: str = "gilded_flag", prediction: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support for classes 0 and 1, then macro and weighted means.

    Undefined ratios are reported as 0.
    """
    y, p = F.col(label), F.col(prediction)
    c = pred.agg(*[F.count(F.when((y == a) & (p == b), 1)).alias(f"n{a}{b}") for a in (0, 1) for b in (0, 1)])

    def div(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    rows = []
    for k in (0, 1):
        other = 1 - k
        tp = F.col(f"n{k}{k}").cast("double")
        predicted = F.col(f"n{k}{k}") + F.col(f"n{other}{k}")
        actual = F.col(f"n{k}{k}") + F.col(f"n{k}{other}")
        prec, rec = div(tp, predicted), div(tp, actual)
        rows.append((str(k), prec, rec, div(2 * prec * rec, prec + rec), actual))
    total = rows[0][4] + rows[1][4]
    per_class = [F.struct(F.lit(n).alias("class"), pr.alias("precision"), rc.alias("recall"), f1.alias("f1"),
                          sup.cast("bigint").alias("support")) for n, pr, rc, f1, sup in rows]
    macro = F.struct(F.lit("macro avg").alias("class"), ((rows[0][1] + rows[1][1]) / 2).alias("precision"),
                     ((rows[0][2] + rows[1][2]) / 2).alias("recall"), ((rows[0][3] + rows[1][3]) / 2).alias("f1"),
                     total.cast("bigint").alias("support"))

    def weighted(i):
        return div(rows[0][i] * rows[0][4] + rows[1][i] * rows[1][4], total)

    wavg = F.struct(F.lit("weighted avg").alias("class"), weighted(1).alias("precision"), weighted(2).alias("recall"),
                    weighted(3).alias("f1"), total.cast("bigint").alias("support"))
    return c.select(F.explode(F.array(*per_class, macro, wavg)).alias("r")).select("r.*")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class scores of the threshold rule (score above 40 predicts gilded)."""
    return report_of(threshold_predictions(spark, folder))


CLASSIFICATION_REPORT_SQL = LATEST_SQL + """,
n AS (SELECT count(*) FILTER (WHERE gilded_flag = 0 AND predicted = 0)::DOUBLE AS n00,
             count(*) FILTER (WHERE gilded_flag = 0 AND predicted = 1)::DOUBLE AS n01,
             count(*) FILTER (WHERE gilded_flag = 1 AND predicted = 0)::DOUBLE AS n10,
             count(*) FILTER (WHERE gilded_flag = 1 AND predicted = 1)::DOUBLE AS n11 FROM f),
k AS (SELECT '0' AS class, CASE WHEN n00 + n10 > 0 THEN n00 / (n00 + n10) ELSE 0 END AS p,
             CASE WHEN n00 + n01 > 0 THEN n00 / (n00 + n01) ELSE 0 END AS r, n00 + n01 AS s FROM n
      UNION ALL
      SELECT '1', CASE WHEN n11 + n01 > 0 THEN n11 / (n11 + n01) ELSE 0 END,
             CASE WHEN n11 + n10 > 0 THEN n11 / (n11 + n10) ELSE 0 END, n11 + n10 FROM n),
m AS (SELECT class, p, r, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1, s FROM k)
SELECT class, p AS precision, r AS recall, f1, CAST(s AS BIGINT) AS support FROM m
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), CAST(sum(s) AS BIGINT) FROM m
UNION ALL SELECT 'weighted avg', CASE WHEN sum(s) > 0 THEN sum(p * s) / sum(s) ELSE 0 END,
                 CASE WHEN sum(s) > 0 THEN sum(r * s) / sum(s) ELSE 0 END,
                 CASE WHEN sum(s) > 0 THEN sum(f1 * s) / sum(s) ELSE 0 END, CAST(sum(s) AS BIGINT) FROM m
"""


def accuracy_of(pred: DataFrame) -> DataFrame:
    hit = (F.col("predicted") == F.col("gilded_flag")).cast("double")
    c = pred.agg(F.count(F.lit(1)).alias("n_all"), F.avg(hit).alias("a_all"),
                 *[F.count(F.when(F.col("gilded_flag") == k, 1)).alias(f"n_{k}") for k in (0, 1)],
                 *[F.avg(F.when(F.col("gilded_flag") == k, hit)).alias(f"a_{k}") for k in (0, 1)])
    return c.selectExpr("stack(3, 'all', n_all, a_all, '0', n_0, a_0, '1', n_1, a_1) AS (scope, n, accuracy)") \
        .select("scope", F.col("n").cast("bigint"), "accuracy")


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct threshold-rule predictions, overall and per true class."""
    return accuracy_of(threshold_predictions(spark, folder))


PREDICTION_ACCURACY_SQL = LATEST_SQL + """
SELECT 'all' AS scope, count(*) AS n, avg(CASE WHEN predicted = gilded_flag THEN 1.0 ELSE 0.0 END) AS accuracy FROM f
UNION ALL SELECT '0', count(*), avg(CASE WHEN predicted = gilded_flag THEN 1.0 ELSE 0.0 END) FROM f WHERE gilded_flag = 0
UNION ALL SELECT '1', count(*), avg(CASE WHEN predicted = gilded_flag THEN 1.0 ELSE 0.0 END) FROM f WHERE gilded_flag = 1
"""


def misclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Comments whose threshold-rule prediction differs from their label."""
    p = threshold_predictions(spark, folder)
    return p.filter(F.col("predicted") != F.col("gilded_flag")).select("id", "gilded_flag", "predicted")


MISCLASSIFIED_SQL = LATEST_SQL + """
SELECT id, gilded_flag, predicted FROM f WHERE predicted <> gilded_flag
"""


# ---------------------------------------------------------------- boosted trees

def fit_boosting(rows: DataFrame, seed: int = SEED) -> PipelineModel:
    """One-hot category (all kept), training-mean imputation, 50 rounds of depth-3 trees.

    Trees tell numbers apart only by their bins, so comments that agree in all bins are
    fitted as one row that weighs as much as they do. Those rows stay few.
    """
    filled, binned = [f"{c}_f" for c in NUMERIC], [f"{c}_bin" for c in NUMERIC]
    cleaned = Pipeline(stages=[
        StringIndexer(inputCol="distinguished", outputCol="dist_idx", stringOrderType="alphabetAsc",
                      handleInvalid="keep"),
        Imputer(inputCols=NUMERIC, outputCols=filled, strategy="mean"),
    ]).fit(rows)
    clean = cleaned.transform(rows)
    # A number that equals a cut belongs below it.
    edges = [[-math.inf, *(np.nextafter(cuts, math.inf).tolist() or [0.0]), math.inf] for cuts in cut_points(clean, filled, BINS)]
    bins = Bucketizer(splitsArray=edges, inputCols=filled, outputCols=binned)
    alike = bins.transform(clean).groupBy("dist_idx", *binned, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    boosted = Pipeline(stages=[
        OneHotEncoder(inputCols=["dist_idx"], outputCols=["dist_vec"], dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=binned + ["dist_vec"], outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, maxDepth=3, maxBins=BINS,
                      minWeightFractionPerNode=0.1, seed=seed),
    ]).fit(reliable_checkpoint(alike.coalesce(1)))
    return PipelineModel([*cleaned.stages, bins, *boosted.stages])


def _prepared(features: DataFrame) -> DataFrame:
    return features.select("id", *[F.col(c).cast("double").alias(c) for c in NUMERIC], "distinguished",
                           "gilded_flag", F.col("gilded_flag").cast("double").alias("label"))


def gilded_boosting(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Boosted-tree predictions on validation comments, fitted plain and on balanced training rows."""
    rows = reliable_checkpoint(train_valid_split(_prepared(comment_features(spark, folder)), "id", 0.75, seed))
    train = rows.filter(F.col("split") == "train")
    valid = rows.filter(F.col("split") == "valid")
    out = []
    balanced = reliable_checkpoint(balance_classes(train, "gilded_flag", ["id"], seed))
    for variant, fit_rows in (("plain", train), ("balanced", balanced)):
        model = fit_boosting(fit_rows, seed)
        out.append(model.transform(valid).select("id", F.lit(variant).alias("variant"), "gilded_flag",
                                                 F.col("prediction").cast("int").alias("predicted")))
    return out[0].unionByName(out[1])


def imbalance_study(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Per-class validation scores of boosted trees before and after balancing the classes."""
    rows = reliable_checkpoint(_prepared(comment_features(spark, folder)))
    out = []
    for run, data in (("plain", rows), ("balanced", balance_classes(rows, "gilded_flag", ["id"], seed))):
        split = reliable_checkpoint(train_valid_split(data, "id", 0.75, seed))
        model = fit_boosting(split.filter(F.col("split") == "train"), seed)
        pred = model.transform(split.filter(F.col("split") == "valid")).withColumn(
            "predicted", F.col("prediction").cast("int"))
        report = report_of(pred).filter(F.col("class").isin("0", "1"))
        acc = pred.agg(F.avg((F.col("predicted") == F.col("gilded_flag")).cast("double")).alias("accuracy"))
        out.append(report.select(F.lit(run).alias("run"), "class", "precision", "recall", "f1", "support",
                                 acc.select("accuracy").scalar().alias("accuracy")))
    return out[0].unionByName(out[1])

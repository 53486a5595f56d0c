"""Naming colours from their RGB values: colour-space features (CIE L*a*b*,
HSV), scaling, a repeatable train/validation split, and colour-naming models
(Gaussian naive Bayes, k nearest neighbours, random forest, a depth-two
tree), compared on one shared split and drawn over a Lab plane.

Labels are used exactly as given, so ``Red`` and ``red `` (trailing space)
are separate classes. Features r, g, b are the channels divided by 255.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.forest import forest_predict
from quarry.operators.neighbours import knn_join, knn_vote
from quarry.operators.sampling import train_valid_split as split_rows
from quarry.session import reliable_checkpoint
from quarry.sources.arff import read_arff, write_arff
from quarry.sources.tables import read_table

# sRGB (linear) to CIE XYZ matrix, rows X, Y, Z.
RGB_TO_XYZ = [[0.412453, 0.357580, 0.180423],
              [0.212671, 0.715160, 0.072169],
              [0.019334, 0.119193, 0.950227]]
# D65 reference white (X, Y, Z).
D65_WHITE = [0.95047, 1.0, 1.08883]
# XYZ back to linear RGB: the inverse of the matrix above.
XYZ_TO_RGB = np.linalg.inv(np.array(RGB_TO_XYZ)).tolist()

SEED = 42


def samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "colour_samples")


def with_rgb(df: DataFrame) -> DataFrame:
    """Rows with all channels present: sample_id, label and r, g, b in [0, 1]."""
    kept = df.filter(F.col("R").isNotNull() & F.col("G").isNotNull() & F.col("B").isNotNull())
    # Column names are case-insensitive, so the 0-255 channels are replaced.
    return kept.select("sample_id", "label", (F.col("R") / 255.0).alias("r"), (F.col("G") / 255.0).alias("g"),
                       (F.col("B") / 255.0).alias("b"))


def labelled(df: DataFrame) -> DataFrame:
    return with_rgb(df).filter(F.col("label").isNotNull())


def unlabelled(df: DataFrame) -> DataFrame:
    return with_rgb(df).filter(F.col("label").isNull())


# ---------------------------------------------------------------- colour spaces

def lab_columns(r: Column, g: Column, b: Column) -> tuple[Column, Column, Column]:
    """CIE L*a*b* (D65) of sRGB channels in [0, 1]."""
    def linear(c):
        return F.when(c <= 0.04045, c / 12.92).otherwise(F.pow((c + 0.055) / 1.055, 2.4))

    lr, lg, lb = linear(r), linear(g), linear(b)
    xyz = [(m[0] * lr + m[1] * lg + m[2] * lb) / w for m, w in zip(RGB_TO_XYZ, D65_WHITE)]

    def f(t):
        return F.when(t > 0.008856, F.cbrt(t)).otherwise(7.787 * t + 16.0 / 116.0)

    fx, fy, fz = (f(t) for t in xyz)
    return 116.0 * fy - 16.0, 500.0 * (fx - fy), 200.0 * (fy - fz)


def hsv_columns(r: Column, g: Column, b: Column) -> tuple[Column, Column, Column]:
    """Hue in [0, 1), saturation and value; greys have hue and saturation 0."""
    v = F.greatest(r, g, b)
    c = v - F.least(r, g, b)
    s = F.when(v == 0, F.lit(0.0)).otherwise(c / v)
    h = (F.when(c == 0, F.lit(0.0))
         .when(v == r, F.pmod((g - b) / c, F.lit(6.0)))
         .when(v == g, (b - r) / c + 2.0)
         .otherwise((r - g) / c + 4.0)) / 6.0
    h = F.when(h >= 1.0, h - 1.0).otherwise(h)
    return h, s, v


def colour_lab_features(spark: SparkSession, folder: str) -> DataFrame:
    """CIE L*a*b* coordinates of each colour sample."""
    df = with_rgb(samples(spark, folder))
    L, a, b = lab_columns(F.col("r"), F.col("g"), F.col("b"))
    return df.select("sample_id", "label", L.alias("L"), a.alias("a"), b.alias("b"))


_LIN = "CASE WHEN {c} <= 0.04045 THEN {c} / 12.92 ELSE pow(({c} + 0.055) / 1.055, 2.4) END"
_F = "CASE WHEN {t} > 0.008856 THEN cbrt({t}) ELSE 7.787 * {t} + 16.0 / 116.0 END"

COLOUR_LAB_FEATURES_SQL = f"""
WITH c AS (SELECT sample_id, label, R / 255.0 AS r, G / 255.0 AS g, B / 255.0 AS b FROM colour_samples
           WHERE R IS NOT NULL AND G IS NOT NULL AND B IS NOT NULL),
l AS (SELECT sample_id, label, {_LIN.format(c='r')} AS lr, {_LIN.format(c='g')} AS lg, {_LIN.format(c='b')} AS lb FROM c),
x AS (SELECT sample_id, label,
             (0.412453 * lr + 0.357580 * lg + 0.180423 * lb) / 0.95047 AS x,
             (0.212671 * lr + 0.715160 * lg + 0.072169 * lb) / 1.0 AS y,
             (0.019334 * lr + 0.119193 * lg + 0.950227 * lb) / 1.08883 AS z FROM l),
f AS (SELECT sample_id, label, {_F.format(t='x')} AS fx, {_F.format(t='y')} AS fy, {_F.format(t='z')} AS fz FROM x)
SELECT sample_id, label, 116.0 * fy - 16.0 AS L, 500.0 * (fx - fy) AS a, 200.0 * (fy - fz) AS b FROM f
"""


def colour_hsv_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hue, saturation and value of each colour sample."""
    df = with_rgb(samples(spark, folder))
    h, s, v = hsv_columns(F.col("r"), F.col("g"), F.col("b"))
    return df.select("sample_id", "label", h.alias("H"), s.alias("S"), v.alias("V"))


COLOUR_HSV_FEATURES_SQL = """
WITH c AS (SELECT sample_id, label, R / 255.0 AS r, G / 255.0 AS g, B / 255.0 AS b FROM colour_samples
           WHERE R IS NOT NULL AND G IS NOT NULL AND B IS NOT NULL),
m AS (SELECT *, greatest(r, g, b) AS v, greatest(r, g, b) - least(r, g, b) AS ch FROM c),
h AS (SELECT sample_id, label, v, CASE WHEN v = 0 THEN 0.0 ELSE ch / v END AS s,
             (CASE WHEN ch = 0 THEN 0.0
                   WHEN v = r THEN ((g - b) / ch) - 6.0 * floor(((g - b) / ch) / 6.0)
                   WHEN v = g THEN (b - r) / ch + 2.0
                   ELSE (r - g) / ch + 4.0 END) / 6.0 AS h0 FROM m)
SELECT sample_id, label, CASE WHEN h0 >= 1.0 THEN h0 - 1.0 ELSE h0 END AS H, s AS S, v AS V FROM h
"""


def lab_to_rgb_columns(L: Column, a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Invert :func:`lab_columns` (D65) and clip each sRGB channel to [0, 1]."""
    fy = (L + 16.0) / 116.0
    fx = fy + a / 500.0
    fz = fy - b / 200.0

    def finv(t):
        return F.when(t > 0.2068966, t * t * t).otherwise((t - 16.0 / 116.0) / 7.787)

    xyz = [finv(t) * w for t, w in zip((fx, fy, fz), D65_WHITE)]

    def gamma(c):
        return F.when(c > 0.0031308, 1.055 * F.pow(c, 1.0 / 2.4) - 0.055).otherwise(12.92 * c)

    out = []
    for row in XYZ_TO_RGB:
        lin = row[0] * xyz[0] + row[1] * xyz[1] + row[2] * xyz[2]
        # Negative linear values have no real power; they clip to 0 anyway.
        c = gamma(F.greatest(lin, F.lit(0.0)))
        out.append(F.least(F.lit(1.0), F.greatest(F.lit(0.0), c)))
    return tuple(out)


def min_max_scale_colour(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel scaled to [0, 1] by its range over the labelled (training) rows."""
    df = samples(spark, folder)
    train = df.filter(F.col("label").isNotNull())
    ranges = train.agg(*[F.min(c).alias(f"{c}_lo") for c in "RGB"], *[F.max(c).alias(f"{c}_hi") for c in "RGB"])
    cols = []
    for c in "RGB":
        lo = ranges.select(f"{c}_lo").scalar()
        hi = ranges.select(f"{c}_hi").scalar()
        cols.append(F.when(F.col(c).isNull(), None).when(hi == lo, F.lit(0.0))
                    .otherwise((F.col(c) - lo) / (hi - lo)).alias(f"{c}_s"))
    return df.select("sample_id", *cols)


MIN_MAX_SCALE_COLOUR_SQL = """
WITH t AS (SELECT min(R) AS rl, max(R) AS rh, min(G) AS gl, max(G) AS gh, min(B) AS bl, max(B) AS bh
           FROM colour_samples WHERE label IS NOT NULL)
SELECT sample_id,
       CASE WHEN R IS NULL THEN NULL WHEN rh = rl THEN 0.0 ELSE (R - rl) / (rh - rl) END AS R_s,
       CASE WHEN G IS NULL THEN NULL WHEN gh = gl THEN 0.0 ELSE (G - gl) / (gh - gl) END AS G_s,
       CASE WHEN B IS NULL THEN NULL WHEN bh = bl THEN 0.0 ELSE (B - bl) / (bh - bl) END AS B_s
FROM colour_samples, t
"""


def train_valid_split(spark: SparkSession, folder: str, fraction: float = 0.75, seed: int = SEED) -> DataFrame:
    """Labelled samples assigned to train or valid by a seeded hash of sample_id."""
    return split_rows(labelled(samples(spark, folder)), "sample_id", fraction, seed).select("sample_id", "split")


# ---------------------------------------------------------------- models

def _indexed_pipeline(estimator, features: list[str], train: DataFrame) -> Pipeline:
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc")
    fitted_labels = indexer.fit(train).labels
    return Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=features, outputCol="features"),
        estimator.setFeaturesCol("features").setLabelCol("label_idx"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=fitted_labels),
    ])


def fit_model(kind: str, train: DataFrame, features: list[str], seed: int = SEED):
    """Fit a colour-naming pipeline: ``bayes`` or ``tree``."""
    if kind == "bayes":
        est = NaiveBayes(modelType="gaussian")
    elif kind == "tree":
        est = DecisionTreeClassifier(maxDepth=2, impurity="gini", maxBins=256, seed=seed)
    else:
        raise ValueError(kind)
    return _indexed_pipeline(est, features, train).fit(train)


def predict_unlabelled(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    df = samples(spark, folder)
    model = fit_model(kind, labelled(df), ["r", "g", "b"])
    return model.transform(unlabelled(df)).select("sample_id", "predicted")


def colour_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes colour names for unlabelled samples."""
    return predict_unlabelled(spark, folder, "bayes")


COLOUR_BAYES_SQL = """
WITH l AS (SELECT label, R / 255.0 AS r, G / 255.0 AS g, B / 255.0 AS b FROM colour_samples
           WHERE label IS NOT NULL AND R IS NOT NULL AND G IS NOT NULL AND B IS NOT NULL),
u AS (SELECT sample_id, R / 255.0 AS r, G / 255.0 AS g, B / 255.0 AS b FROM colour_samples
      WHERE label IS NULL AND R IS NOT NULL AND G IS NOT NULL AND B IS NOT NULL),
e AS (SELECT 1e-9 * greatest(var_pop(r), var_pop(g), var_pop(b)) AS eps, count(*) AS n FROM l),
c AS (SELECT label, count(*) AS nc, avg(r) AS mr, avg(g) AS mg, avg(b) AS mb,
             var_pop(r) AS vr, var_pop(g) AS vg, var_pop(b) AS vb FROM l GROUP BY label),
s AS (SELECT u.sample_id, c.label,
             ln(c.nc / e.n)
             - 0.5 * (ln(2 * pi() * (c.vr + e.eps)) + (u.r - c.mr) ^ 2 / (c.vr + e.eps))
             - 0.5 * (ln(2 * pi() * (c.vg + e.eps)) + (u.g - c.mg) ^ 2 / (c.vg + e.eps))
             - 0.5 * (ln(2 * pi() * (c.vb + e.eps)) + (u.b - c.mb) ^ 2 / (c.vb + e.eps)) AS ll
      FROM u, c, e)
SELECT sample_id, arg_max(label, (ll, -rank)) AS predicted
FROM (SELECT *, dense_rank() OVER (ORDER BY label) AS rank FROM s) GROUP BY sample_id
"""


def colour_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest (100 trees, depth 15) colour names for unlabelled samples."""
    df = samples(spark, folder)
    return forest_predict(labelled(df), unlabelled(df), "sample_id", "label", ["r", "g", "b"], trees=100, depth=15, seed=SEED)


def colour_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-two Gini tree colour names for unlabelled samples."""
    return predict_unlabelled(spark, folder, "tree")


def knn_predict(train: DataFrame, query: DataFrame, features: list[str], k: int) -> DataFrame:
    """Majority label of the k nearest training rows (ties in distance to the smaller id)."""
    near = knn_join(query, train, "sample_id", "ref_id", features, k, carry=["label"]) \
        if "ref_id" in train.columns else \
        knn_join(query, train.withColumnRenamed("sample_id", "ref_id"), "sample_id", "ref_id", features, k, carry=["label"])
    return knn_vote(near, "sample_id", "label")


def knn_colour_predict(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Colour names for unlabelled samples by vote of their k nearest labelled samples."""
    df = samples(spark, folder)
    return knn_predict(labelled(df), unlabelled(df), ["r", "g", "b"], k)


KNN_COLOUR_PREDICT_SQL = """
WITH l AS (SELECT sample_id AS ref_id, label, R / 255.0 AS r, G / 255.0 AS g, B / 255.0 AS b FROM colour_samples
           WHERE label IS NOT NULL AND R IS NOT NULL AND G IS NOT NULL AND B IS NOT NULL),
u AS (SELECT sample_id, R / 255.0 AS r, G / 255.0 AS g, B / 255.0 AS b FROM colour_samples
      WHERE label IS NULL AND R IS NOT NULL AND G IS NOT NULL AND B IS NOT NULL),
d AS (SELECT u.sample_id, l.ref_id, l.label,
             sqrt((u.r - l.r) * (u.r - l.r) + (u.g - l.g) * (u.g - l.g) + (u.b - l.b) * (u.b - l.b)) AS dist
      FROM u, l),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY dist, ref_id) AS rk FROM d)
      WHERE rk <= 6),
v AS (SELECT sample_id, label, count(*) AS votes FROM n GROUP BY 1, 2)
SELECT sample_id, arg_min(label, (-votes, label)) AS predicted FROM v GROUP BY sample_id
"""


def decision_grid(spark: SparkSession, folder: str, lightness: float = 67.0, resolution: int = 300) -> DataFrame:
    """Naive Bayes colour name at each point of a Lab plane of constant lightness."""
    df = samples(spark, folder)
    model = fit_model("bayes", labelled(df), ["r", "g", "b"])
    step = 200.0 / (resolution - 1)
    grid = spark.range(resolution * resolution).select(
        (F.col("id") / resolution).cast("int").alias("a_index"), F.pmod(F.col("id"), F.lit(resolution)).cast("int").alias("b_index"))
    r, g, b = lab_to_rgb_columns(F.lit(lightness), -100.0 + F.col("a_index") * step, -100.0 + F.col("b_index") * step)
    grid = grid.select("a_index", "b_index", r.alias("r"), g.alias("g"), b.alias("b"))
    return model.transform(grid).select("a_index", "b_index", "r", "g", "b", "predicted")


def colour_naming(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Train and validation accuracy of six colour-naming models on one split."""
    rows = labelled(samples(spark, folder))
    L, a, b = lab_columns(F.col("r"), F.col("g"), F.col("b"))
    h, s, v = hsv_columns(F.col("r"), F.col("g"), F.col("b"))
    rows = rows.select("sample_id", "label", "r", "g", "b", L.alias("L"), a.alias("A"), b.alias("Bb"),
                       h.alias("H"), s.alias("S"), v.alias("V"))
    rows = reliable_checkpoint(split_rows(rows, "sample_id", 0.75, seed))
    train = rows.filter(F.col("split") == "train")
    rgb, lab, hsv = ["r", "g", "b"], ["L", "A", "Bb"], ["H", "S", "V"]
    results = []

    def score(name, predictions):
        scored = predictions.join(rows.select("sample_id", "label", "split"), "sample_id")
        results.append(scored.groupBy().agg(
            F.lit(name).alias("model"),
            F.avg(F.when(F.col("split") == "train", (F.col("predicted") == F.col("label")).cast("double"))).alias("train_accuracy"),
            F.avg(F.when(F.col("split") == "valid", (F.col("predicted") == F.col("label")).cast("double"))).alias("valid_accuracy")))

    for name, feats in [("bayes_rgb", rgb), ("bayes_lab", lab)]:
        score(name, fit_model("bayes", train, feats, seed).transform(rows).select("sample_id", "predicted"))
    for name, feats in [("forest_rgb", rgb), ("forest_hsv", hsv)]:
        score(name, forest_predict(train, rows, "sample_id", "label", feats, trees=100, depth=15, seed=seed))
    for name, feats in [("knn_rgb", rgb), ("knn_hsv", hsv)]:
        score(name, knn_predict(train.select("sample_id", "label", *feats), rows.select("sample_id", *feats), feats, 6))
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


def arff_round_trip(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write all colour samples as an ARFF document and read them back, typed by its header."""
    write_arff(samples(spark, folder).select("sample_id", "R", "G", "B", "label"), out_dir, "colours", ["label"])
    return read_arff(spark, out_dir).select("sample_id", *(F.col(name).cast("int").alias(name) for name in "RGB"), "label")


ARFF_ROUND_TRIP_SQL = "SELECT sample_id, R, G, B, label FROM colour_samples"

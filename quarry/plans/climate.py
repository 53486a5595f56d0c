"""Station-year climate profiles: sixty monthly means per station and year
(TMAX, TMIN, PRCP, SNOW, SNWD x 12 months), used to name the city a station
serves, to project and to cluster station-years.

Only observations without a quality flag count. A station's label is the
city it serves (NULL for unlabelled stations).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, NaiveBayes, OneVsRest, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, PCA, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.neighbours import knn_join, knn_vote
from quarry.operators.reshape import crosstab
from quarry.operators.sampling import train_valid_split
from quarry.session import reliable_checkpoint
from quarry.sources.files import write_csv
from quarry.sources.tables import read_table

ELEMENTS = ["TMAX", "TMIN", "PRCP", "SNOW", "SNWD"]
FEATURES = [f"{e.lower()}_{m:02d}" for e in ELEMENTS for m in range(1, 13)]
SEED = 42


def station_years_of(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station and calendar year: station, year, city and the 60 monthly means.

    The 60 pivot values are named up front, so the pivot is a single aggregate.
    """
    rows = (obs.filter(F.col("qflag").isNull() & F.col("observation").isin(*ELEMENTS))
            .select("station", F.substring("date", 1, 4).cast("int").alias("year"),
                    F.concat(F.lower("observation"), F.lit("_"), F.substring("date", 5, 2)).alias("key"),
                    F.col("value").cast("double").alias("value")))
    wide = rows.groupBy("station", "year").pivot("key", FEATURES).agg(F.avg("value"))
    return wide.join(stations.select("station", "city"), "station", "inner").select(
        "station", "year", "city", *FEATURES)


def station_years(spark: SparkSession, folder: str) -> DataFrame:
    """The station-year table, written to the checkpoint folder.

    Cutting the lineage here keeps the later 60-column fill, scale and
    projection steps planning against a plain scan.
    """
    return reliable_checkpoint(station_years_of(read_table(spark, folder, "weather_obs"),
                                                read_table(spark, folder, "weather_stations")))


def fill_means(df: DataFrame, fit_rows: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULLs by each column's mean over ``fit_rows``, or by 0 where those have no value."""
    means = fit_rows.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.fillna({c: float(means[c] or 0.0) for c in cols})


def standardise(df: DataFrame, fit_rows: DataFrame, cols: list[str]) -> DataFrame:
    """Centre and divide by the population deviation over ``fit_rows`` (0 when constant)."""
    stats = fit_rows.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                          *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        out.append((F.lit(0.0) if not s else (F.col(c) - m) / s).alias(c))
    return df.select(*[c for c in df.columns if c not in cols], *out)


def min_max(df: DataFrame, cols: list[str]) -> DataFrame:
    """Scale each column to [0, 1] over all rows (0 when constant)."""
    stats = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = []
    for c in cols:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        out.append((F.lit(0.0) if lo is None or hi == lo else (F.col(c) - lo) / (hi - lo)).alias(c))
    return df.select(*[c for c in df.columns if c not in cols], *out)


def _dot(cols: list[str], coefs) -> Column:
    return reduce(lambda a, b: a + b, [F.col(c) * float(w) for c, w in zip(cols, coefs)])


def principal_axes(df: DataFrame, cols: list[str], k: int) -> np.ndarray:
    """The k leading eigenvectors (columns) of the covariance of ``cols``.

    Each vector's sign makes its largest-magnitude coefficient positive.
    """
    vec = VectorAssembler(inputCols=cols, outputCol="__v").transform(df.select(*cols))
    pcs = np.array(PCA(k=k, inputCol="__v").fit(vec).pc.toArray(), copy=True)
    for j in range(k):
        if pcs[np.argmax(np.abs(pcs[:, j])), j] < 0:
            pcs[:, j] = -pcs[:, j]
    return pcs


def project(df: DataFrame, cols: list[str], axes: np.ndarray, names: list[str]) -> DataFrame:
    """Add one column per axis: the dot product of ``cols`` with it."""
    return df.select("*", *[_dot(cols, axes[:, j]).alias(n) for j, n in enumerate(names)])


# ---------------------------------------------------------------- projection and clusters

def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """First two principal components of the min-max scaled climate features."""
    sy = station_years(spark, folder)
    filled = reliable_checkpoint(fill_means(sy, sy, FEATURES))
    scaled = reliable_checkpoint(min_max(filled, FEATURES))
    centred = scaled.select("station", "year", "city",
                            *[(F.col(c) - m).alias(c) for c, m in
                              zip(FEATURES, scaled.agg(*[F.avg(c) for c in FEATURES]).first())])
    axes = principal_axes(centred, FEATURES, 2)
    return project(centred, FEATURES, axes, ["pc1", "pc2"]).select("station", "year", "city", "pc1", "pc2")


def kmeans_of(spark: SparkSession, folder: str, k: int = 9, seed: int = SEED) -> DataFrame:
    sy = station_years(spark, folder)
    filled = reliable_checkpoint(fill_means(sy, sy, FEATURES))
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(filled)
    model = KMeans(k=k, seed=seed, initMode="k-means||", maxIter=100, tol=1e-6).fit(vec)
    return model.transform(vec).select("station", "year", "city", F.col("prediction").cast("int").alias("cluster"))


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Nine clusters of station-years on their unscaled climate features."""
    return kmeans_of(spark, folder)


def cluster_profile(spark: SparkSession, folder: str, k: int = 9) -> DataFrame:
    """Count matrix of city labels against clusters, with zeros for empty cells."""
    clusters = reliable_checkpoint(kmeans_of(spark, folder, k))
    tab = crosstab(clusters, "city", "cluster", list(range(k)))
    return tab.select("city", F.col("cluster").cast("int"), F.col("count").cast("bigint"))


# ---------------------------------------------------------------- classification

def _pipeline(estimator, labels_from: DataFrame) -> Pipeline:
    indexer = StringIndexer(inputCol="city", outputCol="label", stringOrderType="alphabetAsc")
    labels = indexer.fit(labels_from).labels
    return Pipeline(stages=[indexer, VectorAssembler(inputCols=["year_f", *FEATURES], outputCol="features"),
                            estimator, IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)])


def classify(spark: SparkSession, folder: str, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Fit four city classifiers; return (validation accuracies, forest labels for unlabelled rows)."""
    sy = station_years(spark, folder).withColumn("year_f", F.col("year").cast("double"))
    cols = ["year_f", *FEATURES]
    keyed = sy.filter(F.col("city").isNotNull()).withColumn(
        "__key", F.concat_ws("|", "station", F.col("year").cast("string")))
    lab = train_valid_split(keyed, "__key", 0.75, seed).drop("__key")
    unl = sy.filter(F.col("city").isNull()).withColumn("split", F.lit("unlabelled"))
    train_raw = lab.filter(F.col("split") == "train")
    allrows = reliable_checkpoint(fill_means(lab.unionByName(unl), train_raw, cols))
    train_filled = allrows.filter(F.col("split") == "train")
    data = reliable_checkpoint(standardise(allrows, train_filled, cols))
    train = data.filter(F.col("split") == "train")
    valid = data.filter(F.col("split") == "valid")
    accuracies = []

    def acc(name, pred):
        accuracies.append(pred.agg(F.lit(name).alias("model"),
                                   F.avg((F.col("predicted") == F.col("city")).cast("double")).alias("valid_accuracy"),
                                   F.count(F.lit(1)).alias("n_valid")))

    models = {
        "bayes": NaiveBayes(modelType="gaussian"),
        "forest": RandomForestClassifier(numTrees=200, maxDepth=18, seed=seed),
        "boosting": OneVsRest(classifier=GBTClassifier(maxIter=50, maxDepth=3, seed=seed), parallelism=8),
    }
    fitted = {}
    for name, est in models.items():
        fitted[name] = _pipeline(est, train).fit(train)
        acc(name, fitted[name].transform(valid))
    # 15 nearest neighbours in the 61-dimensional standardised space, which is
    # cut along the leading principal axes of the training rows.
    leading = [f"__p{i}" for i in range(8)]
    axes = principal_axes(train, cols, len(leading))
    proj = reliable_checkpoint(project(data, cols, axes, leading))
    ref = proj.filter(F.col("split") == "train").select(
        F.concat_ws("|", "station", F.col("year").cast("string")).alias("ref_id"), "city", *cols, *leading)
    qry = proj.filter(F.col("split") == "valid").select(
        F.concat_ws("|", "station", F.col("year").cast("string")).alias("qid"), *cols, *leading)
    near = knn_join(qry, ref, "qid", "ref_id", cols, 15, carry=["city"], cell_dims=leading)
    knn_pred = knn_vote(near, "qid", "city").join(
        qry.select("qid").join(proj.select(F.concat_ws("|", "station", F.col("year").cast("string")).alias("qid"), "city"),
                               "qid"), "qid")
    acc("knn", knn_pred)
    unlabelled_pred = fitted["forest"].transform(data.filter(F.col("split") == "unlabelled")).select(
        "station", F.col("year").cast("int").alias("year"), "predicted")
    return reduce(DataFrame.unionByName, accuracies), unlabelled_pred


def classify_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Forest-predicted city for every unlabelled station-year."""
    return classify(spark, folder)[1]


def classify_unlabelled_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Report each model's validation accuracy and write the forest's labels as CSV."""
    accuracies, predictions = classify(spark, folder)
    write_csv(accuracies, f"{out_dir}/accuracy")
    return write_csv(predictions, f"{out_dir}/labels")

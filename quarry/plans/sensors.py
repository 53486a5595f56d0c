"""Machine sensor series: next-temperature targets, a no-intercept linear
forecast with its R² and residual profile, channel scaling, LOWESS and
state-space smoothing, and a forecast-driven smoother.

A host's series is its rows in timestamp order, with rows identical in every
column kept once. Long series are processed in six-hour chunks, so no
host's whole history sits in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.groups import histogram
from quarry.operators.kalman import Model, kalman_smooth
from quarry.operators.lowess import lowess
from quarry.functions.calendar import local_epoch_micros
from quarry.operators.series import next_value
from quarry.session import reliable_checkpoint
from quarry.sources.tables import read_table

CHANNELS = ["temperature", "cpu_percent", "sys_load_1", "fan_rpm", "cpu_freq"]
FEATURES = ["temperature", "cpu_percent", "sys_load_1", "fan_rpm", "cpu_freq"]
CHUNK_SECONDS = 6 * 3600

# CPU state model: temperature, cpu_percent, sys_load_1, fan_rpm.
CPU_STATE = ["temperature", "cpu_percent", "sys_load_1", "fan_rpm"]
CPU_TRANSITION = [[0.96, 0.5, 0.2, -0.001],
                  [0.1, 0.4, 2.3, 0.0],
                  [0.0, 0.0, 0.96, 0.0],
                  [0.0, 0.0, 0.0, 1.0]]
CPU_OBS_SD = [0.1, 0.05, 0.46, 15.0]
CPU_TRANS_SD = [0.07, 0.05, 0.46, 15.0]

# Forecast-driven model: temperature, cpu_percent, fan_rpm, sys_load_1, cpu_freq.
LEARNED_STATE = ["temperature", "cpu_percent", "fan_rpm", "sys_load_1", "cpu_freq"]
LEARNED_OBS_SD = [1.1, 2.0, 2.0, 1.0, 10.0]
LEARNED_TRANS_SD = [0.4, 80.0, 100.0, 10.0, 100.0]


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor rows with exact repeats removed."""
    return read_table(spark, folder, "sensor_readings").dropDuplicates()


def _chunk():
    return F.floor(local_epoch_micros(F.col("timestamp")) / F.lit(CHUNK_SECONDS * 1_000_000)).cast("long")


# ---------------------------------------------------------------- forecast targets

def targets_of(rows: DataFrame) -> DataFrame:
    out = next_value(rows, ["host"], "timestamp", "temperature", _chunk(), "next_temperature")
    return out.filter(F.col("next_temperature").isNotNull()).select(
        "host", "timestamp", *CHANNELS, "next_temperature")


def next_temperature_target(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the next reading's temperature as a target."""
    return targets_of(readings(spark, folder))


NEXT_TEMPERATURE_TARGET_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_readings),
n AS (SELECT *, lead(temperature) OVER (PARTITION BY host ORDER BY timestamp) AS next_temperature FROM d)
SELECT host, timestamp, temperature, cpu_percent, sys_load_1, fan_rpm, cpu_freq, next_temperature
FROM n WHERE next_temperature IS NOT NULL
"""


def training_rows(rows: DataFrame) -> DataFrame:
    t = targets_of(rows)
    return t.filter(F.col("temperature").isNotNull() & F.col("cpu_percent").isNotNull()
                    & F.col("sys_load_1").isNotNull() & F.col("fan_rpm").isNotNull() & F.col("cpu_freq").isNotNull())


def fit_regression(train: DataFrame):
    """Least squares without an intercept (normal equations), next temperature on five channels."""
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    lr = LinearRegression(featuresCol="features", labelCol="next_temperature", fitIntercept=False,
                          standardization=False, regParam=0.0, solver="normal")
    return lr.fit(vec)


def coefficients_of(model) -> list[float]:
    return [float(c) for c in model.coefficients]


def fit_next_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """No-intercept least-squares coefficients of the next temperature on five channels."""
    model = fit_regression(training_rows(readings(spark, folder)))
    coefs = coefficients_of(model)
    return spark.createDataFrame([(f, c) for f, c in zip(FEATURES, coefs)], "feature string, coefficient double")


def fit_next_temperature_job(spark: SparkSession, folder: str, model_dir: str) -> DataFrame:
    """Fit the forecast, save the model for later scoring and return its coefficients."""
    model = fit_regression(training_rows(readings(spark, folder)))
    model.write().overwrite().save(model_dir)
    return spark.createDataFrame([(f, c) for f, c in zip(FEATURES, coefficients_of(model))],
                                 "feature string, coefficient double")


def score_with_saved(spark: SparkSession, rows: DataFrame, model_dir: str) -> DataFrame:
    """Forecast the next temperature of ``rows`` with a model saved by :func:`fit_next_temperature_job`."""
    from pyspark.ml.regression import LinearRegressionModel
    model = LinearRegressionModel.load(model_dir)
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip").transform(rows)
    return model.transform(vec).drop("features")


def predictions_of(rows: DataFrame, coefs: list[float]) -> DataFrame:
    pred = sum((F.col(f) * c for f, c in zip(FEATURES, coefs)), F.lit(0.0))
    return rows.withColumn("prediction", pred)


def forecast_r2(spark: SparkSession, folder: str) -> DataFrame:
    """R² of the no-intercept model on its own rows, about the target's mean."""
    train = reliable_checkpoint(training_rows(readings(spark, folder)))
    coefs = coefficients_of(fit_regression(train))
    return r2_of(predictions_of(train, coefs))


def r2_of(pred: DataFrame) -> DataFrame:
    err = F.col("next_temperature") - F.col("prediction")
    s = pred.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                 (F.var_pop("next_temperature") * F.count(F.lit(1))).alias("sst"))
    return s.select("n", F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


def residual_profile(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Histogram of next-temperature residuals in 100 equal-width bins."""
    train = reliable_checkpoint(training_rows(readings(spark, folder)))
    coefs = coefficients_of(fit_regression(train))
    res = predictions_of(train, coefs).select((F.col("next_temperature") - F.col("prediction")).alias("residual"))
    return histogram(res, "residual", bins)


# ---------------------------------------------------------------- scaling

def standard_scale_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Every channel centred and divided by its population deviation over the whole table."""
    df = read_table(spark, folder, "sensor_readings")
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in CHANNELS], *[F.stddev_pop(c).alias(f"s_{c}") for c in CHANNELS])
    cols = []
    for c in CHANNELS:
        m = stats.select(f"m_{c}").scalar()
        s = stats.select(f"s_{c}").scalar()
        cols.append(F.when(F.col(c).isNull(), None).when(s == 0, F.lit(0.0)).otherwise((F.col(c) - m) / s).alias(c))
    return df.select("host", "timestamp", *cols)


STANDARD_SCALE_SENSORS_SQL = "SELECT host, timestamp, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN (SELECT stddev_pop({c}) FROM sensor_readings) = 0 THEN 0.0 "
    f"ELSE ({c} - (SELECT avg({c}) FROM sensor_readings)) / (SELECT stddev_pop({c}) FROM sensor_readings) END AS {c}"
    for c in CHANNELS) + " FROM sensor_readings"


# ---------------------------------------------------------------- smoothing

def kalman_of(rows: DataFrame, state: list[str], model: Model) -> DataFrame:
    complete = rows
    for c in state:
        complete = complete.filter(F.col(c).isNotNull())
    return kalman_smooth(complete, ["host"], "timestamp", state, model, _chunk())


def kalman_smooth_cpu(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed temperature, CPU, load and fan of each host's complete readings."""
    model = Model(CPU_TRANSITION, CPU_OBS_SD, CPU_TRANS_SD)
    return kalman_of(readings(spark, folder), CPU_STATE, model).select("host", "timestamp", *CPU_STATE)


def lowess_of(rows: DataFrame, frac: float = 0.02) -> DataFrame:
    pts = rows.select("host", "timestamp", "temperature",
                      (local_epoch_micros(F.col("timestamp")) / 1e6).alias("__secs"))
    out = lowess(pts, ["host"], "__secs", "temperature", frac, 3,
                 chunk=F.floor(F.col("__secs") / F.lit(float(CHUNK_SECONDS))))
    return out.select("host", "timestamp", "temperature", "smoothed")


def lowess_smooth(spark: SparkSession, folder: str, frac: float = 0.02) -> DataFrame:
    """Robust LOWESS of each host's temperature over time."""
    return lowess_of(readings(spark, folder), frac)


def smooth_sensor(spark: SparkSession, folder: str, frac: float = 0.02) -> DataFrame:
    """Raw, LOWESS and state-space smoothed temperature side by side per host."""
    rows = reliable_checkpoint(readings(spark, folder))
    lo = lowess_of(rows, frac).select("host", "timestamp", "temperature", F.col("smoothed").alias("lowess"))
    model = Model(CPU_TRANSITION, CPU_OBS_SD, CPU_TRANS_SD)
    ka = kalman_of(rows, CPU_STATE, model).select("host", "timestamp", F.col("temperature").alias("kalman"))
    return lo.join(ka, ["host", "timestamp"], "left").select("host", "timestamp", "temperature", "lowess", "kalman")


def learned_model(coefs: list[float]) -> Model:
    """Identity transition with the temperature row replaced by the forecast coefficients."""
    by_name = dict(zip(FEATURES, coefs))
    a = np.eye(len(LEARNED_STATE))
    a[0, :] = [by_name[c] for c in LEARNED_STATE]
    return Model(a, LEARNED_OBS_SD, LEARNED_TRANS_SD)


def learned_kalman(spark: SparkSession, folder: str) -> DataFrame:
    """Five-channel smoothing whose temperature transition comes from the fitted forecast."""
    rows = reliable_checkpoint(readings(spark, folder))
    coefs = coefficients_of(fit_regression(training_rows(rows)))
    out = kalman_of(rows, LEARNED_STATE, learned_model(coefs))
    return out.select("host", "timestamp", *LEARNED_STATE)


def split_hosts(hosts: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Hosts ranked by a seeded hash; the first ceil(fraction * n) train, the rest validate.

    The host list is one row per machine, so ranking it in one window is cheap.
    """
    from pyspark.sql import Window
    from quarry.operators.sampling import hash_unit
    ranked = hosts.withColumn("__u", hash_unit(["host"], seed, "hosts"))
    w = Window.orderBy("__u", "host")
    n = F.count(F.lit(1)).over(Window.partitionBy())
    ranked = ranked.withColumn("__rank", F.row_number().over(w)).withColumn("__n", n)
    cut = F.ceil(F.col("__n") * fraction)
    return ranked.select("host", F.when((F.col("__rank") <= cut) & (F.col("__rank") < F.col("__n")) | (F.col("__n") == 1),
                                        "train").otherwise("valid").alias("split"))


def forecast_next(spark: SparkSession, folder: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Fit the forecast on one set of hosts, score it on the others and smooth those with it.

    Output: per validation reading, the raw temperature, the model's forecast
    of the next temperature, the actual next temperature and the smoothed
    temperature; the validation R² is repeated on every row.
    """
    rows = reliable_checkpoint(readings(spark, folder))
    hosts = split_hosts(rows.select("host").distinct(), fraction, seed)
    rows = rows.join(hosts, "host")
    train = training_rows(rows.filter(F.col("split") == "train").drop("split"))
    valid_rows = rows.filter(F.col("split") == "valid").drop("split")
    coefs = coefficients_of(fit_regression(train))
    scored = predictions_of(training_rows(valid_rows), coefs)
    r2 = r2_of(scored).select("r2").scalar()
    smooth = kalman_of(valid_rows, LEARNED_STATE, learned_model(coefs)).select(
        "host", "timestamp", F.col("temperature").alias("smoothed"))
    return scored.join(smooth, ["host", "timestamp"], "left").select(
        "host", "timestamp", "temperature", F.col("prediction").alias("forecast"), "next_temperature",
        "smoothed", r2.alias("valid_r2"))

"""Models over the readings: next-hour regression, an AQI classifier and city clusters.

The regression is exact ordinary least squares from one aggregation pass
(the sums of the normal equations); only the 3x3 system reaches the driver.
The classifier and the clustering use Spark ML, which trains on the
partitioned data.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions import floor_hour
from starflow.llm.tables import stored
from starflow.plans.air_quality import AQI, hourly_pm25, readings
from starflow.plans.star_jobs import load_observations

TERMS = ["intercept", "pm2_5", "humidity"]


def next_hour_examples(rd: DataFrame, weather: DataFrame) -> DataFrame:
    """(x1 = hour_pm2_5 at h, x2 = mean humidity at h, y = hour_pm2_5 at h + 1)."""
    hourly = hourly_pm25(rd)
    humidity = weather.filter(F.col("main_humidity").isNotNull()).groupBy(
        "city", floor_hour("dt").alias("hour")).agg(F.avg("main_humidity").alias("hour_humidity"))
    nxt = hourly.select("city", (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("hour"),
                        F.col("hour_pm2_5").alias("y"))
    return hourly.join(humidity, ["city", "hour"]).join(nxt, ["city", "hour"]).select(
        F.col("hour_pm2_5").alias("x1"), F.col("hour_humidity").alias("x2"), "y")


def least_squares(examples: DataFrame) -> tuple[list[float | None], int]:
    """OLS coefficients for y ~ 1 + x1 + x2 from the sums of the normal
    equations; None coefficients when the features are collinear."""
    x1, x2, y = F.col("x1"), F.col("x2"), F.col("y")
    s = examples.agg(
        F.count(F.lit(1)), F.sum(x1), F.sum(x2), F.sum(x1 * x1), F.sum(x1 * x2), F.sum(x2 * x2),
        F.sum(y), F.sum(x1 * y), F.sum(x2 * y)).first()
    n = int(s[0])
    if n == 0:
        return [None, None, None], 0
    sx1, sx2, sx11, sx12, sx22, sy, sx1y, sx2y = (float(v) for v in s[1:])
    xtx = np.array([[n, sx1, sx2], [sx1, sx11, sx12], [sx2, sx12, sx22]], dtype=float)
    xty = np.array([sy, sx1y, sx2y], dtype=float)
    scale = np.sqrt(np.diag(xtx))
    if np.any(scale == 0):
        return [None, None, None], n
    norm = xtx / np.outer(scale, scale)
    if np.linalg.matrix_rank(norm, tol=1e-10) < 3:
        return [None, None, None], n
    beta = np.linalg.solve(norm, xty / scale) / scale
    return [float(b) for b in beta], n


def pm25_next_hour_regression(spark: SparkSession, rd: DataFrame, weather: DataFrame) -> DataFrame:
    beta, n = least_squares(next_hour_examples(rd, weather))
    return spark.createDataFrame([(t, b, n) for t, b in zip(TERMS, beta)],
                                 "term string, coefficient double, examples bigint")


# ---------------------------------------------------------------- classifier

NUMERIC_FEATURES = ["main_temp", "main_feels_like", "main_temp_min", "main_temp_max",
                    "main_pressure", "main_humidity", "visibility", "coord_lat"]


def classifier_frame(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """One row per complete poll with a known AQI: weather features, the
    condition code and the UTC hour, with a deterministic held-out flag
    (a fifth of the polls, by hash of poll_id)."""
    x = weather.join(pollution.select("poll_id", AQI), "poll_id").filter(F.col(AQI).isNotNull())
    hour = F.hour(F.col("dt")).cast("double")
    return x.select(
        "poll_id", "city", F.col(AQI).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        F.coalesce(F.col("weather_id").cast("string"), F.lit("none")).alias("condition"),
        F.sin(hour * (2 * np.pi / 24)).alias("hour_sin"), F.cos(hour * (2 * np.pi / 24)).alias("hour_cos"),
        (F.pmod(F.xxhash64("poll_id"), F.lit(5)) == 0).alias("held_out"))


def aqi_classifier(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Train a multinomial logistic model of the AQI level on four fifths of
    the polls and score the held-out fifth: one row per held-out poll."""
    data = classifier_frame(weather, pollution)
    imputed = [f"{c}_f" for c in NUMERIC_FEATURES]
    stages = [
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        StringIndexer(inputCol="condition", outputCol="condition_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["condition_ix"], outputCols=["condition_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*imputed, "hour_sin", "hour_cos"], outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True),
        VectorAssembler(inputCols=["numeric_scaled", "condition_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.01,
                           family="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(data.filter(~F.col("held_out")))
    scored = model.transform(data.filter(F.col("held_out")))
    prob = F.array_max(vector_to_array("probability"))
    return scored.select("poll_id", "city", F.col("label").cast("bigint").alias("aqi"),
                         F.col("prediction").cast("bigint").alias("predicted_aqi"),
                         prob.alias("probability"),
                         (F.col("label") == F.col("prediction")).alias("correct"))


# ---------------------------------------------------------------- clustering


def daily_profiles(rd: DataFrame) -> DataFrame:
    """Per city, the mean hourly PM2.5 at each UTC hour of day (24 columns),
    missing hours filled with the city's overall mean."""
    hourly = hourly_pm25(rd).withColumn("hod", F.hour("hour"))
    wide = hourly.groupBy("city").pivot("hod", list(range(24))).agg(F.avg("hour_pm2_5"))
    means = hourly.groupBy("city").agg(F.avg("hour_pm2_5").alias("_m"), F.count(F.lit(1)).alias("hours"))
    x = wide.join(means, "city")
    return x.select("city", "hours", *[F.coalesce(F.col(str(h)), F.col("_m")).alias(f"h{h}") for h in range(24)])


def city_pollution_clusters(rd: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster cities by their standardised daily PM2.5 profile with k-means
    (Lloyd iterations until the centres move less than the tolerance).  The
    readings are read for the profiles only, which all iterations share."""
    prof = stored(daily_profiles(rd), "profiles")
    assembler = VectorAssembler(inputCols=[f"h{h}" for h in range(24)], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, km]).fit(prof)
    out = model.transform(prof)
    centres = model.stages[-1].clusterCenters()
    spark = rd.sparkSession
    cdf = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centres)],
                                "cluster int, centre array<double>")
    feats = vector_to_array("features")
    x = out.select("city", "hours", F.col("cluster").cast("int").alias("cluster"), feats.alias("_f")) \
        .join(F.broadcast(cdf), "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with("_f", "centre", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, v: acc + v))
    sizes = x.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return x.join(sizes, "cluster").select("city", "cluster", "cluster_size", "hours",
                                           dist.alias("distance"))


# ----------------------------------------------------------------------- jobs


def pm25_next_hour_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of next-hour PM2.5 on this hour's PM2.5 and humidity."""
    w, p = load_observations(spark, data_dir)
    return pm25_next_hour_regression(spark, readings(p), w)


def aqi_classifier_from_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQI level predicted from weather for held-out polls."""
    w, p = load_observations(spark, data_dir, persist=True)
    return aqi_classifier(w, p)


def city_pollution_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities grouped by daily PM2.5 profile."""
    _, p = load_observations(spark, data_dir)
    return city_pollution_clusters(readings(p))

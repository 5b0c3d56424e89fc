"""Whether PM2.5 itself rose or fell in a city, or the weather explains the change."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.plans.air_quality import city_day_air_quality, daily_weather_summary, readings
from starflow.plans.observations import observation_pair
from starflow.plans.star_jobs import polls_path
from starflow.schemas import WEATHER_PAYLOAD
from starflow.sources.polls import parsed_polls, read_polls

WEATHER = ["mean_temp", "mean_humidity", "mean_wind"]
#: Fewer days than this can't tell time and three weather measures apart.
LEAST_DAYS = 6
#: Regressors count as collinear when one is this near to a mixture of the others.
COLLINEAR = 1e-9

WITH_WIND = T.StructType([*WEATHER_PAYLOAD.fields, T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())]))])


def slope(values: np.ndarray, regressors: np.ndarray) -> float | None:
    """The coefficient of the first regressor in a least-squares fit with a
    constant; None if the regressors, constant included, are collinear.

    All columns are centred and scaled first, so their units don't matter."""
    centred = regressors - regressors.mean(axis=0)
    scale = np.sqrt((centred ** 2).sum(axis=0))
    if (scale <= COLLINEAR * np.abs(regressors).max(axis=0)).any():
        return None
    left, sizes, right = np.linalg.svd(centred / scale, full_matrices=False)
    if len(sizes) < regressors.shape[1] or sizes[-1] <= COLLINEAR * sizes[0]:
        return None
    return float((right.T @ ((left.T @ (values - values.mean())) / sizes))[0] / scale[0])


def _fit(table: pa.Table) -> pa.Table:
    date = table.column("date").cast(pa.int32()).to_numpy()
    time = (date - date.min()).astype(float)[:, None]
    pm25, weather = table.column("mean_pm2_5").to_numpy(), np.column_stack([table.column(c).to_numpy() for c in WEATHER])
    raw = slope(pm25, time) if len(time) > 1 else None
    adjusted = slope(pm25, np.hstack([time, weather])) if len(time) >= LEAST_DAYS else None
    return pa.table({"city": table.column("city")[:1], "days": [len(time)], "raw_slope": pa.array([raw], pa.float64()),
                     "adjusted_slope": pa.array([adjusted], pa.float64())})


def weather_adjusted_trend(days: DataFrame) -> DataFrame:
    """Per city, the change of daily PM2.5 per calendar day, as it is and with
    temperature, humidity and wind held equal.

    ``days`` has a row per city and date (mean_pm2_5, mean_temp, mean_humidity,
    mean_wind); days that lack a value are left out.  A city's fit reads one
    row per day, however many polls it has."""
    whole = days.dropna(subset=["mean_pm2_5", *WEATHER]).select("city", "date", "mean_pm2_5", *WEATHER)
    return whole.groupBy("city").applyInArrow(_fit, "city string, days bigint, raw_slope double, adjusted_slope double")


def city_days(polls: DataFrame) -> DataFrame:
    """Daily PM2.5 and weather of each city with both, wind as reported by each poll."""
    weather, pollution = observation_pair(parsed_polls(polls, WITH_WIND))
    wind = weather.groupBy("city", F.col("dt").cast("date").alias("date")).agg(F.avg("wind_speed").alias("mean_wind"))
    return (city_day_air_quality(readings(pollution)).join(daily_weather_summary(weather).drop("readings"), ["city", "date"])
            .join(wind, ["city", "date"]))


def weather_adjusted_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of each city's PM2.5 with and without the weather's part."""
    return weather_adjusted_trend(city_days(read_polls(spark, polls_path(data_dir))))

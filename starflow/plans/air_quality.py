"""Air-quality and weather analyses: the trend questions the star exists for.

Most analyses start from *readings*: distinct (city, hour, aqi, components)
of complete polls with a pollution time.  That is exactly the pollutant fact
resolved back to natural values without its condition key, so pairing with
conditions weighs nothing and equal readings in one hour count once; it is
computed straight from the observations, without materialising the
city-paired fact.

Per-city time series (hourly means, daily means) are reduced to one row per
city and hour or day *before* any window runs, so a window's partition is
bounded by the time span, not by how many polls a city has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow.functions import epoch_seconds, floor_hour, is_weekend
from starflow.operators.sequence import runs_of_consecutive
from starflow.plans import star
from starflow.plans.star_jobs import load_observations
from starflow.session import checkpointed

PM25 = "pollution_components_pm2_5"
AQI = "pollution_main_aqi"


# ----------------------------------------------------------------- readings


def readings(pollution: DataFrame) -> DataFrame:
    """Distinct hourly readings: city, hour, aqi and the eight components."""
    return star.pollution_readings(pollution).withColumnRenamed("date_time", "hour")


def hourly_pm25(rd: DataFrame) -> DataFrame:
    """hour_pm2_5: mean non-null PM2.5 of a city's readings in one hour;
    hours whose readings all lack PM2.5 are left out."""
    return (rd.groupBy("city", "hour").agg(F.avg(PM25).alias("hour_pm2_5"))
            .filter(F.col("hour_pm2_5").isNotNull()))


def _hour_index(c: str = "hour"):
    return F.floor(epoch_seconds(c) / 3600).cast("bigint")


def correlation(x: str, y: str) -> Column:
    """Pearson correlation over a group's pairs of non-null values; null with
    fewer than two pairs or if either side is constant, where it is undefined."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


# ----------------------------------------------------------------- analyses


def city_day_air_quality(rd: DataFrame) -> DataFrame:
    """Readings, mean PM2.5 and worst AQI per city and UTC day, with the weekend flag."""
    day = F.col("hour").cast("date")
    return rd.groupBy("city", day.alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(PM25).alias("mean_pm2_5"),
        F.max(AQI).alias("max_aqi"),
    ).select("city", "date", is_weekend("date").alias("is_weekend"), "readings",
             "mean_pm2_5", "max_aqi")


def daily_weather_summary(weather: DataFrame) -> DataFrame:
    """Temperature range, mean temperature and humidity per city and day,
    over the distinct weather facts."""
    facts = star.weather_fact_natural(weather)
    return facts.groupBy("city", F.col("date_time").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("main_temp_min").alias("min_temp"), F.max("main_temp_max").alias("max_temp"),
        F.avg("main_temp").alias("mean_temp"), F.avg("main_humidity").alias("mean_humidity"),
    )


def hourly_pm25_profile(rd: DataFrame) -> DataFrame:
    """Mean and largest PM2.5 per city by UTC hour of day: the daily cycle."""
    return rd.groupBy("city", F.hour("hour").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(PM25).alias("mean_pm2_5"),
        F.max(PM25).alias("max_pm2_5"))


def weekend_weekday_air(rd: DataFrame) -> DataFrame:
    """Air quality on weekends against weekdays, per city."""
    return rd.groupBy("city", is_weekend(F.col("hour").cast("date")).alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(PM25).alias("mean_pm2_5"),
        F.avg(AQI).cast("double").alias("mean_aqi"), F.max(AQI).alias("max_aqi"))


def aqi_level_hours(rd: DataFrame) -> DataFrame:
    """Hours per city and AQI level, and their share of the city's reading hours."""
    level_hours = rd.select("city", AQI, "hour").distinct().groupBy("city", AQI).agg(
        F.count(F.lit(1)).alias("hours"))
    city_hours = rd.select("city", "hour").distinct().groupBy("city").agg(
        F.count(F.lit(1)).alias("_all"))
    out = level_hours.join(city_hours, "city")
    return out.select("city", F.col(AQI).alias("aqi"), "hours",
                      (F.col("hours") / F.col("_all")).alias("share"))


def worst_air_days(rd: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` city-days with the highest mean PM2.5; ties by city, then date."""
    days = city_day_air_quality(rd).filter(F.col("mean_pm2_5").isNotNull())
    top = days.orderBy(F.col("mean_pm2_5").desc(), "city", "date").limit(n)
    w = Window.orderBy(F.col("mean_pm2_5").desc(), "city", "date")
    return top.select(F.row_number().over(w).alias("rank"), "city", "date", "mean_pm2_5",
                      "max_aqi", "readings")


def pollution_by_condition(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Mean air quality under each condition, each reading under its own poll's condition."""
    paired = star.pollution_readings(star.asof_pairs(weather, pollution), ["weather_id"])
    stats = paired.groupBy("weather_id").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(PM25).alias("mean_pm2_5"),
        F.avg(AQI).cast("double").alias("mean_aqi"))
    names = star.condition_candidates(weather).select(
        F.col("weather_id").alias("_wid"), "weather_main")
    out = stats.join(names, stats.weather_id.eqNullSafe(F.col("_wid")), "left")
    return out.select("weather_id", "weather_main", "readings", "mean_pm2_5", "mean_aqi")


def rolling_24h_pm25(rd: DataFrame) -> DataFrame:
    """Trailing 24-hour mean of the hourly PM2.5 means, per city and hour."""
    hourly = hourly_pm25(rd).withColumn("_i", _hour_index())
    w = Window.partitionBy("city").orderBy("_i").rangeBetween(-23, 0)
    return hourly.select("city", "hour", "hour_pm2_5",
                         F.count(F.lit(1)).over(w).cast("int").alias("window_hours"),
                         F.avg("hour_pm2_5").over(w).alias("mean_24h"))


def pm25_day_over_day(rd: DataFrame) -> DataFrame:
    """Each city's daily mean PM2.5 against its previous day with data."""
    days = city_day_air_quality(rd).filter(F.col("mean_pm2_5").isNotNull())
    w = Window.partitionBy("city").orderBy("date")
    prev_date, prev_mean = F.lag("date").over(w), F.lag("mean_pm2_5").over(w)
    out = days.select("city", "date", "mean_pm2_5", prev_date.alias("prev_date"),
                      prev_mean.alias("prev_mean_pm2_5"))
    return out.withColumn("change", F.col("mean_pm2_5") - F.col("prev_mean_pm2_5")).withColumn(
        "gap_days", F.datediff("date", "prev_date").cast("int"))


def monthly_city_aqi_rank(rd: DataFrame) -> DataFrame:
    """Cities ranked within each UTC month by mean AQI, worst first (dense rank)."""
    m = rd.filter(F.col(AQI).isNotNull()).groupBy(
        F.year("hour").alias("year"), F.month("hour").alias("month"), "city").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(AQI).cast("double").alias("mean_aqi"))
    w = Window.partitionBy("year", "month").orderBy(F.col("mean_aqi").desc())
    return m.withColumn("rank", F.dense_rank().over(w).cast("int"))


def country_month_rollup(rd: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Mean PM2.5 by month for each city within its country, each country, and all."""
    loc = location_dim.select("city", "sys_country")
    x = rd.join(loc, "city", "left").withColumn("month", F.trunc(F.col("hour").cast("date"), "month"))
    g = x.rollup("month", "sys_country", "city").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(PM25).alias("mean_pm2_5"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "country")
             .when(F.col("_g") == 3, "all"))
    return g.filter(F.col("_g").isin(0, 1, 3)).select(
        level.alias("level"), "sys_country", "city", "month", "readings", "mean_pm2_5")


def high_aqi_streaks(rd: DataFrame, threshold: int = 4) -> DataFrame:
    """Maximal runs of consecutive poor-air hours (a reading with AQI >= threshold)."""
    poor = rd.filter(F.col(AQI) >= threshold).groupBy("city", "hour").agg(
        F.max(AQI).alias("_peak")).withColumn("_i", _hour_index())
    runs = runs_of_consecutive(poor, ["city"], "_i", 1)
    return runs.groupBy("city", "run_id").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
        F.count(F.lit(1)).cast("int").alias("hours"), F.max("_peak").alias("peak_aqi"),
    ).drop("run_id")


def daylight_hours(weather: DataFrame) -> DataFrame:
    """Daylight length per city and sunrise day from reported sunrise and sunset."""
    pairs = weather.filter(F.col("sys_sunrise").isNotNull() & F.col("sys_sunset").isNotNull()) \
        .select("city", "sys_sunrise", "sys_sunset").distinct()
    length = (epoch_seconds("sys_sunset") - epoch_seconds("sys_sunrise")) / 3600.0
    return pairs.groupBy("city", F.col("sys_sunrise").cast("date").alias("sunrise_date")).agg(
        F.count(F.lit(1)).alias("pairs"), F.min("sys_sunrise").alias("earliest_sunrise"),
        F.max("sys_sunset").alias("latest_sunset"), F.avg(length).alias("mean_daylight_hours"))


def unmatched_pollution_hours(weather: DataFrame, rd: DataFrame) -> DataFrame:
    """Reading hours of a city without any weather reading of that city in the hour."""
    reading_hours = rd.groupBy("city", "hour").agg(F.count(F.lit(1)).alias("readings"))
    weather_hours = weather.select("city", floor_hour("dt").alias("hour")).filter(
        F.col("hour").isNotNull()).distinct()
    return reading_hours.join(weather_hours, ["city", "hour"], "left_anti")


def pm25_humidity_correlation(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Pearson correlation of PM2.5 and humidity within the same poll, per city."""
    pairs = pollution.select("poll_id", PM25).join(
        weather.select("poll_id", "city", "main_humidity"), "poll_id").filter(
        F.col(PM25).isNotNull() & F.col("main_humidity").isNotNull())
    g = pairs.groupBy("city").agg(F.count(F.lit(1)).alias("pairs"), correlation(PM25, "main_humidity").alias("_r"))
    return g.select("city", "pairs", F.nanvl("_r", F.lit(None)).alias("correlation"))


def temperature_anomaly(weather: DataFrame, z: float = 3.0) -> DataFrame:
    """Weather readings whose temperature lies ``z`` or more sample standard
    deviations from the city's mean."""
    t = weather.filter(F.col("main_temp").isNotNull())
    stats = t.groupBy("city").agg(F.avg("main_temp").alias("city_mean"),
                                  F.stddev_samp("main_temp").alias("city_std"))
    x = t.select("poll_id", "city", "main_temp").join(stats, "city")
    score = (F.col("main_temp") - F.col("city_mean")) / F.col("city_std")
    return x.filter((F.col("city_std") > 0) & (F.abs(score) >= z)).select(
        "poll_id", "city", "main_temp", "city_mean", "city_std", score.alias("z"))


def conditions_per_city(pollution: DataFrame) -> DataFrame:
    """Per city: distinct conditions, distinct readings, and the pollutant
    rows each pairing makes of them.  City pairing makes exactly conditions x
    readings rows, so the count needs no product to be materialised.

    ``pollution`` holds a row for each poll, with the poll's condition.  It is
    read once: everything is counted from its distinct rows."""
    measures = [c for c in pollution.columns if c.startswith("pollution_") and c != "pollution_dt"]
    seen = checkpointed(pollution.select("city", "weather_id", floor_hour("pollution_dt").alias("hour"), *measures).distinct())
    conds = seen.select("city", "weather_id").distinct().groupBy("city").agg(
        F.count(F.lit(1)).alias("conditions"))
    timed = seen.where("hour IS NOT NULL")
    rd = timed.drop("weather_id").distinct().groupBy("city").agg(F.count(F.lit(1)).alias("readings"))
    own = timed.groupBy("city").agg(F.count(F.lit(1)).alias("own_condition_rows"))
    out = conds.join(rd, "city", "left").join(own, "city", "left").fillna(
        0, ["readings", "own_condition_rows"])
    return out.select("city", "conditions", "readings",
                      (F.col("conditions") * F.col("readings")).alias("paired_rows"),
                      "own_condition_rows")


def feed_join_by_city(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Size of the feeds' many-to-many join on city alone, per city, from the
    distinct rows of each feed; the product is counted, never built."""
    w = weather.drop("poll_id", "fetched_at").distinct().groupBy("city").agg(
        F.count(F.lit(1)).alias("weather_rows"))
    p = pollution.drop("poll_id", "fetched_at", "weather_id").distinct().groupBy("city").agg(
        F.count(F.lit(1)).alias("pollution_rows"))
    return w.join(p, "city").select("city", "weather_rows", "pollution_rows",
                                    (F.col("weather_rows") * F.col("pollution_rows")).alias("pairs"))


def pm25_daily_trend(rd: DataFrame) -> DataFrame:
    """Per city, the least-squares trend of daily mean PM2.5 over time:
    slope in ug/m3 per day, intercept at the city's first day, r2 and the
    number of days.  One partial aggregate per city (regression sums), so a
    city with many readings costs no more than others; null slope with fewer
    than two days or a single distinct day."""
    days = city_day_air_quality(rd).filter(F.col("mean_pm2_5").isNotNull())
    first = days.groupBy("city").agg(F.min("date").alias("_d0"))
    x = days.join(first, "city").withColumn("_t", F.datediff("date", "_d0").cast("double"))
    return x.groupBy("city").agg(
        F.count(F.lit(1)).alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.regr_slope("mean_pm2_5", "_t").alias("slope_per_day"),
        F.regr_intercept("mean_pm2_5", "_t").alias("intercept"),
        F.regr_r2("mean_pm2_5", "_t").alias("r2"))


# ---------------------------------------------------------------- gap filling


def gap_fill_interpolation(rd: DataFrame) -> DataFrame:
    """Continuous hourly PM2.5 per city between its first and last present
    hour, missing hours linearly interpolated in time."""
    nxt = Window.partitionBy("city").orderBy("hour")
    known = hourly_pm25(rd).select("city", F.col("hour").alias("_h0"), F.col("hour_pm2_5").alias("_v0"),
                                   F.lead("hour").over(nxt).alias("_h1"), F.lead("hour_pm2_5").over(nxt).alias("_v1"))
    # each present hour brings the missing ones behind it, so only present hours are shuffled and sorted
    one = F.expr("INTERVAL 1 HOUR")
    x = known.select("*", F.explode(F.sequence("_h0", F.coalesce(F.col("_h1") - one, "_h0"), one)).alias("hour"))
    i, i0, i1 = (_hour_index(c) for c in ("hour", "_h0", "_h1"))
    interp = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * (i - i0) / (i1 - i0)
    filled = F.col("hour") > F.col("_h0")
    return x.select("city", "hour", F.when(filled, interp).otherwise(F.col("_v0")).alias("pm2_5"), filled.alias("filled"))


def pollution_episode_sessions(rd: DataFrame, threshold: float = 35.0, max_gap_hours: int = 3) -> DataFrame:
    """Episodes of high-PM2.5 hours per city, allowing gaps of up to ``max_gap_hours``."""
    high = hourly_pm25(rd).filter(F.col("hour_pm2_5") >= threshold).withColumn("_i", _hour_index())
    runs = runs_of_consecutive(high, ["city"], "_i", max_gap_hours)
    return runs.groupBy("city", "run_id").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
        F.count(F.lit(1)).cast("int").alias("high_hours"),
        F.max("hour_pm2_5").alias("peak_pm2_5")).drop("run_id")


def seasonal_trend_decomposition(rd: DataFrame, period_hours: int = 24) -> DataFrame:
    """Split each city's hourly PM2.5 into trend (centred moving mean over one
    period of present hours), daily cycle (mean detrended value by hour of
    day, centred to sum zero per city) and remainder."""
    hourly = hourly_pm25(rd).withColumn("_i", _hour_index())
    half = period_hours // 2
    w = Window.partitionBy("city").orderBy("_i").rangeBetween(-half, period_hours - half - 1)
    x = hourly.withColumn("trend", F.avg("hour_pm2_5").over(w)).withColumn(
        "hour_of_day", F.hour("hour"))
    cycle = x.groupBy("city", "hour_of_day").agg(
        F.avg(F.col("hour_pm2_5") - F.col("trend")).alias("_s"))
    cycle = cycle.withColumn("seasonal", F.col("_s") - F.avg("_s").over(Window.partitionBy("city")))
    out = x.join(cycle.select("city", "hour_of_day", "seasonal"), ["city", "hour_of_day"], "left")
    return out.select("city", "hour", F.col("hour_pm2_5").alias("pm2_5"), "trend", "seasonal",
                      (F.col("hour_pm2_5") - F.col("trend") - F.col("seasonal")).alias("remainder"))


# ----------------------------------------------------------------------- jobs


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    _, p = load_observations(spark, data_dir, dedup=False)
    return readings(p)


def city_day_air_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 and worst AQI per city and UTC day, with the weekend flag."""
    return city_day_air_quality(_readings(spark, data_dir))


def daily_weather_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature range and means per city from the distinct weather facts."""
    w, _ = load_observations(spark, data_dir, dedup=False)
    return daily_weather_summary(w)


def hourly_pm25_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average PM2.5 per city by UTC hour of day."""
    return hourly_pm25_profile(_readings(spark, data_dir))


def weekend_weekday_air_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend against weekday air quality per city."""
    return weekend_weekday_air(_readings(spark, data_dir))


def aqi_level_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per city and AQI level."""
    return aqi_level_hours(_readings(spark, data_dir))


def worst_air_days_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten city-days with the highest mean PM2.5."""
    return worst_air_days(_readings(spark, data_dir), 10)


def pollution_by_condition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average air quality under each weather condition of the reading's own poll."""
    w, p = load_observations(spark, data_dir, dedup=False)
    return pollution_by_condition(w, p)


def rolling_24h_pm25_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean PM2.5 per city and hour."""
    return rolling_24h_pm25(_readings(spark, data_dir))


def pm25_day_over_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each city's daily mean PM2.5 against its previous day with data."""
    return pm25_day_over_day(_readings(spark, data_dir))


def monthly_city_aqi_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities ranked within each month by mean AQI."""
    return monthly_city_aqi_rank(_readings(spark, data_dir))


def country_month_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 by month at city, country and overall level."""
    w, p = load_observations(spark, data_dir, dedup=False)
    return country_month_rollup(readings(p), star.build_location_dim(w))


def high_aqi_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive hours with AQI 4 or worse per city."""
    return high_aqi_streaks(_readings(spark, data_dir))


def daylight_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daylight length per city and day."""
    w, _ = load_observations(spark, data_dir, dedup=False)
    return daylight_hours(w)


def unmatched_pollution_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading hours with no weather reading of the same city in the hour."""
    w, p = load_observations(spark, data_dir, dedup=False)
    return unmatched_pollution_hours(w, readings(p))


def pm25_humidity_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city correlation of PM2.5 and humidity measured in the same poll."""
    w, p = load_observations(spark, data_dir)
    return pm25_humidity_correlation(w, p)


def temperature_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather readings three or more standard deviations from the city's mean temperature."""
    w, _ = load_observations(spark, data_dir)
    return temperature_anomaly(w, 3.0)


def conditions_per_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions, readings and pollutant rows per city under both pairings."""
    return conditions_per_city(load_observations(spark, data_dir, dedup=False)[1])


def feed_join_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the feeds' join on city alone, per city."""
    w, p = load_observations(spark, data_dir, dedup=False)
    return feed_join_by_city(w, p)


def pm25_daily_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend of each city's daily mean PM2.5."""
    return pm25_daily_trend(_readings(spark, data_dir))


def gap_fill_interpolation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous hourly PM2.5 per city with interpolated gaps."""
    return gap_fill_interpolation(_readings(spark, data_dir))


def pollution_episode_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-PM2.5 episodes per city with gaps of up to three hours."""
    return pollution_episode_sessions(_readings(spark, data_dir))


def seasonal_trend_decomposition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, daily cycle and remainder of each city's hourly PM2.5."""
    return seasonal_trend_decomposition(_readings(spark, data_dir))

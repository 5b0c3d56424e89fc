"""Data-quality and monitoring reports over the poll log.

Per-poll sequences (condition changes, offset changes) use
:func:`previous_in_sequence`, which splits each city's polls by day so that a
city holding a large share of all polls is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow.functions import epoch_seconds, epoch_to_timestamp, floor_hour, fold_city_name, seconds_between
from starflow.operators.reshape import stack_times
from starflow.operators.sequence import exact_group_median, previous_in_sequence
from starflow.plans import star
from starflow.plans.air_quality import AQI, PM25, readings
from starflow.plans.star_jobs import load_observations, load_parsed, polls_path
from starflow.sources.polls import distinct_polls, is_json_object, read_polls

# HLL sketch size (log2 of buckets): relative standard error about 1.04 / 2**(16/2) = 0.4%.
HLL_LG_K = 16
# Rank accuracy of approximate percentiles: rank error at most n / 100000.
PERCENTILE_ACCURACY = 100_000


def missing_hours_report(parsed: DataFrame) -> DataFrame:
    """Hours between a city's first and last complete poll without a complete poll."""
    hours = parsed.select("city", floor_hour("fetched_at").alias("h")).distinct()
    g = hours.groupBy("city").agg(F.min("h").alias("first_hour"), F.max("h").alias("last_hour"),
                                  F.count(F.lit(1)).alias("polled_hours"))
    expected = F.floor((epoch_seconds("last_hour") - epoch_seconds("first_hour")) / 3600).cast("bigint") + 1
    return g.select("city", "first_hour", "last_hour", expected.alias("expected_hours"),
                    "polled_hours", (expected - F.col("polled_hours")).alias("missing_hours"))


def latest_reading_per_city(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """Each city's most recent complete poll (latest fetched_at, then larger
    poll_id) with temperature, condition and air quality."""
    x = weather.select("poll_id", "city", "fetched_at", "weather_id", "main_temp", "timezone").join(
        pollution.select("poll_id", AQI, PM25), "poll_id", "left")
    vals = ["poll_id", "weather_id", "main_temp", "timezone", AQI, PM25]
    best = x.groupBy("city").agg(F.max(F.struct("fetched_at", *vals)).alias("_m"))
    return best.select("city", F.col("_m.poll_id").alias("poll_id"),
                       F.col("_m.fetched_at").alias("fetched_at"),
                       *[F.col(f"_m.{c}").alias(c) for c in vals[1:]])


def feed_lag_stats(parsed: DataFrame) -> DataFrame:
    """How old each feed's reading is when fetched, and how late polls reach the log.
    Redelivered copies count once; only the times of a poll are compared for that."""
    x = distinct_polls(parsed.select(
        "poll_id", "city", "fetched_at", "received_at", epoch_to_timestamp("w.dt").alias("dt"),
        epoch_to_timestamp(F.get("p.list", 0).getField("dt")).alias("pollution_dt")))
    wl, pl = seconds_between("dt", "fetched_at"), seconds_between("pollution_dt", "fetched_at")
    al = seconds_between("fetched_at", "received_at")
    return x.groupBy("city").agg(
        F.count(F.lit(1)).alias("polls"), F.avg(wl).alias("mean_weather_lag"),
        F.max(wl).alias("max_weather_lag"), F.avg(pl).alias("mean_pollution_lag"),
        F.max(pl).alias("max_pollution_lag"), F.max(al).alias("max_arrival_lag"),
        F.count(F.when(al > 3600, 1)).alias("late_polls"))


def duplicate_reading_report(weather: DataFrame) -> DataFrame:
    """City-hours where several polls returned a reading the weather fact keeps once."""
    polls = weather.groupBy("city", floor_hour("dt").alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"))
    facts = star.weather_fact_natural(weather).groupBy(
        "city", F.col("date_time").alias("hour")).agg(F.count(F.lit(1)).alias("facts"))
    cond = polls.city.eqNullSafe(facts.city) & polls.hour.eqNullSafe(facts.hour)
    x = polls.join(facts, cond, "left").select(polls.city, polls.hour, "polls",
                                               F.coalesce("facts", F.lit(0)).alias("facts"))
    return x.filter(F.col("polls") > F.col("facts")).withColumn(
        "repeated", F.col("polls") - F.col("facts"))


def feed_health_by_city_day(polls: DataFrame) -> DataFrame:
    """Daily poll outcomes per city over distinct polls, and redelivered copies."""
    per_poll = polls.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("city").alias("city"),
        F.first("fetched_at").alias("fetched_at"), F.first("weather_status").alias("ws"),
        F.first("pollution_status").alias("ps"),
        F.first(is_json_object("weather_body")).alias("wok"),
        F.first(is_json_object("pollution_body")).alias("pok"))
    ws, ps = F.col("ws"), F.col("ps")
    both_200 = (ws == 200) & (ps == 200)
    complete = both_200 & F.col("wok") & F.col("pok")

    def n(cond):
        return F.count(F.when(cond, 1))

    return per_poll.groupBy("city", F.col("fetched_at").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("polls"), n(complete).alias("complete"),
        n(ws.isNull() | (ws != 200)).alias("weather_failed"),
        n(ps.isNull() | (ps != 200)).alias("pollution_failed"),
        n(ws.isNull() | ps.isNull()).alias("no_answer"),
        n(both_200 & ~(F.col("wok") & F.col("pok"))).alias("unparseable"),
        F.sum(F.col("_copies") - 1).alias("redelivered"))


def timezone_changes(weather: DataFrame) -> DataFrame:
    """Every change of a city's reported UTC offset between consecutive
    complete polls (polls without an offset skipped), with the stored offset."""
    tz = weather.filter(F.col("timezone").isNotNull()).select("city", "poll_id", "fetched_at", "timezone")
    seq = previous_in_sequence(tz, ["city"], ["fetched_at", "poll_id"], ["timezone"],
                               F.col("fetched_at").cast("date"))
    changes = seq.filter(F.col("has_prev") & (F.col("timezone") != F.col("prev_timezone")))
    stored = star.build_location_dim(weather).select(
        "city", F.col("timezone").alias("stored_timezone"))
    return changes.join(stored, "city", "left").select(
        "city", "poll_id", "fetched_at", F.col("prev_timezone").alias("old_timezone"),
        F.col("timezone").alias("new_timezone"), "stored_timezone")


def condition_transitions(weather: DataFrame) -> DataFrame:
    """How often the condition code changes between consecutive polls of a city."""
    seq = previous_in_sequence(weather.select("city", "poll_id", "fetched_at", "weather_id"),
                               ["city"], ["fetched_at", "poll_id"], ["weather_id"],
                               F.col("fetched_at").cast("date"))
    t = seq.filter(F.col("has_prev") & ~F.col("weather_id").eqNullSafe(F.col("prev_weather_id")))
    per_city = t.groupBy(F.col("prev_weather_id").alias("from_weather_id"),
                         F.col("weather_id").alias("to_weather_id"), "city").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_city.groupBy("from_weather_id", "to_weather_id").agg(
        F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("cities"))


def approx_distinct_hours_per_city(parsed: DataFrame) -> DataFrame:
    """Estimated distinct poll hours per city from mergeable HLL sketches,
    with the exact number of complete polls."""
    h = F.floor(epoch_seconds("fetched_at") / 3600).cast("bigint")
    g = parsed.groupBy("city").agg(F.count(F.lit(1)).alias("polls"),
                                   F.hll_sketch_agg(h, HLL_LG_K).alias("_s"))
    return g.select("city", "polls", F.round(F.hll_sketch_estimate("_s")).cast("bigint").alias("approx_hours"))


def approx_pm25_percentiles(rd: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of PM2.5 per city."""
    v = rd.filter(F.col(PM25).isNotNull())
    g = v.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(PM25, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("_p"))
    return g.select("city", "readings", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99"))


def top_conditions(weather: DataFrame, k: int = 3) -> DataFrame:
    """Each city's ``k`` most frequent conditions by complete polls.  Counts
    per (city, code) are a small partial aggregate, so they are exact."""
    counts = weather.groupBy("city", "weather_id").agg(F.count(F.lit(1)).alias("approx_polls"))
    w = Window.partitionBy("city").orderBy(F.col("approx_polls").desc(),
                                           F.col("weather_id").asc_nulls_last())
    ranked = counts.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("position") <= k).select("city", "position", "weather_id", "approx_polls")


def pm25_robust_outliers(rd: DataFrame, cutoff: float = 5.0) -> DataFrame:
    """PM2.5 readings more than ``cutoff`` median absolute deviations from
    the city's median; medians are exact."""
    v = rd.filter(F.col(PM25).isNotNull()).select("city", "hour", F.col(PM25).alias("pm2_5"))
    med = exact_group_median(v, ["city"], "pm2_5", "median").drop("median_count")
    dev = v.join(med, "city").withColumn(
        "_d", F.abs(F.col("pm2_5") - F.col("median")))
    mad = exact_group_median(dev, ["city"], "_d", "mad").drop("mad_count")
    x = dev.join(mad, "city")
    score = (F.col("pm2_5") - F.col("median")) / F.col("mad")
    return x.filter((F.col("mad") > 0) & (F.abs(score) > cutoff)).select(
        "city", "hour", "pm2_5", "median", "mad", score.alias("score")).distinct()


def city_name_variants(polls: DataFrame) -> DataFrame:
    """City spellings that differ only by case, spacing or Unicode form.
    Spellings are counted first; only the small table of distinct spellings
    goes through normalization."""
    spellings = polls.select("poll_id", "city").distinct().groupBy("city").agg(
        F.count(F.lit(1)).alias("polls"))
    folded = spellings.withColumn("folded", fold_city_name("city"))
    w = Window.partitionBy("folded")
    out = folded.withColumn("spellings", F.count(F.lit(1)).over(w))
    return out.filter(F.col("spellings") >= 2).select("folded", "city", "polls", "spellings")


def stack_time_roles(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """The four reading times of each complete poll in one column, with role and rank."""
    p = stack_times(pollution, ["pollution_dt"], ["pollution_dt"], keep=["poll_id"])
    w = stack_times(weather, ["dt", "sys_sunrise", "sys_sunset"], ["dt", "sunrise", "sunset"],
                    keep=["poll_id"]).withColumn("role_rank", F.col("role_rank") + 1)
    x = p.unionByName(w).filter(F.col("time").isNotNull())
    return x.select("poll_id", F.col("role_rank").cast("int").alias("role_rank"), "role", "time",
                    floor_hour("time").alias("hour"))


# ----------------------------------------------------------------------- jobs


def missing_hours_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours without a complete poll between each city's first and last."""
    return missing_hours_report(load_parsed(spark, data_dir))


def latest_reading_per_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent complete poll of each city."""
    w, p = load_observations(spark, data_dir)
    return latest_reading_per_city(w, p)


def feed_lag_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading age and arrival lag per city."""
    return feed_lag_stats(load_parsed(spark, data_dir, dedup=False))


def duplicate_reading_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-hours with repeated weather readings."""
    w, _ = load_observations(spark, data_dir)
    return duplicate_reading_report(w)


def feed_health_by_city_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily poll outcomes per city."""
    return feed_health_by_city_day(read_polls(spark, polls_path(data_dir)))


def timezone_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each city's reported UTC offset."""
    w, _ = load_observations(spark, data_dir)
    return timezone_changes(w)


def condition_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of condition-code changes between consecutive polls."""
    w, _ = load_observations(spark, data_dir)
    return condition_transitions(w)


def approx_distinct_hours_per_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct poll hours per city."""
    return approx_distinct_hours_per_city(load_parsed(spark, data_dir))


def approx_pm25_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated PM2.5 percentiles per city."""
    _, p = load_observations(spark, data_dir)
    return approx_pm25_percentiles(readings(p))


def approx_top_conditions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's three most frequent conditions."""
    w, _ = load_observations(spark, data_dir)
    return top_conditions(w, 3)


def pm25_robust_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 readings far from the city median in MAD units."""
    _, p = load_observations(spark, data_dir)
    return pm25_robust_outliers(readings(p))


def city_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City spellings sharing one folded form."""
    return city_name_variants(read_polls(spark, polls_path(data_dir)))


def stack_time_roles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four reading times of each complete poll stacked by role."""
    w, p = load_observations(spark, data_dir)
    return stack_time_roles(w, p)

"""Reference SQL (DuckDB dialect) stating what the air-quality analyses return.

Each constant is a complete query over a view ``polls``; the tests run them
in DuckDB and compare with the Spark jobs.
"""

from starflow.plans.star_sql import OBSERVATIONS_CTE

_W = "WITH " + OBSERVATIONS_CTE

_HOURLY = """,
hourly AS (
  SELECT city, hour, avg(pm2_5) AS hour_pm2_5 FROM readings GROUP BY city, hour
  HAVING avg(pm2_5) IS NOT NULL
)
"""

_WEATHER_FACTS = """,
wf AS (
  SELECT DISTINCT city, date_trunc('hour', dt) AS date_time,
    date_trunc('hour', sys_sunrise) AS sunrise_time, date_trunc('hour', sys_sunset) AS sunset_time,
    weather_id, main_temp, main_feels_like, main_temp_min, main_temp_max, main_pressure,
    main_humidity, main_sea_level, main_grnd_level, visibility
  FROM wo
)
"""

_DAYS = """,
days AS (
  SELECT city, CAST(hour AS DATE) AS date, count(*) AS readings, avg(pm2_5) AS mean_pm2_5,
    max(aqi) AS max_aqi
  FROM readings GROUP BY ALL
)
"""

DAILY_WEATHER_SUMMARY_SQL = _W + _WEATHER_FACTS + """
SELECT city, CAST(date_time AS DATE) AS date, count(*) AS readings, min(main_temp_min) AS min_temp,
  max(main_temp_max) AS max_temp, avg(main_temp) AS mean_temp, avg(main_humidity) AS mean_humidity
FROM wf GROUP BY ALL
"""

HOURLY_PM25_PROFILE_SQL = _W + """
SELECT city, CAST(hour(hour) AS INTEGER) AS hour_of_day, count(*) AS readings,
  avg(pm2_5) AS mean_pm2_5, max(pm2_5) AS max_pm2_5
FROM readings GROUP BY ALL
"""

WEEKEND_WEEKDAY_AIR_SQL = _W + """
SELECT city, dayofweek(hour) IN (0, 6) AS is_weekend, count(*) AS readings,
  avg(pm2_5) AS mean_pm2_5, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
FROM readings GROUP BY ALL
"""

AQI_LEVEL_HOURS_SQL = _W + """,
lv AS (SELECT city, aqi, count(DISTINCT hour) AS hours FROM readings GROUP BY city, aqi),
al AS (SELECT city, count(DISTINCT hour) AS n FROM readings GROUP BY city)
SELECT lv.city, lv.aqi, lv.hours, lv.hours / al.n AS share FROM lv JOIN al USING (city)
"""

WORST_AIR_DAYS_TOP10_SQL = _W + _DAYS + """
SELECT CAST(row_number() OVER (ORDER BY mean_pm2_5 DESC, city, date) AS INTEGER) AS rank,
  city, date, mean_pm2_5, max_aqi, readings
FROM days WHERE mean_pm2_5 IS NOT NULL
ORDER BY mean_pm2_5 DESC, city, date LIMIT 10
"""

POLLUTION_BY_CONDITION_SQL = _W + """,
paired AS (
  SELECT DISTINCT po.city, date_trunc('hour', po.pollution_dt) AS hour, wo.weather_id,
    po.pollution_main_aqi AS aqi, po.pollution_components_co, po.pollution_components_no,
    po.pollution_components_no2, po.pollution_components_o3, po.pollution_components_so2,
    po.pollution_components_pm2_5 AS pm2_5, po.pollution_components_pm10, po.pollution_components_nh3
  FROM po JOIN wo USING (poll_id) WHERE po.pollution_dt IS NOT NULL
),
names AS (
  SELECT weather_id, weather_main FROM (
    SELECT weather_id, weather_main,
      row_number() OVER (PARTITION BY weather_id ORDER BY fetched_at, poll_id) AS rn FROM wo)
  WHERE rn = 1
)
SELECT p.weather_id, n.weather_main, count(*) AS readings, avg(p.pm2_5) AS mean_pm2_5,
  avg(p.aqi) AS mean_aqi
FROM paired p LEFT JOIN names n ON p.weather_id IS NOT DISTINCT FROM n.weather_id
GROUP BY p.weather_id, n.weather_main
"""

ROLLING_24H_PM25_SQL = _W + _HOURLY + """
SELECT city, hour, hour_pm2_5,
  CAST(count(*) OVER w AS INTEGER) AS window_hours, avg(hour_pm2_5) OVER w AS mean_24h
FROM hourly
WINDOW w AS (PARTITION BY city ORDER BY hour RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
"""

PM25_DAY_OVER_DAY_SQL = _W + _DAYS + """,
d AS (SELECT * FROM days WHERE mean_pm2_5 IS NOT NULL)
SELECT city, date, mean_pm2_5, lag(date) OVER w AS prev_date, lag(mean_pm2_5) OVER w AS prev_mean_pm2_5,
  mean_pm2_5 - lag(mean_pm2_5) OVER w AS change, CAST(date - lag(date) OVER w AS INTEGER) AS gap_days
FROM d WINDOW w AS (PARTITION BY city ORDER BY date)
"""

MONTHLY_CITY_AQI_RANK_SQL = _W + """,
m AS (
  SELECT CAST(year(hour) AS INTEGER) AS year, CAST(month(hour) AS INTEGER) AS month, city,
    count(*) AS readings, avg(aqi) AS mean_aqi
  FROM readings WHERE aqi IS NOT NULL GROUP BY ALL
)
SELECT year, month, city, readings, mean_aqi,
  CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY mean_aqi DESC) AS INTEGER) AS rank
FROM m
"""

COUNTRY_MONTH_ROLLUP_SQL = _W + """,
loc AS (
  SELECT city, sys_country FROM (
    SELECT city, sys_country, row_number() OVER (PARTITION BY city ORDER BY fetched_at, poll_id) AS rn
    FROM wo) WHERE rn = 1
),
x AS (SELECT r.*, l.sys_country, CAST(date_trunc('month', r.hour) AS DATE) AS month
      FROM readings r LEFT JOIN loc l USING (city))
SELECT 'city' AS level, sys_country, city, month, count(*) AS readings, avg(pm2_5) AS mean_pm2_5
FROM x GROUP BY sys_country, city, month
UNION ALL
SELECT 'country', sys_country, NULL, month, count(*), avg(pm2_5) FROM x GROUP BY sys_country, month
UNION ALL
SELECT 'all', NULL, NULL, month, count(*), avg(pm2_5) FROM x GROUP BY month
"""

HIGH_AQI_STREAKS_SQL = _W + """,
poor AS (SELECT city, hour, max(aqi) AS peak FROM readings WHERE aqi >= 4 GROUP BY city, hour),
g AS (
  SELECT *, epoch(hour) // 3600 - row_number() OVER (PARTITION BY city ORDER BY hour) AS grp FROM poor
)
SELECT city, min(hour) AS start_hour, max(hour) AS end_hour, CAST(count(*) AS INTEGER) AS hours,
  max(peak) AS peak_aqi
FROM g GROUP BY city, grp
"""

DAYLIGHT_HOURS_SQL = _W + """,
p AS (SELECT DISTINCT city, sys_sunrise, sys_sunset FROM wo
      WHERE sys_sunrise IS NOT NULL AND sys_sunset IS NOT NULL)
SELECT city, CAST(sys_sunrise AS DATE) AS sunrise_date, count(*) AS pairs,
  min(sys_sunrise) AS earliest_sunrise, max(sys_sunset) AS latest_sunset,
  avg((epoch(sys_sunset) - epoch(sys_sunrise)) / 3600.0) AS mean_daylight_hours
FROM p GROUP BY ALL
"""

UNMATCHED_POLLUTION_HOURS_SQL = _W + """,
rh AS (SELECT city, hour, count(*) AS readings FROM readings GROUP BY city, hour),
wh AS (SELECT DISTINCT city, date_trunc('hour', dt) AS hour FROM wo WHERE dt IS NOT NULL)
SELECT rh.city, rh.hour, rh.readings FROM rh ANTI JOIN wh USING (city, hour)
"""

PM25_HUMIDITY_CORRELATION_SQL = _W + """,
p AS (SELECT wo.city, po.pollution_components_pm2_5 AS x, CAST(wo.main_humidity AS DOUBLE) AS y
      FROM po JOIN wo USING (poll_id)
      WHERE po.pollution_components_pm2_5 IS NOT NULL AND wo.main_humidity IS NOT NULL)
SELECT city, count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM p GROUP BY city
"""

TEMPERATURE_ANOMALY_SQL = _W + """,
t AS (SELECT * FROM wo WHERE main_temp IS NOT NULL),
s AS (SELECT city, avg(main_temp) AS city_mean, stddev_samp(main_temp) AS city_std FROM t GROUP BY city)
SELECT t.poll_id, t.city, t.main_temp, s.city_mean, s.city_std,
  (t.main_temp - s.city_mean) / s.city_std AS z
FROM t JOIN s USING (city)
WHERE s.city_std > 0 AND abs(t.main_temp - s.city_mean) / s.city_std >= 3
"""

CONDITIONS_PER_CITY_SQL = _W + """,
c AS (SELECT city, count(*) AS conditions FROM (SELECT DISTINCT city, weather_id FROM wo) GROUP BY city),
r AS (SELECT city, count(*) AS readings FROM readings GROUP BY city),
o AS (
  SELECT city, count(*) AS own_condition_rows FROM (
    SELECT DISTINCT po.city, date_trunc('hour', po.pollution_dt), wo.weather_id, po.pollution_main_aqi,
      po.pollution_components_co, po.pollution_components_no, po.pollution_components_no2,
      po.pollution_components_o3, po.pollution_components_so2, po.pollution_components_pm2_5,
      po.pollution_components_pm10, po.pollution_components_nh3
    FROM po JOIN wo USING (poll_id) WHERE po.pollution_dt IS NOT NULL) GROUP BY city
)
SELECT c.city, c.conditions, coalesce(r.readings, 0) AS readings,
  c.conditions * coalesce(r.readings, 0) AS paired_rows, coalesce(o.own_condition_rows, 0) AS own_condition_rows
FROM c LEFT JOIN r USING (city) LEFT JOIN o USING (city)
"""

FEED_JOIN_BY_CITY_SQL = _W + """,
w AS (SELECT city, count(*) AS weather_rows FROM (
        SELECT DISTINCT * EXCLUDE (poll_id, fetched_at) FROM wo) GROUP BY city),
p AS (SELECT city, count(*) AS pollution_rows FROM (
        SELECT DISTINCT * EXCLUDE (poll_id, fetched_at) FROM po) GROUP BY city)
SELECT city, weather_rows, pollution_rows, weather_rows * pollution_rows AS pairs FROM w JOIN p USING (city)
"""

GAP_FILL_INTERPOLATION_SQL = _W + _HOURLY + """,
span AS (SELECT city, min(hour) AS a, max(hour) AS b FROM hourly GROUP BY city),
grid AS (SELECT city, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour FROM span),
x AS (
  SELECT g.city, g.hour, h.hour_pm2_5,
    last_value(h.hour_pm2_5 IGNORE NULLS) OVER (PARTITION BY g.city ORDER BY g.hour
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
    last_value(CASE WHEN h.hour_pm2_5 IS NOT NULL THEN g.hour END IGNORE NULLS) OVER (
      PARTITION BY g.city ORDER BY g.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
    first_value(h.hour_pm2_5 IGNORE NULLS) OVER (PARTITION BY g.city ORDER BY g.hour
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1,
    first_value(CASE WHEN h.hour_pm2_5 IS NOT NULL THEN g.hour END IGNORE NULLS) OVER (
      PARTITION BY g.city ORDER BY g.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1
  FROM grid g LEFT JOIN hourly h USING (city, hour)
)
SELECT city, hour,
  CASE WHEN hour_pm2_5 IS NOT NULL THEN hour_pm2_5
       ELSE v0 + (v1 - v0) * (epoch(hour) - epoch(t0)) / (epoch(t1) - epoch(t0)) END AS pm2_5,
  hour_pm2_5 IS NULL AS filled
FROM x
"""

POLLUTION_EPISODE_SESSIONS_SQL = _W + _HOURLY + """,
high AS (SELECT * FROM hourly WHERE hour_pm2_5 >= 35),
s AS (SELECT *, CASE WHEN lag(hour) OVER (PARTITION BY city ORDER BY hour) IS NULL
                      OR hour - lag(hour) OVER (PARTITION BY city ORDER BY hour) > INTERVAL 3 HOUR
                     THEN 1 ELSE 0 END AS new_ep FROM high),
e AS (SELECT *, sum(new_ep) OVER (PARTITION BY city ORDER BY hour) AS ep FROM s)
SELECT city, min(hour) AS start_hour, max(hour) AS end_hour, CAST(count(*) AS INTEGER) AS high_hours,
  max(hour_pm2_5) AS peak_pm2_5
FROM e GROUP BY city, ep
"""

PM25_ROBUST_OUTLIERS_SQL = _W + """,
v AS (SELECT DISTINCT city, hour, pm2_5 FROM readings WHERE pm2_5 IS NOT NULL),
all_v AS (SELECT city, hour, pm2_5 FROM readings WHERE pm2_5 IS NOT NULL),
m AS (SELECT city, median(pm2_5) AS median FROM all_v GROUP BY city),
d AS (SELECT a.city, abs(a.pm2_5 - m.median) AS dev FROM all_v a JOIN m USING (city)),
mad AS (SELECT city, median(dev) AS mad FROM d GROUP BY city)
SELECT v.city, v.hour, v.pm2_5, m.median, mad.mad, (v.pm2_5 - m.median) / mad.mad AS score
FROM v JOIN m USING (city) JOIN mad USING (city)
WHERE mad.mad > 0 AND abs(v.pm2_5 - m.median) / mad.mad > 5
"""

PM25_DAILY_TREND_SQL = _W + _DAYS + """,
d AS (SELECT *, min(date) OVER (PARTITION BY city) AS d0 FROM days WHERE mean_pm2_5 IS NOT NULL)
SELECT city, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
  regr_slope(mean_pm2_5, CAST(date - d0 AS DOUBLE)) AS slope_per_day,
  regr_intercept(mean_pm2_5, CAST(date - d0 AS DOUBLE)) AS intercept,
  regr_r2(mean_pm2_5, CAST(date - d0 AS DOUBLE)) AS r2
FROM d GROUP BY city
"""

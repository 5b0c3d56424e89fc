"""Reference SQL (DuckDB dialect) stating what the poll-log reports return."""

from starflow.plans.star_sql import COMPLETE_POLLS_CTE, OBSERVATIONS_CTE, WEATHER_OBSERVATIONS_CTE

MISSING_HOURS_REPORT_SQL = "WITH " + COMPLETE_POLLS_CTE + """,
h AS (SELECT DISTINCT city, date_trunc('hour', fetched_at) AS h FROM cp)
SELECT city, min(h) AS first_hour, max(h) AS last_hour,
  CAST((epoch(max(h)) - epoch(min(h))) // 3600 + 1 AS BIGINT) AS expected_hours,
  count(*) AS polled_hours,
  CAST((epoch(max(h)) - epoch(min(h))) // 3600 + 1 - count(*) AS BIGINT) AS missing_hours
FROM h GROUP BY city
"""

LATEST_READING_PER_CITY_SQL = "WITH " + OBSERVATIONS_CTE + """,
x AS (SELECT wo.city, wo.poll_id, wo.fetched_at, wo.weather_id, wo.main_temp, wo.timezone,
        po.pollution_main_aqi, po.pollution_components_pm2_5,
        row_number() OVER (PARTITION BY wo.city ORDER BY wo.fetched_at DESC, wo.poll_id DESC) AS rn
      FROM wo LEFT JOIN po USING (poll_id))
SELECT city, poll_id, fetched_at, weather_id, main_temp, timezone, pollution_main_aqi,
  pollution_components_pm2_5
FROM x WHERE rn = 1
"""

FEED_LAG_STATS_SQL = "WITH " + OBSERVATIONS_CTE + """,
x AS (SELECT cp.city, (epoch_us(cp.fetched_at) - epoch_us(wo.dt)) / 1e6 AS wl,
        (epoch_us(cp.fetched_at) - epoch_us(po.pollution_dt)) / 1e6 AS pl,
        (epoch_us(cp.received_at) - epoch_us(cp.fetched_at)) / 1e6 AS al
      FROM cp JOIN wo USING (poll_id) JOIN po USING (poll_id))
SELECT city, count(*) AS polls, avg(wl) AS mean_weather_lag, max(wl) AS max_weather_lag,
  avg(pl) AS mean_pollution_lag, max(pl) AS max_pollution_lag, max(al) AS max_arrival_lag,
  count(*) FILTER (WHERE al > 3600) AS late_polls
FROM x GROUP BY city
"""

DUPLICATE_READING_REPORT_SQL = "WITH " + WEATHER_OBSERVATIONS_CTE + """,
p AS (SELECT city, date_trunc('hour', dt) AS hour, count(*) AS polls FROM wo GROUP BY ALL),
f AS (SELECT city, date_time AS hour, count(*) AS facts FROM (
        SELECT DISTINCT city, date_trunc('hour', dt) AS date_time, date_trunc('hour', sys_sunrise),
          date_trunc('hour', sys_sunset), weather_id, main_temp, main_feels_like, main_temp_min,
          main_temp_max, main_pressure, main_humidity, main_sea_level, main_grnd_level, visibility
        FROM wo) GROUP BY ALL)
SELECT p.city, p.hour, p.polls, coalesce(f.facts, 0) AS facts, p.polls - coalesce(f.facts, 0) AS repeated
FROM p LEFT JOIN f ON p.city = f.city AND p.hour IS NOT DISTINCT FROM f.hour
WHERE p.polls > coalesce(f.facts, 0)
"""

FEED_HEALTH_BY_CITY_DAY_SQL = """
WITH d AS (
  SELECT poll_id, count(*) AS copies, any_value(city) AS city, any_value(fetched_at) AS fetched_at,
    any_value(weather_status) AS ws, any_value(pollution_status) AS ps,
    any_value(coalesce(json_type(CASE WHEN json_valid(weather_body) THEN weather_body END) = 'OBJECT', false)) AS wok,
    any_value(coalesce(json_type(CASE WHEN json_valid(pollution_body) THEN pollution_body END) = 'OBJECT', false)) AS pok
  FROM polls GROUP BY poll_id
)
SELECT city, CAST(fetched_at AS DATE) AS date, count(*) AS polls,
  count(*) FILTER (WHERE ws = 200 AND ps = 200 AND wok AND pok) AS complete,
  count(*) FILTER (WHERE ws IS NULL OR ws <> 200) AS weather_failed,
  count(*) FILTER (WHERE ps IS NULL OR ps <> 200) AS pollution_failed,
  count(*) FILTER (WHERE ws IS NULL OR ps IS NULL) AS no_answer,
  count(*) FILTER (WHERE ws = 200 AND ps = 200 AND NOT (wok AND pok)) AS unparseable,
  CAST(sum(copies - 1) AS BIGINT) AS redelivered
FROM d GROUP BY ALL
"""

TIMEZONE_CHANGES_SQL = "WITH " + WEATHER_OBSERVATIONS_CTE + """,
t AS (SELECT *, lag(timezone) OVER (PARTITION BY city ORDER BY fetched_at, poll_id) AS prev
      FROM wo WHERE timezone IS NOT NULL),
loc AS (SELECT city, timezone AS stored_timezone FROM (
          SELECT city, timezone, row_number() OVER (PARTITION BY city ORDER BY fetched_at, poll_id) AS rn
          FROM wo) WHERE rn = 1)
SELECT t.city, t.poll_id, t.fetched_at, t.prev AS old_timezone, t.timezone AS new_timezone,
  loc.stored_timezone
FROM t JOIN loc USING (city) WHERE t.prev IS NOT NULL AND t.prev <> t.timezone
"""

CONDITION_TRANSITIONS_SQL = "WITH " + WEATHER_OBSERVATIONS_CTE + """,
t AS (SELECT city, weather_id,
        lag(weather_id) OVER (PARTITION BY city ORDER BY fetched_at, poll_id) AS prev,
        row_number() OVER (PARTITION BY city ORDER BY fetched_at, poll_id) AS rn FROM wo)
SELECT prev AS from_weather_id, weather_id AS to_weather_id, count(*) AS transitions,
  count(DISTINCT city) AS cities
FROM t WHERE rn > 1 AND prev IS DISTINCT FROM weather_id GROUP BY ALL
"""

QUARANTINE_BAD_POLLS_SQL = """
WITH d AS (
  SELECT poll_id, any_value(city) AS city, any_value(fetched_at) AS fetched_at,
    any_value(weather_status) AS weather_status, any_value(pollution_status) AS pollution_status,
    any_value(coalesce(json_type(CASE WHEN json_valid(weather_body) THEN weather_body END) = 'OBJECT', false)) AS wok,
    any_value(coalesce(json_type(CASE WHEN json_valid(pollution_body) THEN pollution_body END) = 'OBJECT', false)) AS pok
  FROM polls GROUP BY poll_id
)
SELECT poll_id, city, fetched_at, weather_status, pollution_status,
  CASE WHEN weather_status IS NULL THEN 'weather_no_answer'
       WHEN weather_status <> 200 THEN 'weather_status'
       WHEN pollution_status IS NULL THEN 'pollution_no_answer'
       WHEN pollution_status <> 200 THEN 'pollution_status'
       WHEN NOT wok THEN 'weather_unparseable'
       WHEN NOT pok THEN 'pollution_unparseable' END AS reason
FROM d
WHERE NOT (weather_status = 200 AND pollution_status = 200 AND wok AND pok)
   OR weather_status IS NULL OR pollution_status IS NULL
"""

STACK_TIME_ROLES_SQL = "WITH " + OBSERVATIONS_CTE + """,
t AS (
  SELECT poll_id, 0 AS role_rank, 'pollution_dt' AS role, pollution_dt AS time FROM po
  UNION ALL SELECT poll_id, 1, 'dt', dt FROM wo
  UNION ALL SELECT poll_id, 2, 'sunrise', sys_sunrise FROM wo
  UNION ALL SELECT poll_id, 3, 'sunset', sys_sunset FROM wo
)
SELECT poll_id, CAST(role_rank AS INTEGER) AS role_rank, role, time, date_trunc('hour', time) AS hour
FROM t WHERE time IS NOT NULL
"""

CITY_NAME_VARIANTS_SQL = """
WITH s AS (SELECT city, count(DISTINCT poll_id) AS polls FROM polls GROUP BY city),
f AS (SELECT *, lower(regexp_replace(trim(nfc_normalize(city)), '\\s+', ' ', 'g')) AS folded FROM s),
g AS (SELECT *, count(*) OVER (PARTITION BY folded) AS spellings FROM f)
SELECT folded, city, polls, spellings FROM g WHERE spellings >= 2
"""

GEOCODE_LOCATIONS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY requested_at DESC, reply_id DESC) AS rn
  FROM geo_replies
),
x AS (
  SELECT p.place_id, p.name, r.status,
    CASE WHEN r.status = 200 AND json_type(CASE WHEN json_valid(r.body) THEN r.body END) = 'ARRAY'
         THEN r.body END AS arr
  FROM places p LEFT JOIN (SELECT * FROM r WHERE rn = 1) r USING (place_id)
)
SELECT place_id, name, CAST(status AS INTEGER) AS status,
  CAST(json_array_length(arr) AS INTEGER) AS matches,
  CAST(arr->>'$[0].lat' AS DOUBLE) AS lat,
  CAST(arr->>'$[0].lon' AS DOUBLE) AS lon,
  coalesce(arr->>'$[0].lat' IS NOT NULL AND arr->>'$[0].lon' IS NOT NULL, false) AS resolved
FROM x
"""

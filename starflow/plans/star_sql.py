"""Reference SQL (DuckDB dialect) stating what the star queries return.

Each constant is a complete query over views named like the input tables
(``polls``).  The tests run them in DuckDB and compare with the Spark jobs;
they are a second statement of the semantics, not an execution path.
"""

# Distinct polls (copies are identical) that are complete: both statuses 200
# and both bodies JSON objects.
COMPLETE_POLLS_CTE = """
dp AS (
  SELECT poll_id, any_value(city) AS city, any_value(fetched_at) AS fetched_at,
         any_value(received_at) AS received_at,
         any_value(weather_status) AS weather_status, any_value(weather_body) AS wb,
         any_value(pollution_status) AS pollution_status, any_value(pollution_body) AS pb
  FROM polls GROUP BY poll_id
),
cp AS (
  SELECT * FROM dp
  WHERE weather_status = 200 AND pollution_status = 200
    AND coalesce(json_type(CASE WHEN json_valid(wb) THEN wb END) = 'OBJECT', false)
    AND coalesce(json_type(CASE WHEN json_valid(pb) THEN pb END) = 'OBJECT', false)
)
"""

WEATHER_OBSERVATIONS_CTE = COMPLETE_POLLS_CTE + """,
wo AS (
  SELECT poll_id, city, fetched_at,
    CAST(wb->>'$.coord.lon' AS DOUBLE) AS coord_lon,
    CAST(wb->>'$.coord.lat' AS DOUBLE) AS coord_lat,
    CAST(wb->>'$.weather[0].id' AS BIGINT) AS weather_id,
    wb->>'$.weather[0].main' AS weather_main,
    wb->>'$.weather[0].description' AS weather_description,
    wb->>'$.weather[0].icon' AS weather_icon,
    wb->>'$.base' AS base,
    CAST(wb->>'$.main.temp' AS DOUBLE) AS main_temp,
    CAST(wb->>'$.main.feels_like' AS DOUBLE) AS main_feels_like,
    CAST(wb->>'$.main.temp_min' AS DOUBLE) AS main_temp_min,
    CAST(wb->>'$.main.temp_max' AS DOUBLE) AS main_temp_max,
    CAST(wb->>'$.main.pressure' AS BIGINT) AS main_pressure,
    CAST(wb->>'$.main.humidity' AS BIGINT) AS main_humidity,
    CAST(wb->>'$.main.sea_level' AS BIGINT) AS main_sea_level,
    CAST(wb->>'$.main.grnd_level' AS BIGINT) AS main_grnd_level,
    CAST(wb->>'$.visibility' AS BIGINT) AS visibility,
    make_timestamp(CAST(wb->>'$.dt' AS BIGINT) * 1000000) AS dt,
    wb->>'$.sys.country' AS sys_country,
    make_timestamp(CAST(wb->>'$.sys.sunrise' AS BIGINT) * 1000000) AS sys_sunrise,
    make_timestamp(CAST(wb->>'$.sys.sunset' AS BIGINT) * 1000000) AS sys_sunset,
    CAST(wb->>'$.timezone' AS BIGINT) AS timezone
  FROM cp
)
"""

OBSERVATIONS_CTE = WEATHER_OBSERVATIONS_CTE + """,
po AS (
  SELECT poll_id, city, fetched_at,
    CAST(pb->>'$.list[0].main.aqi' AS BIGINT) AS pollution_main_aqi,
    CAST(pb->>'$.list[0].components.co' AS DOUBLE) AS pollution_components_co,
    CAST(pb->>'$.list[0].components.no' AS DOUBLE) AS pollution_components_no,
    CAST(pb->>'$.list[0].components.no2' AS DOUBLE) AS pollution_components_no2,
    CAST(pb->>'$.list[0].components.o3' AS DOUBLE) AS pollution_components_o3,
    CAST(pb->>'$.list[0].components.so2' AS DOUBLE) AS pollution_components_so2,
    CAST(pb->>'$.list[0].components.pm2_5' AS DOUBLE) AS pollution_components_pm2_5,
    CAST(pb->>'$.list[0].components.pm10' AS DOUBLE) AS pollution_components_pm10,
    CAST(pb->>'$.list[0].components.nh3' AS DOUBLE) AS pollution_components_nh3,
    make_timestamp(CAST(pb->>'$.list[0].dt' AS BIGINT) * 1000000) AS pollution_dt
  FROM cp
),
readings AS (
  SELECT DISTINCT city, date_trunc('hour', pollution_dt) AS hour, pollution_main_aqi AS aqi,
    pollution_components_co, pollution_components_no, pollution_components_no2,
    pollution_components_o3, pollution_components_so2,
    pollution_components_pm2_5 AS pm2_5, pollution_components_pm10,
    pollution_components_nh3
  FROM po WHERE pollution_dt IS NOT NULL
)
"""

WEATHER_OBSERVATIONS_SQL = "WITH " + WEATHER_OBSERVATIONS_CTE + "SELECT * FROM wo"

POLLUTION_OBSERVATIONS_SQL = "WITH " + OBSERVATIONS_CTE + "SELECT * FROM po"

DATE_DIM_SQL = "WITH " + OBSERVATIONS_CTE + """,
t AS (
  SELECT 0 AS role_rank, fetched_at, poll_id, pollution_dt AS ts FROM po
  UNION ALL SELECT 1, fetched_at, poll_id, dt FROM wo
  UNION ALL SELECT 2, fetched_at, poll_id, sys_sunrise FROM wo
  UNION ALL SELECT 3, fetched_at, poll_id, sys_sunset FROM wo
),
f AS (
  SELECT date_trunc('hour', ts) AS date_time, role_rank, fetched_at, poll_id,
    row_number() OVER (PARTITION BY date_trunc('hour', ts)
                       ORDER BY role_rank, fetched_at, poll_id) AS rn
  FROM t WHERE ts IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY role_rank, fetched_at, poll_id) - 1 AS BIGINT) AS date_sk,
  date_time, CAST(date_time AS DATE) AS date,
  CAST(year(date_time) AS BIGINT) AS year, CAST(month(date_time) AS BIGINT) AS month,
  CAST(day(date_time) AS BIGINT) AS day, dayname(date_time) AS weekday,
  CAST(hour(date_time) AS BIGINT) AS hour, dayofweek(date_time) IN (0, 6) AS is_weekend
FROM f WHERE rn = 1
"""

LOCATION_DIM_SQL = "WITH " + WEATHER_OBSERVATIONS_CTE + """,
f AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at, poll_id) AS rn FROM wo
)
SELECT CAST(row_number() OVER (ORDER BY fetched_at, poll_id) - 1 AS BIGINT) AS location_sk,
  city, sys_country, coord_lon, coord_lat, timezone, base
FROM f WHERE rn = 1
"""

WEATHER_DIM_SQL = "WITH " + WEATHER_OBSERVATIONS_CTE + """,
f AS (
  SELECT *, row_number() OVER (PARTITION BY weather_id ORDER BY fetched_at, poll_id) AS rn FROM wo
)
SELECT CAST(row_number() OVER (ORDER BY fetched_at, poll_id) - 1 AS BIGINT) AS weather_sk,
  weather_id, weather_main, weather_description, weather_icon
FROM f WHERE rn = 1
"""

# Natural values of the weather fact (the surrogate key order is left open).
WEATHER_FACT_NATURAL_SQL = "WITH " + WEATHER_OBSERVATIONS_CTE + """
SELECT DISTINCT city, date_trunc('hour', dt) AS date_time,
  date_trunc('hour', sys_sunrise) AS sunrise_time, date_trunc('hour', sys_sunset) AS sunset_time,
  weather_id, main_temp, main_feels_like, main_temp_min, main_temp_max, main_pressure,
  main_humidity, main_sea_level, main_grnd_level, visibility
FROM wo
"""

# Natural values of the city-paired pollutant fact.
POLLUTANT_FACT_NATURAL_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT DISTINCT r.city, r.hour AS date_time, c.weather_id, r.aqi AS pollution_main_aqi,
  r.pollution_components_co, r.pollution_components_no, r.pollution_components_no2,
  r.pollution_components_o3, r.pollution_components_so2, r.pm2_5 AS pollution_components_pm2_5,
  r.pollution_components_pm10, r.pollution_components_nh3
FROM readings r JOIN (SELECT DISTINCT city, weather_id FROM wo) c ON r.city = c.city
"""

CITY_DAY_AIR_QUALITY_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT city, CAST(hour AS DATE) AS date, dayofweek(hour) IN (0, 6) AS is_weekend,
  count(*) AS readings, avg(pm2_5) AS mean_pm2_5, max(aqi) AS max_aqi
FROM readings GROUP BY ALL
"""

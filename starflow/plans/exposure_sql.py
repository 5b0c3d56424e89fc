"""Reference SQL (DuckDB dialect) for guideline days and pollution nearby.

Each constant is a complete query over a view ``polls``; the tests run them
in DuckDB and compare with the Spark jobs."""

from starflow.plans.star_sql import OBSERVATIONS_CTE

GUIDELINE_EXCEEDANCES_SQL = "WITH " + OBSERVATIONS_CTE + """,
hourly AS (
  SELECT city, hour, avg(pm2_5) AS pm2_5, avg(pollution_components_pm10) AS pm10, avg(pollution_components_no2) AS no2,
    avg(pollution_components_so2) AS so2, avg(pollution_components_co) AS co, avg(pollution_components_o3) AS o3
  FROM readings GROUP BY city, hour
),
long AS (UNPIVOT hourly ON pm2_5, pm10, no2, so2, co, o3 INTO NAME pollutant VALUE value),
eight AS (
  SELECT a.city, a.hour, avg(b.value) AS value FROM long a JOIN long b
    ON a.city = b.city AND b.hour BETWEEN a.hour - INTERVAL 7 HOUR AND a.hour
  WHERE a.pollutant = 'o3' AND b.pollutant = 'o3' GROUP BY a.city, a.hour HAVING count(*) >= 6
),
daily AS (
  SELECT city, pollutant, CAST(hour AS DATE) AS date, avg(value) AS value FROM long WHERE pollutant <> 'o3' GROUP BY ALL
  UNION ALL SELECT city, 'o3', CAST(hour AS DATE), max(value) FROM eight GROUP BY ALL
),
limits(pollutant, most) AS (VALUES ('pm2_5', 15), ('pm10', 45), ('no2', 25), ('so2', 40), ('co', 4000), ('o3', 100))
SELECT city, pollutant, count(*) AS days, count(*) FILTER (value > most) AS days_over,
  first(date ORDER BY value DESC, date) AS worst_date, max(value) AS worst_value
FROM daily JOIN limits USING (pollutant) GROUP BY city, pollutant
"""

NEARBY_CITY_POLLUTION_SQL = "WITH " + OBSERVATIONS_CTE + """,
places AS (
  SELECT DISTINCT ON (city) city, coord_lat AS lat, coord_lon AS lon FROM wo ORDER BY city, fetched_at, poll_id
),
days AS (
  SELECT city, CAST(hour AS DATE) AS date, avg(pm2_5) AS v FROM readings GROUP BY ALL HAVING avg(pm2_5) IS NOT NULL
),
pairs AS (
  SELECT a.city AS city_a, b.city AS city_b,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM places a JOIN places b ON a.city < b.city
)
SELECT city_a, city_b, distance_km, count(b.v) AS days,
  CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM pairs LEFT JOIN (days a JOIN days b ON a.date = b.date) ON a.city = city_a AND b.city = city_b
WHERE distance_km <= 500 GROUP BY ALL
"""

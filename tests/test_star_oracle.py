"""The star tables and the flagship analysis against reference SQL run in DuckDB."""

import pytest

from starflow.plans import air_quality as aq
from starflow.plans import star_jobs as sj
from starflow.plans import star_sql
from tests.compare import assert_same_rows, duck_df
from tests.conftest import data_dir

CASES = [
    ("weather_observations", sj.weather_observations_job, star_sql.WEATHER_OBSERVATIONS_SQL),
    ("pollution_observations", sj.pollution_observations_job, star_sql.POLLUTION_OBSERVATIONS_SQL),
    ("date_dim", sj.date_dim_job, star_sql.DATE_DIM_SQL),
    ("location_dim", sj.location_dim_job, star_sql.LOCATION_DIM_SQL),
    ("weather_dim", sj.weather_dim_job, star_sql.WEATHER_DIM_SQL),
    ("city_day_air_quality", aq.city_day_air_quality_job, star_sql.CITY_DAY_AIR_QUALITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, job, sql, scale):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck_df(d, sql))

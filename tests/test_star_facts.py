"""Fact tables: natural values against reference SQL, dense keys, and build laws."""

import pytest
from pyspark.sql import functions as F

from starflow.plans import star, star_jobs as sj, star_sql
from starflow.session import new_run_dir
from tests.compare import assert_same_rows, duck_df
from tests.conftest import data_dir


def _dense(df, sk):
    n = df.count()
    stats = df.agg(F.min(sk), F.max(sk), F.countDistinct(sk)).first()
    assert n == 0 or (stats[0] == 0 and stats[1] == n - 1 and stats[2] == n)


@pytest.fixture(scope="module")
def built(spark):
    d = data_dir("odd")
    store = sj.build_star_into(spark, d, new_run_dir(spark, "test-star"))
    return d, store


def test_weather_fact_natural_values(built):
    d, store = built
    assert_same_rows(sj.star_natural_weather_facts(store), duck_df(d, star_sql.WEATHER_FACT_NATURAL_SQL))


def test_pollutant_fact_natural_values(built):
    d, store = built
    assert_same_rows(sj.star_natural_pollutant_facts(store), duck_df(d, star_sql.POLLUTANT_FACT_NATURAL_SQL))


def test_keys_dense_and_foreign_keys_resolve(built):
    _, store = built
    for table, sk in [("date_dim", "date_sk"), ("location_dim", "location_sk"),
                      ("weather_dim", "weather_sk"), ("pollutants_fact", "pollutants_sk"),
                      ("weather_fact", "weather_fact_sk")]:
        _dense(store.read(table), sk)
    wf, pf = store.read("weather_fact"), store.read("pollutants_fact")
    dd = store.read("date_dim").select("date_sk")
    for fact, key, dim in [(wf, "weather_sk", store.read("weather_dim")),
                           (wf, "location_sk", store.read("location_dim")),
                           (pf, "weather_sk", store.read("weather_dim")),
                           (pf, "location_sk", store.read("location_dim"))]:
        assert fact.filter(F.col(key).isNotNull()).join(dim, key, "left_anti").count() == 0
    for key in ["date_sk", "sunrise_date_sk", "sunset_date_sk"]:
        assert wf.filter(F.col(key).isNotNull()).join(
            dd.withColumnRenamed("date_sk", key), key, "left_anti").count() == 0
    assert pf.filter(F.col("date_sk").isNull()).count() == 0


def test_rerun_adds_nothing(spark, built):
    d, store = built
    before = {r["table_name"]: r["rows"] for r in star.table_counts(store).collect()}
    w, p = sj.load_observations(spark, d)
    star.grow_star(store, w, p, both_feeds_checked=True)
    after = {r["table_name"]: r["rows"] for r in star.table_counts(store).collect()}
    assert before == after


def test_one_shot_facts_equal_stored(spark, built):
    d, store = built
    one = sj.pollutants_fact_job(spark, d).drop("pollutants_sk")
    assert_same_rows(one, store.read("pollutants_fact").drop("pollutants_sk"))
    asof = sj.pollutants_fact_asof_job(spark, d).drop("pollutants_sk")
    # every as-of row is also a city-paired row
    assert asof.exceptAll(one).count() == 0
    _dense(sj.weather_fact_job(spark, d), "weather_fact_sk")

"""Analyses that use their input in several steps don't read it for each of them."""

import pytest

from starflow.operators.keys import number_rows
from starflow.plans import air_quality as aq
from starflow.plans import models as ml
from starflow.plans import pipeline_jobs as pj
from starflow.plans.observations import observations_from_polls
from starflow.schemas import POLL_SCHEMA, STAR_TABLES, ddl_columns
from tests.fixtures import golden_polls


@pytest.fixture
def counted(spark):
    """Invented polls, and a count of how many of them were read."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return spark.createDataFrame(golden_polls(), POLL_SCHEMA).coalesce(1).mapInArrow(count, POLL_SCHEMA), read


def test_city_clusters(counted):
    polls, read = counted
    rows = ml.city_pollution_clusters(aq.readings(observations_from_polls(polls, dedup=False)[1]), k=2).collect()
    assert {(r["city"], r["hours"], r["cluster_size"]) for r in rows} == {("alpha", 2, 1), ("beta", 1, 1)}
    assert read.value == 2 * 3  # for the profiles and for the means that fill them


def test_conditions_per_city(counted):
    polls, read = counted
    rows = aq.conditions_per_city(observations_from_polls(polls, dedup=False)[1]).collect()
    assert {tuple(r) for r in rows} == {("alpha", 2, 2, 4, 2), ("beta", 1, 1, 1, 1)}
    assert read.value == 3


def test_grown_dimensions(spark, counted, tmp_path):
    polls, read = counted
    heads = [(f"{t}.csv", 1, ",".join(ddl_columns(STAR_TABLES[t]))) for t in ("date_dim", "location_dim", "weather_dim")]
    prior = spark.createDataFrame(heads, "file_name string, line_no bigint, line string")
    grown = pj.write_grown_dimensions(prior, polls, f"{tmp_path}/grown")
    assert [grown[t].count() for t in ("location_dim", "weather_dim")] == [2, 2]
    assert read.value == 3


def test_numbered_rows(counted):
    polls, read = counted
    held = []
    keyed = number_rows(polls.select("poll_id").distinct(), "key", ["poll_id"], start=5, held=held)
    assert sorted(r.key for r in keyed.collect()) == [5, 6, 7]
    assert read.value == 3
    for rows in held:
        rows.unpersist()

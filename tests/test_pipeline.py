"""Incremental growth, replay, publishing, CSV round trips, ingest and archives."""

import os

import pytest
from pyspark.sql import functions as F

from starflow.functions.text import fold_city_name
from starflow.plans import pipeline_jobs as pj
from starflow.plans import star
from starflow.plans.star_jobs import (
    build_star_into,
    load_observations,
    star_natural_pollutant_facts,
    star_natural_weather_facts,
)
from starflow.schemas import LOCATION_DIM, STAR_TABLES
from starflow.session import new_run_dir
from starflow.sources.archives import corrupt_archive_report, read_archives
from starflow.sources.polls import read_polls
from starflow.sources.store import StarStore, publish, read_published
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return data_dir("odd")


def test_two_batches_equal_one_run(spark, odd):
    polls = read_polls(spark, os.path.join(odd, "polls.parquet"))
    cut = F.lit(pj.SPLIT_AT).cast("timestamp_ntz")
    store = StarStore(spark, new_run_dir(spark, "t-two"))
    pj.grow_from_polls(store, polls.filter(F.col("fetched_at") < cut))
    first_dims = {t: store.read(t).collect() for t in ("date_dim", "location_dim", "weather_dim")}
    pj.grow_from_polls(store, polls.filter(F.col("fetched_at") >= cut))
    for t, rows in first_dims.items():
        stored = {tuple(r) for r in store.read(t).collect()}
        assert {tuple(r) for r in rows} <= stored, f"{t} keys moved"
        sk = {"date_dim": "date_sk", "location_dim": "location_sk", "weather_dim": "weather_sk"}[t]
        n = store.read(t).count()
        assert store.read(t).agg(F.countDistinct(sk), F.max(sk)).first() == (n, n - 1)
    one = build_star_into(spark, odd, new_run_dir(spark, "t-one"))
    assert_same_rows(star_natural_weather_facts(store), star_natural_weather_facts(one))
    assert_same_rows(star_natural_pollutant_facts(store), star_natural_pollutant_facts(one))
    # rerunning batch 2 changes nothing
    before = {r[0]: r[1] for r in star.table_counts(store).collect()}
    pj.grow_from_polls(store, polls.filter(F.col("fetched_at") >= cut))
    assert {r[0]: r[1] for r in star.table_counts(store).collect()} == before


def test_replay_doubles_weather_facts(spark, odd):
    out = pj.replay_append_facts_job(spark, odd)
    n = out.count()
    assert n % 2 == 0
    assert out.agg(F.countDistinct("weather_fact_sk"), F.min("weather_fact_sk"), F.max("weather_fact_sk")) \
        .first() == (n, 0, n - 1)
    twice = out.drop("weather_fact_sk").groupBy(*out.columns[1:]).count()
    assert twice.filter(F.col("count") != 2).count() == 0


def test_publish_keeps_old_version_when_write_fails(spark):
    target = new_run_dir(spark, "t-pub") + "/location_dim"
    v1 = spark.createDataFrame([(0, "a", "XX", 1.0, 2.0, 0, "stations")], LOCATION_DIM)
    publish(v1, target)
    # a version whose computation fails part-way (division by zero under ANSI mode)
    bad = spark.range(0, 1000, numPartitions=4).select(
        F.col("id").alias("location_sk"), (F.lit(1) / (F.col("id") - 500)).cast("string").alias("city"),
        F.lit("XX").alias("sys_country"), F.lit(1.0).alias("coord_lon"), F.lit(2.0).alias("coord_lat"),
        F.lit(0).cast("bigint").alias("timezone"), F.lit("s").alias("base"))
    bad = bad.withColumn("city", F.when(F.col("location_sk") == 500, F.raise_error("boom")).otherwise(F.col("city")))
    with pytest.raises(Exception):
        publish(bad, target)
    assert [tuple(r) for r in read_published(spark, target, LOCATION_DIM).collect()] == [tuple(v1.first())]
    v2 = spark.createDataFrame([(0, "b", "YY", 3.0, 4.0, 3600, "stations")], LOCATION_DIM)
    publish(v2, target)
    assert [r["city"] for r in read_published(spark, target, LOCATION_DIM).collect()] == ["b"]


def test_exported_tables_equal_the_star(spark, odd):
    root = new_run_dir(spark, "t-export")
    store = build_star_into(spark, odd, f"{root}/star")
    back = pj.export_star_csv(store, f"{root}/csv")
    assert set(back) == set(STAR_TABLES)
    for table in STAR_TABLES:
        assert_same_rows(back[table], store.read(table))


def test_imported_tables_report_lines_that_do_not_fit(spark, odd):
    # a made-up line with too few fields and one whose key is no number
    broken = spark.createDataFrame([(-1, "weather_dim.csv", 901, "7,800"), (-2, "weather_dim.csv", 902, "x,800,Clear,sky,01d")],
                                   "line_id bigint, file_name string, line_no bigint, line string")
    prior = pj.prior_tables(spark, odd)
    tables = pj.import_stored_tables(prior.unionByName(broken), new_run_dir(spark, "t-import"))
    assert set(tables) == {*STAR_TABLES, "malformed"}
    assert sorted(tuple(r) for r in tables["malformed"].collect()) == [("weather_dim.csv", 901), ("weather_dim.csv", 902)]
    for name in STAR_TABLES:
        lines = prior.filter((F.col("file_name") == f"{name}.csv") & (F.col("line_no") > 1)).count()
        assert tables[name].count() == lines + 2 * (name == "weather_dim")


def test_city_names_fold_case_spaces_and_unicode_forms(spark):
    # invented spellings: tab, no-break space, sharp s, decomposed umlaut
    names = ["\tBad  Straße", "BAD\u00a0STRASSE ", "Mu\u0308hl", "M\u00fcHL", None]
    rows = spark.createDataFrame([(n,) for n in names], "city string").select(fold_city_name("city")).collect()
    assert [r[0] for r in rows] == ["bad strasse", "bad strasse", "m\u00fchl", "m\u00fchl", None]


def test_stored_tables_parse(spark, odd):
    prior = pj.prior_tables(spark, odd)
    wf = pj.read_stored_tables_job(spark, odd)
    n_lines = prior.filter(F.col("file_name") == "weather_fact.csv").count()
    assert wf.count() == n_lines - 1
    assert wf.filter(F.col("main_pressure").isNull()).count() == 0
    dims = pj.upsert_stored_dimensions(prior, *load_observations(spark, odd))
    stored_loc = pj.read_stored_table(prior, "location_dim.csv", LOCATION_DIM)
    grown = dims["location_dim"]
    assert {tuple(r) for r in stored_loc.collect()} <= {tuple(r) for r in grown.collect()}
    n = grown.count()
    assert grown.select("city").distinct().count() == n
    assert grown.agg(F.max("location_sk")).first()[0] == n - 1


def test_ingest_is_idempotent_and_partitions_cover_all(spark, odd):
    root = new_run_dir(spark, "t-ingest")
    polls = read_polls(spark, os.path.join(odd, "polls.parquet"))
    pj.ingest_poll_log(polls, f"{root}/raw", f"{root}/q")
    pj.ingest_poll_log(polls, f"{root}/raw", f"{root}/q")
    hist = pj.read_history(spark, f"{root}/raw")
    q = spark.read.parquet(f"{root}/q")
    assert hist.count() == hist.select("poll_id").distinct().count()
    assert q.count() == q.select("poll_id").distinct().count()
    total = polls.select("poll_id").distinct().count()
    assert hist.count() + q.count() == total
    assert hist.join(q, "poll_id").count() == 0


def test_serialized_envelopes_read_back(spark, odd):
    docs = pj.serialize_poll_envelopes_job(spark, odd)
    archives = docs.select(F.monotonically_increasing_id().alias("doc_id"), "feed",
                           F.lit(None).cast("timestamp_ntz").alias("saved_at"),
                           F.col("document").alias("body"))
    env = read_archives(archives)
    complete = pj.complete_polls(read_polls(spark, os.path.join(odd, "polls.parquet")))
    assert env.count() == 2 * complete.count()
    assert corrupt_archive_report(archives).count() == 0
    w = env.filter(F.col("feed") == "weather").select("city", "envelope_ts", F.parse_json("data").alias("v"))
    src = complete.select("city", F.col("fetched_at").alias("envelope_ts"),
                          F.parse_json("weather_body").alias("v"))
    key = [F.col("city"), F.col("envelope_ts"), F.to_json("v")]
    assert w.select(*key).exceptAll(src.select(*key)).count() == 0


def test_corrupt_archive_classes(spark):
    # invented documents: a valid one, {}, a cut-off one, an array, empty text and one of another shape
    docs = spark.createDataFrame([
        (1, "weather", None, '{"c": [{"timestamp": "2024-01-01T00:00:00", "data": {"a": 1}}]}'),
        (2, "weather", None, "{}"), (3, "weather", None, '{"c": [{"timestamp": '),
        (4, "weather", None, "[1, 2]"), (5, "weather", None, "   "), (6, "weather", None, '{"c": 5}'),
    ], "doc_id bigint, feed string, saved_at timestamp_ntz, body string")
    report = {r["doc_id"]: r["problem"] for r in corrupt_archive_report(docs).collect()}
    assert report == {3: "unparseable", 4: "wrong_shape", 5: "empty", 6: "wrong_shape"}
    env = read_archives(docs).collect()
    assert [(r["doc_id"], r["city"], r["pos"]) for r in env] == [(1, "c", 0)]


def test_hourly_run_twice_changes_nothing(spark, odd):
    root = new_run_dir(spark, "t-hourly")
    polls = read_polls(spark, os.path.join(odd, "polls.parquet"))
    first = {r[0]: r[1] for r in pj.hourly_run(polls, root).collect()}
    one = build_star_into(spark, odd, new_run_dir(spark, "t-hourly-star"))
    assert first == {r[0]: r[1] for r in star.table_counts(one).collect()}
    snap = {t: sorted(tuple(r) for r in read_published(spark, f"{root}/published/{t}", STAR_TABLES[t]).collect())
            for t in ("location_dim", "weather_dim")}
    second = {r[0]: r[1] for r in pj.hourly_run(polls, root).collect()}
    assert second == first
    for t, rows in snap.items():
        assert sorted(tuple(r) for r in read_published(spark, f"{root}/published/{t}", STAR_TABLES[t]).collect()) == rows
    assert pj.read_history(spark, f"{root}/raw").count() == pj.complete_polls(polls).count()


def test_archive_files_read_like_the_table(spark, odd):
    from starflow.sources.archives import read_archive_files

    docs = pj.serialize_poll_envelopes_job(spark, odd).filter(F.col("feed") == "weather").limit(5)
    folder = new_run_dir(spark, "t-archive-files")
    # one document per file, as archives are stored
    docs.select("city", "document").write.mode("overwrite").partitionBy("city").text(folder)
    table = read_archive_files(spark, folder, "weather")
    assert corrupt_archive_report(table).count() == 0
    got = read_archives(table).groupBy("city").count()
    want = docs.select("city", F.col("envelopes").alias("count"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    assert read_archive_files(spark, folder + "-missing", "weather").count() == 0


def test_stored_polls_reach_the_star_after_a_stopped_run(spark, tmp_path):
    """A run that stops between storing polls and growing the star loses none."""
    polls = read_polls(spark, os.path.join(data_dir("sf0.001"), "polls.parquet"))
    pj.ingest_poll_log(polls, f"{tmp_path}/a/raw", f"{tmp_path}/a/quarantine")
    again = {r["table_name"]: r["rows"] for r in pj.hourly_run(polls, f"{tmp_path}/a").collect()}
    whole = {r["table_name"]: r["rows"] for r in pj.hourly_run(polls, f"{tmp_path}/b").collect()}
    assert again == whole and all(whole.values())


def test_history_has_few_files_for_each_date(spark):
    # polls made up for the test: four dates, dealt over many tasks
    polls = spark.range(400).selectExpr(
        "id AS poll_id", "'Town' AS city", "TIMESTAMP_NTZ '2024-05-01 00:00:00' + make_dt_interval(int(id % 4)) AS fetched_at",
        "TIMESTAMP_NTZ '2024-05-09 00:00:00' AS received_at", "200 AS weather_status", "'{}' AS weather_body",
        "200 AS pollution_status", "'{}' AS pollution_body").repartition(8)
    root = new_run_dir(spark, "few-files")
    with_tasks = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as many tasks as a large log has
    try:
        pj.ingest_poll_log(polls, f"{root}/raw", f"{root}/quarantine")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_tasks)
    history = spark.read.parquet(f"{root}/raw")
    assert history.count() == 400
    assert history.select("_metadata.file_path").distinct().count() <= 4 + 8

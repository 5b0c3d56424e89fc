"""City-keyed JSON archive documents: reading, unnesting and corruption reports.

A document is one JSON object from city name to an array of envelopes
``{"timestamp": ISO-8601 text, "data": payload}``.  Documents are only read:
a corrupt one is reported and left as it is, never rewritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starflow.functions import canonical_json, epoch_seconds, is_json_value, parse_timestamp, seconds_between
from starflow.schemas import ARCHIVE_DOCUMENT
from starflow.session import is_missing

ARCHIVE_ORDER = ("saved_at", "doc_id", "city_ord", "pos")


def _bad_envelopes(doc: Column) -> Column:
    envs = F.flatten(F.map_values(doc))
    return F.exists(F.map_values(doc), lambda a: a.isNull()) | F.exists(
        envs, lambda e: e.isNull() | e.getField("timestamp").isNull() | e.getField("data").isNull())


def classify_documents(archives: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed city map, null when unreadable) and ``problem``:
    'empty', 'unparseable' (not JSON) or 'wrong_shape' (JSON of another shape);
    null for readable documents, '{}' included."""
    text = F.col(body)
    doc = F.from_json(text, ARCHIVE_DOCUMENT)
    problem = (
        F.when(text.isNull() | text.rlike(r"\A\s*\z"), "empty")
        .when(~is_json_value(text), "unparseable")
        .when(doc.isNull() | _bad_envelopes(doc), "wrong_shape")
    )
    return archives.withColumn("problem", problem).withColumn(
        "doc", F.when(F.col("problem").isNull(), doc))


def corrupt_archive_report(archives: DataFrame) -> DataFrame:
    """Archive documents that cannot be read, with the problem and body length."""
    c = classify_documents(archives)
    return c.filter(F.col("problem").isNotNull()).select(
        "doc_id", "feed", "saved_at", "problem", F.length("body").cast("int").alias("length"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per envelope of every readable document: doc_id, feed, city
    (the key exactly), city_ord, pos, envelope_ts (null if its text is no time)
    and data (JSON text)."""
    c = classify_documents(archives).filter(F.col("problem").isNull())
    cities = c.select("doc_id", "feed", "saved_at", F.posexplode("doc").alias("city_ord", "city", "envs"))
    envs = cities.select("doc_id", "feed", "saved_at", "city", "city_ord",
                         F.posexplode("envs").alias("pos", "env"))
    return envs.select(
        "doc_id", "feed", "saved_at", "city", F.col("city_ord").cast("int").alias("city_ord"),
        F.col("pos").cast("int").alias("pos"),
        parse_timestamp(F.col("env.timestamp")).alias("envelope_ts"),
        F.col("env.data").alias("data"))


def distinct_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes repeated by re-exported documents, once each: identity is
    (feed, city, envelope_ts, data as parsed); keeps the first occurrence's data
    and position (saved_at, doc_id, city_ord, pos) and the smallest doc_id."""
    first = F.min(F.struct(*[F.col(c) for c in ARCHIVE_ORDER], "data")).alias("_f")
    g = envelopes.groupBy("feed", "city", "envelope_ts", canonical_json("data").alias("_same")).agg(
        first, F.min("doc_id").alias("first_doc_id"))
    return g.select("feed", "city", "envelope_ts", F.col("_f.data").alias("data"), "first_doc_id",
                    *[F.col("_f").getField(c).alias(c) for c in ARCHIVE_ORDER])


def paired_envelopes(envelopes: DataFrame, within_s: int = 3600) -> DataFrame:
    """Pair each weather envelope with its poll's pollution envelope: the city's
    earliest at the same time or later, before its next weather envelope and
    less than ``within_s`` later.

    Of envelopes of one feed, city and time the first counts.  Since partners
    are close in time, a city's envelopes are split into spans of ``within_s``;
    a weather envelope is looked for from its own span and the next, so a city
    with most of the envelopes is spread over many tasks.

    Returns one row per envelope that counts or has no readable time: feed,
    city, envelope_ts, data, doc_id, and for weather envelopes with a partner
    pollution_ts and pollution_data.  Partners themselves are not listed."""
    order = F.struct(*[F.col(c) for c in ARCHIVE_ORDER], "data")
    timed = envelopes.where("envelope_ts IS NOT NULL").groupBy("feed", "city", "envelope_ts").agg(F.min(order).alias("_f"))
    events = timed.select("feed", "city", "envelope_ts", F.col("_f.data").alias("data"), F.col("_f.doc_id").alias("doc_id"),
                          F.floor(epoch_seconds("envelope_ts") / within_s).alias("_span"))
    is_weather = F.col("feed") == "weather"
    spans = F.when(is_weather, F.array("_span", F.col("_span") + 1)).otherwise(F.array("_span"))
    so_far = Window.partitionBy("city", "_at").orderBy("envelope_ts", (~is_weather).cast("int"))
    before = F.last(F.when(is_weather, F.col("envelope_ts")), ignorenulls=True).over(so_far)
    answers = (events.withColumn("_at", F.explode(spans)).withColumn("_weather_ts", before).where(~is_weather)
               .withColumn("_near", F.coalesce(seconds_between("_weather_ts", "envelope_ts") < within_s, F.lit(False))))
    partner = F.min(F.struct("envelope_ts", "data", "doc_id")).alias("_p")
    partners = answers.where("_near").groupBy("city", F.col("_weather_ts").alias("envelope_ts")).agg(partner)
    weather = events.where(is_weather).join(partners, ["city", "envelope_ts"], "left").select(
        "feed", "city", "envelope_ts", "data", "doc_id", F.col("_p.envelope_ts").alias("pollution_ts"),
        F.col("_p.data").alias("pollution_data"))
    taken = partners.select("city", F.col("_p.envelope_ts").alias("envelope_ts"))
    alone = events.where(~is_weather).join(taken, ["city", "envelope_ts"], "left_anti")
    columns = ["feed", "city", "envelope_ts", "data", "doc_id"]
    untimed = envelopes.where("envelope_ts IS NULL").select(*columns)
    return weather.unionByName(alone.select(*columns).unionByName(untimed), allowMissingColumns=True)


def read_archive_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Archive documents stored as files (one multi-line JSON document per
    file) in the shape of the ``archives`` table.  A missing path reads as an
    empty table; document ids are derived from the file path."""
    schema = "doc_id bigint, feed string, saved_at timestamp_ntz, body string"
    try:
        raw = spark.read.text(path, wholetext=True)
    except AnalysisException as err:
        if not is_missing(err):
            raise
        return spark.createDataFrame([], schema)
    meta = F.col("_metadata")
    return raw.select(
        F.xxhash64(meta.getField("file_path")).alias("doc_id"), F.lit(feed).alias("feed"),
        meta.getField("file_modification_time").cast("timestamp_ntz").alias("saved_at"),
        F.col("value").alias("body"))

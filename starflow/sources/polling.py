"""Polling the weather and air-pollution services for every resolved place.

Requests go through a *transport*: a picklable callable ``transport(url) ->
(status, body)`` that adds credentials itself, so no key enters a column.  It
runs inside tasks, one partition at a time, with a pause after each place; the
request rate is partitions x per-partition rate.  A request refused for its
rate (429) is sent again.

Answers recorded earlier can be replayed instead.  They travel with their
requests, and pass through the same code as live ones.

Answers must be stored before use (see :func:`starflow.plans.pipeline_jobs.ingest_poll_log`), since recomputing a partition would repeat its requests.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.urls import request_url

Transport = Callable[[str], tuple[int | None, str | None]]

FEEDS = ("weather", "pollution")
#: How often a request is sent at most while the service answers 429.
ATTEMPTS = 4
TOO_MANY_REQUESTS = 429


def replay(recorded: dict[str, list[dict]]) -> Transport:
    """Answers each request with what was recorded for it, in order; after the
    last answer it is silent."""
    waiting = {url: iter(answers) for url, answers in recorded.items()}

    def transport(url: str) -> tuple[int | None, str | None]:
        answer = next(waiting.get(url, iter(())), None)
        return (None, None) if answer is None else (answer["status"], answer["body"])
    return transport


def ask(transport: Transport, url: str, attempts: int = ATTEMPTS, pause_s: float = 0.0) -> tuple[int | None, str | None]:
    """The answer to one request: no status if there is none.  A 429 is only
    taken for an answer when asking again brings nothing else."""
    last = None, None
    for attempt in range(attempts):
        if attempt and pause_s:
            time.sleep(pause_s * 2 ** attempt)
        try:
            answer = transport(url)
        except Exception:
            answer = None, None
        if answer[0] is None and last[0] == TOO_MANY_REQUESTS:
            break
        last = answer
        if last[0] != TOO_MANY_REQUESTS:
            break
    return last


def _sender(feeds: Sequence[str], transport: Transport | None, pause_s: float, schema: pa.Schema):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                answering = transport or replay(dict(row.pop("recorded")))
                row["fetched_at"] = row.get("fetched_at") or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                for feed in feeds:
                    row[f"{feed}_status"], row[f"{feed}_body"] = ask(answering, row.pop(f"{feed}_url"), pause_s=pause_s)
                if pause_s:
                    time.sleep(pause_s)
            yield pa.RecordBatch.from_pylist(rows, schema)
    return send


def fetch_feeds(requests: DataFrame, feeds: Sequence[str], transport: Transport | None = None,
                partitions: int | None = None, pause_s: float = 0.2) -> DataFrame:
    """Send the requests of the given feeds, and no others.

    ``requests`` has place_id, city and a ``<feed>_url`` per feed, and for a
    replay also run_at, fetched_at and ``recorded``.  A failed request leaves
    only its own feed's status null."""
    replayed = transport is None
    kept = ["place_id", "city", *(["run_at", "fetched_at"] if replayed else [])]
    columns = [*kept, *[f"{feed}_url" for feed in feeds], *(["recorded"] if replayed else [])]
    answers = ", ".join(f"{feed}_status int, {feed}_body string" for feed in feeds)
    ddl = f"place_id long, city string, {'run_at timestamp_ntz, ' if replayed else ''}fetched_at timestamp_ntz, {answers}"
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(","))])
    rows = requests.select(*columns)
    return (rows.repartition(partitions) if partitions else rows).mapInArrow(_sender(feeds, transport, pause_s, schema), ddl)


def feed_requests(geocoded: DataFrame, base: str) -> DataFrame:
    """The two feed requests of every resolved place."""
    return geocoded.where("resolved").select(
        "place_id", F.col("name").alias("city"), "lat", "lon",
        *[request_url(base, feed, lat="lat", lon="lon").alias(f"{feed}_url") for feed in FEEDS])


def fetch_polls(geocoded: DataFrame, base: str, transport: Transport, partitions: int = 1,
                pause_s: float = 0.2) -> DataFrame:
    """Poll both services for every resolved place in one pass."""
    return fetch_feeds(feed_requests(geocoded, base), FEEDS, transport, partitions, pause_s)


def fetch_weather(geocoded: DataFrame, base: str, transport: Transport, **kw) -> DataFrame:
    """Current weather per resolved place: city, fetched_at, weather_status, weather_body."""
    return fetch_feeds(feed_requests(geocoded, base), ["weather"], transport, **kw).drop("place_id")


def fetch_pollution(geocoded: DataFrame, base: str, transport: Transport, **kw) -> DataFrame:
    """Current air pollution per resolved place: city, fetched_at, pollution_status, pollution_body."""
    return fetch_feeds(feed_requests(geocoded, base), ["pollution"], transport, **kw).drop("place_id")


def replay_polls(geocoded: DataFrame, replies: DataFrame, base: str) -> DataFrame:
    """Poll both services again as recorded: one row per resolved place and run.

    ``replies`` holds the answers (feed, lat, lon, run_at, requested_at,
    reply_id, status, body).  A request is known by its address and run, so
    places at the very same coordinates are given the same answers."""
    place = ["lat", "lon", "run_at"]
    answers = F.array_sort(F.collect_list(F.struct("requested_at", "reply_id", "status", "body")))
    url = F.when(F.col("feed") == "weather", request_url(base, "weather", lat="lat", lon="lon")).otherwise(
        request_url(base, "pollution", lat="lat", lon="lon"))
    per_feed = replies.groupBy("feed", *place).agg(answers.alias("answers")).withColumn("url", url)
    recorded = per_feed.groupBy(*place).agg(
        F.min(F.get("answers", 0).getField("requested_at")).alias("fetched_at"),
        F.map_from_entries(F.collect_list(F.struct("url", "answers"))).alias("recorded"))
    return fetch_feeds(feed_requests(geocoded, base).join(recorded, ["lat", "lon"]), FEEDS, pause_s=0.0)

"""The star build: three dimensions and two facts, built once or grown batch by batch.

Rules that hold for every build:

* Dimensions are insert-only.  A natural key (hour, city, condition code) gets
  its attributes from its first appearance and keeps them; stored rows never
  change and stored keys never move.  New keys follow the stored maximum in
  first-seen order.
* Facts are deduplicated after flooring times to the hour, nulls comparing
  equal, and only facts not already stored are appended (``mode="new_only"``).
  ``mode="replay"`` appends the whole recomputed batch again.
* Pollutant readings are paired with conditions either by city
  (``pairing="city"``: every condition the city ever showed) or by poll
  (``pairing="asof"``: the condition of the reading's own poll).

The feeds' many-to-many join on city is never materialised: dimensions and
weather facts read each feed separately, and city pairing joins readings to
a small table with the set of conditions of each city, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions import calendar_parts, floor_hour
from starflow.functions.text import fold_city_name
from starflow.operators.bits import WIDTH, base_of, bit_of, packed, unpacked
from starflow.operators.keys import (
    anti_join_null_safe,
    broadcast_if_small,
    distinct_rows,
    first_per_key,
    number_rows,
)
from starflow.operators.lookups import (
    lookup_condition_key,
    lookup_date_key,
    lookup_date_roles,
    lookup_location_key,
)
from starflow.operators.reshape import drop_null_times, stack_times
from starflow.schemas import (
    CITY_CONDITIONS,
    POLLUTION_MEASURES,
    STAR_TABLES,
    WEATHER_MEASURES,
    ddl_columns,
    ddl_schema,
    measures_of,
    widened,
)
from starflow.session import all_side_by_side, checkpointed
from starflow.sources.store import StarStore

POLL_ORDER = ("fetched_at", "poll_id")
LOCATION_ATTRS = ["sys_country", "coord_lon", "coord_lat", "timezone", "base"]
CONDITION_ATTRS = ["weather_main", "weather_description", "weather_icon"]
# Reading-time roles of the calendar, in the order their first appearance is ranked.
TIME_ROLES = [("pollution_dt", "pollution_dt"), ("dt", "dt"), ("sys_sunrise", "sunrise"),
              ("sys_sunset", "sunset")]


def _bucket_of_first(order: Sequence[str], lead: Sequence[str] = ()) -> list[Column]:
    """Number-rows buckets consistent with a first-seen order: the leading
    struct fields plus the day of the first ordering time."""
    return [F.col("first").getField(c) for c in lead] + [
        F.col("first").getField(order[0]).cast("date")
    ]


# ---------------------------------------------------------------- dimensions


def stacked_times(weather: DataFrame, pollution: DataFrame,
                  order: Sequence[str] = POLL_ORDER) -> DataFrame:
    """All reading times of both feeds in one column with their role rank;
    null times dropped."""
    p = stack_times(pollution, ["pollution_dt"], ["pollution_dt"], keep=["city", *order])
    w_roles = TIME_ROLES[1:]
    w = stack_times(weather, [c for c, _ in w_roles], [r for _, r in w_roles], keep=["city", *order])
    w = w.withColumn("role_rank", F.col("role_rank") + 1)
    return drop_null_times(p.unionByName(w), "time")


def date_candidates(weather: DataFrame, pollution: DataFrame,
                    order: Sequence[str] = POLL_ORDER) -> DataFrame:
    """One row per observed hour with its first appearance (role, then order)."""
    hours = stacked_times(weather, pollution, order).withColumn("date_time", floor_hour("time"))
    return first_per_key(hours, ["date_time"], ["role_rank", *order], [])


def location_candidates(weather: DataFrame, order: Sequence[str] = POLL_ORDER) -> DataFrame:
    """One row per city with the attributes of its first weather row."""
    return first_per_key(weather, ["city"], list(order), LOCATION_ATTRS)


def condition_candidates(weather: DataFrame, order: Sequence[str] = POLL_ORDER) -> DataFrame:
    """One row per condition code (null included) with its first attributes."""
    return first_per_key(weather, ["weather_id"], list(order), CONDITION_ATTRS)


def _next_key(stored: DataFrame, sk: str) -> int:
    top = stored.agg(F.max(sk)).first()[0]
    return 0 if top is None else int(top) + 1


def upsert_dimension(existing: DataFrame, candidates: DataFrame, natural_key: str, sk: str,
                     bucket_by: Sequence[Column], columns: Sequence[str],
                     start: int | None = None, held: list[DataFrame] | None = None) -> DataFrame:
    """Insert-only merge: the candidate rows whose natural key is not stored,
    numbered from the stored maximum + 1 (or ``start``) in first-seen order.
    Returns only the new rows; stored rows keep their keys and attributes."""
    new = anti_join_null_safe(candidates, existing, [natural_key])
    keyed = number_rows(new, sk, [F.col("first")], bucket_by=bucket_by,
                        start=_next_key(existing, sk) if start is None else start, held=held)
    return keyed.select(*columns)


def new_date_rows(stored: DataFrame, weather: DataFrame, pollution: DataFrame,
                  order: Sequence[str] = POLL_ORDER, start: int | None = None,
                  held: list[DataFrame] | None = None) -> DataFrame:
    cand = date_candidates(weather, pollution, order).select(
        "date_time", "first", *calendar_parts("date_time"))
    return upsert_dimension(stored, cand, "date_time", "date_sk",
                            _bucket_of_first(order, ["role_rank"]),
                            ddl_columns(STAR_TABLES["date_dim"]), start, held)


def new_location_rows(stored: DataFrame, weather: DataFrame,
                      order: Sequence[str] = POLL_ORDER, start: int | None = None,
                      held: list[DataFrame] | None = None) -> DataFrame:
    return upsert_dimension(stored, location_candidates(weather, order), "city", "location_sk",
                            _bucket_of_first(order), ddl_columns(STAR_TABLES["location_dim"]), start, held)


def new_condition_rows(stored: DataFrame, weather: DataFrame,
                       order: Sequence[str] = POLL_ORDER, start: int | None = None,
                       held: list[DataFrame] | None = None) -> DataFrame:
    return upsert_dimension(stored, condition_candidates(weather, order), "weather_id",
                            "weather_sk", _bucket_of_first(order),
                            ddl_columns(STAR_TABLES["weather_dim"]), start, held)


# --------------------------------------------------------------------- facts


@dataclass
class Dimensions:
    """The full dimensions a batch resolves against, with their row counts
    (which decide whether a lookup may broadcast)."""

    date_dim: DataFrame
    location_dim: DataFrame
    weather_dim: DataFrame
    date_rows: int | None = None
    location_rows: int | None = None
    weather_rows: int | None = None


def weather_fact_natural(weather: DataFrame, measures: Sequence[str] = WEATHER_MEASURES,
                         repeated: bool = False) -> DataFrame:
    """Distinct weather readings by natural values, times floored to the hour.
    With ``repeated`` equal ones stay, for callers that merge them later anyway."""
    readings = weather.select(
        "weather_id", "city",
        floor_hour("dt").alias("date_time"),
        floor_hour("sys_sunrise").alias("sunrise_time"),
        floor_hour("sys_sunset").alias("sunset_time"),
        *measures,
    )
    return readings if repeated else readings.distinct()


def resolve_weather_facts(natural: DataFrame, dims: Dimensions) -> DataFrame:
    out = lookup_condition_key(natural, dims.weather_dim, rows=dims.weather_rows)
    out = lookup_location_key(out, dims.location_dim, rows=dims.location_rows)
    out = lookup_date_roles(out, dims.date_dim, {"date_time": "date_sk",
                                                 "sunrise_time": "sunrise_date_sk",
                                                 "sunset_time": "sunset_date_sk"},
                            floor=False, rows=dims.date_rows)
    return out


def pollution_readings(pollution: DataFrame, extra: Sequence[str] = (),
                       measures: Sequence[str] = POLLUTION_MEASURES, repeated: bool = False) -> DataFrame:
    """Distinct hourly readings: (city, hour of pollution_dt, aqi, components);
    readings without a time are left out.  With ``repeated`` equal ones stay,
    for callers that merge them later anyway."""
    readings = drop_null_times(pollution, "pollution_dt").select(
        "city", *extra, floor_hour("pollution_dt").alias("date_time"), *measures)
    return readings if repeated else readings.distinct()


def resolve_readings(readings: DataFrame, dims: Dimensions) -> DataFrame:
    out = lookup_location_key(readings, dims.location_dim, rows=dims.location_rows)
    return lookup_date_key(out, dims.date_dim, "date_time", floor=False, rows=dims.date_rows)


def resolve_conditions(weather: DataFrame, dims: Dimensions) -> DataFrame:
    """Distinct (location_sk, weather_sk) pairs a batch shows."""
    pairs = weather.select("city", "weather_id").distinct()
    out = lookup_condition_key(pairs, dims.weather_dim, rows=dims.weather_rows)
    return lookup_location_key(out, dims.location_dim, rows=dims.location_rows).distinct()


def new_city_conditions(weather: DataFrame, dims: Dimensions, known: DataFrame | None) -> DataFrame:
    """The (location_sk, weather_sk) pairs that a batch is the first to show."""
    shown = resolve_conditions(weather, dims)
    return shown if known is None else anti_join_null_safe(shown, known, ["location_sk", "weather_sk"])


def _small_side(conditions: DataFrame, bound: int | None) -> DataFrame:
    return conditions if bound is None else broadcast_if_small(conditions, rows=bound)


def _numbered_pairs(readings: DataFrame, start: int, held: list[DataFrame] | None) -> DataFrame:
    """Readings with each condition of their packed set, under dense keys and by
    hour.  Readings are numbered and sorted before they are paired, never their
    many pairs."""
    keyed = number_rows(readings.withColumn("_shown", F.bit_count("_bits")), "_first", readings.columns, start=start,
                        span="_shown", held=held)
    return (unpacked(keyed.sortWithinPartitions("date_sk"), "weather_sk")
            .withColumn("pollutants_sk", F.col("_first") + F.col("_nth")))


def first_city_pairs(readings: DataFrame, conditions: DataFrame, start: int, bound: int | None = None,
                     held: list[DataFrame] | None = None) -> DataFrame:
    """Distinct readings with every condition of their city, under dense keys."""
    shown = _small_side(packed(conditions, "weather_sk"), bound)
    return _numbered_pairs(readings.join(shown, "location_sk"), start, held)


def later_city_pairs(readings: DataFrame, known: DataFrame, added: DataFrame, stored: DataFrame, start: int,
                     bound: int | None = None, again: bool = False, held: list[DataFrame] | None = None) -> DataFrame:
    """Pollutant rows that city pairing implies after a batch and ``stored``
    lacks, under dense keys.

    Readings of the batch pair with every condition of their city, known or
    ``added`` by the batch; and stored readings of a city pair with the
    conditions added to it.  A reading's conditions are compared as one set, so
    neither the new pairs nor the stored ones are shuffled one by one.  Equal
    readings of the batch are merged in the same step.
    With ``again``, pairs that are stored are returned too.  ``held`` takes what
    is persisted here, for the caller to release after the write."""
    values = [c for c in stored.columns if c not in ("pollutants_sk", "weather_sk")]
    none = F.lit(0).cast("long")
    shown = _small_side(packed(known.unionByName(added), "weather_sk"), bound)
    wanted = readings.join(shown, "location_sk").select(*values, "_base", "_bits", none.alias("_held"))
    own = F.struct(base_of("weather_sk").alias("_base"), none.alias("_bits"), bit_of("weather_sk").alias("_held"))
    first, last = (None, None) if again else readings.agg(F.min("date_sk"), F.max("date_sk")).first()
    # facts are written by hour, so this range skips row groups of hours that the batch doesn't touch
    touched = F.lit(False) if first is None else F.col("date_sk").between(first, last)
    if added.isEmpty():
        known_pairs = stored.where(touched).select(*values, F.inline(F.array(own)))
    else:
        more = packed(added, "weather_sk").select("location_sk", F.struct("_base", "_bits", none.alias("_held")).alias("_more"))
        known_pairs = (stored.join(_small_side(more, bound), "location_sk", "left").where(touched | F.col("_more").isNotNull())
                       .select(*values, F.inline(F.when(F.col("_more").isNull(), F.array(own)).otherwise(F.array(own, F.col("_more"))))))
    sets = wanted.unionByName(known_pairs).groupBy(*values, "_base").agg(F.bit_or("_bits").alias("_bits"), F.bit_or("_held").alias("_held"))
    if not again:
        sets = sets.withColumn("_bits", F.col("_bits").bitwiseAND(F.bitwise_not("_held")))
    return _numbered_pairs(sets.where("_bits <> 0").drop("_held"), start, held)


def _only_new(candidates: DataFrame, stored: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Candidates not already stored.  The stored side is first cut down to the
    (location, hour) cells the batch touches (a semi join the optimizer may
    turn into a runtime filter), so a large history is scanned but not
    shuffled whole."""
    cells = candidates.select("location_sk", "date_sk").distinct()
    lo, hi = candidates.agg(F.min("date_sk"), F.max("date_sk")).first()
    if lo is None:
        lo, hi = -1, -1
    # fact files are written sorted by date_sk, so this range reaches the
    # Parquet scan and skips row groups of hours the batch does not touch
    window = stored.filter(F.col("date_sk").between(lo, hi) | F.col("date_sk").isNull())
    keys = cells.select(F.col("location_sk").alias("_l"), F.col("date_sk").alias("_d"))
    on = F.col("location_sk").eqNullSafe(F.col("_l")) & F.col("date_sk").eqNullSafe(F.col("_d"))
    relevant = window.select(*cols).join(keys, on, "left_semi")
    return anti_join_null_safe(candidates, relevant, cols)


def _new_facts(candidates: DataFrame, stored: DataFrame, sk: str, mode: str, first_build: bool,
               start: int | None, held: list[DataFrame] | None) -> DataFrame:
    """The candidates to append, in the stored table's columns, with dense keys
    from ``start`` in an order left open.  ``held`` takes what is persisted
    here, for the caller to release after the write."""
    cols = [c for c in stored.columns if c != sk]
    rows = candidates.select(*cols).distinct()
    if mode == "new_only" and not first_build:
        if held is not None:
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
            held.append(rows)
        rows = _only_new(rows, stored, cols)
    elif mode not in ("new_only", "replay"):
        raise ValueError(f"unknown mode {mode!r}")
    start = _next_key(stored, sk) if start is None else start
    return number_rows(rows, sk, cols, start=start, held=held).select(*stored.columns)


def new_weather_facts(weather: DataFrame, dims: Dimensions, stored: DataFrame,
                      mode: str = "new_only", first_build: bool = False,
                      start: int | None = None, held: list[DataFrame] | None = None) -> DataFrame:
    """Weather facts of a batch that ``stored`` lacks, with its measures."""
    measures = [c for c in stored.columns if not c.endswith("_sk")]
    rows = resolve_weather_facts(weather_fact_natural(weather, measures, repeated=True), dims)
    return _new_facts(rows, stored, "weather_fact_sk", mode, first_build, start, held)


def asof_pairs(weather: DataFrame, pollution: DataFrame,
               pair_keys: Sequence[str] = ("poll_id",)) -> DataFrame:
    """Each pollution row with the condition of its own poll.  Rows that
    already carry it (see ``paired_pollution_observations``) need no join;
    otherwise the weather row sharing ``pair_keys`` supplies it."""
    if "weather_id" in pollution.columns:
        return pollution
    own = weather.select(*pair_keys, "weather_id")
    return pollution.join(own, list(pair_keys), "inner")


def new_pollutant_facts(weather: DataFrame, pollution: DataFrame, dims: Dimensions,
                        stored: DataFrame, known_conditions: DataFrame | None, added: DataFrame | None,
                        pairing: str = "city", mode: str = "new_only", pair_keys: Sequence[str] = ("poll_id",),
                        first_build: bool = False, start: int | None = None,
                        held: list[DataFrame] | None = None) -> DataFrame:
    """Pollutant facts of a batch that ``stored`` lacks, with its measures.
    City pairing needs the conditions known for each city before the batch
    (None before the first) and those that it adds."""
    measures = [c for c in stored.columns if not c.endswith("_sk")]
    if pairing == "city":
        if mode not in ("new_only", "replay"):
            raise ValueError(f"unknown mode {mode!r}")
        readings = resolve_readings(pollution_readings(pollution, measures=measures, repeated=known_conditions is not None), dims)
        bound = None
        if dims.location_rows is not None and dims.weather_rows is not None:
            bound = dims.location_rows * (dims.weather_rows // WIDTH + 2)
        start = _next_key(stored, "pollutants_sk") if start is None else start
        if known_conditions is None:
            pairs = first_city_pairs(readings, added, start, bound, held)
        else:
            pairs = later_city_pairs(readings, known_conditions, added, stored, start, bound, mode == "replay", held)
        return pairs.select(*stored.columns)
    elif pairing == "asof":
        paired = pollution_readings(asof_pairs(weather, pollution, pair_keys), ["weather_id"], measures, repeated=True)
        rows = lookup_condition_key(resolve_readings(paired, dims), dims.weather_dim,
                                    rows=dims.weather_rows)
    else:
        raise ValueError(f"unknown pairing {pairing!r}")
    return _new_facts(rows, stored, "pollutants_sk", mode, first_build, start, held)


def join_feeds_by_city(weather: DataFrame, pollution: DataFrame) -> DataFrame:
    """The feeds' many-to-many join on city alone, made distinct: every
    weather row of a city with every pollution row of that city.  Its size is
    the product of the two feeds per city, so the star build never calls it;
    it exists to measure and reproduce that pairing."""
    w = distinct_rows(weather, ["poll_id", "fetched_at"])
    p = distinct_rows(pollution, ["poll_id", "fetched_at", "weather_id"])
    return w.join(p, "city", "inner").distinct()


# --------------------------------------------------------------------- build


def restrict_to_both_feeds(weather: DataFrame, pollution: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep only cities present in both feeds (a city in one feed reaches no
    table).  The city lists are small aggregates; adaptive execution sees
    their real size and broadcasts them, so no feed shuffles by city."""
    w_cities = weather.select("city").distinct()
    p_cities = pollution.select("city").distinct()
    return (weather.join(p_cities, "city", "left_semi"),
            pollution.join(w_cities, "city", "left_semi"))


def grow_star(store: StarStore, weather: DataFrame, pollution: DataFrame,
              order: Sequence[str] = POLL_ORDER, pairing: str = "city", mode: str = "new_only",
              epoch: int | None = None, stream: str | None = None, both_feeds_checked: bool = False,
              pair_keys: Sequence[str] = ("poll_id",), persist_inputs: bool = True) -> int | None:
    """Fold one batch of observations into the stored star and commit it.

    Dimensions are written first and read back (small, and the facts resolve
    against them), then the facts; the batch is committed only after all five
    tables are written, so readers never see part of a batch.  Tables that don't
    need each other are written side by side.  Measures flow in by name: one that
    the facts don't have yet becomes a column, null in earlier rows.  The commit
    records every table's row count and next free key, so a batch needs no
    scan of the stored tables to number its rows.  A batch whose ``epoch`` of
    the same ``stream`` is already committed is skipped.  Returns the batch id, or None
    when skipped.  Inputs are persisted for the five writes unless the
    caller has already persisted what they are projected from
    (``persist_inputs=False``)."""
    state = store.log.state(epoch, stream)
    if epoch is not None and state["epoch_seen"]:
        return None
    if persist_inputs:
        weather = weather.persist(StorageLevel.MEMORY_AND_DISK)
        pollution = pollution.persist(StorageLevel.MEMORY_AND_DISK)
    held = [weather, pollution] if persist_inputs else []
    if not both_feeds_checked:
        weather, pollution = restrict_to_both_feeds(weather, pollution)
    weather, pollution = accepted(store, state, weather, pollution, order)
    layout = {**STAR_TABLES, **state["layout"]}
    layout["weather_fact"] = widened(layout["weather_fact"], weather.columns, "main_")
    layout["pollutants_fact"] = widened(layout["pollutants_fact"], pollution.columns, "pollution_components_")
    layout["city_conditions"] = CITY_CONDITIONS
    weather = _with_measures(weather, layout["weather_fact"])
    pollution = _with_measures(pollution, layout["pollutants_fact"])
    try:
        first = state["batch"] is None
        batch = 0 if first else state["batch"] + 1
        rows = {t: state["rows"].get(t, 0) for t in STAR_TABLES}
        keys = {t: state["next_keys"].get(t, 0) for t in STAR_TABLES}
        stored = {t: store.read(t, {**state, "layout": layout}) for t in STAR_TABLES}

        def write(table: str, df: DataFrame) -> DataFrame:
            path = f"{store.path(table)}/batch={batch}"
            if table == "weather_fact" or table == "pollutants_fact" and pairing != "city":  # city pairs come sorted
                df = df.sortWithinPartitions("date_sk")
            df.write.mode("overwrite").parquet(path)
            fresh = store.spark.read.schema(df.schema).parquet(path)
            if table in rows:
                added = fresh.count()
                rows[table] += added
                keys[table] += added
            return fresh

        new = {"date_dim": new_date_rows(stored["date_dim"], weather, pollution, order, keys["date_dim"], held),
               "location_dim": new_location_rows(stored["location_dim"], weather, order, keys["location_dim"], held),
               "weather_dim": new_condition_rows(stored["weather_dim"], weather, order, keys["weather_dim"], held)}
        fresh = all_side_by_side(store.spark, {t: partial(write, t, df) for t, df in new.items()})
        dims = Dimensions(*[stored[t].unionByName(fresh[t]) for t in new], *[rows[t] for t in new])

        def weather_facts() -> None:
            write("weather_fact", new_weather_facts(weather, dims, stored["weather_fact"], mode, first,
                                                    keys["weather_fact"], held))

        def pollutant_facts() -> None:
            known = None if first else known_city_conditions(store, state)
            added = new_city_conditions(weather, dims, known)
            if known is None or "city_conditions" in state["layout"]:
                added = write("city_conditions", added)
            else:  # the table begins here, with all that is known
                added = anti_join_null_safe(write("city_conditions", added.unionByName(known)), known, known.columns)
            write("pollutants_fact", new_pollutant_facts(
                weather, pollution, dims, stored["pollutants_fact"], known, added,
                pairing, mode, pair_keys, first, keys["pollutants_fact"], held))

        all_side_by_side(store.spark, {"weather_fact": weather_facts, "pollutants_fact": pollutant_facts})
        store.log.commit(batch, epoch, rows, keys, stream, state["base"], layout)
        return batch
    finally:
        for df in held:
            df.unpersist()


def _with_measures(observations: DataFrame, ddl: str) -> DataFrame:
    """Add the measures of a fact table that the observations lack, as nulls."""
    kinds = {f.name: f.dataType for f in ddl_schema(ddl).fields}
    return observations.withColumns({c: F.lit(None).cast(kinds[c]) for c in measures_of(ddl)
                                     if c not in observations.columns})


def with_stored_spellings(store: StarStore, state: Mapping, weather: DataFrame, pollution: DataFrame,
                          order: Sequence[str] = POLL_ORDER) -> tuple[DataFrame, DataFrame]:
    """Once places were merged, give every observation the name its place is
    stored under, or, for a new place, the name it is first seen under."""
    if "city_spellings" not in state["layout"]:
        return weather, pollution
    seen = (weather.groupBy("city").agg(F.min(F.struct(*order)).alias("first"))
            .withColumn("folded", fold_city_name("city")))
    stored = (store.read("location_dim", state).groupBy(fold_city_name("city").alias("folded"))
              .agg(F.min_by("city", "location_sk").alias("stored")))
    first = seen.groupBy("folded").agg(F.min_by("city", F.struct("first", "city")).alias("new"))
    names = checkpointed(seen.join(first, "folded").join(stored, "folded", "left")
                         .select("city", F.coalesce("stored", "new").alias("name")))

    def renamed(rows: DataFrame) -> DataFrame:
        return (rows.join(broadcast_if_small(names), "city", "left")
                .withColumn("city", F.coalesce("name", "city")).select(*rows.columns))

    return renamed(weather), renamed(pollution)


def accepted(store: StarStore, state: Mapping, weather: DataFrame, pollution: DataFrame,
             order: Sequence[str] = POLL_ORDER) -> tuple[DataFrame, DataFrame]:
    """The observations that a batch may add: those of withdrawn polls stay
    out, and merged places go by one name."""
    if "withdrawn_periods" in state["layout"]:
        for start, end in store.read("withdrawn_periods", state).collect():
            outside = (F.col("fetched_at") < F.lit(start)) | (F.col("fetched_at") >= F.lit(end))
            weather, pollution = (rows.where(outside) if "fetched_at" in rows.columns else rows for rows in (weather, pollution))
    return with_stored_spellings(store, state, weather, pollution, order)


def known_city_conditions(store: StarStore, state: Mapping) -> DataFrame:
    """The conditions each city has shown so far, from the small table kept for
    them or, for a star stored before there was one, from its weather facts."""
    if "city_conditions" in state["layout"]:
        return store.read("city_conditions", state)
    return store.read("weather_fact", state).select("location_sk", "weather_sk").distinct()


def table_counts(store: StarStore) -> DataFrame:
    """One row per star table: table_name and its committed row count."""
    state = store.log.state()
    parts = [store.read(t, state).select(F.lit(t).alias("table_name"),
                                  F.count(F.lit(1)).cast("bigint").alias("rows")) for t in STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------- one-shot table builders


def build_date_dim(weather: DataFrame, pollution: DataFrame,
                   order: Sequence[str] = POLL_ORDER) -> DataFrame:
    empty = weather.sparkSession.createDataFrame([], STAR_TABLES["date_dim"])
    return new_date_rows(empty, weather, pollution, order)


def build_location_dim(weather: DataFrame, order: Sequence[str] = POLL_ORDER) -> DataFrame:
    empty = weather.sparkSession.createDataFrame([], STAR_TABLES["location_dim"])
    return new_location_rows(empty, weather, order)


def build_weather_dim(weather: DataFrame, order: Sequence[str] = POLL_ORDER) -> DataFrame:
    empty = weather.sparkSession.createDataFrame([], STAR_TABLES["weather_dim"])
    return new_condition_rows(empty, weather, order)


def build_dimensions(weather: DataFrame, pollution: DataFrame,
                     order: Sequence[str] = POLL_ORDER) -> Dimensions:
    """The three dimensions of one build, each cut from its lineage by a
    checkpoint so the facts resolve against small stored tables."""
    date_dim = checkpointed(build_date_dim(weather, pollution, order))
    location_dim = checkpointed(build_location_dim(weather, order))
    weather_dim = checkpointed(build_weather_dim(weather, order))
    return Dimensions(date_dim, location_dim, weather_dim,
                      date_dim.count(), location_dim.count(), weather_dim.count())


def build_weather_fact(weather: DataFrame, dims: Dimensions) -> DataFrame:
    empty = weather.sparkSession.createDataFrame([], STAR_TABLES["weather_fact"])
    return new_weather_facts(weather, dims, empty, "new_only", first_build=True)


def build_pollutants_fact(weather: DataFrame, pollution: DataFrame, dims: Dimensions,
                          pairing: str = "city") -> DataFrame:
    empty = weather.sparkSession.createDataFrame([], STAR_TABLES["pollutants_fact"])
    return new_pollutant_facts(weather, pollution, dims, empty, None, new_city_conditions(weather, dims, None),
                               pairing, "new_only", first_build=True)

"""Finds the cheapest edits that give damaged conversations a proper order of roles.

A conversation is in order when, after an optional system turn, user and
assistant take turns and the assistant has the last word; an empty one is in
order too.  Turns may be kept (no cost), given the other role (2), deleted (3)
or inserted without text (2).  Blank and repeated turns must go, and a
truncated turn that stays costs 1.

The search sees one letter per turn.  Long conversations are searched in
segments: for every role a segment may begin after, the cheapest edits to every
role it may end with.  Segments are searched in different tasks, and only those
short results come together.  Texts pass by in order when the edits are applied
and are never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.ordering import numbered_within
from starflow.llm.tables import stored
from starflow.operators.sequence import previous_in_sequence

SPACE = r"\x20\x09-\x0D"
#: Turns searched at a time.
SEGMENT = 256

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: What a conversation ends with so far: nothing, or a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEVER = float("inf")

_ORDER = ["turn", "role", "_start", "_digest"]
_EDITS = "cost long, audit string"


# -------------------------------------------------------------------- search


def _following(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _moves(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, new state) of what can be done with one turn."""
    yield DELETE, COSTS[DELETE], state
    if turn == "-":
        return
    role = ROLES.get(turn.lower())
    if role == _following(state) or (role == SYSTEM and state == NOTHING):
        yield KEEP, COSTS[KEEP] + turn.isupper(), role
    yield REROLE, COSTS[REROLE] + turn.isupper(), _following(state)


def _suffix_bounds(turns: str, exits: tuple[int, ...]) -> list[list[float]]:
    """The least that the turns from each place on can cost, by state."""
    bounds = [[0 if state in exits else NEVER for state in range(4)]]
    for turn in [None, *reversed(turns)]:
        if turn is not None:
            bounds.append([min(cost + bounds[-1][new] for _, cost, new in _moves(turn, state)) for state in range(4)])
        for _ in range(2):  # a third insertion in a row never pays
            bounds[-1] = [min(b, COSTS[INSERT] + bounds[-1][_following(state)]) for state, b in enumerate(bounds[-1])]
    return bounds[::-1]


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, entry: int = NOTHING, exits: tuple[int, ...] = COMPLETE) -> tuple[int, str] | None:
    """Cost and edits, by their initials, that lead from ``entry`` to one of
    ``exits``; of equally cheap edits the first in ASCII order, and None if
    there are none.

    ``turns`` has a letter per turn: s, u, a or x for its role, a capital if it
    is truncated, and a dash if it must go.  The search goes depth first.  It
    leaves a branch when its cost and the least cost of the remaining turns
    can't beat the best edits found, or when the same place was reached in the
    same state at least as well."""
    bounds = _suffix_bounds(turns, exits)
    best, reached, stack = None, {}, [(0, "", 0, entry)]
    while stack:
        cost, audit, place, state = stack.pop()
        least = cost + bounds[place][state]
        if least == NEVER or (best and (least, audit) > (best[0], best[1][:len(audit)])):
            continue
        if (cost, audit) >= reached.get((place, state), (NEVER, "")):
            continue
        reached[place, state] = cost, audit
        if place == len(turns) and state in exits:
            best = min(best or (NEVER, ""), (cost, audit))
        branches = [(cost + COSTS[INSERT], audit + INSERT, place, _following(state))]
        if place < len(turns):
            branches += [(cost + c, audit + edit, place + 1, new) for edit, c, new in _moves(turns[place], state)]
        # the most promising branch is searched first, so it goes on the stack last
        stack += sorted(branches, key=lambda b: (b[0] + bounds[b[2]][b[3]], b[1]), reverse=True)
    return best


def segment_edits(turns: str, first: bool) -> list[tuple[int, int, int, str]]:
    """(entry, exit, cost, edits) of a segment.  A first segment that isn't
    full is a whole conversation and needs a single search."""
    if first and len(turns) < SEGMENT:
        return [(NOTHING, ASSISTANT, *cheapest_edits(turns))]
    found = [(a, b, cheapest_edits(turns, a, (b,))) for a in ((NOTHING,) if first else range(4)) for b in range(4)]
    return [(a, b, *edits) for a, b, edits in found if edits]


def joined_edits(segments: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """The cheapest edits of a conversation from those of its segments."""
    best = {NOTHING: (0, [])}
    for segment in segments:
        reached = {}
        for entry, end, cost, audit in segment:
            if entry in best:
                option = best[entry][0] + cost, [*best[entry][1], audit]
                reached[end] = min(reached.get(end, option), option)
        best = reached
    cost, audits = min(best[state] for state in COMPLETE if state in best)
    return cost, "".join(audits)


# -------------------------------------------------------------------- tables


def _ordered(turns: DataFrame) -> DataFrame:
    """The columns in use, a null role or text read as one space, and what
    orders turns of equal number: role, then text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        F.substring(text, 1, 64).alias("_start"), F.sha2(text, 256).alias("_digest"))


def _letters(initial: Column, fault: Column) -> Column:
    role = F.when(initial.isin(*ROLES), initial).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(role)).otherwise(role)


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Every turn by its position, without its text but with its first fault:
    'blank', 'duplicate' (role and text stood before), 'truncated' (no
    closing punctuation) or null."""
    rows = _ordered(turns)
    rows = rows.select("conv_id", *_ORDER, (~F.col("text").rlike(f"[^{SPACE}]")).alias("_blank"),
                       (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("_open"))
    placed = numbered_within(rows, "conv_id", _ORDER)
    firsts = placed.groupBy("conv_id", "role", "_digest").agg(F.min("position").alias("_first")).withColumnsRenamed(
        {"conv_id": "_c", "role": "_r", "_digest": "_d"})
    same = F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("role") == F.col("_r")) & (F.col("_digest") == F.col("_d"))
    fault = (F.when(F.col("_blank"), "blank").when(F.col("position") > F.col("_first"), "duplicate")
             .when(F.col("_open"), "truncated"))
    return placed.join(firsts, same).select("conv_id", "position", "turn", F.substring("role", 1, 1).alias("initial"),
                                            fault.alias("fault"))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        found = [[dict(zip(("entry", "exit", "cost", "audit"), e)) for e in segment_edits(turns, segment == 0)]
                 for segment, turns in zip(batch.column("segment").to_pylist(), batch.column("turns").to_pylist())]
        place = batch.schema.get_field_index("turns")
        yield batch.set_column(place, "edits", pa.array(found, kind))


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [joined_edits([[tuple(e.values()) for e in part["edits"]] for part in parts])
                 for parts in batch.column("parts").to_pylist()]
        place = batch.schema.get_field_index("parts")
        batch = batch.set_column(place, "cost", pa.array([cost for cost, _ in found], pa.int64()))
        yield batch.append_column("audit", pa.array([audit for _, audit in found], pa.string()))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation with turns: the numbers of missing turns
    (``gaps``), of blank, duplicate and truncated turns and of neighbours whose
    roles can't follow each other (``illegal``), and the cheapest edits with
    their cost."""
    segment = F.shiftright("position", SEGMENT.bit_length() - 1)
    rows = previous_in_sequence(faulty_turns(turns), ["conv_id"], ["position"], ["turn", "initial"], segment)
    letter = _letters(F.col("initial"), F.coalesce("fault", F.lit("")))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("prev_turn"))
    illegal = F.col("has_prev") & ~F.concat("prev_initial", "initial").isin("su", "ua", "au")
    sums = {"blank": F.col("fault") == "blank", "duplicate": F.col("fault") == "duplicate",
            "truncated": F.col("fault") == "truncated", "illegal": illegal, "turns_met": new_turn}
    parts = rows.groupBy("conv_id", segment.alias("segment")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", letter.alias("letter")))),
                                 lambda r: r.getField("letter")), "").alias("turns"),
        *[F.count_if(condition).alias(name) for name, condition in sums.items()],
        F.min("turn").cast("long").alias("low"), F.max("turn").cast("long").alias("high"))
    kinds = {f.name: f.dataType.simpleString() for f in parts.schema}
    head = f"conv_id {kinds['conv_id']}, "
    numbers = "blank long, duplicate long, truncated long, illegal long"
    searched = parts.mapInArrow(_search, head + "segment long, edits array<struct<entry:int,exit:int,cost:long,audit:string>>, "
                                + numbers + ", turns_met long, low long, high long")
    whole = searched.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns_met"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in list(sums)[:4]],
        F.array_sort(F.collect_list(F.struct("segment", "edits"))).alias("parts"))
    return stored(whole.mapInArrow(_join, f"{head}gaps long, {numbers}, {_EDITS}"), "repair-plans")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, place, role, text) of every turn after the edits.  Each
    conversation's edits come ahead of its turns."""
    conversation, audit, at, place, named = None, "", 0, 0, ("user", "assistant")

    def inserted():
        nonlocal at, place
        while audit[at:at + 1] == INSERT:
            yield conversation, place, named[place % 2], ""
            at, place = at + 1, place + 1

    for batch in batches:
        for conv_id, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "_is_turn", "role", "text"))):
            if not is_turn:
                conversation, audit, at, place = conv_id, text, 0, 0
                # an odd number of turns can only begin with the system's
                odd = (len(audit) - audit.count(DELETE)) % 2
                named = ("assistant", "user") if odd else ("user", "assistant")
            else:
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    yield conversation, place, role if edit == KEEP else named[place % 2], text
                    place += 1
            yield from inserted()


def _id_type(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[pa.RecordBatch]]:
    first = next(batches, None)
    return (pa.null(), iter(())) if first is None else (first.schema.field("conv_id").type, chain([first], batches))


def _as_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, batches = _id_type(batches)
    schema = pa.schema([("conv_id", kind), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    kept, size = [], 0
    for row in _edited(batches):
        kept.append(row)
        size += len(row[3])
        if len(kept) == 10_000 or size > 1 << 24:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*kept), schema.types)), schema=schema)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*kept), schema.types)), schema=schema)


def _as_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, batches = _id_type(batches)
    found = []
    for conv_id, place, role, text in _edited(batches):
        if place == 0:
            found.append((conv_id, sha256()))
        found[-1][1].update(f"{chr(10) if place else ''}{role}:{text}".encode())
    if found:
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], kind), pa.array([d.hexdigest() for _, d in found])],
                                         ["conv_id", "repaired_sha256"])


def _with_edits(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's edits, then its turns, in one sorted stream."""
    rows = _ordered(turns).withColumn("_is_turn", F.lit(True))
    edits = plans.select("conv_id", F.lit(False).alias("_is_turn"), F.col("audit").alias("text"))
    return (rows.unionByName(edits, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", "_is_turn", *_ORDER).select("conv_id", "_is_turn", "role", "text"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of :func:`repair_plans`: conv_id,
    place (from 0), role, text."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _with_edits(turns, plans).mapInArrow(_as_turns, f"conv_id {kind}, place long, role string, text string")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of each
    conversation in ``turns`` (conv_id, turn, role, text), and of those in
    ``conversations`` (conv_id) that have no turn left.

    Turns are ordered by number, nulls first, then by role and text.  A null
    role or text reads as one space; a role that is neither system, user nor
    assistant can't be kept.  Repeated rows are duplicates.  A conversation
    without turns has no faults and no edits.  An empty table gives an empty
    result; other columns are ignored."""
    plans = repair_plans(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = _with_edits(turns, plans).mapInArrow(_as_digests, f"conv_id {kind}, repaired_sha256 string")
    known = (conversations if conversations is not None else plans).select("conv_id").distinct()
    for table, key in ((plans, "_plan"), (digests, "_digest")):
        table = table.withColumnRenamed("conv_id", key)
        known = known.join(table, F.col("conv_id").eqNullSafe(F.col(key)), "left").drop(key)
    empty = {**dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0), "audit": "",
             "repaired_sha256": sha256().hexdigest()}
    return known.select("conv_id", *[F.coalesce(c, F.lit(v).cast("long") if v == 0 else F.lit(v)).alias(c)
                                     for c, v in empty.items()])

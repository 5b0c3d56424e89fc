"""The cheapest repairs against a search through all edits; all conversations are made up."""

import heapq
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn int, role string, text string, audit string"
SPACES = " \t\n\v\f\r"


def plain_faults(rows):
    found, seen = [], set()
    for role, text in rows:
        end = text.rstrip(SPACES)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        found.append(fault)
        seen.add((role, text))
    return found


def plain_edits(rows, faults):
    """Cheapest first through all edits, with the repaired turns themselves."""
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, i, kept = heapq.heappop(queue)
        initials = "".join(role[:1] for role, _ in kept)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, kept
        if not re.fullmatch("s?(ua)*u?", initials) or (i, initials) in done:
            continue
        done.add((i, initials))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", i, (*kept, (role, ""))))
        if i < len(rows):
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, kept))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                if rows[i][0][:1] in "sua":
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, (*kept, rows[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, (*kept, (role, rows[i][1]))))


def expected(conversations):
    out = {}
    for conv_id, turns in conversations.items():
        turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", t[2] or " "))
        rows = [(role or " ", " " if text is None else text) for _, role, text in turns]
        faults = plain_faults(rows)
        cost, audit, kept = plain_edits(rows, faults)
        known = [t for t, _, _ in turns if t is not None]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        out[conv_id] = (max(known) - min(known) + 1 - len(set(known)) if known else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                        illegal, cost, audit, sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())
    return out


def invented_conversations():
    rng = np.random.default_rng(3)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", None], ["Yes.", "No", " \t", None, "Why?\n", "So!", "", "Ünd so"]
    made = {c: [(int(rng.integers(0, 9)) if rng.random() > 0.1 else None, roles[rng.integers(7)], texts[rng.integers(8)])
                for _ in range(rng.integers(1, 7))] for c in range(60)}
    return made | {100: [(0, "user", "Hello."), (0, "user", "Hello."), (4, "assistant", "Hello.")]}


def as_table(spark, conversations):
    return spark.createDataFrame([(c, *t, "clash") for c, turns in conversations.items() for t in turns], SCHEMA).repartition(3)


def test_repairs_equal_a_search_through_all_edits(spark):
    made = invented_conversations()
    turns = as_table(spark, made)
    known = turns.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    got = {r[0]: tuple(r)[1:] for r in repair.repair_conversations(turns, known).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert got == expected(made)
    assert repair.repair_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("length", range(5))
def test_search_of_every_short_conversation(length):
    meaning = {"s": ("system", None), "u": ("user", None), "a": ("assistant", None), "x": ("tool", None), "-": ("user", "blank"),
               "U": ("user", "truncated"), "A": ("assistant", "truncated")}
    for turns in product(meaning, repeat=length):
        rows = [(meaning[t][0], str(i)) for i, t in enumerate(turns)]
        assert repair.cheapest_edits("".join(turns)) == plain_edits(rows, [meaning[t][1] for t in turns])[:2]


def test_segments_join_to_the_whole(monkeypatch):
    rng = np.random.default_rng(4)
    monkeypatch.setattr(repair, "SEGMENT", 4)
    for _ in range(300):
        turns = "".join(rng.choice(list("suaxSUA-"), rng.integers(0, 17)))
        parts = [repair.segment_edits(turns[i:i + 4], i == 0) for i in range(0, len(turns), 4)]
        assert repair.joined_edits(parts) == repair.cheapest_edits(turns)


def test_long_conversation(spark):
    """More turns than a segment holds, all by the user."""
    n = 2 * repair.SEGMENT + 3
    turns = spark.range(n).select(F.lit(5).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                  F.concat(F.lit("Turn "), F.col("id").cast("string"), F.lit(".")).alias("text"))
    plans = repair.repair_plans(turns)
    plan = plans.first()
    assert (plan["gaps"], plan["illegal"], plan["cost"]) == (0, n - 1, n + 1)
    assert (plan["cost"], plan["audit"]) == repair.cheapest_edits("u" * n)
    kept = repair.repaired_turns(turns, plans).orderBy("place").collect()
    assert [r["role"] for r in kept] == ["user", "assistant"] * (len(kept) // 2)
    texts = [r["text"] for r in kept if r["text"]]
    assert texts == sorted(texts, key=lambda t: int(t[5:-1]))

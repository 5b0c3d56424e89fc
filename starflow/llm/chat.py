"""Chat formatting from a log of events.

Chat services log what happens, not what was said in the end: a message
arrives in streamed deltas, is edited, or is generated anew.  The log is
partitioned by conversation, sorted by sequence number and folded into the
final messages, which are then rendered with a template.

An event has columns conv_id, seq, kind, message_id, role and text:

* ``message``: a whole message; without message_id it is always a new one;
* ``delta``: more text for a message, which it begins if there is none yet;
* ``edit``: new text in place of a message's text;
* ``regenerate``: the message's text is discarded, and ``text`` begins the new one.

A rendered turn is ``<turn ROLE>``, a line break, the text, a line break and
``</turn>``.  Inside roles and texts ``\\``, ``<`` and ``>`` are escaped by a
backslash, so no text can pass for a mark, and reading back gives the original.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPED = re.compile(r"[\\<>]")
_UNESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<turn ([^<>\\]*(?:\\.[^<>\\]*)*)>\n([^<>\\]*(?:\\.[^<>\\]*)*)\n</turn>\n", re.S)
_FORMATTED = "conv_id long, formatted string, loss_starts array<long>, loss_lengths array<long>"


def escape(text: str) -> str:
    return _ESCAPED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _UNESCAPED.sub(r"\1", text)


def fold_events(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Final (role, text) of each message, in order of first appearance, from
    (kind, message_id, role, text) in sequence.  Null text counts as empty and
    a null kind as ``message``; any other unknown kind is an error.  A message's
    role is the first one that an event names."""
    messages: dict[object, tuple[str, list[str]]] = {}
    for n, (kind, message, role, text) in enumerate(events):
        key = ("new", n) if message is None else message
        known_role, parts = messages.get(key, ("", []))
        if kind in (None, "message", "edit", "regenerate"):
            parts = [text or ""]
        elif kind == "delta":
            parts.append(text or "")
        else:
            raise ValueError(f"unknown kind of event: {kind}")
        messages[key] = (known_role or role or "", parts)
    return [(role, "".join(parts)) for role, parts in messages.values()]


def render(messages: Iterable[tuple[str, str]], learn_from: str = "assistant") -> tuple[str, list[int], list[int]]:
    """The formatted conversation, and starts and lengths of the texts that
    count for the loss, in code points of the formatted string."""
    out, at, starts, lengths = [], 0, [], []
    for role, text in messages:
        head, body = f"<turn {escape(role)}>\n", escape(text)
        if role == learn_from:
            starts.append(at + len(head))
            lengths.append(len(body))
        out.append(f"{head}{body}\n</turn>\n")
        at += len(out[-1])
    return "".join(out), starts, lengths


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(events: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Fold and render an event log: one row per conversation with formatted,
    loss_starts and loss_lengths.

    Events with equal sequence numbers follow each other by role and text;
    null numbers come first.  A null role is an empty role, and a null kind
    means a whole message.  Repeated events
    count each time.  An empty log gives no rows.  A task sorts its events on
    disk if need be and holds the messages of one conversation at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        done = ((key, *render(fold_events(r[1:] for r in group), learn_from))
                for key, group in itertools.groupby(rows, key=lambda r: r[0]))
        numbers = pa.list_(pa.int64())
        for some in itertools.batched(done, 200):
            keys, texts, starts, lengths = map(list, zip(*some))
            yield pa.RecordBatch.from_pydict({
                "conv_id": pa.array(keys, pa.int64()), "formatted": texts,
                "loss_starts": pa.array(starts, numbers), "loss_lengths": pa.array(lengths, numbers)})

    return (events.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text")
            .select("conv_id", "kind", "message_id", "role", "text").mapInArrow(run, _FORMATTED))


def turn_events(conversations: DataFrame) -> DataFrame:
    """Finished turns (conv_id, turn, role, text) as events: a message each."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                                F.lit(None).cast("string").alias("message_id"), "role", "text")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: number and digest of the turns, and
    length and digest of the text that counts for the loss."""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conversation, text, starts, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                turns = parse(text)
                loss = "".join(unescape(text[a:a + n]) for a, n in zip(starts, lengths))
                out.append((conversation, len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                            len(loss), digest(loss), len(text)))
            if out:
                names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))))

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")

"""Packing of tokenized documents into fixed windows with a controlled mixture.

Sources are queues of tokens.  Deficit round-robin serves them: every window
owes each queue its share of the window's tokens, and what rounding leaves
unserved is carried to the next window.  When a queue runs dry its share goes
to the others in proportion.  Since the shares are fixed between two such
moments, what a queue has been served after any window follows from its
cumulative share alone, so all windows are filled in parallel, and deficits
carry across partitions without passing state.

Sources too small for a queue of their own share one.  In it documents follow
one another by how much of their own source has gone before, so that each of
these sources is also spent evenly, to within about a document.

Documents are cut where a window's allowance ends; only the last window of all
is padded.
"""

from __future__ import annotations

import itertools
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starflow.llm.tables import stored
from starflow.llm.tokens import text_encoder, tokenizer_path
from starflow.llm.windows import slices
from starflow.session import read_table

#: Sources with at least this share of the tokens, or a target, get a queue of their own; the rest share one.
MIN_TOKEN_SHARE = 1 / 256
#: Largest table of places, in rows, that is sent to every executor.
MAX_SENT_ROWS = 1_000_000
#: Parts into which the order of the shared queue is divided.
SHARED_PARTS = 4096


class Mixture:
    """What each queue has been served after any number of tokens.

    ``totals`` are the queues' tokens, ``shares`` their target proportions (by
    default those of the totals).  ``marks`` holds the moments at which a
    queue runs dry: tokens served so far, and the running sum over queues of
    what each has been served.
    """

    def __init__(self, totals: list[int], window: int, shares: list[float] | None = None):
        self.window, self.total = window, sum(totals)
        left, served = list(totals), [0] * len(totals)
        self.marks = [(0, [0] * (len(totals) + 1))]
        while any(left):
            weights = [(shares or totals)[q] if left[q] else 0 for q in range(len(left))]
            if not sum(weights):
                weights = left
            whole = min(n * sum(weights) / w for n, w in zip(left, weights) if w)
            due = [min(n, int(whole * w / sum(weights))) for n, w in zip(left, weights)]
            due = [n if w and n - d <= 1 else d for n, d, w in zip(left, due, weights)]
            left = [n - d for n, d in zip(left, due)]
            served = [s + d for s, d in zip(served, due)]
            self.marks.append((sum(served), [0, *itertools.accumulate(served)]))
        self.moments = [m[0] for m in self.marks]

    def served(self, n_windows: int, queue: int) -> int:
        """Tokens served in the first windows from the queues before ``queue``."""
        now = min(n_windows * self.window, self.total)
        k = min(bisect_right(self.moments, now), len(self.marks) - 1)
        if not k:
            return 0
        (start, before), (end, after) = self.marks[k - 1:k + 1]
        return before[queue] + (now - start) * (after[queue] - before[queue]) // (end - start)

    def pieces(self, queue: int, start: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """Where a queue's tokens ``start`` to ``start + n`` go: window, offset
        in it, offset in the document, length."""
        upto = lambda i: self.served(i, queue + 1) - self.served(i, queue)
        low, high = 0, -(-self.total // self.window)
        while low < high:  # the first window after which more than ``start`` has been served
            middle = (low + high) // 2
            low, high = (middle + 1, high) if upto(middle + 1) <= start else (low, middle)
        done = 0
        while done < n:
            size = min(n - done, upto(low + 1) - start - done)
            if size > 0:
                offset = self.served(low + 1, queue) - self.served(low, queue) + start + done - upto(low)
                yield low, offset, done, size
                done += size
            low += 1


def _tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids per document, with each document's place among the tokens of
    its source in its partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, done = text_encoder(tokenizer), TaskContext.get().partitionId(), {}
        kind = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        for batch in (x for whole in batches if whole.num_rows for x in slices(whole, "text")):
            ids, sizes = encoder.encode(batch.column("text"), end_id)
            data, ends = ids.astype(kind).tobytes(), np.cumsum(sizes) * kind().itemsize
            places = []
            for source, n in zip(batch.column("source").to_pylist(), sizes.tolist()):
                places.append(done.get(source, 0))
                done[source] = places[-1] + n
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "source": batch.column("source"),
                "part": pa.array([part] * len(sizes), pa.int32()), "place": pa.array(places, pa.int64()),
                "n_tokens": pa.array(sizes, pa.int64()),
                "ids": pa.array([data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())], pa.binary())})

    return docs.mapInArrow(run, "doc_id long, source string, part int, place long, n_tokens long, ids binary")


def _in_shared_queue(tokens: DataFrame, before: DataFrame) -> DataFrame:
    """Documents of small sources with their places in the queue they share.

    A document's turn is the part of its source's tokens that precedes a point
    in it.  The point depends on the source, or else all sources of one
    document would come at once.
    """
    totals = before.groupBy("source").agg(F.sum("n").alias("total"))
    point = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    turns = (tokens.join(before.select("source", "part", "base").join(totals, "source"), ["source", "part"])
             .withColumn("turn", (F.col("base") + F.col("place") + point * F.col("n_tokens")) / F.col("total"))
             .withColumn("nth", F.least(F.floor(F.col("turn") * SHARED_PARTS), F.lit(SHARED_PARTS - 1)).cast("int")))
    turns = stored(turns.select("doc_id", "source", "part", "place", "n_tokens", "ids", "turn", "nth"), "packing-shared")
    sums = sorted((r["nth"], r["n"]) for r in turns.groupBy("nth").agg(F.sum("n_tokens").alias("n")).collect())
    starts = itertools.accumulate((n for _, n in sums), initial=0)
    firsts = tokens.sparkSession.createDataFrame([(nth, start) for (nth, _), start in zip(sums, starts)], "nth int, first long")
    earlier = W.partitionBy("nth").orderBy("turn", "source", "part", "place").rowsBetween(W.unboundedPreceding, -1)
    return (turns.withColumn("within", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
            .join(F.broadcast(firsts), "nth")
            .select("doc_id", (F.col("first") + F.col("within")).alias("place"), "n_tokens", "ids"))


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join pieces, sorted by sequence and offset, into sequences."""
    rows = (tuple(r) for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
    names = ["doc_ids", "starts", "lengths", "doc_tokens"]
    schema = pa.schema([("sequence_id", pa.int64()), ("ids", pa.binary()), *((n, pa.list_(pa.int64())) for n in names)])
    sequences = ((key, [r[2:] for r in group]) for key, group in itertools.groupby(rows, key=lambda r: r[0]))
    for some in itertools.batched(sequences, 500):
        columns = [[list(c) for c in zip(*pieces)] for _, pieces in some]
        yield pa.RecordBatch.from_pydict(
            {"sequence_id": [key for key, _ in some], "ids": [b"".join(c[4]) for c in columns],
             **{name: [c[i] for c in columns] for i, name in enumerate(names)}}, schema=schema)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", window: int = 4096, end_id: int = 2,
                   shares: Mapping[str, float] | None = None) -> DataFrame:
    """Pack whole documents into sequences of ``window`` tokens.

    ``shares`` gives sources their target proportion of every window; sources
    without one follow when those with one have run dry.  By default each
    source has its share of all tokens, so all end together.
    Returns one row per sequence: sequence_id, ids (little-endian unsigned
    integers of 16 bits, or 32 for a larger vocabulary) and, for each piece in
    order, doc_ids, starts, lengths and doc_tokens.

    A null or empty text is a document of just ``end_id``.  Rows without a
    source count as one source.  An empty table gives no sequences.
    """
    # named sources are marked, so that the empty name stays free for rows without one
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"))
    tokens = stored(_tokenized(rows, tokenizer, end_id), "packing-tokens")

    targets = {f"={name}": share for name, share in (shares or {}).items()}
    total, last_part = (x or 0 for x in tokens.agg(F.sum("n_tokens"), F.max("part")).first())
    large = F.col("n") >= total * MIN_TOKEN_SHARE
    sizes = tokens.groupBy("source").agg(F.sum("n_tokens").alias("n"))
    queues = sorted((r["n"], r["source"]) for r in sizes.where(large | F.col("source").isin(list(targets))).collect())
    own, totals = [name for _, name in queues], [n for n, _ in queues]
    left = total - sum(totals)
    mixture = Mixture([*totals, left], window, shares and [*(targets.get(name, 0.0) for name in own), 0.0])

    parts = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    earlier = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    before = parts.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    alone = F.col("source").isin(own)
    number = F.array_position(F.array(*map(F.lit, own)).cast("array<string>"), F.col("source")).cast("int") - 1
    bases = before.where(alone).select("source", "part", "base")
    if len(own) * (last_part + 1) <= MAX_SENT_ROWS:
        bases = F.broadcast(bases)  # so the tokens needn't be shuffled for it
    placed = (tokens.where(alone).join(bases, ["source", "part"])
              .select("doc_id", number.alias("number"), (F.col("base") + F.col("place")).alias("place"), "n_tokens", "ids"))
    if left:
        shared = _in_shared_queue(tokens.where(~alone), before.where(~alone))
        placed = placed.unionByName(shared.withColumn("number", F.lit(len(own))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "ids"]
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                out = []
                for doc, queue, place, n, ids in zip(*(c.to_pylist() for c in rows.columns)):
                    width = len(ids) // n
                    for sequence, offset, start, size in mixture.pieces(queue, place, n):
                        out.append((sequence, offset, doc, start, size, n, ids[start * width:(start + size) * width]))
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))))

    pieces = placed.select("doc_id", "number", "place", "n_tokens", "ids").mapInArrow(
        cut, "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary")
    return (pieces.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
            .mapInArrow(_assemble, "sequence_id long, ids binary, doc_ids array<long>, starts array<long>, "
                                   "lengths array<long>, doc_tokens array<long>"))


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of the packed sequences, with the checksum of its ids
    as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            out = []
            for sequence, ids, *pieces in zip(*(c.to_pylist() for c in batch.columns)):
                width = len(ids) // sum(pieces[2])
                data = np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()
                offset = 0
                for doc, start, size, n in zip(*pieces):
                    out.append((doc, start, size, zlib.crc32(data[4 * offset:4 * (offset + size)]), n, sequence, offset))
                    offset += size
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))))

    return sequences.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                     "sequence_id long, offset long")


def packed_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens, piece by piece."""
    return packed_pieces(pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json")))

"""Counts the tokens of whole texts without making the tokens.

A compiled transducer (see :mod:`starflow.llm.token_transducer`) reads each text
once.  A very long text would keep one task busy alone, so it is cut into
chunks that different tasks turn into state maps; joined pairwise, in the
up-sweep of a prefix scan, they give the count of the whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.token_transducer import StateMap, TokenTransducer, token_transducer
from starflow.llm.tokens import tokenizer_path
from starflow.session import read_table

#: Characters of a text that one task reads at most.
CHUNK = 1 << 21
#: More tokens than this are too many for a training window.
LIMIT = 1024

_COUNTS = "doc_id long, n_bytes long, n_tokens long"
_MAPS = "text_key string, part int, chunk long, head string, tokens long, tail string"


def _count(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = token_transducer(path)
        for batch in batches:
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()),
                 pa.array([machine.count_all(t.as_py()) for t in texts], pa.int64())], ["doc_id", "n_bytes", "n_tokens"])
    return count


def _map(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def to_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = token_transducer(path)
        for batch in batches:
            found = [machine.map_of(t.as_py()) for t in batch.column("text")]
            batch = batch.select(["text_key", "part", "chunk"])
            for i, (name, kind) in enumerate((("head", pa.string()), ("tokens", pa.int64()), ("tail", pa.string()))):
                batch = batch.append_column(name, pa.array([m[i] for m in found], kind))
            yield batch
    return to_maps


def joined(machine: TokenTransducer, maps: list[StateMap]) -> StateMap:
    """The map of neighbouring chunks together, joined pair by pair."""
    while len(maps) > 1:
        maps = [machine.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
    return maps[0]


def _total(path: str) -> Callable[[pa.Table], pa.Table]:
    def total(table: pa.Table) -> pa.Table:
        machine = token_transducer(path)
        maps = [StateMap(r["head"], r["tokens"], r["tail"]) for r in table.sort_by("chunk").to_pylist()]
        n = machine.total(joined(machine, maps))
        return table.slice(0, 1).select(["text_key", "part"]).append_column("n", pa.array([n], pa.int64()))
    return total


def _long_text_counts(long: DataFrame, path: str, chunk: int) -> DataFrame:
    """Tokens of each distinct text in ``long``, by its digest."""
    special = "|".join(rf"\Q{s}\E" for s in token_transducer(path).special)
    parts = long.select("text_key", F.posexplode(F.split("text", special)).alias("part", "text") if special
                        else F.inline(F.array(F.struct(F.lit(0).alias("part"), "text"))))
    n = F.greatest(F.ceil(F.length("text") / chunk), F.lit(1))
    chunks = parts.select("text_key", "part", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("chunk"), "text")
    cut = F.substring("text", F.col("chunk").cast("int") * chunk + 1, F.lit(chunk))
    maps = (chunks.withColumn("text", cut).repartition("text_key", "part", "chunk").mapInArrow(_map(path), _MAPS)
            .dropDuplicates(["text_key", "part", "chunk"]))
    sums = maps.groupBy("text_key", "part").applyInArrow(_total(path), "text_key string, part int, n long")
    # between two parts stood a special token
    return sums.groupBy("text_key").agg((F.sum("n") + F.count(F.lit(1)) - 1).alias("n_tokens"))


def token_counts(docs: DataFrame, path: str, limit: int = LIMIT, chunk: int = CHUNK) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and whether these are more than
    ``limit``, for every row of ``docs`` (doc_id, text).

    The counts are those of the tokenizer file at ``path`` in its own library.
    Null and empty texts have no tokens.  Repeated rows are counted each, an
    empty table gives an empty result, and other columns are ignored."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk
    short = rows.where(~is_long).mapInArrow(_count(path), _COUNTS)
    long = rows.where(is_long).withColumn("text_key", F.sha2("text", 256))
    counted = (long.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text_key")
               .join(_long_text_counts(long, path, chunk), "text_key").drop("text_key"))
    return short.unionByName(counted).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents, and which are too long for a training window."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))

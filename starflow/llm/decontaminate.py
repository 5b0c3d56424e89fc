"""Benchmark decontamination: find benchmark passages inside documents.

The windows of all benchmark items (ten consecutive words by default; a
shorter item is one window) are hashed into a set that every task receives.
Tasks scan whole documents for windows in the set, compare the words of each
hit with the item's own, and report which words are covered and which items
occur.  The set is broadcast only up to ``MAX_WINDOWS`` windows; a larger
benchmark is scanned for in several such blocks, whose findings are merged per
document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.tables import stored
from starflow.llm.windows import byte_table, hash_words, slices, window_hashes
from starflow.session import read_table

#: Windows sent to every task at once (about 200 bytes each).
MAX_WINDOWS = 500_000
#: Bytes that separate words: all of ASCII but digits and lower-case letters.
_WORD_BYTES = byte_table([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_CAPITALS = {c: c + 32 for c in range(65, 91)}
_HITS = "doc_id long, n_words long, hit_words array<int>, items array<string>"


def words_of(text: str | None) -> list[str]:
    """The words that windows are made of."""
    return _WORD.findall((text or "").translate(_CAPITALS))


def item_windows(items: list[tuple[object, str | None]], size: int) -> dict[tuple[str, ...], set[str]]:
    """Windows of benchmark items, each with the items that hold it."""
    found: dict[tuple[str, ...], set[str]] = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            found[tuple(words[i:i + size])].add(str(item))
    return found


def _scanner(windows: dict[tuple[str, ...], set[str]]):
    """A function over record batches (doc_id, text) that reports hits; further
    columns are kept."""
    by_size: dict[int, dict[int, list[tuple[str, ...]]]] = defaultdict(lambda: defaultdict(list))
    for words in windows:
        hashed, _ = hash_words(pa.array([" ".join(words)]), _WORD_BYTES)
        by_size[len(words)][int(window_hashes(hashed, len(words))[0])].append(words)
    sets = {size: (np.array(sorted(hashes), dtype=np.uint64), dict(hashes)) for size, hashes in by_size.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())),
                            ("items", pa.list_(pa.string()))])
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = batch.column("text")
            words, bounds = hash_words(texts, _WORD_BYTES)
            suspects: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
            for size, (known, _) in sets.items():
                found = window_hashes(words, size)
                at = np.flatnonzero(known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found)
                owner = np.searchsorted(bounds, at, side="right") - 1
                for i, doc in zip(at.tolist(), owner.tolist()):
                    if i + size <= bounds[doc + 1]:
                        suspects[doc].append((i - int(bounds[doc]), size, int(found[i])))
            hits: list[list[int]] = [[] for _ in range(batch.num_rows)]
            items: list[list[str]] = [[] for _ in range(batch.num_rows)]
            for doc, places in suspects.items():
                own = words_of(texts[doc].as_py())
                covered, seen = set(), set()
                for i, size, code in places:
                    here = tuple(own[i:i + size])
                    if here in sets[size][1][code]:
                        covered.update(range(i, i + size))
                        seen |= windows[here]
                hits[doc], items[doc] = sorted(covered), sorted(seen)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)), pa.array(hits, schema[2].type),
                 pa.array(items, schema[3].type), *batch.columns[2:]],
                schema=pa.schema([*schema, *list(batch.schema)[2:]]))

    return scan


def _blocks(benchmark: DataFrame, size: int, limit: int) -> Iterator[dict[tuple[str, ...], set[str]]]:
    """Benchmark windows in blocks of at most about ``limit``, item by item."""
    pending, n = [], 0
    for row in benchmark.toLocalIterator():
        pending.append((row[0], row[1]))
        n += len(row[1] or "") // 2 + 1
        if n >= limit:
            yield item_windows(pending, size)
            pending, n = [], 0
    yield item_windows(pending, size)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", size: int = 10,
                   max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Report per document the words that lie inside benchmark windows.

    Returns doc_id, n_words, hit_words (positions) and items (identifiers as
    sorted strings); one row per input row.  Null and empty texts have no words and no hits; items without words
    have no windows; items repeated with the same text are all reported.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    tests = benchmark.select(F.col(item_col), F.col(item_text_col))
    blocks = _blocks(tests, size, max_windows)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return rows.mapInArrow(_scanner(first), _HITS)
    keyed = rows.withColumn("text_key", F.sha2(F.coalesce("text", F.lit("")), 256))
    # each block's findings are stored before the next is read, so the driver holds one block at a time
    found = [stored(keyed.mapInArrow(_scanner(windows), f"{_HITS}, text_key string"), "benchmark-hits")
             for windows in chain([first, second], blocks)]

    def merged(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    # a row that is repeated comes back as often as it was there
    return (reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_key")
            .agg(F.max("n_words").alias("n_words"), merged("hit_words"), merged("items"),
                 (F.count(F.lit(1)) / len(found)).cast("int").alias("_copies"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select("doc_id", "n_words", "hit_words", "items"))


def remove_hits(docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.0, **options) -> DataFrame:
    """Documents without those of which more than ``max_hit_share`` of the
    words lie in benchmark passages; all columns of ``docs`` stay."""
    id_col = options.get("id_col", "doc_id")
    hits = benchmark_hits(docs, benchmark, **options)
    dirty = hits.where(F.size("hit_words") > max_hit_share * F.col("n_words")).select(F.col("doc_id").alias(id_col))
    return docs.join(dirty.distinct(), id_col, "left_anti").select(docs.columns)


def benchmark_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents: words hit and items found."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))

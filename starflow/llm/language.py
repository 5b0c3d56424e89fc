"""Language identification by compression with per-language dictionaries.

A Zstandard raw-content dictionary is cut from labelled text of each language.
All of a document's words are compressed, block by block, with every dictionary; the
language whose dictionary gives the smallest total is chosen.  How much larger
the runner-up comes out is the margin, and a document whose margin is too
narrow can be rejected.

Dictionaries come from a bounded sample: about ``SAMPLE_DOCS`` documents per
language, whatever the size of the corpus.  Every document is classified by
its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.session import read_table

#: Labelled documents read per language, on average, and dictionary bytes kept of them.
SAMPLE_DOCS, DICTIONARY_BYTES = 300, 1 << 17
BLOCK_BYTES, LEVEL = 2048, 6
UNKNOWN = "und"
#: A margin that separates learnt languages from others.  Of held-out documents in learnt languages, all but some
#: of a few words and rare mixed ones lie above it (most above 0.1); texts in other languages lie below.
CLEAR_MARGIN = 0.02

_LETTER, _BETWEEN_WORDS = regex.compile(r"\p{L}"), regex.compile(r"[^\p{L}\p{M}]+")


def words_of(text: str | None) -> bytes:
    """All words of a text, lower-cased, with single spaces around them; empty
    if it has no letter."""
    if not text or not _LETTER.search(text):
        return b""
    return f" {_BETWEEN_WORDS.sub(' ', text.lower()).strip()} ".encode()


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_docs: int = SAMPLE_DOCS) -> dict[str, bytes]:
    """Dictionary content per language from a sample of labelled documents.
    Each text of a language counts once, and each word once per text.  Rows
    without text or language teach nothing."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_docs / n))])[F.col("lang")]
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    found: dict[str, list[bytes]] = {}
    for lang, text in sorted((r["lang"], r["text"]) for r in drawn.where("text IS NOT NULL").distinct().toLocalIterator()):
        if words := dict.fromkeys(words_of(text).split()):
            found.setdefault(lang, []).append(b" " + b" ".join(words) + b" ")
    learnt = {}
    for lang, texts in found.items():
        # a like part of each document, so that none fills the dictionary alone
        part = max(256, DICTIONARY_BYTES // len(texts))
        if content := b"".join(x[:part] for x in texts):
            learnt[lang] = content[:DICTIONARY_BYTES]
    return learnt


@lru_cache(maxsize=4)
def _compressors(contents: tuple[tuple[str, bytes], ...]) -> list:
    import zstandard

    made = []
    for lang, content in contents:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        made.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False)))
    return made


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...], min_margin: float = 0.0) -> tuple[str, float]:
    """Language and margin of one text."""
    words = words_of(text)
    if not words or not dictionaries:
        return UNKNOWN, 0.0
    blocks = [words[i:i + BLOCK_BYTES] for i in range(0, len(words), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in _compressors(dictionaries))
    margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
    return (sizes[0][1] if margin >= min_margin else UNKNOWN), margin


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                       text_col: str = "text", min_margin: float = 0.0) -> DataFrame:
    """Classify whole texts: doc_id, lang_pred and score, the margin from 0 to 1.

    ``und`` stands for null texts, texts without a letter, and margins below
    ``min_margin``.  Equal sizes go to the language first by name.  Without
    dictionaries everything is ``und``.
    """
    contents = tuple(sorted(dictionaries.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classify(t.as_py(), contents, min_margin) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                    min_margin: float = 0.0) -> DataFrame:
    """The documents that are not rejected, with all their columns."""
    contents = tuple(sorted(dictionaries.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([classify(t.as_py(), contents, min_margin)[0] != UNKNOWN
                                         for t in batch.column(text_col)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def fold(id_col: str, folds: int) -> Column:
    """The part of a fixed split by identifier that a row belongs to."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_dictionaries(docs.where(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")

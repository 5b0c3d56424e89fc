"""Licence scans by canonical digests, in DataFrame operations.

A text is made canonical: lower case, copyright lines dropped, equivalent
spellings unified, and everything but letters and digits turned into single
spaces.  Its digest is then joined to the digests of known licences.  The same
is done with each line that mentions a licence, so that one-line notices inside
longer documents are found as well.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.licence_texts import NOTICES, known_texts
from starflow.session import read_table

#: Spellings that mean the same in licence texts.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement",
             "merchantibility": "merchantability", "copyright owner": "copyright holder",
             "and or": "or", "organisation": "organization"}
#: A word of a holder's name.
_NAME = r"(?-i:\p{Lu}\S*|and|the|of|by|its|de|van|von|contributors|authors)"
#: A line that states a copyright: the word or sign, then a sign, a year or a name.  After "(c)", which also marks
#: items of lists, the line must hold a year or nothing but a name.
_COPYRIGHT_LINE = (r"(?im)^[\s/*#;-]*(copyright\s*(\(c\)|©|\d{4})|\(c\)(?=.*\b\d{4}\b)|"
                   rf"\(c\)(?=[ \t]+{_NAME}([ \t]+{_NAME}){{0,7}}[ \t]*$)|©).*$|"
                   r"^[\s/*#;-]*all rights reserved\.?\s*$")


def canonical(text: Column) -> Column:
    """The form in which licence texts are compared."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " ")
    for spelling, usual in SPELLINGS.items():
        plain = F.regexp_replace(plain, rf"\b{spelling}(?=s?\b)", usual)
    return F.trim(plain)


def _digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """Known licences: text_licence and text, one row per form of the text."""
    return spark.createDataFrame(known_texts(), "text_licence string, text string")


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known: DataFrame | None = None,
                  notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """Find the licences of whole documents.

    ``known`` is a table like that of ``known_licences``, the default; of
    licences with equal texts the first by name counts.  ``notices`` gives
    the lines that stand for a licence.

    Returns doc_id, text_digest (of the canonical text), text_licence (null
    unless the whole text is a known licence) and notices (sorted licences
    named by a line of the text); one row per input row.  Null and empty texts
    have the digest of the empty text and no licence.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = known_licences(docs.sparkSession) if known is None else known
    digests = (known.where(canonical(F.col("text")) != "").groupBy(_digest(F.col("text")).alias("text_digest"))
               .agg(F.min("text_licence").alias("text_licence")))
    # some dozen constants, so no line has to leave its document
    by_digest = F.create_map(*[x for name, lines in notices.items() for line in lines for x in (_digest(F.lit(line)), F.lit(name))])
    lines = F.filter(F.split("text", "\n"), lambda line: F.lower(line).rlike("licen[sc]e"))
    found = F.transform(lines, lambda line: F.try_element_at(by_digest, _digest(line)))
    return (rows.select("doc_id", _digest(F.col("text")).alias("text_digest"),
                        F.array_sort(F.array_distinct(F.array_compact(found))).alias("notices"))
            .join(F.broadcast(digests), "text_digest", "left")
            .select("doc_id", "text_digest", "text_licence", "notices"))


def licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and licence notices of all documents."""
    return scan_licences(read_table(spark, data_dir, "documents"))

"""Recognising licence texts by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling and the names in
their copyright lines. The canonical form drops all that, so one digest stands for every
copy, and a join on digests finds known licences among any number of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.license_texts import LICENSE_NOTICES, LICENSE_TEXTS, usual_forms

# Spellings that mean the same in a licence, after letters c and z have become s and all but letters and digits is gone.
EQUIVALENTS = {
    "sopyrightholder": "sopyrightowner",
    "favour": "favor",
    "honour": "honor",
    "fulfill": "fulfil",
    "whilst": "while",
    "asknowledgement": "asknowledgment",
    "persentum": "persent",
    "https": "http",
}
_COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}(\n]*(?:copyright|©|\(c\))[^\n]*(?:\d{4}|©|\(c\))[^\n]*$|^\W*all rights reserved\W*$"


def canonical_text(text: Column) -> Column:
    """Letters and digits of a licence text in one spelling, without its copyright lines."""
    plain = F.translate(F.lower(F.regexp_replace(F.regexp_replace(text, _COPYRIGHT_LINE, ""), "&", " and ")), "cz", "ss")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}]+", "")
    for spelling, usual in EQUIVALENTS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return plain


def text_digest(text: Column) -> Column:
    """SHA-256 of the canonical form; never null, so that a join computes it only once."""
    return F.coalesce(F.sha2(canonical_text(text), 256), F.lit(""))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licence texts and notices as (license_id, license_text)."""
    texts = [(license_id, form) for license_id, text in LICENSE_TEXTS.items() for form in usual_forms(license_id, text)]
    return spark.createDataFrame([*texts, *LICENSE_NOTICES], "license_id string, license_text string")


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Where ``docs`` (doc_id, text) hold a known licence: as their entire text or as an entire line.

    Returns doc_id, license_id and line, which is null when the whole text is the licence and
    otherwise counts from 0. Null and empty texts match nothing; repeated rows are answered
    once each, and several licences with one canonical text are all named.
    """
    stated = licenses.where(F.coalesce(canonical_text(F.col("license_text")), F.lit("")) != "")
    known = stated.select("license_id", text_digest(F.col("license_text")).alias("digest")).distinct()
    text = F.col("text").cast("string")
    whole = docs.select("doc_id", F.lit(None).cast("int").alias("line"), text_digest(text).alias("digest"))
    lines = docs.where(F.contains(text, F.lit("\n"))).select("doc_id", F.posexplode(F.split(text, "\n")).alias("line", "part"))
    units = whole.union(lines.select("doc_id", "line", text_digest(F.col("part"))))
    return units.join(known, "digest").select("doc_id", "license_id", "line")

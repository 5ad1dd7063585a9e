"""Licence texts recognised by the digest of a canonical form.

Two copies of a licence differ in line breaks, comment marks, spelling and the
copyright notice that names its holder. The canonical form drops all of these;
a text is a known licence if the digest of its canonical form is. Texts are
compared whole: a document that only quotes a licence is not one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcluster.llm.licence_texts import LICENCES
from sparkcluster.sources.tables import read_table

SIGNS = (("©", " copyright c "), ("&", " and "))

SPELLINGS = (
    # (as also written, as compared); applied in lower case and without punctuation
    ("licenc", "licens"),
    ("sub licens", "sublicens"),
    ("non commercial", "noncommercial"),
    ("isation", "ization"),
    ("favour", "favor"),
    ("acknowledgement", "acknowledgment"),
    ("fulfil ", "fulfill "),
    ("merchantibility", "merchantability"),
    ("https ", "http "),
    ("all rights reserved ", ""),
)

NAME_PARTS = "and by of the or other others its de la van von der present contributors contributor authors author holders developers team project all rights reserved"
"""Words that may stand in lower case among the names of a copyright notice."""

CONDITIONS = "no not non noncommercial commercial only may must shall should is are be use uses used permission prohibited forbidden without unless except provided subject"
"""Words that begin or state a condition: no name goes on through them."""


def openings() -> list[str]:
    """The first words of each known text, in each spelling: a copyright notice ends before them."""
    found = {"everyone is permitted to"}
    for text in (t for own in LICENCES.values() for t in own):
        found.add(" ".join(re.findall(r"[^\W_]+", text.lower())[:4]))
    return sorted(re.sub("licen[sc]e", "licen[sc]e", words) for words in found)


def any_of(words: str) -> str:
    return "(?:" + "|".join(words.split()) + ")"


# a notice has the sign or a year; without them it must stand right before a licence
_SIGNED = r"(?i:copyright c|copyright \d{4}|c \d{4})\b"
_OPENING = f"(?i:{'|'.join(openings())})\\b"
_NAMES = rf"(?: (?!{_OPENING}|(?i:{any_of(CONDITIONS)})\b)(?:(?i:copyright|c|{any_of(NAME_PARTS)})\b|\p{{Ll}}*[\p{{Lu}}\p{{Lo}}\p{{N}}][\p{{L}}\p{{N}}]*+))*+"
NOTICES = (rf"\b(?i:copyright )?{_SIGNED}{_NAMES}", rf"\b(?i:copyright)\b{_NAMES}(?= {_OPENING})")


def canonical(text: Column) -> Column:
    """The words of a text in lower case and one spelling, without copyright notices; null as empty.

    A notice goes on through years, addresses and names, which are words with a
    capital, and ends before the first other word. Line breaks make no difference.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    for sign, words in SIGNS:
        text = F.replace(text, F.lit(sign), F.lit(words))
    # an address counts as a name; lines may break at its hyphens
    text = F.regexp_replace(text, r"<https?://(?:[^\s<>]|(?<=-)\s)++>|<?[\w.+-]++@[\w.-]++>?", " Address ")
    text = F.concat(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for notice in NOTICES:
        text = F.regexp_replace(text, notice, "")
    text = F.concat(F.trim(F.regexp_replace(F.lower(text), " +", " ")), F.lit(" "))
    for variant, form in SPELLINGS:
        text = F.replace(text, F.lit(variant), F.lit(form))
    return F.trim(text)


def known_digests(spark: SparkSession, texts: dict[str, list[str]] = LICENCES) -> DataFrame:
    """(digest, licence) of the given licence texts, by name."""
    rows = spark.createDataFrame([(name, t) for name, own in texts.items() for t in own], "licence string, text string")
    return rows.groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, digest, licence) for every row; ``licence`` is null where the whole text is none.

    ``known`` has one row per licence text, far fewer than would matter to send
    to every task. A null text counts as empty, which is no licence.
    """
    digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(canonical(F.col("text")), 256).alias("digest"))
    return digests.join(F.broadcast(known.select("digest", "licence")), "digest", "left").select("doc_id", "digest", "licence")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Which rows of ``documents`` are a known licence or licence notice as a whole."""
    return find_licences(read_table(spark, tables, "documents", "doc_id", "text"), known_digests(spark))

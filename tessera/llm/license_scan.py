"""Find licence texts and notices by the digest of a canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.license_texts import NOTICES, whole_texts

# A line that states an owner: "Copyright (c) 2020 ...", also behind comment marks.
COPYRIGHT_LINE = r"(?m)^[ \t*#/;-]*(?:copyright[ \t]*(?:\(c\)|©|[0-9]{4}|<year>|\[yyyy\])|\(c\)[ \t]*[0-9]{4}|©)[^\n]*$"
# Where licences name their owner within a sentence: "Neither the name of ... nor the names of its contributors".
OWNER = r"(neither the name of|software is provided by|in no event shall) (?:[^ ]+ ){1,16}?(nor the names of|and contributors|or contributors)"
# Words with two accepted spellings, the second of which stands for both.
SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("acknowledgement", "acknowledgment"),
    ("authoris", "authoriz"), ("organis", "organiz"), ("recognis", "recogniz"), ("utilis", "utiliz"),
    ("favour", "favor"), ("honour", "honor"), ("fulfil ", "fulfill "), ("wilful", "willful"),
    ("judgement", "judgment"), ("per cent", "percent"), ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"), ("copyright owner", "copyright holder"), ("https ", "http "),
]


def canonical(text: Column) -> Column:
    """Lower case without copyright lines and punctuation, single spaces, one spelling for each word, no owners."""
    words = F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}]+", " "))
    for spelling, standard in SPELLINGS:
        words = F.replace(words, F.lit(spelling), F.lit(standard))
    return F.regexp_replace(words, OWNER, "$1 $2")


def digest(text: Column) -> Column:
    return F.coalesce(F.sha2(canonical(text).cast("binary"), 256), F.lit(""))  # never NULL, so joins need no filter that repeats the work


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the licences and notices that come with this package."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in whole_texts() + NOTICES]
    return spark.range(1).select(F.inline(F.array(*rows)))


def license_matches(docs: DataFrame, licenses: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, scope, line, license, digest) for each text, or line of a text, that is a known licence as a whole.

    ``licenses`` has license and text; those with the same canonical text count once, under the
    first name. ``scope`` is ``text`` or ``line``, and ``line`` the number of the line from 0 (NULL
    for a whole text). NULL texts and those without a letter or digit match nothing. Repeated
    rows each give their matches. The documents are never shuffled if Spark broadcasts the
    digests, which it does by their size.
    """
    known = (licenses.select("license", digest(F.col("text")).alias("digest"), canonical(F.col("text")).alias("words"))
             .where("words <> ''").groupBy("digest").agg(F.min("license").alias("license")))
    units = docs.where(F.col(text_column).isNotNull()).select(
        F.col(id_column), F.posexplode(F.concat(F.array(text_column), F.split(text_column, "\n"))).alias("place", "unit"))
    found = units.select(id_column, "place", digest(F.col("unit")).alias("digest")).join(known, "digest")
    return found.select(id_column, F.when(F.col("place") == 0, "text").otherwise("line").alias("scope"),
                        F.when(F.col("place") > 0, F.col("place") - 1).alias("line"), "license", "digest")

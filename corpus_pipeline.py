"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written and read
again before the next one, so a lost executor costs one stage at most. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import encode_documents
from tessera.llm.decontamination import find_benchmark_items
from tessera.llm.language_id import UNDETERMINED, predict_language
from tessera.llm.quality_rules import judge_quality
from tessera.llm.queries import byte_bpe_file, table
from tessera.llm.simhash import near_duplicate_groups
from tessera.session import new_work_dir


DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with names for all further columns that no operator adds, so that they pass through."""
    return docs.toDF(*(c if c in DOCUMENT_COLUMNS else f"further_{i}" for i, c in enumerate(docs.columns)))


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: without text, or without a letter."""
    rows = apart(docs)
    return predict_language(rows).where(F.col("lang_pred") != UNDETERMINED).select(*rows.columns).toDF(*docs.columns)


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the word rules or look like no language of the corpus."""
    rows = apart(docs)
    return judge_quality(rows).where("kept").select(*rows.columns).toDF(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Ties go by a hash of the text, and of exactly repeated rows one stays. Documents without an id come last.
    """
    rows, content = apart(docs), F.xxhash64("doc_id", "text")
    keyed = rows.select(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", content.alias("content")).alias("key"), "text")
    groups = near_duplicate_groups(keyed, shingle=4, max_bits=4, id_column="key")
    first = groups.where("key <=> component_id").select("key.content").distinct()
    kept = rows.withColumn("content", content).join(first, "content", "left_semi")
    return kept.dropDuplicates(["content", "doc_id"]).select(*rows.columns).toDF(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with small edits."""
    rows = apart(docs)
    found = find_benchmark_items(rows, table(spark, tables_dir, "benchmark"))
    return found.where(F.size("benchmark_matches") == 0).select(*rows.columns).toDF(*docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document that is left."""
    return encode_documents(apart(docs), byte_bpe_file()).select("doc_id", "token_ids")


STAGES = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result under the shared checkpoint folder."""
    folder = new_work_dir(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

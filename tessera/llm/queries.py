"""Each operator applied to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import encode_documents
from tessera.llm.decontamination import find_benchmark_items
from tessera.llm.katz import score_documents
from tessera.llm.language_id import predict_language
from tessera.llm.license_scan import known_licenses, license_matches
from tessera.llm.packing import pack_tokens, token_ids
from tessera.llm.quality_rules import judge_quality
from tessera.llm.ranked_search import build_index, search
from tessera.llm.repeated_passages import without_repeated_passages
from tessera.llm.simhash import near_duplicate_groups
from tessera.llm.source_audit import audit_sources
from tessera.llm.url_templates import Rule, judge_urls
from tessera.llm.warc import payload_records, read_archives, write_archives
from tessera.session import new_work_dir


END_OF_TEXT = 50256  # an id that the ranks of the byte-level vocabulary leave free


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def byte_bpe_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(column: str, parts: int) -> F.Column:
    """A stable fold of each row by its id, from 0 to ``parts`` - 1."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return (predict_language(docs, usable=~held_out, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it holds, with distance and place."""
    found = find_benchmark_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.inline("benchmark_matches"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    tokens = encode_documents(table(spark, tables_dir, "documents"), byte_bpe_file())
    return tokens.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                         F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word rules and divergence verdict of every document."""
    return judge_quality(table(spark, tables_dir, "documents"), keep=["doc_id"])


# Which hosts and paths are allowed or blocked by decision; all other URLs are judged by their template.
URL_RULES = [
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, or line of one, that is a known licence text or notice as a whole."""
    return license_matches(table(spark, tables_dir, "documents"), known_licenses(spark))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of up to three words learned from six of seven folds."""
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    scored = score_documents(table(spark, tables_dir, "documents"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the web archives of all pages hold for each page, after writing and reading them."""
    pages = table(spark, tables_dir, "pages")
    folder = new_work_dir(spark, "archives")
    write_archives(payload_records(pages)).write.parquet(folder)
    records = read_archives(spark.read.parquet(folder), payloads=False)

    def page(urn: str) -> F.Column:
        return F.nullif(F.regexp_replace(urn, "^urn:page:", ""), F.lit("")).cast("bigint")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "problem")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2,048."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = token_ids(table(spark, tables_dir, "documents"), ranks)
    return pack_tokens(tokens, sequence_length=2048, padding_id=END_OF_TEXT)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document, and a digest of the words left when passages of earlier documents are removed."""
    found = without_repeated_passages(table(spark, tables_dir, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms by which each stands out."""
    return audit_sources(table(spark, tables_dir, "documents"), min_docs=10, top=10)


def documents_like_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit the words of each benchmark item best."""
    index = build_index(table(spark, tables_dir, "documents"), new_work_dir(spark, "search-index"))
    return search(index, table(spark, tables_dir, "benchmark"), k=50)

"""Compare the sources of each language by the words they use.

Each group of documents, one source in one language, has a smoothed frequency for every kept term of
the language. Two groups diverge by the sum over all terms of (p - q) ** 2 / (p + q), rounded down
term by term. Most terms are rare, and with the same counts in the same sources they add the same.
So the vocabulary is put in the order of its counts, which brings equal ones together, and the column
of each group becomes runs of one frequency. A pair of groups needs one step for each piece between
the run boundaries of both, times the number of terms in it, instead of one for each term.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import in_small_batches, separated_by, split_terms, text_blocks
from tessera.session import new_work_dir

TERMS = separated_by("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
SCALE = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in each group, and documents with it.

    Terms are runs of ASCII letters and of characters outside ASCII, only A-Z in lower case.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            terms, owners = split_terms(block.column("row_text"), TERMS)
            coded = terms.dictionary_encode()
            groups = [*zip(block.column(0).to_pylist(), block.column(1).to_pylist(), strict=True)]
            names = {name: number for number, name in enumerate(dict.fromkeys(groups))}
            group = np.array([names[g] for g in groups], np.int64)
            codes, size = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), max(len(coded.dictionary), 1)
            in_docs, n = np.unique(owners * size + codes, return_counts=True)  # one for each document and term
            keys, at = np.unique(group[in_docs // size] * size + in_docs % size, return_inverse=True)
            langs, sources = (pa.array([name[i] for name in names], pa.string()) for i in (0, 1))
            own = pa.array(keys // size)
            yield pa.RecordBatch.from_arrays(
                [langs.take(own), sources.take(own), coded.dictionary.take(pa.array(keys % size)),
                 pa.array(np.bincount(at, n, len(keys)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(keys)))],
                ["lang", "source", "term", "n", "docs"])

    texts = in_small_batches(docs).select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).alias("row_text"))
    return (texts.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def frequency(count: Column, total: str, size: str) -> Column:
    """Smoothed parts per billion, from 1; exact for counts of any size."""
    wide = [F.lit(x).cast("decimal(20,0)") if isinstance(x, int) else x.cast("decimal(20,0)") for x in (count, F.col(total), F.col(size))]
    return F.call_function("div", (wide[0] + 2) * SCALE, wide[1] + 2 * wide[2]) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def pair_sums(columns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Summed divergence of every two columns of frequencies, whose rows stand for ``lengths`` terms each."""
    places = np.concatenate([[0], np.cumsum(lengths)])
    starts, values = [], []
    for column in columns.T:
        first = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
        starts.append(first)
        values.append(column[first])
    out = np.zeros((len(starts), len(starts)), np.int64)
    for a in range(len(starts)):
        for b in range(a):
            cuts = np.union1d(starts[a], starts[b])
            p = values[a][np.searchsorted(starts[a], cuts, "right") - 1]
            q = values[b][np.searchsorted(starts[b], cuts, "right") - 1]
            terms = np.diff(places[np.append(cuts, len(lengths))])
            out[a, b] = out[b, a] = ((p - q) ** 2 // (p + q) * terms).sum()
    return out


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source that occurs in ``docs``.

    Part ``pair`` has the divergence of the source from each other source of the language. Part ``term``
    has the ``top`` terms that are more frequent in it than in the language as a whole, by what they
    add to its divergence from it. Terms in fewer than ``min_docs`` documents of the language don't count. NULLs in
    text, lang and source are read as empty. A language without terms has pairs of value 0.

    The totals of all groups are sent to every executor. They are far fewer rows than the result has pairs.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "source-audit")
    by_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).select("lang", "source", "term", "n", F.sum("docs").over(by_term).alias("docs"), F.sum("n").over(by_term).alias("all_n"))
    counts.where(F.col("docs") >= min_docs).drop("docs").write.parquet(folder)
    counts = spark.read.parquet(folder)
    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
    sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("size"))
    totals = totals.join(sizes, "lang", "left").fillna(0, ["size"]).withColumn("all_total", F.sum("total").over(Window.partitionBy("lang")))
    # A language without terms gets frequencies that nothing uses.
    totals = totals.withColumn("absent", F.when(F.col("size") > 0, frequency(F.lit(0), "total", "size")).otherwise(0)).checkpoint()
    of_lang = defaultdict(dict)
    for row in totals.orderBy("lang", "source").collect():
        of_lang[row.lang][row.source] = row.absent
    sent = spark.sparkContext.broadcast(dict(of_lang))

    known = counts.join(totals, ["lang", "source"]).withColumn("p", frequency(F.col("n"), "total", "size"))
    more = (known.withColumn("q", frequency(F.col("all_n"), "all_total", "size")).where("p > q")
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value")))

    # Terms with the same frequencies in the same sources are one row with their number.
    alike = (known.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p"))).alias("column"))
             .groupBy("lang", "column").agg(F.count("*").alias("terms")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = batch.to_pylist()
            for lang in dict.fromkeys(r["lang"] for r in rows):
                own = [r for r in rows if r["lang"] == lang]
                absent = sent.value[lang]
                place = {source: i for i, source in enumerate(absent)}
                columns = np.tile(np.array(list(absent.values()), np.int64), (len(own), 1))
                for i, r in enumerate(own):
                    for x in r["column"]:
                        columns[i, place[x["source"]]] = x["p"]
                sums[lang] = sums.get(lang, 0) + pair_sums(columns, np.array([r["terms"] for r in own]))
        for lang, found in sums.items():
            sources = list(sent.value[lang])
            a, b = np.nonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array([sources[i] for i in a], pa.string()),
                                              pa.array([sources[i] for i in b], pa.string()), pa.array(found[a, b])], ["lang", "source", "item", "value"])

    ordered = alike.repartitionByRange("lang", "column").sortWithinPartitions("lang", "column")
    sums = ordered.mapInArrow(compare, "lang string, source string, item string, value bigint").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    every = groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = (every.join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).where(F.col("rank") <= top))

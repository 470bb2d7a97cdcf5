"""Ranked keyword search over a stored inverted index, with BM25-like integer scores.

The index is cut into shards of some thousand documents. For each shard and term it holds the
documents with the term in blocks of up to ``BLOCK`` postings, with the highest count and the
shortest document of each block, which bound the score that any posting in it can give.

Within a shard, a query's lists are taken from the highest bound to the lowest. As soon as the bounds
of the lists left add up to less than the k-th best score so far, a document in none of the lists
taken can't be a result any more. The lists left are then only looked up for documents that can still
win: the bounds of their blocks reject most of those, and blocks without any left are never decoded.
At the end, the best documents of all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.words import in_small_batches, separated_by, split_terms

TERMS = separated_by("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
BLOCK = 128  # postings
SHARD_BYTES, SHARD_DOCS = 16 << 20, 1 << 16
# One row for each block; the row without a term has the ids and lengths of all documents of its shard.
INDEX = "shard bigint, term string, first int, postings int, most int, shortest int, places binary, counts binary, terms bigint"


def in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size, rows = [], 0, 0
    for batch in batches:
        if held and (size + batch.nbytes > SHARD_BYTES or rows + batch.num_rows > SHARD_DOCS):
            yield pa.Table.from_batches(held)
            held, size, rows = [], 0, 0
        held.append(batch)
        size, rows = size + batch.nbytes, rows + batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def packed(values: np.ndarray, starts: np.ndarray, widths: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values``, every number in it as wide as the run's width in bytes."""
    sizes = np.diff(np.append(starts, len(values)))
    offsets = np.concatenate([[0], np.cumsum(sizes * widths)])
    width = np.repeat(widths, sizes)
    at = np.repeat(offsets[:-1], sizes) + (np.arange(len(values)) - np.repeat(starts, sizes)) * width
    out = np.zeros(offsets[-1], np.uint8)
    for byte in range(int(widths.max(initial=0))):
        wide = width > byte
        out[at[wide] + byte] = (values[wide] >> (8 * byte)) & 255
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(out.tobytes())])


def shard_rows(docs: pa.Table, shard: int) -> pa.RecordBatch:
    """The index of one shard: its documents, then the blocks of every term."""
    texts = docs["row_text"].combine_chunks()
    terms, owners = split_terms(pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts, TERMS)
    coded = terms.dictionary_encode()
    lengths = np.bincount(owners, minlength=docs.num_rows)
    pairs, counts = np.unique((coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) << 16) | owners, return_counts=True)
    term, place = pairs >> 16, pairs & 0xFFFF
    new = np.flatnonzero(np.diff(term, prepend=-1))
    within = np.arange(len(term)) - np.repeat(new, np.diff(np.append(new, len(term))))
    starts = np.flatnonzero(within % BLOCK == 0)
    most = np.maximum.reduceat(counts, starts) if len(starts) else np.zeros(0, np.int64)
    shortest = np.minimum.reduceat(lengths[place], starts) if len(starts) else np.zeros(0, np.int64)
    first = place[starts] if len(starts) else np.zeros(0, np.int64)
    ids = docs["row_id"].combine_chunks()
    if isinstance(ids, pa.ChunkedArray):
        ids = pa.concat_arrays(ids.chunks)
    head = [pa.array([shard]), pa.nulls(1, pa.string()), *(pa.array([n], pa.int32()) for n in (0, int((lengths > 0).sum()), 0, 0)),
            pa.array([pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy(zero_copy_only=False).astype(np.int64).tobytes()]),
            pa.array([lengths.astype(np.int64).tobytes()]), pa.array([int(lengths.sum())])]
    sizes = np.diff(np.append(starts, len(term)))
    body = [pa.array(np.full(len(starts), shard)), coded.dictionary.take(pa.array(term[starts])), *(pa.array(n.astype(np.int32)) for n in (first, sizes, most, shortest)),
            packed(place, starts, np.full(len(starts), 2)), packed(counts, starts, np.where(most < 256, 1, 4)), pa.nulls(len(starts), pa.int64())]
    names = [field.split()[0] for field in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.concat_arrays(pair) for pair in zip(head, body, strict=True)], names)


def build_index(docs: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Index the text of every row of ``docs`` under ``folder`` (a new one), and return the stored index.

    Terms are runs of ASCII letters and digits and all other characters outside ASCII, only A-Z
    in lower case. Ids are integers. A NULL text has no terms; repeated rows are documents of their own.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, shard in enumerate(in_shards(batches)):
            yield shard_rows(shard, (TaskContext.get().partitionId() << 32) + number)

    texts = in_small_batches(docs).select(F.col(id_column).cast("bigint").alias("row_id"), F.coalesce("text", F.lit("")).alias("row_text"))
    texts.mapInArrow(index, INDEX).write.parquet(folder)
    return docs.sparkSession.read.schema(INDEX).parquet(folder)


def length_factor(lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    return 50 + 50 * lengths * documents // terms


def gain(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight; more for higher counts and shorter documents."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * factors)


class Postings:
    """One term's blocks in a shard, decoded only where they are needed."""

    def __init__(self, blocks: list[dict], factors: np.ndarray, documents: int, terms: int):
        self.blocks = sorted(blocks, key=lambda b: b["first"])
        self.first = np.array([b["first"] for b in self.blocks])
        shortest = length_factor(np.array([b["shortest"] for b in self.blocks]), documents, terms)
        self.bounds = gain(np.array([b["most"] for b in self.blocks]), shortest)
        self.bound, self.factors = int(self.bounds.max()), factors
        self.decoded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, gains) of one block."""
        if number not in self.decoded:
            b = self.blocks[number]
            places = np.frombuffer(b["places"], "<u2").astype(np.int64)
            counts = np.frombuffer(b["counts"], "u1" if b["most"] < 256 else "<u4").astype(np.int64)
            self.decoded[number] = places, gain(counts, self.factors[places])
        return self.decoded[number]

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        places, gains = zip(*map(self.block, range(len(self.blocks))), strict=True)
        return np.concatenate(places), np.concatenate(gains)

    def look_up(self, wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Gains of the ``wanted`` documents, of which each lies in block ``among`` if anywhere."""
        out = np.zeros(len(wanted), np.int64)
        for number in np.unique(among):
            places, gains = self.block(int(number))
            own = np.flatnonzero(among == number)
            at = np.minimum(np.searchsorted(places, wanted[own]), len(places) - 1)
            out[own] = np.where(places[at] == wanted[own], gains[at], 0)
        return out


def best_documents(lists: list[tuple[int, Postings]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of all documents of a shard that can be among its ``k`` best; lists: (weight, postings)."""
    lists = sorted(lists, key=lambda x: -x[0] * x[1].bound)
    rest = np.append(np.cumsum([w * p.bound for w, p in lists][::-1])[::-1], 0)
    scores = np.zeros(size, np.int64)

    def least(found: np.ndarray) -> int:
        return int(np.partition(found, len(found) - k)[len(found) - k]) if len(found) > k else 0

    taken = 0
    while taken < len(lists) and rest[taken] >= max(1, least(scores)):
        weight, postings = lists[taken]
        places, gains = postings.all()
        scores[places] += weight * gains
        taken += 1
    left = np.flatnonzero(scores)
    found = scores[left]
    for number in range(taken, len(lists)):
        weight, postings = lists[number]
        among = np.maximum(np.searchsorted(postings.first, left, "right") - 1, 0)
        can = found + weight * postings.bounds[among] + rest[number + 1] >= least(found)
        left, found = left[can], found[can]
        found = found + weight * postings.look_up(left, among[can])
    can = found >= max(1, least(found))
    return left[can], found[can]


def search(index: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "item_id", terms_at_once: int = 1_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that fit the text of each query best.

    Each row of ``queries`` is a query; one without a term that is in a document has no results. Equal
    scores go by ascending doc_id, documents without an id last. Queries go to the executors in
    parts of about ``terms_at_once`` terms.
    """
    spark = index.sparkSession
    kind = queries.schema[id_column].dataType
    item_type = to_arrow_type(kind)
    schema = f"query bigint, {id_column} {kind.simpleString()}, doc_id bigint, score bigint"
    whole = index.where("term IS NULL").agg(F.coalesce(F.sum("postings"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    documents, terms = whole
    # A term and its separator are two characters at least.
    size = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = size // (2 * terms_at_once) + 1
    results = None
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select(id_column, "text").collect()
        wanted = [list(dict.fromkeys(split_terms(pa.array([r.text], pa.string()), TERMS)[0].to_pylist())) for r in rows]
        known = spark.createDataFrame([(t,) for t in sorted({t for ts in wanted for t in ts})], "term string")
        blocks = index.where("term IS NOT NULL").join(F.broadcast(known), "term")
        holding = {r.term: r.n for r in blocks.groupBy("term").agg(F.sum("postings").alias("n")).collect()}
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holding.items()}
        sent = spark.sparkContext.broadcast([(i, r[0], [t for t in ts if weights.get(t)]) for i, (r, ts) in enumerate(zip(rows, wanted, strict=True))])
        of_terms = spark.sparkContext.broadcast(weights)

        def best(shard: pa.Table) -> pa.Table:
            own: dict[str | None, list[dict]] = {}
            for row in shard.select(["term", "first", "most", "shortest", "places", "counts"]).to_pylist():
                own.setdefault(row["term"], []).append(row)
            head = own.pop(None)[0]
            ids, lengths = np.frombuffer(head["places"], np.int64), np.frombuffer(head["counts"], np.int64)
            factors = length_factor(lengths, documents, max(terms, 1))
            lists = {t: (of_terms.value[t], Postings(rows, factors, documents, terms)) for t, rows in own.items()}
            out = []
            for query, item, ts in sent.value:
                places, scores = best_documents([lists[t] for t in ts if t in lists], len(ids), k)
                first = np.lexsort((ids[places], -scores))[:k]
                out.append((query, item, ids[places[first]], scores[first]))
            sizes = [len(x[2]) for x in out]
            return pa.table({
                "query": np.repeat(np.array([x[0] for x in out], np.int64), sizes),
                id_column: pa.array([x[1] for x in out], item_type).take(pa.array(np.repeat(np.arange(len(out)), sizes))),
                "doc_id": np.concatenate([x[2] for x in out] or [np.zeros(0, np.int64)]),
                "score": np.concatenate([x[3] for x in out] or [np.zeros(0, np.int64)])})

        heads = index.where("term IS NULL")
        found = (blocks.select(*heads.columns).union(heads).select("shard", "term", "first", "most", "shortest", "places", "counts")
                 .groupBy("shard").applyInArrow(best, schema))
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= k)
        results = found if results is None else results.union(found)
    no_id = F.lit(np.iinfo(np.int64).max)
    return results.select(id_column, "rank", F.nullif("doc_id", no_id).alias("doc_id"), "score")

"""A stored index for cosine search, which later searches reuse and new vectors join.

An index is kept under one folder:

* ``centroids``: for each vector length, the centres of clusters that were trained on a sample;
* ``lists``: every vector with its attributes, in the list of its nearest centre, sorted by list.

A search scores a query only against the lists of its nearest centres (``probes`` of them). New vectors go
to the lists of the existing centres, so nothing is rebuilt; only a vector length that the index doesn't
know gets new centres. Scores are exact, and what a search can miss are neighbours in lists that it doesn't probe.
A list of any size is scored in tiles, as in ``tessera.operators.similarity``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tessera.operators.similarity import DEFAULT_TILE, best_k, tile_pairs
from tessera.sources.readers import read_stored

CENTROIDS = "dim int, list int, centroid array<float>"
# Centres go to the driver and to every executor, and so does the sample they are trained on to the driver.
MAX_LISTS, SAMPLE_PER_LIST, MAX_SAMPLE = 16_384, 64, 200_000
ROUNDS = 12


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def train_centroids(sample: np.ndarray, lists: int, seed: int = 11) -> np.ndarray:
    """Centres of ``lists`` clusters of directions (spherical k-means)."""
    rng = np.random.default_rng(seed)
    points = unit_rows(sample.astype(np.float32))
    centres = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
    for _ in range(ROUNDS):
        nearest = np.concatenate([(points[at:at + 4096] @ centres.T).argmax(axis=1) for at in range(0, len(points), 4096)])
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        centres = centres.copy()
        centres[used] = unit_rows(np.add.reduceat(points[order], first))
        unused = np.setdiff1d(np.arange(len(centres)), used)
        centres[unused] = points[rng.choice(len(points), len(unused))]
    return centres


def _nearest_lists(vectors: DataFrame, centroids: dict[int, tuple[np.ndarray, np.ndarray]], probes: int) -> DataFrame:
    """Add ``lists``: the numbers of the ``probes`` nearest centres of ``vec``, nearest first."""
    sent = vectors.sparkSession.sparkContext.broadcast(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vecs = batch.column("vec")
            ends = vecs.offsets.to_numpy()
            flat = np.nan_to_num(vecs.values.to_numpy(zero_copy_only=False).astype(np.float32))
            found: list[np.ndarray] = [np.zeros(0, np.int32)] * len(vecs)
            for dim in np.unique(np.diff(ends)):
                rows = np.flatnonzero(np.diff(ends) == dim)
                numbers, centres = sent.value[int(dim)]
                near = flat[ends[rows][:, None] + np.arange(dim)] @ centres.T
                n = min(probes, len(numbers))
                best = np.argpartition(-near, n - 1, axis=1)[:, :n]
                best = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, axis=1), axis=1), axis=1)
                for row, lists in zip(rows, numbers[best], strict=True):
                    found[row] = lists
            yield batch.append_column("lists", pa.array(found, pa.list_(pa.int32())))

    return vectors.mapInArrow(add, StructType([*vectors.schema.fields, StructField("lists", ArrayType(IntegerType()))]))


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors with a direction: not NULL, empty or all zeros, and without a NULL or NaN in them."""
    odd = F.exists("vec", lambda x: x.isNull() | F.isnan(x))
    return vectors.where(F.col("vec").isNotNull() & F.exists("vec", lambda x: x != 0) & ~odd)


def _centroids(spark: SparkSession, location: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Vector length -> (list numbers, centres)."""
    stored = read_stored(spark, f"{location}/centroids", CENTROIDS)
    out: dict[int, list] = {}
    for row in stored.orderBy("list").collect() if stored is not None else []:
        out.setdefault(row.dim, []).append(row)
    return {dim: (np.array([r.list for r in rows], np.int32), np.array([r.centroid for r in rows], np.float32)) for dim, rows in out.items()}


def add_to_index(vectors: DataFrame, location: str) -> None:
    """Add ``vectors`` (id, vec, and any attributes) to the index at ``location``; the first call creates it.

    Ids that the index already holds stay as they are, so adding the same rows again changes nothing. Vectors
    without a direction are left out. Later calls need the same columns as the first.
    """
    spark, location = vectors.sparkSession, location.rstrip("/")
    vectors = _usable(vectors)
    stored = read_stored(spark, f"{location}/lists", StructType([*vectors.schema.fields, StructField("list", IntegerType())]))
    if stored is not None:
        vectors = vectors.join(stored.select("id"), "id", "left_anti")
    known = _centroids(spark, location)
    new = []
    first = max((int(numbers.max()) + 1 for numbers, _ in known.values()), default=0)
    for dim, rows in sorted(vectors.groupBy(F.size("vec")).count().collect()):
        if dim not in known:
            lists = min(int(np.ceil(np.sqrt(rows))), MAX_LISTS)
            parts = max(1, rows // min(SAMPLE_PER_LIST * lists, MAX_SAMPLE))
            own = vectors.where(F.size("vec") == dim)
            sample = own.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == 0).select("vec").limit(MAX_SAMPLE).collect() or own.select("vec").limit(1).collect()
            centres = train_centroids(np.array([r.vec for r in sample]), lists)
            new += [(dim, first + i, c) for i, c in enumerate(centres.tolist())]
            known[dim] = np.arange(first, first + len(centres), dtype=np.int32), centres
            first += len(centres)
    if new:
        spark.createDataFrame(new, CENTROIDS).coalesce(1).write.mode("append").parquet(f"{location}/centroids")
    placed = _nearest_lists(vectors.dropDuplicates(["id"]), known, 1).withColumn("list", F.col("lists")[0]).drop("lists")
    placed.repartitionByRange("list", "id").sortWithinPartitions("list").write.mode("append").parquet(f"{location}/lists")


def search_index(queries: DataFrame, location: str, threshold: float, k: int, within: Sequence[str] = (), probes: int = 8,
                 where: Column | None = None, tile_size: int = DEFAULT_TILE) -> DataFrame:
    """(query_id, neighbour_id, score): the best ``k`` indexed vectors with cosine >= ``threshold`` of each query.

    ``queries`` has id, vec and the attributes named in ``within``, in which a neighbour must be equal.
    ``where`` is a condition on the indexed rows. Ties go by neighbour id.
    """
    spark, location = queries.sparkSession, location.rstrip("/")
    centroids = _centroids(spark, location)
    known = _usable(queries).select("id", "vec", *within).where(F.size("vec").isin(list(centroids)))
    probed = _nearest_lists(known, centroids, probes).withColumn("list", F.explode("lists")).drop("lists")
    indexed = spark.read.parquet(f"{location}/lists")
    indexed = indexed if where is None else indexed.where(where)
    return best_k(tile_pairs(probed, indexed.select("id", "vec", "list", *within), ["list", *within], threshold, k, tile_size), k)

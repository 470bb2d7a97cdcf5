"""Links between vectors that point in almost the same direction.

Unit vectors whose cosine is within ``band`` of 1 are at most sqrt(2 * band) apart, and so are their
projections on any direction. So vectors are dealt into the cells of a grid over a few random directions,
and those near a border go to both sides: two near copies always share a cell. Cells are cut into
tiles, and one task links the near copies of two tiles by a spanning forest. A group of n
copies gives at most n links for each pair of its tiles, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tessera.operators.components import star_links
from tessera.operators.similarity import DEFAULT_TILE, tiled, vector_matrix

DIRECTIONS, CELL_WIDTH, SEED = 3, 0.05, 29


def near_copy_links(vectors: DataFrame, block: list[str], band: float, tile_size: int = DEFAULT_TILE) -> DataFrame:
    """Edges (a, b) that connect all rows of ``vectors`` (node, vec, *block) with equal ``block`` columns and a
    cosine within ``band`` of 1, directly or through others.

    NULL, empty and all-zero vectors, those with missing or infinite values and rows with a NULL in
    ``block`` are linked to nothing. Equal vectors are linked first, and one of each goes on."""
    finite = F.forall("vec", lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    rows = vectors.where(finite & F.exists("vec", lambda v: v != 0)).dropna(subset=block).withColumn("length", F.size("vec"))
    keys = [*block, "length"]
    distinct = rows.groupBy(*keys, "vec").agg(F.min("node").alias("id"))
    schema = StructType([*distinct.schema.fields, StructField("cells", ArrayType(LongType()))])
    in_cells = (distinct.mapInArrow(grid_cells(np.sqrt(2 * band) * 1.01), schema)
                .select(*keys, "id", "vec", F.explode(F.array_distinct("cells")).alias("cell")))
    near = tiled(in_cells, in_cells, [*keys, "cell"], tile_size).applyInArrow(spanning_links(band), "a bigint, b bigint")
    return star_links(rows, *keys, "vec").union(near)


def grid_cells(reach: float):
    """mapInArrow function adding ``cells``: the grid cells within ``reach`` / 2 of each vector's direction."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                vectors = vector_matrix(rows.column("vec"))
                count = min(int(length), DIRECTIONS)
                axes = np.linalg.qr(np.random.default_rng([SEED, int(length)]).standard_normal((length, count)))[0]
                at = vectors @ axes / np.linalg.norm(vectors, axis=1)[:, None]
                low, high = (np.floor((at + side) / CELL_WIDTH) for side in (-reach / 2, reach / 2))
                # Every way to take the lower or the upper cell along each direction.
                upper = np.arange(1 << count)[:, None] >> np.arange(count) & 1
                corners = np.where(upper, high[:, None], low[:, None]) @ 1000.0 ** np.arange(count)
                offsets = np.arange(0, corners.size + 1, 1 << count, dtype=np.int32)
                yield rows.append_column("cells", pa.ListArray.from_arrays(offsets, corners.astype(np.int64).ravel()))

    return cells


def joined(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``root`` (the smallest member of each node's group) after linking the nodes ``x`` with ``y``."""
    while True:
        apart = root[x] != root[y]
        if not apart.any():
            return root
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root = root[root]


def spanning_links(band: float, chunk_rows: int = 512):
    """Arrow cogroup function linking the near copies of two tiles, each to the smallest id of its group."""

    def kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = np.concatenate([left.column("id").to_numpy(), right.column("id").to_numpy()])
        nodes, index = np.unique(ids, return_inverse=True)
        root = np.arange(len(nodes))
        if left.num_rows and right.num_rows:
            a, b = (m / np.linalg.norm(m, axis=1)[:, None] for m in (vector_matrix(t.column("vec")) for t in (left, right)))
            for at in range(0, len(a), chunk_rows):
                rows, columns = np.nonzero(np.abs(a[at:at + chunk_rows] @ b.T - 1) <= band)
                root = joined(root, index[at + rows], index[len(a) + columns])
        moved = root != np.arange(len(nodes))
        return pa.table({"a": nodes[moved], "b": nodes[root[moved]]})

    return kernel

"""Near-duplicate groups by SimHash fingerprints and generalised pigeonhole search.

A fingerprint has 64 bits; texts that share most of their word shingles have fingerprints
that differ in few bits. To find all pairs within ``max_bits``, the bits are cut into parts
with a search radius for each part. If the radii sum to ``max_bits - parts + 1``, two linked
fingerprints lie within the radius in one part at least. Bits that go together share a part, and
each fingerprint gets the radii that promise the fewest candidates, by dynamic programming
on counts of the values that each part takes in the whole corpus.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import in_small_batches, text_blocks
from tessera.operators.components import connected_components
from tessera.session import checkpoint_dir

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the XXH64 hashes of a text's word shingles, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII blanks count
    if not words:
        return 0
    whole = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    span = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(whole[a:b - 1], SEED) for a, b in zip([0, *ends], ends[span - 1:], strict=False)], np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; a NULL text or one without words has fingerprint zero."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [fingerprint(text, shingle) for text in block.column("row_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(found, pa.int64())], ["row_key", "fingerprint"])

    rows = in_small_batches(docs).select(F.col(id_column).alias("row_key"), F.col(text_column).alias("row_text"))
    kind = rows.schema["row_key"].dataType.simpleString()
    return rows.mapInArrow(hash_texts, f"row_key {kind}, fingerprint bigint").withColumnRenamed("row_key", id_column)


def correlated_parts(prints: DataFrame, parts: int) -> list[list[int]]:
    """Deal the 64 bits into ``parts`` groups of equal size, correlated bits together."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((65, 64), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(values), 1 << 16):
                bits = bit_matrix(values[start:start + (1 << 16)]).astype(np.float32)
                total[:64] += np.rint(bits.T @ bits).astype(np.int64)
                total[64] += len(bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(65), pa.int32()), pa.array(list(total), pa.list_(pa.int64()))], ["bit", "counts"])

    sums = (prints.select("fingerprint").mapInArrow(products, "bit int, counts array<bigint>")
            .groupBy("bit").agg(*(F.sum(F.col("counts")[i]).alias(f"n{i}") for i in range(64))).orderBy("bit").collect())
    if not sums:
        return [list(range(i, 64, parts)) for i in range(parts)]
    counts = np.array([row[1:] for row in sums], np.float64)
    share = counts[:64] / np.maximum(counts[64], 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    together = np.abs(share - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(together, 0)
    free, groups = set(range(64)), []
    for i in range(parts):
        size = 64 // parts + (i < 64 % parts)
        rest = sorted(free)
        group = [rest[int(together[np.ix_(rest, rest)].sum(axis=1).argmax())]]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: together[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def bit_matrix(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def part_values(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """The bits of one part, read as a number."""
    return bit_matrix(values)[:, bits].astype(np.int64) @ (1 << np.arange(len(bits), dtype=np.int64))


class Radii:
    """Search radii of each fingerprint for each part, from counts of the parts' values."""

    def __init__(self, groups: list[list[int]], counts: list[np.ndarray], max_bits: int):
        self.groups, self.total = groups, max_bits - len(groups) + 1
        self.widest = max(min(2, max_bits), -(-(max_bits + 1) // len(groups)) - 1)  # the radii can always reach their sum
        self.masks = [[np.array([sum(1 << b for b in flip) for flip in itertools.combinations(range(len(g)), r)], np.int64)
                       for r in range(self.widest + 1)] for g in groups]
        # The cost of a radius: one for each value looked up and one for each fingerprint found there.
        self.costs = []
        for own, masks in zip(counts, self.masks, strict=True):
            found, costs = np.zeros(len(own)), [np.zeros(len(own))]
            for flips in masks:
                for flip in flips:
                    found += 1 + own[np.arange(len(own)) ^ flip]
                costs.append(found.copy())
            self.costs.append(costs)

    def choose(self, values: list[np.ndarray]) -> np.ndarray:
        """A radius for each fingerprint (row) and part (column); -1 leaves the part out."""
        rows, parts = len(values[0]), len(values)
        goal = self.total + parts  # each radius counts from zero here
        best = np.full((parts + 1, goal + 1, rows), np.inf)
        taken = np.zeros((parts + 1, goal + 1, rows), np.int8)
        best[0, 0] = 0
        for part, value in enumerate(values):
            for step, cost in enumerate(self.costs[part]):
                for reached in range(goal - step + 1):
                    total = best[part, reached] + cost[value]
                    better = total < best[part + 1, reached + step]
                    best[part + 1, reached + step][better] = total[better]
                    taken[part + 1, reached + step][better] = step
        radii, left = np.empty((rows, parts), np.int64), np.full(rows, goal)
        for part in range(parts, 0, -1):
            step = taken[part, left, np.arange(rows)]
            radii[:, part - 1] = step - 1
            left = left - step
        return radii


def fingerprint_links(prints: DataFrame, max_bits: int = 4, parts: int = 4) -> DataFrame:
    """(a, b) for all pairs of distinct fingerprints (``fingerprint``, no repeats) within ``max_bits`` bits.

    Parts have 64/``parts`` bits, 16 by default, so the counts that choose the radii are a
    table of fixed size. ``parts`` may be 4 to 8, and ``max_bits`` at least ``parts - 1``.
    """
    if not 4 <= parts <= min(8, max_bits + 1):
        raise ValueError("parts must be from 4 to 8, and max_bits at least parts - 1")
    groups = correlated_parts(prints, parts)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for part, bits in enumerate(groups):
                yield pa.RecordBatch.from_arrays(
                    [pa.array((part << 16) + part_values(own, bits)), batch.column(0)], ["place", "found"])

    index = prints.select("fingerprint").mapInArrow(values, "place bigint, found bigint")
    counts = [np.zeros(1 << len(bits)) for bits in groups]
    for row in index.groupBy("place").count().toArrow().to_pylist():  # at most parts * 65,536 rows
        counts[row["place"] >> 16][row["place"] & 0xFFFF] = row["count"]
    radii = Radii(groups, counts, max_bits)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 8192):
                own = batch.column(0).slice(start, 8192).to_numpy(zero_copy_only=False)
                found = [part_values(own, bits) for bits in groups]
                chosen = radii.choose(found)
                for part, value in enumerate(found):
                    for radius, flips in enumerate(radii.masks[part]):
                        rows = chosen[:, part] >= radius
                        for first in range(0, len(flips), 128):
                            some = flips[first:first + 128]
                            near = (value[rows][:, None] ^ some).ravel()
                            yield pa.RecordBatch.from_arrays(
                                [pa.array((part << 16) + near), pa.array(np.repeat(own[rows], len(some)))], ["place", "probe"])

    probed = prints.select("fingerprint").mapInArrow(probes, "place bigint, probe bigint")
    close = (F.col("found") < F.col("probe")) & (F.bit_count(F.col("found").bitwiseXOR(F.col("probe"))) <= max_bits)
    return (probed.join(index, (probed.place == index.place) & close)
            .select(F.col("found").alias("a"), F.col("probe").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, parts: int = 4,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits; a component is
    all that links reach, and is named by its smallest id. Texts that are NULL or have no word
    share fingerprint zero and are linked like any others. Equal fingerprints are searched
    once, so exact copies cost nothing extra. Repeated rows and NULL ids stay as rows; a
    component whose ids are all NULL has a NULL name.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_column, text_column).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(firsts, max_bits, parts)).withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("fingerprint", "root").join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")

"""Remove passages that an earlier document has too, by suffix trees over all documents.

Passages are found by windows of some consecutive words. A window is a repeat if an inner node of the
suffix tree of all texts lies as deep as the window is long. One tree over a corpus fits no memory, so
its suffixes are split by their first words into subtrees that are built apart.

Written out, every suffix would cost as many words as a window has. So windows travel in
pieces: of the suffixes that start in a window, the one whose first word comes first in a fixed order
is its anchor, and neighbouring windows with one anchor are sent as one piece of text. Equal windows have
equal anchors, and so they meet in one subtree. Very frequent words come last in that order. If a window has no others,
its one-word prefix would be in too many suffixes, and the prefix is all its words instead.

Documents are dealt to blocks. A block sends each different piece once to a subtree, with the smallest
id that has it, so a passage in very many documents gives one piece for each block. The subtree answers with
the smallest id for each window in it, piece by piece, and the block applies the answers to its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import in_small_batches, split_words

BLOCK_BYTES = 8 << 20  # of text in a block, and about as much in a subtree
SAMPLE, FREQUENT = 5_000, 100_000  # documents from which frequent words are told, and the most words told
NO_ID = np.iinfo(np.int64).max
MIX = np.uint64(0x9E3779B185EBCA87)


def word_code(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word)


@dataclass
class Pieces:
    """All windows of a block of texts, as pieces of text that hold neighbouring ones."""

    words: pa.Array
    owners: np.ndarray  # text of each word
    codes: np.ndarray  # of each word
    starts: np.ndarray  # first word of each piece
    windows: np.ndarray  # number in each piece
    kind: np.ndarray  # equal pieces have the same number; kinds are in the order in which they are sent
    first: np.ndarray  # a piece of each kind
    prefix: np.ndarray  # of each kind


def pieces_of(texts: pa.Array, window: int, frequent: np.ndarray) -> Pieces:
    """``frequent``: codes of very frequent words, in order."""
    words, owners = split_words(texts)
    coded = words.dictionary_encode()
    distinct = np.array([*map(word_code, coded.dictionary.cast(pa.binary()).to_pylist())], np.uint64)
    numbers = coded.indices.to_numpy(zero_copy_only=False)
    codes, n = distinct[numbers], max(len(numbers) - window + 1, 0)

    # The least rank in each window, from those of two overlapping spans; equal words: the first one.
    rank = ((distinct * MIX) >> np.uint64(33)) | (np.isin(distinct, frequent).astype(np.uint64) << np.uint64(31))
    least, span = (rank[numbers] << np.uint64(32)) | np.arange(len(numbers), dtype=np.uint64), 1
    while span < window and n:
        step = min(span, window - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step

    digest = np.zeros(n, np.uint64)
    for i in range(window if n else 0):
        digest *= MIX
        digest += codes[i:i + n]
    digest ^= digest >> np.uint64(29)
    least = least[:n]
    whole = least >> np.uint64(63) > 0  # only frequent words
    real = np.flatnonzero(owners[:n] == owners[window - 1:]) if n else np.zeros(0, np.int64)
    anchor = np.where(whole, np.arange(n, dtype=np.uint64), least & np.uint64(0xFFFFFFFF))[real]
    new = np.flatnonzero((np.diff(anchor.astype(np.int64), prepend=-1) != 0) | (np.diff(real, prepend=-2) != 1) | whole[real])
    starts, windows = real[new], np.diff(np.append(new, len(real)))

    # A piece is known by its first and last window and their distance.
    ends = digest[starts + windows - 1] if len(starts) else digest[:0]
    content = (digest[starts] * MIX ^ ends) * MIX + windows.astype(np.uint64)
    prefix = np.where(whole[starts], digest[starts], codes[anchor[new].astype(np.int64)])
    order = np.lexsort((content, prefix))
    fresh = np.diff(content[order], prepend=content[order][:1] + np.uint64(1)) != 0
    kind = np.zeros(len(starts), np.int64)
    kind[order] = np.cumsum(fresh) - 1
    first = order[fresh]
    return Pieces(words, owners, codes, starts, windows, kind, first, prefix[first])


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length says."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def pack(numbers: np.ndarray) -> bytes:
    """Compressed, byte by byte of all numbers, as their high bytes are mostly alike."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T).tobytes(), 1)


def unpack(data: bytes, kind: str) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_words(codes: np.ndarray) -> tuple[bytes, bytes]:
    """Each word as its place among the words by frequency, and those words: few bits for frequent ones."""
    distinct, numbers, counts = np.unique(codes, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    places = np.empty(len(order), np.uint32)
    places[order] = np.arange(len(order))
    return pack(places[numbers]), distinct[order].astype(np.uint32).tobytes()


def nodes_at(words: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes, nodes): those under an inner node of the suffix tree that is ``depth`` words deep, and its number.

    The tree is built from the root down, one word at a time, and only where two suffixes still agree.
    """
    live, node = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    for at in range(depth):
        branch = (node << np.uint64(32)) | words[starts[live] + at]
        order = np.argsort(branch)
        branch = branch[order]
        new = np.concatenate([[True], branch[1:] != branch[:-1]])[:len(branch)]
        shared = ~(new & np.append(new[1:], True)[:len(branch)])
        live, node = live[order[shared]], np.cumsum(new[shared]).astype(np.uint64)
    return live, node.astype(np.int64)


def without_repeated_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id") -> DataFrame:
    """(id, n_words, n_removed, kept_text) of every row of ``docs``, without passages of smaller ids.

    A word goes if it lies in a window of ``window`` words that also starts in a row with a smaller id, whatever is
    removed there. So of a repeated passage the words in the row with the smallest id stay. Ids are integers; rows
    without one count as the largest. Words are runs of anything but ASCII white space and stay as they
    are, joined by single spaces; a NULL text has none. Rows with the same id don't affect each other. Words are compared
    by hashes of 32 bits each.
    """
    spark = docs.sparkSession
    texts = in_small_batches(docs).select(F.col(id_column).cast("bigint").alias("row_id"), F.coalesce("text", F.lit("")).alias("row_text"))
    size = texts.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("row_text")), F.lit(0)).alias("bytes")).first()
    blocks = max(size.bytes // BLOCK_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    # This only balances the subtrees; any list gives the same result.
    sample = texts.sample(min(1.0, SAMPLE / max(size.rows, 1)), 1) if size.rows > SAMPLE else texts
    counts = sample.select(F.explode(F.split("row_text", r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''").groupBy("word").count().orderBy(F.desc("count")).limit(FREQUENT).collect()
    usual = sum(r["count"] for r in counts) / (4 * blocks)
    frequent = spark.sparkContext.broadcast(np.array(sorted(word_code(r.word.encode()) for r in counts if r["count"] > max(usual, 10)), np.uint64))

    dealt = texts.withColumn("block", F.pmod(F.xxhash64("row_id"), F.lit(blocks))).repartition(blocks, "block")

    def column(table: pa.Table, name: str) -> pa.Array:
        found = table[name].combine_chunks()
        return pa.concat_arrays(found.chunks) if isinstance(found, pa.ChunkedArray) else found

    def row_ids(table: pa.Table) -> np.ndarray:
        return pc.fill_null(column(table, "row_id"), NO_ID).to_numpy(zero_copy_only=False)

    def cut(table: pa.Table) -> tuple[Pieces, np.ndarray, np.ndarray]:
        """Pieces of a block, the smallest id with each kind, and the subtree that it belongs to."""
        found = pieces_of(column(table, "row_text"), window, frequent.value)
        smallest = np.full(len(found.first), NO_ID)
        np.minimum.at(smallest, found.kind, row_ids(table)[found.owners[found.starts]] if len(found.starts) else smallest[:0])
        return found, smallest, (found.prefix * MIX >> np.uint64(20)).astype(np.int64) % blocks

    def send(table: pa.Table) -> pa.Table:
        found, smallest, subtree = cut(table)
        order = np.argsort(subtree, kind="stable")
        out = []
        for own in np.split(order, np.flatnonzero(np.diff(subtree[order])) + 1) if len(order) else []:
            first = found.first[own]
            words = found.codes[runs(found.starts[first], found.windows[first] + window - 1)]
            out.append((int(subtree[own[0]]), table["block"][0].as_py(), pack(smallest[own]), pack(found.windows[first].astype(np.uint32)), *pack_words(words)))
        return pa.table({name: pa.array(values, kind) for name, kind, values in zip(
            ("subtree", "block", "ids", "windows", "words", "distinct"), (pa.int64(), pa.int64(), *[pa.binary()] * 4), zip(*out, strict=True) if out else [[]] * 6, strict=True)})

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        ids, counts, words = ([unpack(x, kind) for x in table[name].to_pylist()] for name, kind in (("ids", "<i8"), ("windows", "<u4"), ("words", "<u4")))
        counts = [c.astype(np.int64) for c in counts]
        own = np.concatenate([np.repeat(i, c) for i, c in zip(ids, counts, strict=True)])
        lengths = np.concatenate(counts)
        places = np.cumsum(lengths + window - 1) - lengths - window + 1
        words = [np.frombuffer(x, "<u4")[w] for w, x in zip(words, table["distinct"].to_pylist(), strict=True)]
        live, node = nodes_at(np.concatenate(words), runs(places, lengths), window)
        smallest = np.full(int(node.max(initial=0)) + 1, NO_ID)
        np.minimum.at(smallest, node, own[live])
        less = np.zeros(len(own), np.int64)
        less[live] = own[live] - smallest[node]
        out = [(block, int(table["subtree"][0].as_py()), pack(part)) for block, part in zip(
            table["block"].to_pylist(), np.split(less, np.cumsum([c.sum() for c in counts])[:-1]), strict=True) if part.any()]
        return pa.table({"block": pa.array([x[0] for x in out], pa.int64()), "subtree": pa.array([x[1] for x in out], pa.int64()),
                         "less": pa.array([x[2] for x in out], pa.binary())})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        found, smallest, subtree = cut(table)
        ids = row_ids(table)
        # The smallest id of each window of each kind: that in the block, less what the subtree says.
        counts = found.windows[found.first]
        begin = np.cumsum(counts) - counts
        earliest = np.repeat(smallest, counts)
        order = np.argsort(subtree, kind="stable")
        bounds = np.searchsorted(subtree[order], np.arange(blocks + 1))
        for number, less in zip(answers["subtree"].to_pylist(), answers["less"].to_pylist(), strict=True):
            own = order[bounds[number]:bounds[number + 1]]
            earliest[runs(begin[own], counts[own])] -= unpack(less, "<i8")
        places = runs(found.starts, found.windows)
        repeated = earliest[runs(begin[found.kind], found.windows)] < ids[found.owners[places]]
        covered = np.zeros(len(found.codes) + 1, np.int64)
        np.add.at(covered, places[repeated], 1)
        np.add.at(covered, places[repeated] + window, -1)
        kept = np.cumsum(covered[:-1]) == 0
        rows = table.num_rows
        left = np.bincount(found.owners[kept], minlength=rows)
        n_words = np.bincount(found.owners, minlength=rows)
        parts = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(left)]).astype(np.int32)), found.words.filter(pa.array(kept)))
        return pa.table({"row_id": column(table, "row_id"), "n_words": n_words, "n_removed": n_words - left, "kept_text": pc.binary_join(parts, " ")})

    sent = dealt.groupBy("block").applyInArrow(send, "subtree bigint, block bigint, ids binary, windows binary, words binary, distinct binary")
    answers = sent.groupBy("subtree").applyInArrow(build, "block bigint, subtree bigint, less binary")
    result = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, "row_id bigint, n_words bigint, n_removed bigint, kept_text string")
    return result.withColumnRenamed("row_id", id_column)

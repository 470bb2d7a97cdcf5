"""Pack token ids of documents into sequences of one length, with little padding.

Documents longer than a sequence are split without loss. Pieces then go, the longest first,
to the sequence with the least room that still holds them (best fit decreasing). A segment
tree over the room left finds that sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import PIECES, int_lists, ship_file
from tessera.llm.words import in_small_batches


@functools.lru_cache(maxsize=2)
def worker_encoding(file_name: str) -> tiktoken.Encoding:
    """The encoder of a Python worker, built once from the rank file that Spark shipped."""
    with open(SparkFiles.get(file_name), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(file_name, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def token_ids(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, token_ids) of every text, by the vocabulary of a .tiktoken rank file; a NULL text has no tokens."""
    name = ship_file(docs.sparkSession, ranks_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = worker_encoding(name)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                ids = [np.array(encoding.encode_ordinary(text or ""), np.int32) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), int_lists(ids)], ["row_key", "token_ids"])

    rows = in_small_batches(docs).select(F.col(id_column).alias("row_key"), F.col(text_column).alias("row_text"))
    kind = rows.schema["row_key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"row_key {kind}, token_ids array<int>").withColumnRenamed("row_key", id_column)


class RoomTree:
    """Open sequences by the room they have left, from 1 to ``capacity`` tokens."""

    def __init__(self, capacity: int):
        self.size = 1 << (capacity + 1).bit_length()
        self.filled = bytearray(2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        if not self.open[room]:
            node = self.size + room
            while node and not self.filled[node]:
                self.filled[node] = 1
                node >>= 1
        self.open[room].append(sequence)

    def take(self, need: int) -> tuple[int, int] | None:
        """(room, sequence) with the least room of at least ``need``, which is then no longer open."""
        node = self.size + need
        while not self.filled[node]:
            while node & 1:  # a right child: what follows is right of its parent
                node >>= 1
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last node of this level
                return None
            while not self.filled[node] and node & 1 == 0:
                node >>= 1
        while node < self.size:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.size
        sequence = self.open[room].pop()
        if not self.open[room]:
            while node:
                self.filled[node] = 0
                node >>= 1
                if node and (self.filled[2 * node] or self.filled[2 * node + 1]):
                    break
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Deal pieces (by number) to sequences of ``capacity`` tokens."""
    tree, sequences = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        room, sequence = found if found else (capacity, len(sequences))
        if not found:
            sequences.append([])
        sequences[sequence].append(piece)
        if room > length:
            tree.add(room - length, sequence)
    return sequences


@dataclass
class Pieces:
    """Parts of documents that wait to be packed."""

    documents: list = field(default_factory=list)
    starts: list[int] = field(default_factory=list)
    tokens: list[np.ndarray] = field(default_factory=list)
    total: int = 0

    def add(self, document: object, ids: np.ndarray, capacity: int) -> None:
        for start in range(0, len(ids), capacity):
            self.documents.append(document)
            self.starts.append(start)
            self.tokens.append(ids[start:start + capacity])
        self.total += len(ids)


def pack_tokens(documents: DataFrame, sequence_length: int = 2048, padding_id: int = 0, block_tokens: int = 8_000_000,
                id_column: str = "doc_id", tokens_column: str = "token_ids") -> DataFrame:
    """Pack documents (id, array<int>) into rows of ``sequence_length`` token ids.

    Each row has ``token_ids`` (binary: little-endian 32-bit integers, one row of the id matrix, padded with
    ``padding_id``), ``n_tokens`` (without padding), ``segment_ends`` (cumulative segment lengths, from 0),
    ``position_resets`` (where position ids start again from 0: at each segment and at the padding),
    and for each segment its document in ``segment_ids`` and its first token's place there in ``segment_starts``.
    Every token is in exactly one row. Blocks of about ``block_tokens`` tokens are packed on their
    own, so a task's memory is bounded and only the last sequences of each block have gaps. NULL or empty
    documents have no segment. Repeated and NULL ids stay. There is no shuffle.
    """
    id_kind = documents.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = None

        def packed(pieces: Pieces) -> Iterator[pa.RecordBatch]:
            sequences = best_fit_decreasing(np.array([len(t) for t in pieces.tokens], np.int64), sequence_length)
            for start in range(0, len(sequences), 512):
                part = sequences[start:start + 512]
                matrix = np.full((len(part), sequence_length), padding_id, "<i4")
                ends = []
                for row, members in zip(matrix, part, strict=True):
                    ids = np.concatenate([pieces.tokens[i] for i in members])
                    row[:len(ids)] = ids
                    ends.append(np.cumsum([0, *(len(pieces.tokens[i]) for i in members)], dtype=np.int32))
                resets = [e if e[-1] < sequence_length else e[:-1] for e in ends]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row.tobytes() for row in matrix], pa.binary()), pa.array([int(e[-1]) for e in ends], pa.int32()),
                    pa.array(ends, pa.list_(pa.int32())), pa.array(resets, pa.list_(pa.int32())),
                    pa.array([[pieces.documents[i] for i in members] for members in part], pa.list_(id_type)),
                    pa.array([[pieces.starts[i] for i in members] for members in part], pa.list_(pa.int32())),
                ], ["token_ids", "n_tokens", "segment_ends", "position_resets", "segment_ids", "segment_starts"])

        waiting = Pieces()
        for batch in batches:
            id_type = batch.column(0).type
            lists = batch.column(1)
            flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            for row, document in enumerate(batch.column(0).to_pylist()):
                if lists[row].is_valid:
                    waiting.add(document, flat[ends[row]:ends[row + 1]], sequence_length)
                if waiting.total >= block_tokens:
                    yield from packed(waiting)
                    waiting = Pieces()
        if waiting.total:
            yield from packed(waiting)

    return documents.select(id_column, tokens_column).mapInArrow(
        pack, "token_ids binary, n_tokens int, segment_ends array<int>, position_resets array<int>, "
              f"segment_ids array<{id_kind}>, segment_starts array<int>")

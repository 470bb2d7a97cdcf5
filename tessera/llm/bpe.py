"""Byte-level BPE encoding by backtracking over longest matches, and decoding.

The merges of a BPE vocabulary fix one token sequence per piece of text. Instead of
replaying merges, the encoder walks left to right: an Aho-Corasick automaton names the
longest token that starts at each position, and a token is kept only if the pair it forms
with its left neighbour is one that merging would leave apart. If no token fits, the walk
goes back one token and marks the position as dead, so each position is left at most once
and the time grows with the length of the piece, also for pieces of many megabytes.

Decoding gathers bytes from one blob of all tokens through a table of offsets.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import in_small_batches

# The split pattern of the byte-level pre-tokenizer.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters and numbers that came after Unicode 16. The vocabulary's own tokenizer takes them for symbols.
NEWER = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1"
    r"\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
NEWER_CHARACTER = regex.compile(f"[{NEWER}]")
# A single space between two visible characters always starts a new piece.
LONE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
BLANK_PAIR = regex.compile(r"\s\s|^\s|\s$")
# Encoded chunks that a Python worker remembers: about 60 MB. Longer chunks are not kept.
CACHED_CHUNKS, CACHED_LENGTH = 300_000, 64


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class BacktrackingBpe:
    """Encodes and decodes with the vocabulary, merges and added tokens of a tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        byte_of = {letter: chr(b) for b, letter in enumerate(byte_letters())}
        vocabulary = parsed["model"]["vocab"]
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        # Pieces are handled as Latin-1 strings: one character per byte.
        self.ids = {"".join(byte_of[c] for c in token): i for token, i in vocabulary.items()
                    if token not in added}
        self.texts = {i: token for token, i in self.ids.items()}
        self.lengths = {i: len(token) for i, token in self.texts.items()}
        self.merged, self.parts, self.rank = {}, {}, {}
        for rank, pair in enumerate(parsed["model"]["merges"]):
            left, right = ("".join(byte_of[c] for c in part)
                           for part in (pair.split(" ") if isinstance(pair, str) else pair))
            a, b, whole = self.ids[left], self.ids[right], self.ids[left + right]
            self.merged[a, b] = rank
            if whole not in self.parts:
                self.parts[whole], self.rank[whole] = (a, b), rank
        self.automaton = ahocorasick.Automaton()
        # Early merges first: the automaton looks up common letters faster in this order.
        for i in [*self.parts, *(i for token, i in self.ids.items() if len(token) == 1)]:
            self.automaton.add_word(self.texts[i], i)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int | None] = {}
        self.pieces = regex.compile(PIECES)
        self.added = added
        self.added_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        size = max([*self.texts, *added.values()]) + 1
        stored = [self.texts.get(i, "").encode("latin-1") for i in range(size)]
        for token, i in added.items():
            stored[i] = token.encode()
        self.blob = np.frombuffer(b"".join(stored), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in stored])]).astype(np.int64)
        self.chunks = EncodedChunks(self.encode_chunk)

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side as they are.

        Undoes the merges of both tokens, latest first. If two tokens that then touch could
        have merged before the merges that are already undone, the pair cannot stand.
        """
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        rank, parts, merged = self.rank, self.parts, self.merged
        a, b, limit, answer = left, right, len(merged), True
        while True:
            if merged.get((a, b), limit) < limit:
                answer = False
                break
            ra, rb = rank.get(a, -1), rank.get(b, -1)
            if ra < 0 and rb < 0:
                break
            # Of equal merges the left one comes first, so undoing starts at the right.
            if ra > rb:
                a, limit = parts[a][1], ra
            else:
                b, limit = parts[b][0], rb + 1
        if len(self.compatible) >= CACHED_CHUNKS:
            self.compatible.clear()
        self.compatible[left, right] = answer
        return answer

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            text = self.texts[token]
            self.shorter[token] = next(
                (i for n in range(len(text) - 1, 0, -1)
                 if (i := self.ids.get(text[:n])) is not None and (n == 1 or i in self.parts)), None)
        return self.shorter[token]

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, given as one character per byte."""
        size, at = len(piece), 0
        dead = bytearray(size + 1)
        found: list[int] = []
        lengths, compatible, longest = self.lengths, self.compatible, self.automaton.iter_long
        token = next(longest(piece))[1]
        while True:
            end = at + lengths[token]
            fits = not dead[end]
            if fits and found:
                fits = compatible.get((found[-1], token))
                if fits is None:
                    fits = self._fits(found[-1], token)
            if fits:
                found.append(token)
                if end == size:
                    return found
                # Every byte is a token, so the first match starts where the search does.
                at, token = end, next(longest(piece, end))[1]
                continue
            token = self._next_shorter(token)
            while token is None:  # no token fits here: give up this position and the token before
                dead[at] = 1
                token = found.pop()
                at -= lengths[token]
                token = self._next_shorter(token)

    def encode_chunk(self, chunk: str) -> list[int]:
        """Token ids of text without added tokens."""
        if chunk.isascii() and (chunk.isalpha() or chunk[:1] == " " and chunk[1:].isalpha()):
            return self.encode_piece(chunk)  # plain words are one piece each
        ids: list[int] = []
        pieces = self.pieces.findall(chunk)
        if not chunk.isascii() and NEWER_CHARACTER.search(chunk):
            pieces = [chunk[m.start():m.end()] for m in self.pieces.finditer(NEWER_CHARACTER.sub("\u00A7", chunk))]
        for piece in pieces:
            ids += self.encode_piece(piece.encode().decode("latin-1"))
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the strings of added tokens become those tokens."""
        if self.added_pattern is None or not self.added_pattern.search(text):
            return np.frombuffer(self.chunks.encode(text), np.int32)
        return np.frombuffer(b"".join(
            np.int32(self.added[part]).tobytes() if part in self.added else self.chunks.encode(part)
            for part in self.added_pattern.split(text)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        starts, sizes = self.offsets[ids], self.offsets[np.asarray(ids) + 1] - self.offsets[ids]
        total = int(sizes.sum())
        shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return self.blob[shift + np.arange(total)].tobytes().decode("utf-8", "replace")


class EncodedChunks(dict):
    """Remembers the token ids, as bytes of 32-bit integers, of text chunks that follow a space."""

    def __init__(self, encode_chunk: Callable[[str], list[int]]):
        super().__init__()
        self.encode_chunk = encode_chunk

    def __missing__(self, chunk: str) -> bytes:
        got = np.array(self.encode_chunk(" " + chunk), np.int32).tobytes()
        if len(chunk) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = got
        return got

    def encode(self, text: str) -> bytes:
        """Encode chunk by chunk: a lone space always starts a new piece."""
        if not text:
            return b""
        first, *rest = LONE_SPACE.split(text) if BLANK_PAIR.search(text) else text.split(" ")
        head = np.array(self.encode_chunk(first), np.int32).tobytes()
        return head + b"".join(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def worker_bpe(file_name: str) -> BacktrackingBpe:
    """The encoder of a Python worker, built once from the file that Spark shipped."""
    with open(SparkFiles.get(file_name), encoding="utf-8") as f:
        return BacktrackingBpe(f.read())


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors and return the name they know it by."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def int_lists(lists: list[np.ndarray]) -> pa.ListArray:
    """An Arrow list column from arrays of 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*lists, np.empty(0, np.int32)])))


def encode_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Encode and decode every text with the vocabulary of ``tokenizer_file``.

    Returns the id column, ``token_ids`` (array<int>) and ``decoded`` (string). A NULL or
    empty text has no tokens and decodes to an empty text. Repeated rows and NULL ids stay
    as they are; other columns of ``docs`` are left out. There is no shuffle.
    """
    name = ship_file(docs.sparkSession, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(name)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = [bpe.encode(text or "") for text in part.column(1).to_pylist()]
                texts = [bpe.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), int_lists(ids), pa.array(texts, pa.string())],
                    ["row_key", "token_ids", "decoded"])

    rows = in_small_batches(docs).select(F.col(id_column).alias("row_key"), F.col(text_column).alias("row_text"))
    kind = rows.schema["row_key"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"row_key {kind}, token_ids array<int>, decoded string")
            .withColumnRenamed("row_key", id_column))

"""Quality rules for documents: word rules and divergence from the languages of the corpus.

Each language of the corpus has two reference histograms, over all of its texts: the share of
each character class and the share of each common word. A document's own histograms are
compared with them by Jensen-Shannon distance (0: the same, 1: nothing in common). A document
that is long enough to judge and far from every language is rejected.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import in_small_batches, split_words, text_blocks

# Character classes, each with the Unicode categories (by first letters) that belong to it;
# SYMBOLS go before these, and all other characters are the last class.
CLASSES = {"symbols": (), "lower": ("Ll",), "upper": ("Lu",), "other letters": ("L", "M"), "digits": ("N",),
           "punctuation": ("P",), "blanks": ("Z",), "rest": ("",)}
SYMBOLS = "#*$%&|<>"
# A word is common if it makes up this share of a language's words.
COMMON_SHARE = 0.005


@functools.lru_cache(maxsize=1)
def class_of_character() -> np.ndarray:
    """The number of the class of every code point."""
    of_category = {c: next(i for i, starts in enumerate(CLASSES.values()) if c.startswith(starts))
                   for c in {unicodedata.category(chr(i)) for i in range(0x110000)}}
    table = np.array([of_category[unicodedata.category(chr(i))] for i in range(0x110000)], np.uint8)
    table[[ord(c) for c in "\t\n\v\f\r"]] = list(CLASSES).index("blanks")
    table[[ord(c) for c in SYMBOLS]] = 0
    return table


def class_counts(texts: pa.Array) -> np.ndarray:
    """Characters of each class in each text."""
    found = class_of_character()[np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)]
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    return np.stack([np.bincount(found[start:end], minlength=len(CLASSES))
                     for start, end in zip([0, *ends[:-1]], ends, strict=True)])


def common_word_candidates(docs: DataFrame) -> DataFrame:
    """(word) for every word that makes up ``COMMON_SHARE`` of some language, and few others.

    Each block of texts names the words with half that share of its words in a language, and how many words it has.
    What it leaves out is less than half the share, so a common word is named for at least the other half.
    At most 2 / ``COMMON_SHARE`` words of a language can be, however many languages and blocks there are.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            langs = block.column(0).to_numpy(zero_copy_only=False)
            words, owners = split_words(pc.utf8_lower(block.column("row_text")))
            for lang in dict.fromkeys(langs):
                own = words.filter(pa.array(langs[owners] == lang))
                counts = pc.value_counts(own)
                named = counts.filter(pc.greater_equal(counts.field(1), COMMON_SHARE / 2 * len(own)))
                found = [*named.field(0).to_pylist(), None], [*named.field(1).to_pylist(), len(own)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found[0]), pa.string()), pa.array(found[0], pa.string()),
                                                  pa.array(found[1], pa.int64())], ["lang", "word", "n"])

    named = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.col("text").alias("row_text"))
             .mapInArrow(find, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    whole = F.max(F.when(F.col("word").isNull(), F.col("n"))).over(Window.partitionBy("lang"))
    return named.withColumn("whole", whole).where(F.col("word").isNotNull() & (F.col("n") >= COMMON_SHARE / 2 * F.col("whole"))).select("word").distinct()


class References:
    """Character-class and common-word shares of each language."""

    def __init__(self, languages: list[str], words: list[str], classes: np.ndarray, common: np.ndarray):
        self.languages, self.words = languages, words
        self.classes, self.common = classes, common

    def distances(self, classes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance of each text's histograms to those of each language."""
        return js_distance(classes, self.classes), js_distance(common, self.common)


def js_distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, with base-2 logarithms, of each row to each reference."""
    p = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))[:, None, :]
    q = (references / np.maximum(references.sum(axis=1, keepdims=True), 1))[None]
    m = (p + q) / 2

    def entropy(x: np.ndarray) -> np.ndarray:
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(axis=2)

    return np.sqrt(np.clip(entropy(m) - (entropy(p) + entropy(q)) / 2, 0, 1))


def word_histogram(words: pa.Array, owners: np.ndarray, rows: int, common: pa.Array) -> np.ndarray:
    """How often each text has each common word; the last column counts all its other words."""
    place = pc.fill_null(pc.index_in(words, common), len(common)).to_numpy(zero_copy_only=False)
    width = len(common) + 1
    return np.bincount(owners * width + place, minlength=rows * width).reshape(rows, width)


def language_references(docs: DataFrame) -> References:
    """Reference histograms of every language, from all texts that name one.

    The common words are a bounded list for each language (see ``common_word_candidates``), and the
    driver gets one number for each of them that a language has.
    """
    words = sorted(row.word for row in common_word_candidates(docs).collect())
    common = pa.array(words, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in text_blocks(batches):
            langs = block.column(0).to_numpy(zero_copy_only=False)
            found, owners = split_words(pc.utf8_lower(block.column("row_text")))
            both = np.concatenate([class_counts(block.column("row_text")),
                                   word_histogram(found, owners, block.num_rows, common)], axis=1)
            for lang in dict.fromkeys(langs):
                totals[lang] = totals.get(lang, 0) + both[langs == lang].sum(axis=0)
        for lang, numbers in totals.items():
            places = np.flatnonzero(numbers)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(places), pa.string()), pa.array(places), pa.array(numbers[places])],
                                             ["lang", "place", "n"])

    width = len(CLASSES) + len(words) + 1
    found = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.col("text").alias("row_text"))
             .mapInArrow(count, "lang string, place bigint, n bigint").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(found["lang"]))
    totals = np.zeros((len(languages), width))
    totals[np.searchsorted(languages, found["lang"]).astype(int), found["place"].astype(int)] = found["n"]
    split = len(CLASSES)
    shares = totals[:, split:] / np.maximum(totals[:, split:].sum(axis=1, keepdims=True), 1)
    kept = np.flatnonzero((shares[:, :-1] >= COMMON_SHARE).any(axis=0)) if languages else np.empty(0, np.int64)
    common_counts = totals[:, split:][:, kept]
    rest = totals[:, split:].sum(axis=1, keepdims=True) - common_counts.sum(axis=1, keepdims=True)
    return References(languages, [words[i] for i in kept], totals[:, :split],
                      np.concatenate([common_counts, rest], axis=1))


def repeated_window_words(words: pa.Array, owners: np.ndarray, rows: int, window: int = 5) -> np.ndarray:
    """Words of each text that lie in a ``window``-word sequence which the text has twice or more."""
    size = len(words)
    if size < window:
        return np.zeros(rows, np.int64)

    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.flatnonzero(owners[:size - window + 1] == owners[window - 1:])
    # Most windows are unique, which a hash of each shows.
    hashes = owners[starts].astype(np.uint64)
    for step in range(window):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[starts + step].astype(np.uint64)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    starts = starts[order[np.union1d(same, same + 1)]]
    # The rest are numbered exactly: those that start alike and go on alike get the same number.
    _, run = np.unique(owners[starts], return_inverse=True)
    for step in range(window):
        _, run = np.unique(run * (codes.max() + 1) + codes[starts + step], return_inverse=True)
    at = starts[np.bincount(run)[run] > 1] if len(starts) else starts
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + window, -1)
    return np.bincount(owners[np.cumsum(edges[:-1]) > 0], minlength=rows)


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def judge_quality(docs: DataFrame, references: References | None = None, min_words: int = 40,
                  max_class_distance: float = 0.32, max_word_distance: float = 0.45,
                  keep: list[str] | None = None) -> DataFrame:
    """Add word counts and verdicts to ``docs`` (text, lang and any other columns).

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under ten words, or over a fifth of them in repeated five-word windows),
    ``class_distance`` and ``word_distance`` (to the nearest language) and ``kept``. A text of
    fewer than ``min_words`` words is not judged by its distances, and neither is any text if
    no row names a language. A NULL text counts as one without words and fails. References
    default to those of ``docs`` itself. Rows are never merged. ``keep`` names the columns to return besides.
    """
    known = references or language_references(in_small_batches(docs))
    kept = docs.columns if keep is None else keep

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = pa.array(known.words, pa.string())
        for block in text_blocks(batches):
            rows, texts = block.num_rows, pc.fill_null(block.column("row_text"), "")
            words, owners = split_words(texts)
            n_words = np.bincount(owners, minlength=rows)
            lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
            word_chars = np.bincount(owners, lengths, minlength=rows).astype(np.int64)
            repeated = repeated_window_words(words, owners, rows)
            lines = np.array([duplicate_lines(t) for t in texts.to_pylist()], np.int64)
            classes = class_counts(texts)
            failed = (n_words < 10) | (100 * repeated > 20 * n_words)
            near = [np.zeros(rows), np.zeros(rows)]
            if known.languages:
                histogram = word_histogram(pc.utf8_lower(words), owners, rows, common)
                near = [d.min(axis=1) for d in known.distances(classes, histogram)]
            odd = (n_words >= min_words) & ((near[0] > max_class_distance) | (near[1] > max_word_distance))
            found = [n_words, word_chars, classes[:, 0], lines,
                     repeated, failed, *near, ~failed & ~odd]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(i) for i in range(block.num_columns - 1)), *map(pa.array, found)],
                [*block.schema.names[:-1], *(f"a{i}" for i in range(len(found)))])

    added = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
             "n_repeat_words": "bigint", "base_failed": "boolean", "class_distance": "double",
             "word_distance": "double", "kept": "boolean"}
    rows = in_small_batches(docs).select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(kept)), F.col("text").alias("row_text"))
    schema = [f"c{i} {rows.schema[f'c{i}'].dataType.simpleString()}" for i in range(len(kept))]
    out = rows.mapInArrow(judge, ", ".join([*schema, *(f"a{i} {kind}" for i, kind in enumerate(added.values()))]))
    return out.toDF(*kept, *added)

"""Find benchmark items in documents, also with small edits.

An item may differ from its copy by an error budget of edits. Cut into one piece more than the
budget allows edits, at least one piece of every such copy is untouched, so exact hits of
the pieces lead to all copies. An Aho-Corasick automaton finds the hits of all pieces in one pass
over each text, and Myers' bit-parallel algorithm measures the edit distance around them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import in_small_batches, text_blocks

MATCHES = "array<struct<item_id: {kind}, distance: int, start: int, end: int>>"


def normalised(text: str | None) -> str:
    """Lower case, with single spaces for all white space."""
    return " ".join((text or "").lower().split())


def closest_end(pattern: str, text: str) -> tuple[int, int]:
    """(edit distance, end) of the place in ``text`` that is closest to ``pattern``; of equals, the first."""
    size = len(pattern)
    last, full = 1 << (size - 1), (1 << size) - 1
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    up, down, score = full, 0, size
    best = (size, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal
        plus = (down | ~(across | up)) & full
        minus = up & across
        score += bool(plus & last) - bool(minus & last)
        if score < best[0]:
            best = (score, end)
        vertical = equal | down
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up = minus | (~(vertical | plus) & full)
        down = plus & vertical
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end of this part of ``text``."""
    return not any(text[max(at - 1, 0):at].isalnum() and text[at:at + 1].isalnum() for at in (start, end))


class BenchmarkIndex:
    """The pieces of all items, and the verified matches that they lead to."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float, min_chars: int):
        self.min_chars = min_chars
        self.items = [(item, text, int(len(text) * error_rate)) for item, text in items]
        owners = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                owners[text[start:end]].append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, found in owners.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[object, int, int, int]]:
        """(item, distance, start, end) of the closest copy of each item within its budget."""
        if not self.items or not text:
            return []
        begins = defaultdict(set)
        for end, found in self.automaton.iter(text):
            for number, offset in found:
                begins[number].add(end + 1 - offset)
        out = []
        for number, starts in sorted(begins.items()):
            item, pattern, budget = self.items[number]
            if len(pattern) < self.min_chars:
                whole = [s for s in starts if text.startswith(pattern, s) and stands_alone(text, s, s + len(pattern))]
                out += [(item, 0, min(whole), min(whole) + len(pattern))] if whole else []
                continue
            exact = text.find(pattern)
            if exact >= 0:
                out.append((item, 0, exact, exact + len(pattern)))
                continue
            windows: list[list[int]] = []
            for start in sorted(starts):
                low, high = max(0, start - budget), start + len(pattern) + budget
                if windows and low <= windows[-1][1]:
                    windows[-1][1] = high
                else:
                    windows.append([low, high])
            distance, end = min((d, low + e) for low, high in windows
                                for d, e in [closest_end(pattern, text[low:high])])
            if distance <= budget:
                before = text[max(0, end - len(pattern) - budget):end]
                out.append((item, distance, end - closest_end(pattern[::-1], before[::-1])[1], end))
        return out


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 20,
                         max_benchmark_mb: int = 256, keep: list[str] | None = None) -> DataFrame:
    """Add ``benchmark_matches`` to ``docs`` (text and any other columns): the items that each text holds.

    ``benchmark`` has item_id and text. An item matches where at most ``error_rate`` of its
    characters need edits; letter case and the kind of white space do not count. ``start`` and
    ``end`` are positions in the text with single spaces. Items under ``min_chars`` characters must occur
    without edits and as whole words; empty ones and NULL texts match nothing. Repeated items count once. Every
    executor gets the whole benchmark, so one of over ``max_benchmark_mb`` is refused; pass it in parts.
    ``keep`` names the columns to return besides the matches. There is no shuffle.
    """
    usable = benchmark.where("text IS NOT NULL").select("item_id", "text")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_mb << 20:
        raise ValueError(f"the benchmark has {size >> 20} MB of text; pass parts of at most {max_benchmark_mb} MB")
    items = {(row.item_id, normalised(row.text)): None for row in usable.collect()}
    sent = docs.sparkSession.sparkContext.broadcast([x for x in items if x[1]])
    kept = docs.columns if keep is None else keep
    kind = benchmark.schema["item_id"].dataType.simpleString()
    rows = in_small_batches(docs).select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(kept)), F.col("text").alias("row_text"))
    schema = [f"c{i} {rows.schema[f'c{i}'].dataType.simpleString()}" for i in range(len(kept))]
    item_type = usable.select("item_id").limit(0).toArrow().schema.field(0).type
    match_type = pa.list_(pa.struct([("item_id", item_type), ("distance", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(sent.value, error_rate, min_chars)
        for block in text_blocks(batches):
            found = [[dict(zip(("item_id", "distance", "start", "end"), match, strict=True)) for match in index.matches(normalised(text))]
                     for text in block.column("row_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(i) for i in range(len(kept))), pa.array(found, match_type)],
                [*block.schema.names[:-1], "benchmark_matches"])

    out = rows.mapInArrow(search, ", ".join([*schema, f"benchmark_matches {MATCHES.format(kind=kind)}"]))
    return out.toDF(*kept, "benchmark_matches")

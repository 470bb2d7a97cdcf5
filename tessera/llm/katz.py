"""Score texts with a Katz backoff language model of word n-grams.

Seen n-grams have Good-Turing discounted counts, with discounts of their own for each length. What
that leaves over for each history goes to the words not seen after it, in proportion to their
probability after the history without its first word. So the model backs off from length to length,
and the probabilities after each history sum to one:

    P(word | history) = discount(c) * c(history, word) / c(history)   if the n-gram was seen
                      = weight(history) * P(word | shorter history)    otherwise

Single words have smoothed frequencies, in which all words never seen share one count. Every word
is known by a hash of its own and keeps all its counts, however rare it is.

A history and all longer ones that end like it share their last word. So each word of a text is sent once, with
the words before it, to the partition of its last one, and all n-grams that its probability needs meet there. They are
counted where they are used and never stored. Words travel as compressed blocks of small numbers.

A history followed by more words than a partition should hold is crowded. Its n-grams are counted over all partitions
and stored, and words after it are dealt out by longer histories. What a partition needs of these n-grams and of single
words is sent to it, but for the most frequent ones, a number that is a parameter: those go to every executor.
"""

from __future__ import annotations

import collections
import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import in_small_batches, split_words, text_blocks
from tessera.session import new_work_dir

DISCOUNTED = 5  # counts up to this one are discounted
ROUNDING = 1e-9
TOGETHER = 12  # bits of a text's number that tell it from those added up with it
PARTITION_BYTES = 8 << 20  # of text whose tokens one partition counts
PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) >> 1


START, END = word_key(b" "), word_key(b"")  # no word is blank or empty
NONE = -1  # before the start of a text


def joined_keys(history: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Keys of n-grams from those of their first and last n - 1 words."""
    one, two, three, four, five = PRIMES
    out = np.uint64(42)
    for part in (history, suffix):
        part = part.view(np.uint64) * two
        out = (out + five + np.uint64(8)) ^ (((part << np.uint64(31)) | (part >> np.uint64(33))) * one)
        out = ((out << np.uint64(27)) | (out >> np.uint64(37))) * one + four
        out = (out ^ (out >> np.uint64(33))) * two
        out = (out ^ (out >> np.uint64(29))) * three
        out ^= out >> np.uint64(32)
    return (out >> np.uint64(1)).view(np.int64)


def token_columns(texts: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Keys of the different tokens, the places in them of each token and, in columns before it, of the ``order`` - 1 tokens
    before it (or of ``NONE``), and its text.

    A text is a start token, its words in lower case (A-Z only), and an end token. The start is only a history.
    """
    words, owners = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(coded.dictionary))
    keys = np.append((hashes >> np.uint64(1)).view(np.int64), [START, END, NONE])
    lengths = np.bincount(owners, minlength=len(texts)) + 2
    starts = np.cumsum(lengths) - lengths
    tokens = np.full(lengths.sum(), len(keys) - 2, np.int32)
    tokens[starts] = len(keys) - 3
    tokens[np.arange(len(words)) + 2 * owners + 1] = coded.indices.to_numpy(zero_copy_only=False)
    owners = np.repeat(np.arange(len(texts)), lengths)
    places = np.arange(len(tokens)) - starts[owners]
    ends = np.flatnonzero(places)
    return keys, [np.where(places[ends] >= back, tokens[ends - back], np.int32(len(keys) - 1)) for back in range(order - 1, -1, -1)], owners[ends]


def ngrams(columns: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 2: keys of the n-grams that end with each token, of their histories and suffixes, and which there are."""
    level = columns
    for size in range(2, len(columns) + 1):
        history, suffix = level[-2:]
        level = [joined_keys(*pair) for pair in zip(level, level[1:], strict=False)]
        yield size, level[-1], history, suffix, columns[-size] != NONE


def after_crowded(keys: np.ndarray, columns: list[np.ndarray], crowded: np.ndarray) -> np.ndarray:
    """Tokens after a word that is a crowded history; no longer history is crowded if its last word isn't."""
    return np.flatnonzero((find(crowded, keys) >= 0)[columns[-2]]) if len(crowded) and len(columns) > 1 else np.zeros(0, np.int64)


def partition_of(keys: np.ndarray, columns: list[np.ndarray], crowded: np.ndarray, parts: int) -> np.ndarray:
    """By the shortest history that is not crowded; if all are, by the longest n-gram."""
    part = (keys % parts)[columns[-2 if len(columns) > 1 else -1]]
    rows = after_crowded(keys, columns, crowded)
    anchor, full = np.zeros(len(rows), np.int64), np.full(len(rows), True)
    for _, grams, history, _, there in ngrams([keys[c[rows]] for c in columns]):
        full &= there
        anchor = np.where(full, history, anchor)
        full &= find(crowded, history) >= 0
        anchor = np.where(full, grams, anchor)
    part[rows] = anchor % parts
    return part


def packed(columns: list[np.ndarray]) -> bytes:
    """Numbers with equal bytes side by side, so that small ones take little room."""
    return zstandard.compress(np.stack(columns).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), 1)


def unpacked(blocks: list[bytes], columns: int) -> list[np.ndarray]:
    parts = [np.frombuffer(zstandard.decompress(b), np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1).copy().view(np.int64)[..., 0] for b in blocks]
    return list(np.concatenate([np.zeros((columns, 0), np.int64), *parts], axis=1))


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted key in the ordered ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def good_turing_discounts(kinds: dict[int, int]) -> np.ndarray:
    """Katz discount factors by count, from 0 to ``DISCOUNTED`` + 1, given how many n-grams have each count.

    The last stands for all higher counts and is 1. Where the estimate is not between 0 and 1, as
    on very small corpora, half a count is taken off instead.
    """
    n = [kinds.get(r, 0) for r in range(DISCOUNTED + 2)]
    top = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    out = np.ones(DISCOUNTED + 2)
    for r in range(1, DISCOUNTED + 1):
        estimate = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top != 1 else 0
        out[r] = estimate if 0 < estimate < 1 else 1 - 0.5 / r
    return out


@dataclass
class KatzModel:
    """What is known of all texts together; the n-grams of other histories are counted where texts are scored.

    ``keys`` and ``values`` are the probabilities of the most frequent words, and n-grams of crowded histories;
    ``entries`` (key, value) has the others.
    """

    order: int
    tokens: int
    whole: int  # what counts of single words are divided by
    ranked: np.ndarray  # keys of frequent words, the most frequent first
    frequencies: np.ndarray  # of these words
    crowded: np.ndarray  # keys of histories, in order
    weights: np.ndarray  # of the crowded histories
    discounts: dict[int, np.ndarray]  # by length
    keys: np.ndarray  # in order
    values: np.ndarray
    entries: DataFrame | None = None
    texts: DataFrame | None = None  # that the model learned from


def most_frequent(entries: DataFrame, limit: int) -> tuple[pa.Table, DataFrame | None]:
    """At most ``limit`` rows (key, count, value) with the highest counts, and the other rows if there are any."""
    level = F.floor(16 * F.log2("count"))
    least, total = None, 0
    for row in entries.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # about a thousand rows at most
        total += row["count"]
        if total > limit:
            return entries.where(level >= least if least is not None else F.lit(False)).toArrow(), entries if least is None else entries.where(level < least)
        least = row.level
    return entries.toArrow(), None


def partitions_for(texts: DataFrame) -> int:
    return 1 + (texts.agg(F.sum(F.octet_length("row_text"))).first()[0] or 0) // PARTITION_BYTES


def sent_blocks(keys: np.ndarray, columns: list[np.ndarray], part: np.ndarray, ranked: np.ndarray, extra: list[np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """Each partition's tokens, ordered by the word before them; frequent words are numbered by rank."""
    in_order = np.argsort(ranked)
    at = find(ranked[in_order], keys)
    coded = np.where(at >= 0, np.append(in_order, 0)[at], keys)
    rows = np.argsort((part << 32) | columns[-2 if len(columns) > 1 else -1])
    cuts = np.flatnonzero(np.diff(part[rows], prepend=-1))
    for start, stop in zip(cuts, [*cuts[1:], len(rows)], strict=True):
        own = rows[start:stop]
        yield int(part[own[0]]), packed([*(coded[c[own]] for c in columns), *(c[own] for c in extra)])


def received(blocks: list[bytes], order: int, ranked: np.ndarray, extra: int = 0) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """The columns of ``token_columns`` as keys, the rank of each token (or -1), and the ``extra`` columns."""
    found = unpacked(blocks, order + extra)
    ranks = np.where(found[order - 1] < len(ranked), found[order - 1], -1)
    for column in found[:order]:
        coded = np.flatnonzero((column >= 0) & (column < len(ranked)))
        column[coded] = ranked[column[coded]]
    return found[:order], ranks, found[order:]


def fit_katz_model(docs: DataFrame, order: int = 3, frequent: int = 1 << 20, crowd: int = 1 << 21) -> KatzModel:
    """Learn n-grams of up to ``order`` words from every text of ``docs``; a NULL text is an empty one.

    ``frequent`` bounds what executors and the driver hold in memory, and ``crowd`` how many tokens after one
    history a partition counts by itself. Neither changes a result.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "katz")
    texts = in_small_batches(docs).select(F.coalesce("text", F.lit("")).alias("row_text"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            keys, (words,), _ = token_columns(block.column("row_text"), 1)
            n = np.bincount(words, minlength=len(keys))
            n[-3] = block.num_rows  # each text has one start
            yield pa.RecordBatch.from_arrays([pa.array(keys[:-1]), pa.array(n[:-1])], ["key", "n"])

    all_words = stored(texts.mapInArrow(count_words, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("count")), "words")
    words = all_words.where(F.col("key") != START)
    sums = words.agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct")).first()
    tokens = sums.tokens or 0
    whole = tokens + sums.distinct + 1
    words = words.select("key", "count", ((F.col("count") + 1) / whole).alias("value"))
    top, rare = most_frequent(words, frequent)
    top = top.sort_by([("count", "descending")])
    ranked, frequencies = top.column("key").to_numpy(), top.column("value").to_numpy()

    def keys_of(rows: DataFrame) -> np.ndarray:  # fewer than tokens / crowd
        return np.sort(rows.where(F.col("count") > crowd).select("key").toArrow().column("key").to_numpy())

    counts, crowded = {}, [keys_of(all_words)]
    words_crowded = crowded[0]
    for size in range(2, order + 1):
        if not len(crowded[-1]):
            break

        def count_followers(batches: Iterator[pa.RecordBatch], size: int = size, histories: np.ndarray = crowded[-1]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches):
                keys, columns, _ = token_columns(block.column("row_text"), size)
                near = after_crowded(keys, columns, words_crowded)
                *_, (_, keys, history, suffix, there) = ngrams([keys[c[near]] for c in columns])
                rows = np.flatnonzero(there & (find(histories, history) >= 0))
                _, first, n = np.unique(keys[rows], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(c[rows[first]]) for c in (keys, history, suffix)), pa.array(n)], ["key", "history", "suffix", "n"])

        counts[size] = stored(texts.mapInArrow(count_followers, "key bigint, history bigint, suffix bigint, n bigint")
                              .groupBy("key", "history", "suffix").agg(F.sum("n").alias("count")), f"counts-{size}")
        crowded.append(keys_of(counts[size]))
    crowded = np.sort(np.concatenate(crowded))

    parts = partitions_for(texts)
    sent = spark.sparkContext.broadcast((ranked, crowded))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            keys, columns, _ = token_columns(block.column("row_text"), order)
            for part, data in sent_blocks(keys, columns, partition_of(keys, columns, sent.value[1], parts), sent.value[0], []):
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([data])], ["part", "block"])

    def count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, *_ = received([b for batch in batches for b in batch.column("block").to_pylist()], order, sent.value[0])
        for size, keys, history, _, there in ngrams(columns):
            _, n = np.unique(keys[there & (find(sent.value[1], history) < 0)], return_counts=True)
            kinds = np.bincount(n[n <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kinds), size, np.int32)), pa.array(np.arange(len(kinds))), pa.array(kinds)], ["size", "count", "kinds"])

    kinds = {size: collections.Counter() for size in range(2, order + 1)}
    if order > 1:
        dealt = texts.mapInArrow(deal, "part int, block binary").repartitionById(parts, F.col("part"))
        found = dealt.mapInArrow(count_kinds, "size int, count bigint, kinds bigint")
        for rows in counts.items():
            found = found.union(rows[1].where(F.col("count") <= DISCOUNTED + 1).select(F.lit(rows[0]), "count", F.lit(1).cast("bigint")))
        for row in found.groupBy("size", "count").agg(F.sum("kinds").alias("kinds")).collect():
            kinds[row["size"]][row["count"]] += row.kinds
    discounts = {size: good_turing_discounts(of) for size, of in kinds.items()}

    grams, weights, shorter = None, np.ones(len(crowded)), words
    for size, rows in counts.items():
        kept = F.col("count") * F.get(F.array(*map(F.lit, discounts[size].tolist())), F.least("count", F.lit(DISCOUNTED + 1)).cast("int"))
        seen = rows.join(shorter.select(F.col("key").alias("suffix"), F.col("value").alias("usual")), "suffix")
        histories = stored(seen.groupBy("history").agg(F.sum("count").alias("n"), F.sum(kept).alias("kept"), F.sum("usual").alias("usual")), f"histories-{size}")
        found = histories.toArrow()
        total, weight = totals_and_weights(*(found.column(name).to_numpy() for name in ("n", "kept", "usual")))
        weights[find(crowded, found.column("history").to_numpy())] = weight
        total = F.when(F.col("n") - F.col("kept") < ROUNDING, F.col("n") + 1).otherwise(F.col("n"))
        shorter = stored(rows.join(F.broadcast(histories.select("history", total.alias("total"))), "history")
                         .select("key", "count", (kept / F.col("total")).alias("value")), f"values-{size}")
        grams = shorter if grams is None else grams.union(shorter)
    entries = [rare]
    if grams is not None:
        more, rest = most_frequent(grams, frequent)
        top = pa.concat_tables([top, more.cast(top.schema)])
        entries.append(rest)
    entries = [e.select("key", "value") for e in entries if e is not None]
    top = top.sort_by("key")
    return KatzModel(order, tokens, whole, ranked, frequencies, crowded, weights, discounts, top.column("key").to_numpy(), top.column("value").to_numpy(),
                     functools.reduce(DataFrame.union, entries) if entries else None, texts)


def totals_and_weights(n: np.ndarray, kept: np.ndarray, usual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What counts after each history are divided by, and its backoff weight; ``usual`` sums what its words have after the shorter history."""
    total = n + (n - kept < ROUNDING)  # where discounts leave nothing, one more count stands for the unseen words
    return total, (1 - kept / total) / np.maximum(1 - usual, 1e-15)  # some is left for words never seen, but for rounding


def probabilities(columns: list[np.ndarray], ranks: np.ndarray, learned: np.ndarray, model: KatzModel, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each token: whether its word is known, its smoothed frequency, and its probability after the words before it.

    The model learned from the tokens in ``learned``. ``keys`` (in order) and ``values`` add to those of the model.
    """
    def look_up(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        common, own = find(model.keys, wanted), find(keys, wanted)
        return (common >= 0) | (own >= 0), np.where(common >= 0, np.append(model.values, 0)[common], np.append(values, 0)[own])

    known, base = ranks >= 0, np.append(model.frequencies, 1 / model.whole)[ranks]
    rare = np.flatnonzero(~known)
    at = find(keys, columns[-1][rare])
    known[rare], base[rare] = at >= 0, np.append(values, 1 / model.whole)[at]
    chance = base.copy()
    for size, grams, history, _, there in ngrams(columns):
        crowd = find(model.crowded, history)
        rows = np.flatnonzero(there & (crowd >= 0))
        if len(rows):
            seen, value = look_up(grams[rows])
            chance[rows] = np.where(seen, value, model.weights[crowd[rows]] * chance[rows])
        rows = np.flatnonzero(there & (crowd < 0))
        different, at = np.unique(grams[rows], return_inverse=True)
        first = np.zeros(len(different), np.int64)
        first[at] = np.arange(len(at))  # any token of each n-gram
        count, shorter = np.bincount(at, learned[rows], len(first)), chance[rows[first]]
        kept = count * model.discounts[size][np.minimum(count, DISCOUNTED + 1).astype(int)]
        _, of = np.unique(history[rows[first]], return_inverse=True)
        total, weight = totals_and_weights(*(np.bincount(of, part) for part in (count, kept, np.where(count > 0, shorter, 0))))
        chance[rows] = np.where(count > 0, kept / total[of], weight[of] * shorter)[at]
    return known, base, chance


def score_rows(rows: DataFrame, model: KatzModel) -> DataFrame:
    """Scores of the ``rows`` (row_key, learned, asked, row_text) that are asked for, by the n-grams of those learned from."""
    order, parts, kind = model.order, partitions_for(rows), rows.schema["row_key"].dataType.simpleString()
    sent = rows.sparkSession.sparkContext.broadcast(KatzModel(**{**vars(model), "entries": None, "texts": None}))
    names = ["part", "key", "value", "row_key", "block"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            keys, columns, owners = token_columns(block.column("row_text"), order)
            place, learned, asked = (block.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("place", "learned", "asked"))
            wanted = np.flatnonzero(asked)
            yield pa.RecordBatch.from_arrays([pa.array((place[wanted] % parts).astype(np.int32)), pa.array(place[wanted]), pa.nulls(len(wanted), pa.float64()),
                                              block.column("row_key").take(pa.array(wanted)), pa.nulls(len(wanted), pa.binary())], names)
            for part, data in sent_blocks(keys, columns, partition_of(keys, columns, sent.value.crowded, parts), sent.value.ranked, [(4 * place + 2 * learned + asked)[owners]]):
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.float64()),
                                                  pa.nulls(1, block.column("row_key").type), pa.array([data])], names)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            keys, columns, _ = token_columns(block.column("row_text"), order)
            part = partition_of(keys, columns, sent.value.crowded, parts)
            rare = np.flatnonzero((find(sent.value.keys, keys) < 0)[columns[-1]])
            wanted = [(part[rare], keys[columns[-1][rare]])]
            near = after_crowded(keys, columns, sent.value.crowded)
            for _, grams, history, _, there in ngrams([keys[c[near]] for c in columns]) if len(near) else ():
                rows = np.flatnonzero(there & (find(sent.value.crowded, history) >= 0))
                rows = rows[find(sent.value.keys, grams[rows]) < 0]
                wanted.append((part[near[rows]], grams[rows]))
            pairs = np.concatenate([np.stack(pair) for pair in wanted], axis=1)
            pairs = pairs[:, np.lexsort(pairs)]
            pairs = pairs[:, np.diff(pairs, prepend=-1).any(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0].astype(np.int32)), pa.array(pairs[1])], ["part", "key"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, answers = [], [pa.table({"key": pa.array([], pa.int64()), "value": pa.array([], pa.float64())})]
        columns = ["place", "row_key", "block"]
        for batch in batches:
            blocks += batch.column("block").drop_null().to_pylist()
            answers.append(pa.table(batch.select(["key", "value"]).filter(pc.is_valid(batch.column("value")))))
            ids = batch.filter(pc.and_(pc.is_null(batch.column("value")), pc.is_null(batch.column("block"))))
            yield pa.RecordBatch.from_arrays([ids.column("key"), ids.column("row_key"), ids.column("block")], columns)
            key_type = batch.column("row_key").type
        if not blocks:
            return
        found = pa.concat_tables(answers).group_by("key").aggregate([("value", "max")]).sort_by("key")
        tokens, ranks, (owner,) = received(blocks, order, sent.value.ranked, 1)
        known, base, chance = probabilities(tokens, ranks, owner & 2 > 0, sent.value, found.column("key").to_numpy(), found.column("value_max").to_numpy())
        asked = np.flatnonzero(owner & 1)
        places, at = np.unique(owner[asked] >> 2, return_inverse=True)
        sums = [np.bincount(at, minlength=len(places)).astype(float), *(np.bincount(at, of[asked], len(places)) for of in (known, np.log10(base), np.log10(chance)))]
        # One row for many texts: a text has sums in as many partitions as it has words, at most.
        cuts = np.flatnonzero(np.diff(places >> TOGETHER, prepend=-1))
        for start, stop in zip(cuts, [*cuts[1:], len(places)], strict=True):
            data = packed([places[start:stop], *(of[start:stop].view(np.int64) for of in sums)])
            yield pa.RecordBatch.from_arrays([pa.array(places[start:start + 1]), pa.nulls(1, key_type), pa.array([data])], columns)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, blocks = [], []
        for batch in batches:
            blocks += batch.column("block").drop_null().to_pylist()
            ids.append(batch.select(["place", "row_key"]).filter(pc.is_null(batch.column("block"))))
        if not ids:
            return
        texts = pa.Table.from_batches(ids).sort_by("place").combine_chunks()
        places = texts.column("place").to_numpy()
        totals = np.zeros((4, len(places)))
        for block in blocks:
            of, *found = unpacked([block], 5)
            totals[:, np.searchsorted(places, of)] += np.stack(found).view(float)
        for batch in texts.to_batches():
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), *(pa.array(n.astype(np.int64)) for n in totals[:2]), *map(pa.array, totals[2:])], ["row_key", *sums])

    texts = in_small_batches(rows).withColumn("place", F.monotonically_increasing_id())
    dealt = texts.mapInArrow(deal, f"part int, key bigint, value double, row_key {kind}, block binary")
    if model.entries is not None:
        asked = rows.select("row_text").mapInArrow(ask, "part int, key bigint").join(model.entries, "key")
        dealt = dealt.unionByName(asked.select("part", "key", "value"), allowMissingColumns=True)
    sums = {"n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}
    return (dealt.repartitionById(parts, F.col("part"))
            .mapInArrow(score, f"place bigint, row_key {kind}, block binary").repartition(F.shiftright("place", TOGETHER))
            .mapInArrow(add_up, f"row_key {kind}, " + ", ".join(f"{name} {type_}" for name, type_ in sums.items())))


def score_texts(docs: DataFrame, model: KatzModel, id_column: str = "doc_id") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every row of ``docs``.

    ``score`` is the log10 probability of the whole text with its end under the model, and ``base_score``
    that under smoothed word frequencies. ``n_known`` counts the tokens that the model learned from. A
    NULL text is an empty one, which is its end alone. Repeated rows are scored one by one.
    """
    asked = docs.select(F.col(id_column).alias("row_key"), F.lit(False).alias("learned"), F.lit(True).alias("asked"), F.coalesce("text", F.lit("")).alias("row_text"))
    learned = model.texts.select(F.lit(None).cast(docs.schema[id_column].dataType).alias("row_key"), F.lit(True).alias("learned"), F.lit(False).alias("asked"), "row_text")
    return score_rows(asked.union(learned), model).withColumnRenamed("row_key", id_column)


def score_documents(docs: DataFrame, held_out: Column, order: int = 3, crowd: int = 1 << 21) -> DataFrame:
    """Learn from the rows of ``docs`` that are not held out, and score all of them."""
    model = fit_katz_model(docs.where(~held_out), order, crowd=crowd)
    rows = docs.select(F.col("doc_id").alias("row_key"), F.coalesce(~held_out, F.lit(False)).alias("learned"), F.lit(True).alias("asked"),
                       F.coalesce("text", F.lit("")).alias("row_text"))
    return score_rows(rows, model).withColumnRenamed("row_key", "doc_id").withColumn("train_tokens", F.lit(model.tokens).cast("bigint"))

"""Repeated passages, source audit and ranked search, against plain versions on small made-up texts."""

import collections
import math
import os
import random
import re
from pathlib import Path

import duckdb
import pytest

import tessera.llm.repeated_passages as passages
import tessera.llm.source_audit as audit
from tessera.llm.ranked_search import build_index, search
from tessera.llm.repeated_passages import without_repeated_passages
from tessera.llm.source_audit import audit_sources

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, source string, block string, term string, shard int"


def made_up(rng, rows=120):
    """Texts of few different words, with passages in common, copies, and awkward rows."""
    words = [f"{a}{b}" for a in ("Ab", "é", "x9", "Zz-", "o'") for b in range(9)] + ["the"] * 30
    passage = rng.choices(words, k=25)
    texts = []
    for i in range(rows):
        text = rng.choices(words, k=rng.randint(0, 60))
        if i % 3 == 0:
            at = rng.randint(0, 12)
            text[rng.randint(0, len(text)):0] = passage[at:at + rng.randint(3, 25)]
        texts.append(rng.choice([" ", "\n", "\t  "]).join(text))
    texts += [texts[3], texts[3], None, "", " \n", "the " * 400, "the " * 300, " ".join(passage * 40)]
    return [(i * 3 % 101 + 1000 * (i // 101), t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None]), "x", "y", 1) for i, t in enumerate(texts)]


def plain_removal(rows, window):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for j in range(len(words) - window + 1):
            key = tuple(words[j:j + window])
            first[key] = min(first.get(key, math.inf), math.inf if i is None else i)
    out = []
    for i, words in split:
        gone = set()
        for j in range(len(words) - window + 1):
            if first[tuple(words[j:j + window])] < (math.inf if i is None else i):
                gone.update(range(j, j + window))
        out.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return out


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_removal_equals_a_plain_search(spark, window):
    rows = made_up(random.Random(window))
    rows += [(None, rows[3][1], "en", "a", "x", "y", 1), rows[3], (7, rows[6][1], "en", "a", "x", "y", 1)]  # no id, a repeated row, an id twice
    got = [tuple(r) for r in without_repeated_passages(spark.createDataFrame(rows, DOCS), window).collect()]
    assert sorted(got, key=str) == sorted(plain_removal([r[:2] for r in rows], window), key=str)


def test_removal_with_only_frequent_words_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 1000)
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["a", "b", "c"], k=60)), "en", "s", "x", "y", 1) for i in range(300)]
    got = [tuple(r) for r in without_repeated_passages(spark.createDataFrame(rows, DOCS), 6).collect()]
    assert sorted(got) == sorted(plain_removal([r[:2] for r in rows], 6))
    assert without_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def audited(spark, rows, **parameters):
    return sorted(tuple(r) for r in audit_sources(spark.createDataFrame(rows, DOCS), **parameters).collect())


def test_audit_equals_its_sql(spark, data_root):
    sql = Path(audit.__file__).with_suffix(".sql").read_text()
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    assert sorted(tuple(r) for r in audit_sources(docs).collect()) == sorted(con.execute(sql).fetchall())


def test_audit_of_odd_rows_equals_its_sql(spark):
    sql = Path(audit.__file__).with_suffix(".sql").read_text()
    rows = made_up(random.Random(9), 300) + [(5000, "alone", "xx", "only", "x", "y", 1), (5001, None, "yy", "a", "x", "y", 1), (5002, "few", "yy", "b", "x", "y", 1)]
    con = duckdb.connect()
    con.register("documents", spark.createDataFrame(rows, DOCS).toArrow())
    expected = sorted(con.execute(sql).fetchall())
    assert audited(spark, rows) == expected
    assert [r for r in expected if r[0] == "yy"] == [("yy", "a", "pair", "b", 0, 1), ("yy", "b", "pair", "a", 0, 1)]
    assert not audited(spark, []) and not [r for r in expected if r[0] == "xx"]


def plain_search(docs, items, k):
    terms = [(i, collections.Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER)))) for i, t in docs]
    terms = [(i, c) for i, c in terms if c]
    total, holding = sum(sum(c.values()) for _, c in terms), collections.Counter(t for _, c in terms for t in c)
    out = []
    for item, text in items:
        wanted, found = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))), []
        for i, c in terms:
            m = 50 + 50 * sum(c.values()) * len(terms) // total
            score = sum(math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted & c.keys())
            if score > 0:
                found.append((-score, math.inf if i is None else i, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found, key=lambda x: x[:2])[:k], 1)]
    return out


@pytest.mark.parametrize("k, at_once", [(1, 1_000_000), (7, 40), (1000, 1_000_000)])
def test_search_equals_a_plain_one(spark, scratch, k, at_once):
    rows = made_up(random.Random(k), 400) + [(None, "the x9 é1 ab3", "en", "a", "x", "y", 1), (8000, "x9 " * 70_000, "en", "a", "x", "y", 1)]
    items = [(1, "Ab1 x93 the THE the"), (2, None), (3, "nowhere"), (4, "é5-o'7"), (4, "zz x9"), (None, "the"), (5, "ab1 ab2 ab3 ab4 ab5 x91 x92 é1 é2")]
    index = build_index(spark.createDataFrame(rows, DOCS).repartition(3), f"{scratch}/index")
    got = search(index, spark.createDataFrame(items, "item_id int, text string"), k, terms_at_once=at_once).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_search([r[:2] for r in rows], items, k), key=str)


def test_search_of_nothing(spark, scratch):
    items = spark.createDataFrame([(1, "a word")], "item_id int, text string")
    index = build_index(spark.createDataFrame([], DOCS), f"{scratch}/empty")
    assert search(index, items).count() == 0
    index = build_index(spark.createDataFrame([(1, "a word", "", "", "", "", 1)], DOCS), f"{scratch}/one")
    assert search(index, items.limit(0)).count() == 0

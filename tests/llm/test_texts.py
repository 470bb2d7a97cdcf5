"""Operators on single texts: encoding, language, quality, benchmark items, licences."""

import collections
import os
import random
import re
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import BacktrackingBpe, encode_documents
from tessera.llm.decontamination import closest_end, find_benchmark_items
from tessera.llm.language_id import fit_language_model, predict_language, present_ngrams
from tessera.llm.license_scan import known_licenses, license_matches
from tessera.llm.license_texts import MIT
from tessera.llm.quality_rules import COMMON_SHARE, common_word_candidates, judge_quality, language_references
from tessera.llm.queries import byte_bpe_file

# Made-up rows that are hard to handle: no text, no words, ties, repeats, one very long word.
ODD_TEXTS = [None, "", " \n\t ", "a", "a", "1234 !!", "x" * 50_000, "é ß 漢字 👍🏽", "a  b \n\n c\x0b\x1cd", "<|endoftext|> in <|endoftext|>text"]


@pytest.fixture()
def odd_docs(spark):
    """Odd rows with columns whose names clash with those that operators add."""
    rows = [(i if i != 3 else None, text, None, "s", i, "t") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, key long, row_text string")


@pytest.fixture(scope="module")
def bpe():
    with open(byte_bpe_file(), encoding="utf-8") as f:
        return BacktrackingBpe(f.read())


def test_encoder_equals_the_tokenizers_library(bpe, spark, sf_small):
    library = Tokenizer.from_file(byte_bpe_file())
    rng = random.Random(7)
    parts = ["a", "b", "e", "th", " ", " ", "\n", "'s", "12", "é", "漢", "👍", ".", "<|endoftext|>", "the", " in"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [t or "" for t in ODD_TEXTS] + ["ab" * 5000, "a" * 9999]
    texts += [r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    for text in texts:
        ids = bpe.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert bpe.decode(ids) == text


def test_encode_documents_keeps_odd_rows(odd_docs):
    rows = encode_documents(odd_docs, byte_bpe_file()).collect()
    assert sorted(r.decoded for r in rows) == sorted(t or "" for t in ODD_TEXTS)
    assert sum(len(r.token_ids) == 0 for r in rows) == 2
    assert encode_documents(odd_docs.limit(0), byte_bpe_file()).count() == 0


def test_language_of_held_out_documents(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    rows = predict_language(docs, usable=~held_out).where(held_out & F.col("lang").isNotNull()).collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_landmarks_are_different_texts_of_any_length():
    copies = [("a", present_ngrams("ab"))] * 50
    longer = [("a", present_ngrams(f"some longer text with the number {i}")) for i in range(20)]
    others = [(f"l{i}", present_ngrams(f"{i} other")) for i in range(60)]
    model = fit_language_model(copies + longer + others)
    assert model.landmarks.shape[1] == 8 + 60  # eight of the first language, the only text of each other one
    assert len(np.unique(model.landmarks, axis=1).T) == 68


def test_language_of_odd_rows(odd_docs):
    labelled = odd_docs.sparkSession.createDataFrame([(90, "the cat and the dog", "en"), (91, "der hund und die katze", "de")],
                                                     "doc_id long, text string, lang string")
    docs = odd_docs.select("doc_id", "text", "lang").union(labelled)
    found = {r.doc_id: r.lang_pred for r in predict_language(docs).collect()}
    assert [found[i] for i in (0, 1, 2, 5)] == ["und"] * 4
    assert found[90] == "en" and found[91] == "de" and found[4] in ("en", "de")
    assert {r.lang_pred for r in predict_language(odd_docs, keep=["doc_id"]).collect()} == {"und"}  # nothing to learn from


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_equal_plain_ones(spark, sf_medium, odd_docs):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "text", "lang").union(odd_docs.select("doc_id", "text", "lang"))
    for r in judge_quality(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_quality_keeps_good_and_drops_bad_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_quality(docs, keep=["doc_id"]).join(labels, "doc_id").where("NOT base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in judged.collect()}
    assert kept[1] > 0.995 and kept[0] < 0.1


def test_common_words_stay_few_with_many_languages(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").withColumn("lang", F.concat(F.lit("l"), F.pmod("doc_id", F.lit(200))))
    known = language_references(docs)
    assert len(known.languages) == 200
    counts, totals, classes = {}, {}, {}
    for lang, text in docs.where("text IS NOT NULL").select("lang", "text").collect():
        words = [w for w in re.split("[\x20\x09-\x0d]+", text.lower()) if w]
        totals[lang] = totals.get(lang, 0) + len(words)
        classes[lang] = classes.get(lang, 0) + len(text)
        counts.setdefault(lang, collections.Counter()).update(words)
    common = {w for lang, own in counts.items() for w, n in own.items() if n >= COMMON_SHARE * totals[lang]}
    assert set(known.words) == common and common_word_candidates(docs).count() <= 2 / COMMON_SHARE * 200
    for lang, numbers, characters in zip(known.languages, known.common, known.classes, strict=True):
        assert numbers[:-1].tolist() == [counts[lang][w] for w in known.words] and numbers.sum() == totals[lang]
        assert characters.sum() == classes[lang]


def test_quality_without_languages(odd_docs):
    assert not any(r.kept for r in judge_quality(odd_docs).collect())
    assert judge_quality(odd_docs.limit(0)).count() == 0


def plain_closest(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        before, row[0] = row[0], i
        for j, t in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (p != t))
    return min(row), row.index(min(row))


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(3)
    for _ in range(500):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 30))
        assert closest_end(pattern, text) == plain_closest(pattern, text)


def test_benchmark_items_are_found_with_edits(spark):
    item = "what is the tallest mountain on the planet that we all live on and how high is it in metres"
    filler = "some other words go here " * 20
    edited = item.replace("tallest", "talest").replace("planet", "planets")  # made-up copying errors
    texts = [filler + item + filler, filler + item.upper().replace(" ", "\n ", 4), edited, filler + edited, filler, item[:60], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (5, item), (6, "yes"), (7, None), (None, "")], "item_id long, text string")
    found = {r.doc_id: [(m.item_id, m.distance, m.end - m.start) for m in r.benchmark_matches]
             for r in find_benchmark_items(docs, benchmark).collect()}
    assert found[0] == found[1] == [(5, 0, len(item))]
    assert found[2] == found[3] == [(5, 2, len(edited))]
    assert all(found[i] == [] for i in (4, 5, 6, 7))
    assert all(r.benchmark_matches == [] for r in find_benchmark_items(docs, benchmark.limit(0)).collect())
    with pytest.raises(ValueError, match="MB"):
        find_benchmark_items(docs, benchmark, max_benchmark_mb=-1)


def test_licences_match_in_any_spelling(spark, odd_docs):
    # Made-up owner and layout around the published text.
    own = "/*\n * Copyright (c) 2019 A. Person\n */\n" + MIT.replace("Copyright (c) <year> <owner>\n", "").replace("\n", " ").upper().replace("LICENSE", "Licence")
    docs = spark.createDataFrame([(1, own), (2, own + " and more"), (3, "text\nreleased under the MIT licence\nmore"), (4, None)], "doc_id long, text string")
    found = sorted((r.doc_id, r.scope, r.line, r.license) for r in license_matches(docs, known_licenses(spark)).collect())
    assert (1, "text", None, "MIT") in found and (3, "line", 1, "MIT") in found
    assert not [f for f in found if f[0] in (2, 4)]
    assert license_matches(odd_docs, known_licenses(spark)).count() == 0


def test_long_licences_match_as_whole_texts(spark):
    texts = {name: files("tessera.llm").joinpath("licenses", f"{name}.txt").read_text("utf-8")
             for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "Unlicense")}
    # Made-up owners where these licences name one.
    texts["Apache-2.0"] = texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 A. Person")
    texts["BSD-3-Clause"] = texts["BSD-3-Clause"].replace("the copyright holder nor", "Example Works Ltd. nor")
    rows = [*texts.items(), ("cut", texts["GPL-3.0"][:-3000].replace("TERMS AND CONDITIONS", ""))]
    found = license_matches(spark.createDataFrame(rows, "doc_id string, text string"), known_licenses(spark)).where("scope = 'text'")
    assert sorted((r.doc_id, r.license) for r in found.collect()) == sorted((name, name) for name in texts)


def test_characters_newer_than_the_vocabulary(bpe):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("\U00018FAC'll", "a\U00018FAC b", " \u088F\u088F'sé", "1\U00011DE0 2", "é\u0C5C!?\U0003D000 x"):
        assert bpe.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert bpe.decode(bpe.encode(text)) == text


def test_short_benchmark_items_match_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "It is six  times Seven."), (2, "sixtimes seven"), (3, "ssix times seven"), (4, "six times sevens, six times seven"), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "six times seven"), (8, ""), (9, "a?")], "item_id long, text string")
    found = {r.doc_id: [tuple(m) for m in r.benchmark_matches] for r in find_benchmark_items(docs, items).collect()}
    assert found == {1: [(7, 0, 6, 21)], 2: [], 3: [], 4: [(7, 0, 18, 33)], 5: []}

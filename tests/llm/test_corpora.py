"""Operators on whole corpora: packing, scoring, archives, URL templates, near duplicates."""

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm.katz import fit_katz_model, good_turing_discounts, partition_of, score_documents, score_texts, sent_blocks, token_columns
from tessera.llm.packing import best_fit_decreasing, pack_tokens, token_ids
from tessera.llm.simhash import fingerprint, fingerprint_links, near_duplicate_groups
from tessera.llm.url_templates import Rule, judge_urls
from tessera.llm.warc import frames, payload_records, read_archives, write_archives
from tessera.operators.components import connected_components


def test_best_fit_equals_a_plain_search():
    rng = random.Random(5)
    for _ in range(200):
        room = rng.choice([1, 2, 5, 8, 17, 64])
        lengths = np.array([rng.randint(1, room) for _ in range(rng.randint(1, 150))])
        left = []
        for length in sorted(lengths.tolist(), reverse=True):
            fits = [i for i, free in enumerate(left) if free >= length]
            if fits:
                left[min(fits, key=left.__getitem__)] -= length
            else:
                left.append(room - length)
        packed = best_fit_decreasing(lengths, room)
        assert sorted(i for members in packed for i in members) == list(range(len(lengths)))
        assert sorted(room - int(lengths[members].sum()) for members in packed) == sorted(left)


def test_packed_sequences_hold_every_token_once(spark):
    rng = random.Random(1)
    docs = [(i, [rng.randint(1, 9) for _ in range(n)]) for i, n in enumerate([0, 1, 7, 8, 9, 16, 17, 100, 3, 3])] + [(None, [4]), (50, None)]
    frame = spark.createDataFrame(docs, "doc_id long, token_ids array<int>").coalesce(1)
    rebuilt = {}
    rows = pack_tokens(frame, sequence_length=8, padding_id=0, block_tokens=60).collect()
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<i4")
        assert len(ids) == 8 and not ids[row.n_tokens:].any() and row.segment_ends[-1] == row.n_tokens
        assert row.position_resets == (row.segment_ends if row.n_tokens < 8 else row.segment_ends[:-1])
        for doc, start, a, b in zip(row.segment_ids, row.segment_starts, row.segment_ends, row.segment_ends[1:], strict=False):
            rebuilt.setdefault(doc, {})[start] = ids[a:b].tolist()
    joined = {doc: [t for start in sorted(parts) for t in parts[start]] for doc, parts in rebuilt.items()}
    assert joined == {doc: ids for doc, ids in docs if ids}
    assert pack_tokens(frame.limit(0)).count() == 0


def test_ids_of_the_rank_file(spark):
    docs = spark.createDataFrame([(1, "Hello  there, world"), (2, None), (2, "")], "doc_id long, text string")
    rows = token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    assert [len(r.token_ids) for r in rows] == [5, 0, 0]


def plain_katz(texts, order):
    """P(word | history) by the textbook recursion, and the counts it uses."""
    lines = [[" ", *(text or "").lower().split(), ""] for text in texts]
    counts = collections.Counter(tuple(line[i:i + n]) for line in lines for n in range(1, order + 1) for i in range(len(line) - n + 1))
    words = {gram[0]: n for gram, n in counts.items() if len(gram) == 1 and gram != (" ",)}
    kinds = {n: collections.Counter(c for gram, c in counts.items() if len(gram) == n) for n in range(2, order + 1)}

    def chance(history, word):
        if not history:
            return (words.get(word, 0) + 1) / (sum(words.values()) + len(words) + 1)
        after = {w: counts[(*history, w)] for w in words if (*history, w) in counts}
        if not after:
            return chance(history[1:], word)
        discounts = good_turing_discounts(kinds[len(history) + 1])
        kept = {w: c * discounts[min(c, 6)] for w, c in after.items()}
        total = sum(after.values()) + (sum(after.values()) - sum(kept.values()) < 1e-9)
        if word in kept:
            return kept[word] / total
        return (1 - sum(kept.values()) / total) / (1 - sum(chance(history[1:], w) for w in after)) * chance(history[1:], word)

    return chance, words, counts


@pytest.mark.parametrize(("order", "frequent"), [(1, 5), (2, 0), (2, 1000), (3, 6), (4, 1000)])
def test_katz_scores_equal_the_plain_recursion(spark, order, frequent):
    texts = ["a b c a b d", "a b", "b c d e a a a", "", None, "a c", "x y z a b", "a b a b a b"]
    model = fit_katz_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), order, frequent)
    chance, words, counts = plain_katz(texts, order)
    for history in {gram for gram in counts if len(gram) < order and gram[-1]}:  # "?" stands for all words never seen
        assert abs(sum(chance(history, word) for word in [*words, "?"]) - 1) < 1e-9
    asked = [*texts, "a b ? c", "c a b d e", "z z"]
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()}
    for i, text in enumerate(asked):
        line = [" ", *(text or "").split(), ""]
        plain = sum(np.log10(chance(tuple(line[max(0, j - order + 1):j]), line[j])) for j in range(1, len(line)))
        assert abs(scores[i] - plain) < 1e-9


def test_frequent_entries_do_not_change_scores(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")

    def scores(frequent):
        return {r.doc_id: r.score for r in score_texts(docs, fit_katz_model(docs, 2, frequent)).collect()}

    few, many = scores(0), scores(10_000)
    assert few.keys() == many.keys() and all(abs(few[i] - many[i]) < 1e-6 * abs(few[i]) for i in few)


@pytest.mark.parametrize(("order", "frequent", "crowd"), [(2, 0, 2), (3, 4, 0), (3, 1000, 3), (4, 0, 1)])
def test_crowded_histories_do_not_change_scores(spark, order, frequent, crowd):
    texts = ["a b c a b d", "a b", "b c d e a a a", "", None, "a c", "x y z a b", "a b a b a b", "a b c a b a b d"]
    docs = spark.createDataFrame(list(enumerate([*texts, "a b ? c", "c a b d e", "b a c a b x", "z z"])), "doc_id long, text string")

    def scores(crowd):
        model = fit_katz_model(docs.where(F.col("doc_id") < len(texts)), order, frequent, crowd)
        return len(model.crowded), {r.doc_id: r.score for r in score_texts(docs, model).collect()}

    (none, plain), (some, dealt) = scores(1000), scores(crowd)
    assert none == 0 < some
    assert plain.keys() == dealt.keys() and all(abs(plain[i] - dealt[i]) < 1e-9 for i in plain)


def test_sent_tokens_take_few_bytes(spark, sf_medium, tmp_path):
    # Stored or sent as rows, the n-grams of a text would take many times its size.
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "text")
    keys, columns, owners = token_columns(pa.array([r.text for r in docs.limit(2000).collect()]), 3)
    size = sum(len(data) for _, data in sent_blocks(keys, columns, partition_of(keys, columns, np.zeros(0, np.int64), 4), keys[:-3], [owners]))
    assert size < 8 * len(owners)


def test_contexts_longer_than_one_word_count(spark):
    docs = spark.createDataFrame([(i, "a b c" if i % 2 else "d b e") for i in range(40)] + [(40, "a b e")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_documents(docs, F.col("doc_id") == 40).collect()}
    assert scores[40] < scores[1] - 1  # "e" follows "b" as often as "c" does, but never after "a b"


def test_rare_words_keep_their_pairs(spark):
    # More different words than any table of frequent ones would hold; each pair of neighbours is seen twice.
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(
        F.sequence(F.lit(0), F.lit(99)), lambda i: F.concat(F.lit("w"), ((F.col("id") % 1000) * 100 + i).cast("string"), F.lit("x")))).alias("text"))
    more = docs.unionByName(docs.select((F.col("doc_id") + 2000).alias("doc_id"), F.regexp_replace("text", "x", "y").alias("text")))
    row = score_documents(more, F.lit(False)).agg(F.sum("score").alias("score"), F.sum("n_tokens").alias("n")).first()
    assert row.score / row.n > -0.5  # one word follows each word, so each is likely after it


def test_model_beats_word_frequencies_on_held_out_texts(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    held_out = F.col("doc_id") % 7 == 2
    total = score_documents(docs, held_out).where(held_out).agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.base < total.score < 0


def test_scores_of_empty_tables_and_texts(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (1, "A b")], "doc_id long, text string")
    assert sorted(r.n_tokens for r in score_documents(docs, F.lit(False)).collect()) == [1, 1, 3]
    assert all(r.n_known == 0 for r in score_documents(docs, F.lit(True)).collect())
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_archives_return_all_pages(spark):
    long, other = "long é page " * 200, "another page " * 200
    pages = [(1, "http://a.org/1", long), (2, "http://a.org/2\n", long), (3, None, long), (4, "u", "short"), (5, "u", "short"),
             (6, "u", None), (7, "u", other), (None, "u", other)]
    archives = write_archives(payload_records(spark.createDataFrame(pages, "page_id long, url string, html string"))).cache()
    rows = {r.record_id: r for r in read_archives(archives).collect()}
    assert len(rows) == 8 and not any(r.problem for r in rows.values())
    assert [(rows[f"urn:page:{i}"].record_type, rows[f"urn:page:{i}"].refers_to) for i in (1, 2, 3, 4, 7)] == [
        ("revisit", "urn:page:3"), ("revisit", "urn:page:3"), ("response", None), ("response", None), ("response", None)]
    assert bytes(rows["urn:page:3"].payload).decode() == long
    assert {rows[f"urn:page:{i}"].payload_bytes for i in (1, 2, 3)} == {len(long.encode())}
    assert len({rows[f"urn:page:{i}"].payload_digest for i in (1, 2, 3)}) == 1


def test_dictionary_frames_and_damage(spark, sf_medium):
    pages = spark.read.parquet(f"{sf_medium}/pages.parquet")
    archive = write_archives(payload_records(pages)).first().content
    assert archive[:4] == b"\x5d\x2a\x4d\x18" and int.from_bytes(archive[4:8], "little") > 1000
    assert len(list(frames(archive))) > 50
    # Archives damaged on purpose: cut off, and not an archive at all.
    broken = spark.createDataFrame([("cut", archive[:-20]), ("none", b"x" * 99), ("empty", b"")], "path string, content binary")
    problems = {r.archive: r.problem for r in read_archives(broken).where("problem IS NOT NULL").collect()}
    assert set(problems) == {"cut", "none"}


def test_url_rules_and_templates(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/es/"), Rule("block", "com", "/ads/")]
    urls = [f"http://x.com/ads/{i}" for i in range(40)] + [f"https://Y.org/news/{i}?q=1" for i in range(40)]
    urls += ["http://free.net/ads/77", "http://free.net/news/78#a", "http://www.bad.org/es/1", "http://bad.org/en/1", "http://notbad.org/es/1",
             None, "", "no url", "ftp://h", "http://a.b/c://d/e"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    at = {url: found[i] for i, url in enumerate(urls)}
    assert at["http://x.com/ads/3"].rule == "com/ads/" and at["http://x.com/ads/3"].verdict == "block"
    assert at["https://Y.org/news/3?q=1"].host == "y.org" and at["https://Y.org/news/3?q=1"].path == "/news/3"
    assert at["http://www.bad.org/es/1"].rule == "bad.org/es/" and at["http://bad.org/en/1"].rule == "org/"
    assert at["http://notbad.org/es/1"].rule == "org/"
    assert (at["http://free.net/ads/77"].verdict, at["http://free.net/news/78#a"].verdict) == ("block", "allow")
    assert all((at[u].host, at[u].path) == ("", "") for u in (None, "", "no url"))
    assert (at["http://a.b/c://d/e"].host, at["http://a.b/c://d/e"].path) == ("a.b", "/c://d/e")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_deep_and_small_sections_have_their_own_verdict(spark):
    rules = [Rule("block", "x.com", "/2024/05/12/blog/ads/"), Rule("allow", "x.com", "/2024/05/12/blog/news/"),
             Rule("allow", "big.com", "/a/"), Rule("block", "big.com", "/small/1")]
    urls = [f"http://x.com/2024/05/12/blog/{kind}/{i}" for kind in ("ads", "news") for i in range(40)]
    urls += [f"http://big.com/a/{i}" for i in range(3000)] + [f"http://big.com/small/1{i}" for i in range(30)]  # 1% of the host
    asked = ["http://x.com/2023/01/02/blog/ads/7", "http://x.com/2023/01/02/blog/news/7", "http://big.com/small/2", "http://big.com/a2/2"]
    pages = spark.createDataFrame(list(enumerate(asked + urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, rules).where(F.col("page_id") < len(asked)).collect()}
    assert [found[i] for i in range(len(asked))] == ["block", "allow", "block", "allow"]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, 8), (8, 9)]
    random.Random(2).shuffle(edges)
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(500, 560), 500), 8: 8, 9: 8}


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(-2**63, 2**63 - 1, 60)
    flips = np.array([np.bitwise_xor.reduce([np.int64(1) << np.int64(b) for b in rng.integers(0, 63, rng.integers(1, 6))]) for _ in range(1500)])
    prints = np.unique(np.concatenate([rng.choice(centres, 1500) ^ flips, rng.integers(0, 3000, 400), [0, -1]]))
    links = fingerprint_links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")).collect()
    near = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= 4
    assert {(r.a, r.b) for r in links} == {(int(prints[i]), int(prints[j])) for i, j in zip(*np.nonzero(near), strict=True) if i < j}


def test_links_within_many_bits(spark):
    rng = np.random.default_rng(6)
    centres = rng.integers(-2**63, 2**63 - 1, 20)
    flips = np.array([np.bitwise_or.reduce([np.int64(1) << np.int64(b) for b in rng.choice(63, 6, replace=False)]) for _ in range(60)])
    prints = np.unique(rng.choice(centres, 60) ^ flips)
    links = fingerprint_links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long"), max_bits=12).collect()
    near = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= 12
    assert links and {(r.a, r.b) for r in links} == {(int(prints[i]), int(prints[j])) for i, j in zip(*np.nonzero(near), strict=True) if i < j}


def test_near_duplicate_groups(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(9, text), (4, text + " more"), (4, text), (20, "other words entirely"), (30, None), (31, " "), (None, ""), (5, text.upper())]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    groups = {r.doc_id: r.component_id for r in found}
    assert groups == {9: 4, 4: 4, 5: 4, 20: 20, 30: 30, 31: 30, None: 30}
    assert fingerprint("a b", 4) == fingerprint(" A\nb ", 4) and fingerprint(None, 4) == 0

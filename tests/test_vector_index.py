"""The stored vector index: recall and work against all pairs, new vectors, odd rows."""

import numpy as np
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators.vector_index import add_to_index, search_index
from tessera.plans import catalog as ct
from tessera.sources.readers import scan_tracks

SCHEMA = "id long, kind string, vec array<float>"


def clustered(rng, n, dim=24, clusters=40):
    """Made-up vectors around common directions."""
    centres = np.random.default_rng(1).standard_normal((clusters, dim))
    return centres[rng.integers(clusters, size=n)] + 0.5 * rng.standard_normal((n, dim))


def rows(vectors, first=0):
    return [(first + i, "ab"[i % 2], v) for i, v in enumerate(vectors.astype(np.float32).tolist())]


def plain(queries, stored, threshold, k, same_kind=False):
    out = set()
    c = np.array([s[2] for s in stored])
    for q in queries:
        scores = c @ np.array(q[2]) / np.linalg.norm(c, axis=1) / np.linalg.norm(q[2])
        good = [(-s, x[0]) for s, x in zip(scores, stored, strict=True) if s >= threshold and (x[1] == q[1] or not same_kind)]
        out |= {(q[0], i) for _, i in sorted(good)[:k]}
    return out


def test_recall_and_scored_pairs(spark, scratch):
    rng = np.random.default_rng(2)
    stored, queries = rows(clustered(rng, 3000)), rows(clustered(rng, 200), 10_000)
    add_to_index(spark.createDataFrame(stored, SCHEMA), scratch)
    lists = {r.list: r["count"] for r in spark.read.parquet(f"{scratch}/lists").groupBy("list").count().collect()}
    assert sum(lists.values()) == 3000 and 8 * max(lists.values()) < 3000 * 0.7 and 8 * 3000 / len(lists) < 3000 * 0.2
    for within in ([], ["kind"]):
        found = {(r.query_id, r.neighbour_id) for r in search_index(spark.createDataFrame(queries, SCHEMA), scratch, 0.7, 5, within).collect()}
        expected = plain(queries, stored, 0.7, 5, bool(within))
        assert len(found & expected) >= 0.9 * len(expected) > 500


def test_new_vectors_join_without_a_rebuild(spark, scratch):
    rng = np.random.default_rng(3)
    old, new = rows(clustered(rng, 400)), rows(clustered(rng, 100), 1000)
    add_to_index(spark.createDataFrame(old, SCHEMA), scratch)
    centres = spark.read.parquet(f"{scratch}/centroids").count()
    # Made-up odd rows: a known id with another vector, an id twice, no direction, and another length.
    odd = [(0, "a", new[0][2]), new[1], (5000, "a", [0.0] * 24), (5001, "a", []), (5002, "a", None), (5003, "a", [1.0, None] * 12), (5004, "a", [1.0, 2.0])]
    for _ in range(2):
        add_to_index(spark.createDataFrame(new + odd, SCHEMA), scratch)
        stored = spark.read.parquet(f"{scratch}/lists").select("id", "vec").collect()
        assert sorted(r.id for r in stored) == sorted([r[0] for r in old + new] + [5004])
        assert next(r.vec for r in stored if r.id == 0) == old[0][2]
        assert spark.read.parquet(f"{scratch}/centroids").count() == centres + 1
    found = search_index(spark.createDataFrame([new[5], (7, "a", [2.0, 4.0]), (8, "a", [1.0]), (9, "a", None)], SCHEMA), scratch, 0.99, 1).collect()
    assert sorted((r.query_id, r.neighbour_id) for r in found) == [(7, 5004), (1005, 1005)]


def test_indexed_search_finds_the_similar_tracks(spark, sf_medium, scratch):
    tracks = scan_tracks(spark, f"{sf_medium}/track_points.parquet")
    ct.index_tracks(tracks, scratch)
    exact, found = ({(r.query_id, r.neighbour_id) for r in df.collect()} for df in (ct.similar_tracks(tracks), ct.indexed_similar_tracks(tracks, scratch)))
    assert len(exact & found) >= 0.9 * len(exact) > 100


def test_suggestions_name_the_most_similar_track(spark, sf_medium, scratch):
    got = {r.id: r for r in jobs.key_tempo_suggestions(spark, sf_medium, scratch).collect()}
    tracks = [r for r in scan_tracks(spark, f"{sf_medium}/track_points.parquet").select("id", "key", "tempo", "audio").collect() if r.audio and any(r.audio)]
    full = [r for r in tracks if r.key and r.tempo]
    vectors = np.array([r.audio for r in full])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected, best = 0, 0
    for r in tracks:
        if r.key and r.tempo:
            assert r.id not in got
            continue
        fits = np.array([(not r.key or c.key == r.key) and (not r.tempo or c.tempo == r.tempo) for c in full])
        scores = np.where(fits, vectors @ (np.array(r.audio) / np.linalg.norm(r.audio)), -1)
        if r.id in got:
            at = next(i for i, c in enumerate(full) if c.id == got[r.id].neighbour_id)
            assert fits[at] and abs(scores[at] - got[r.id].score) < 1e-6 and (full[at].key, full[at].tempo) == (got[r.id].key, got[r.id].tempo)
        if scores.max() >= 0.7:
            expected += 1
            best += r.id in got and got[r.id].score >= scores.max() - 1e-6
    assert best >= 0.9 * expected > 0
    assert spark.read.parquet(f"{scratch}/lists").where(F.col("key").isNull()).count() == 0

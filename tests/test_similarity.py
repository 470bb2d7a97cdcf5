"""Tiled cosine top-k against brute force, and the approximate search's guarantees."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tessera.plans import catalog as ct
from tessera.sources.readers import scan_tracks, table_path


def brute_force(rows, threshold, k):
    """rows: (id, block, vector). Best k per query by score desc, id asc, score >= t."""
    out = {}
    for qid, qb, qv in rows:
        qn = np.linalg.norm(qv)
        if qn == 0:
            continue
        scored = []
        for cid, cb, cv in rows:
            cn = np.linalg.norm(cv)
            if cb != qb or cn == 0:
                continue
            s = float(np.dot(qv, cv) / (qn * cn))
            if s >= threshold:
                scored.append((-s, cid, s))
        scored.sort()
        for _, cid, s in scored[:k]:
            out[(qid, cid)] = s
    return out


def _plain_similar(tracks_pdf, threshold=0.7, k=10):
    def usable(row, i):
        t, f = row[f"stem_{i}_type"], row[f"stem_{i}_filename"]
        return t is not None and t != "" and f is not None and f != ""

    def has_vec(v):
        return v is not None and len(v) > 0

    out = {}
    cands = [r for _, r in tracks_pdf.iterrows()
             if r["found_stems"] is not None and not np.isnan(r["found_stems"]) and r["found_stems"] >= 2
             and has_vec(r["audio"]) and r["key"] is not None]
    for _, q in tracks_pdf.iterrows():
        if not (has_vec(q["audio"]) and q["key"] and q["tempo"] is not None and not np.isnan(q["tempo"])
                and q["tempo"] != 0 and any(usable(q, i) for i in range(1, 6))):
            continue
        qv = np.asarray(q["audio"], dtype=np.float64)
        qn = np.linalg.norm(qv)
        if qn == 0:
            continue
        scored = []
        for c in cands:
            if c["key"] != q["key"] or c["tempo"] != q["tempo"] or len(c["audio"]) != len(qv):
                continue
            cv = np.asarray(c["audio"], dtype=np.float64)
            cn = np.linalg.norm(cv)
            if cn == 0:
                continue
            s = float(qv @ cv / (qn * cn))
            if s >= threshold:
                scored.append((-s, int(c["id"]), s))
        scored.sort()
        for _, cid, s in scored[:k]:
            if abs(s - 1.0) > 1.001e-5:
                out[(int(q["id"]), cid)] = s
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_tracks_equal_plain_walk(spark, data_root, folder):
    tracks = scan_tracks(spark, table_path(os.path.join(data_root, folder), "track_points"))
    expected = _plain_similar(tracks.toPandas())
    got = {(r.query_id, r.neighbour_id): r.score for r in ct.similar_tracks(tracks).collect()}
    assert got.keys() == expected.keys()
    for key, score in expected.items():
        assert got[key] == pytest.approx(score, rel=1e-9)


def test_approximate_search_keeps_recall_and_exact_scores(spark, sf_medium):
    tracks = scan_tracks(spark, table_path(sf_medium, "track_points"))
    exact = {(r.query_id, r.neighbour_id): r.score for r in ct.similar_tracks(tracks).collect()}
    approx_rows = ct.approx_similar_tracks(tracks).collect()
    approx = {(r.query_id, r.neighbour_id): r.score for r in approx_rows}
    assert len(approx) == len(approx_rows)
    per_query = {}
    for q, _ in approx:
        per_query[q] = per_query.get(q, 0) + 1
    assert max(per_query.values()) <= 10
    for key, score in approx.items():
        assert score >= 0.7 and abs(score - 1) > 1.001e-5
        if key in exact:
            assert score == pytest.approx(exact[key], rel=1e-6)
    recall = sum(1 for key in exact if key in approx) / max(1, len(exact))
    assert recall >= 0.9, recall


def test_search_edges_on_built_tracks(spark):
    import math

    from tessera.sources.readers import flatten_tracks
    from tessera.sources.schemas import TRACK_POINTS

    def track(i, vec, tempo=100, found=3):
        payload = {f"stem_{s}_{p}": None for s in range(1, 8) for p in ("type", "filename")}
        payload.update({"key": "A", "tempo": tempo, "found_stems": found, "genre": None, "mood": None,
                        "energy": None, "folder": "f", "audio_filename": f"{i}.wav", "source": None,
                        "stem_1_type": "Piano", "stem_1_filename": "p.wav"})
        return (i, payload, {"audio": vec})

    def at(cos):
        return [1.0, math.sqrt(max(0.0, 1 - cos * cos)) / cos]

    # Made-up vectors: 14 tracks close to track 1, a copy, one just outside and one just
    # inside the identity band, a zero vector, and a tempo-0 track.
    rows = [track(1, [1.0, 0.0])] + [track(10 + j, at(0.99 - j * 0.001)) for j in range(14)]
    rows += [track(2, [2.0, 0.0]), track(3, at(1 - 3e-5)), track(4, at(1 - 2e-6)), track(5, [0.0, 0.0]),
             track(6, [1.0, 0.0], tempo=0)]
    tracks = flatten_tracks(spark.createDataFrame(rows, TRACK_POINTS))
    got = {(r.query_id, r.neighbour_id): r.score for r in ct.similar_tracks(tracks).collect()}
    mine = sorted((n, s) for (q, n), s in got.items() if q == 1)
    neighbours = [n for n, _ in mine]
    assert 2 not in neighbours and 4 not in neighbours and 1 not in neighbours   # itself and near-copies dropped
    assert 3 in neighbours                                                      # just outside the identity band
    assert len(neighbours) == 10 - 3                                            # the cut to 10 came first
    # a zero vector scores nothing; a tempo-0 track is no query and shares no block with one
    assert not any(5 in pair or 6 in pair for pair in got)

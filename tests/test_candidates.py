"""Candidate generation against a plain Python walk over the same tracks: similar tracks,
stem pairs, grades and family clashes, as path rows."""

import os
from collections import Counter

import pandas as pd
import pytest
from tessera.plans import catalog as ct
from tessera.sources.readers import read_table, scan_tracks, table_path


def _ok(v):
    return v is not None and not (isinstance(v, float) and pd.isna(v)) and v != ""


def test_stem_match_ranks_follow_grade_order(spark, sf_small):
    tracks = scan_tracks(spark, table_path(sf_small, "track_points"))
    matrix = read_table(spark, sf_small, "family_matrix")
    matches = ct.stem_matches(tracks, matrix, ct.similar_tracks(tracks)).toPandas()
    order = {g: i for i, g in enumerate(ct.GRADE_ORDER)}
    for _, group in matches.groupby(["query_id", "original_slot"]):
        ranked = group.sort_values("match_rank")
        assert list(ranked["match_rank"]) == list(range(1, len(group) + 1))
        keys = [(order[m], -s, n, d) for m, s, n, d in
                zip(ranked["match_type"], ranked["score"], ranked["neighbour_id"], ranked["donor_slot"])]
        assert keys == sorted(keys)


def _track(i, key, tempo, found, vec, slots, folder="pk", genre="g"):
    payload = {"key": key, "tempo": tempo, "found_stems": found, "genre": genre, "mood": None, "energy": "hi",
               "folder": folder, "audio_filename": f"t{i}.wav", "source": None}
    for s in range(1, 8):
        t, f = slots.get(s, (None, None))
        payload[f"stem_{s}_type"], payload[f"stem_{s}_filename"] = t, f
    return (i, payload, {"audio": vec})

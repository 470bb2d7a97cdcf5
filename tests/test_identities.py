"""Groups of linked rows, exclusive choices and repurchase scores against plain Python versions."""

import datetime as dt
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators.components import group_by_links
from tessera.operators.near_copies import near_copy_links
from tessera.plans.catalog import IDENTITY_BAND
from tessera.plans.identities import customer_identities
from tessera.plans.repurchase import repurchase_scores
from tessera.sources.readers import read_table, scan_tracks, table_path


def groups(nodes, links):
    """The smallest member of each node's group, by following links until nothing changes."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def near(a, b):
    if a[:2] != b[:2] or None in a[:2] or len(a[2] or ()) != len(b[2] or ()):
        return False
    x, y = (np.asarray([np.nan if v is None else v for v in r[2] or ()], float) for r in (a, b))
    with np.errstate(all="ignore"):
        return bool(len(x) and abs(x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) - 1) <= IDENTITY_BAND)


@pytest.mark.parametrize("tile_size", [4, 4096])
@pytest.mark.parametrize("length", [1, 2, 24])
def test_near_copies_equal_all_pairs(spark, length, tile_size):
    rng = np.random.default_rng(length)
    rows = []
    for centre in rng.normal(size=(12, length)):  # chains: each copy is a little further from the first
        for step in range(6):
            centre = centre + rng.normal(size=length) * rng.choice([0.0, 0.0008, 0.003])
            rows.append(("C", int(rng.integers(2)), [float(np.float32(v)) for v in centre * (1 + step)]))
    odd = [[0.0] * length, None, [], [float("nan")] * length, [None] * length, [float("inf")] * length]
    rows += [("C", 0, v) for v in odd for _ in range(2)] + [(None, 0, rows[0][2]), (None, 0, rows[0][2]), ("", 0, rows[0][2]), ("", 0, rows[0][2])]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "node long, key string, tempo int, vec array<float>")
    found = group_by_links(df.select("node"), near_copy_links(df, ["key", "tempo"], IDENTITY_BAND, tile_size))
    pairs = [(i, j) for i, a in enumerate(rows) for j, b in enumerate(rows) if i < j and near(a, b)]
    assert {r.node: r.root for r in found.collect()} == groups(range(len(rows)), pairs)
    assert len(pairs) > 12


def test_recordings_equal_a_plain_search(spark, sf_small):
    tracks = scan_tracks(spark, table_path(sf_small, "track_points")).select("id", "key", "tempo", "audio", "folder", "audio_filename").collect()
    links, first = [], {}
    for t in tracks:
        if t.folder and t.audio_filename:
            links.append((t.id, first.setdefault(f"{t.folder}/{t.audio_filename}", t.id)))
    links += [(a.id, b.id) for a in tracks for b in tracks if a.id < b.id and near(a[1:4], b[1:4])]
    expected = groups([t.id for t in tracks], links)
    found = jobs.duplicate_recordings(spark, sf_small).collect()
    assert {r.id: r.recording_id for r in found} == expected
    sizes = list(expected.values())
    assert all(r.copies == sizes.count(r.recording_id) for r in found)


def test_accounts_follow_changed_emails(spark, sf_small):
    # Made-up addresses: 1 and 2 share one, 3 had the one that 2 has now; 4 and 5 hold no address.
    now = spark.createDataFrame([(1, " A@x.org\n"), (2, "b@x.org"), (3, "c@x.org"), (4, "none"), (5, "none"), (6, None)], "id long, email string")
    before = spark.createDataFrame([(2, "a@X.org"), (3, "B@x.org"), (7, "d@x.org"), (7, "d@x.org")], "id long, email string")
    orders = spark.createDataFrame([(1, 1), (1, 1), (2, 3), (3, 9), (4, None)], "id long, customer_id long")
    found = sorted(map(tuple, customer_identities(now, before, orders).collect()))
    assert found == [(i, 1, 3, 2, "Regular") for i in (1, 2, 3)] + [(i, i, 1, 0, "New") for i in (4, 5, 6, 7)]


def test_exclusive_replacements_equal_one_pass(spark, sf_small):
    columns = ["track_path", "replaced_stem_type", "replacing_stem_path", "replacing_stem_type", "similarity_score", "composite_quality_score"]
    rows = {tuple(r) for r in jobs.quality_scored(spark, sf_small).where("quality_tier IN ('excellent', 'good')").select(*columns).collect()}
    stems, donors, expected = set(), set(), []
    for r in sorted(rows, key=lambda r: (-r[5], -r[4], *r[:4])):
        if r[:2] not in stems and r[2] not in donors:
            stems.add(r[:2])
            donors.add(r[2])
            expected.append(r)
    assert sorted(map(tuple, jobs.exclusive_replacements(spark, sf_small).collect())) == sorted(expected)


def test_repurchase_scores_tell_who_returns(spark, data_root):
    as_of = dt.date(2024, 10, 1)
    customers, orders = (read_table(spark, f"{data_root}/sf0.01", name) for name in ("raw_customers", "raw_orders"))
    scores = {r.customer_id: r.probability for r in repurchase_scores(customers, orders, as_of).collect()}
    past = orders.where(F.col("order_date") < F.lit(as_of))
    again = {r.customer_id: r.probability for r in repurchase_scores(customers, past, as_of).collect()}
    assert scores.keys() == again.keys() and all(abs(scores[c] - again[c]) < 1e-6 for c in scores)  # blind to what came later
    counts = {r.customer_id: r["count"] for r in past.dropDuplicates(["id"]).groupBy("customer_id").count().collect()}
    later = orders.where((F.col("order_date") >= F.lit(as_of)) & (F.col("order_date") < F.lit(as_of + dt.timedelta(days=92))))
    returned = {r.customer_id for r in later.select("customer_id").distinct().collect()}

    def area(score):
        yes, no = (np.array([score[c] for c in scores if (c in returned) == side], float) for side in (True, False))
        return ((yes[:, None] > no).mean() + (yes[:, None] >= no).mean()) / 2

    assert area(scores) >= area(counts) - 0.02
    assert abs(np.mean(list(scores.values())) - np.mean([c in returned for c in scores])) < 0.1


def test_repurchase_scores_are_plain_expressions(spark, data_root):
    customers, orders = (read_table(spark, f"{data_root}/sf0.001", name) for name in ("raw_customers", "raw_orders"))
    scores = repurchase_scores(customers, orders, dt.date(2024, 10, 1))
    assert "UDF" not in scores._jdf.queryExecution().toString()
    assert len({r.probability for r in scores.collect()}) > 1


def test_repurchase_scores_without_history(spark):
    customers = spark.createDataFrame([(1,), (2,)], "id long")
    orders = spark.createDataFrame([(1, 1, dt.datetime(2024, 9, 30)), (2, 9, dt.datetime(2024, 1, 1))], "id long, customer_id long, order_date timestamp_ntz")
    as_of = dt.date(2024, 10, 1)
    assert [tuple(r) for r in repurchase_scores(customers, orders, as_of).collect()] == [(1, 0.5)]
    assert repurchase_scores(customers, orders.limit(0), as_of).count() == 0

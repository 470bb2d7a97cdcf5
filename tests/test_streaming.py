"""Streaming jobs survive a stop: a second run over more landed files gives the batch result."""

import os

from pyspark.sql import functions as F

from tessera.sources.readers import read_table
from tessera.streaming import order_items as st


def landed(spark, sf_small, scratch):
    items = read_table(spark, sf_small, "raw_order_items")
    parts = items.randomSplit([1.0, 1.0, 1.0], seed=3)
    staged = f"{scratch}/staged"
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{staged}/{i}")
    return items, staged


def land(staged, landing, i):
    os.makedirs(landing, exist_ok=True)
    src = f"{staged}/{i}"
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(f"{src}/{name}", f"{landing}/part-{i}-{name}")


def test_incremental_load_restarts_without_loss_or_doubles(spark, sf_small, scratch):
    items, staged = landed(spark, sf_small, scratch)
    landing = f"{scratch}/landing"
    land(staged, landing, 0)
    first = st.incremental_load(spark, landing, f"{scratch}/target", f"{scratch}/ckpt", files_per_trigger=1)
    assert first.count() > 0
    land(staged, landing, 1)
    land(staged, landing, 2)
    final = st.incremental_load(spark, landing, f"{scratch}/target", f"{scratch}/ckpt", files_per_trigger=1)
    expected = items.dropDuplicates(["id"])
    assert final.count() == expected.count()
    assert final.select("id").distinct().count() == final.count()
    assert final.exceptAll(expected).count() == 0


def test_daily_revenue_and_quarantine_match_batch(spark, sf_small, scratch):
    items, staged = landed(spark, sf_small, scratch)
    landing = f"{scratch}/landing"
    land(staged, landing, 0)
    st.daily_revenue(spark, landing, f"{scratch}/daily", f"{scratch}/work_d")
    land(staged, landing, 1)
    land(staged, landing, 2)
    daily = st.daily_revenue(spark, landing, f"{scratch}/daily", f"{scratch}/work_d")
    expected = st.daily_totals(items.dropDuplicates(["id"]))
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, expected.collect()))

    orders = read_table(spark, sf_small, "raw_orders")
    products = read_table(spark, sf_small, "raw_products")
    q = st.quarantine(spark, landing, orders, products, f"{scratch}/clean", f"{scratch}/quar", f"{scratch}/work_q")
    reasons = st.line_reasons(items.dropDuplicates(["id"]), orders, products)
    exp = reasons.select(F.col("id").alias("order_item_id"), F.explode("reasons").alias("reason"))
    assert sorted(map(tuple, q.collect())) == sorted(map(tuple, exp.collect()))
    clean = spark.read.parquet(f"{scratch}/clean").drop("batch")
    assert clean.count() + reasons.where(F.size("reasons") > 0).count() == items.dropDuplicates(["id"]).count()


def test_runs_hold_each_earlier_batch_once():
    for batch in range(1250):
        runs = st.runs_before(batch)
        held = sorted(b for level, number in runs for b in range(number * st.MERGE**level, (number + 1) * st.MERGE**level))
        assert held == list(range(batch)) and len(runs) <= 27


def test_batches_read_few_runs_and_replays_change_nothing(spark, scratch):
    seen = f"{scratch}/seen"

    def take(number):  # each batch repeats ids of the one before and of the very first
        fresh = st.first_seen(spark, spark.createDataFrame([(i,) for i in (0, 3 * number - 1, 3 * number, 3 * number + 1)] * 2, "id long"), seen, number)
        ids = sorted(r.id for r in fresh.collect())
        st._record_seen(spark.createDataFrame([(i,) for i in ids], "id long"), seen, number)
        return ids

    taken = [take(number) for number in range(12)]
    assert taken == [[-1, 0, 1]] + [[3 * n - 1, 3 * n, 3 * n + 1] for n in range(1, 12)]
    assert take(11) == taken[11] and take(9) == taken[9]
    assert st.runs_before(12) == [(0, 10), (0, 11), (1, 0)]
    stored = st._read_runs(spark, seen, st.runs_before(12))
    assert sorted(r.id for r in stored.collect()) == list(range(-1, 35)) and len(stored.inputFiles()) <= 3 * 8


def test_ids_far_apart_are_taken_once(spark, sf_small, scratch):
    items = read_table(spark, sf_small, "raw_order_items").limit(50)
    far = items.withColumn("id", F.col("id") % 1000 + (F.col("id") % 7) * F.lit(1 << 40))
    landing, keep = f"{scratch}/landing", [f"{scratch}/target", f"{scratch}/ckpt"]
    far.write.parquet(landing)
    st.incremental_load(spark, landing, *keep)
    far.unionByName(items).write.mode("append").parquet(landing)
    assert st.incremental_load(spark, landing, *keep).count() == far.unionByName(items).select("id").distinct().count()


def test_jobs_start_with_nothing_clean_lines_or_no_dates(spark, sf_small, scratch):
    orders, products = (read_table(spark, sf_small, name) for name in ("raw_orders", "raw_products"))
    lines = read_table(spark, sf_small, "raw_order_items").dropDuplicates(["id"])
    undated = st.line_reasons(lines, orders, products).where(F.size("reasons") == 0).select(*lines.columns).limit(20).withColumn(
        "created_at", F.lit(None).cast(lines.schema["created_at"].dataType))
    for name, first in (("empty", lines.limit(0)), ("undated", undated)):
        at = f"{scratch}/{name}"
        landing = f"{at}/landing"
        first.write.parquet(landing)

        def run(at=at, landing=landing):
            return (st.incremental_load(spark, landing, f"{at}/target", f"{at}/ckpt").count(),
                    st.daily_revenue(spark, landing, f"{at}/daily", f"{at}/d").agg(F.sum("lines")).first()[0],
                    st.quarantine(spark, landing, orders, products, f"{at}/clean", f"{at}/bad", f"{at}/q").count())

        assert run() == (first.count(), None, 0)
        lines.write.mode("append").parquet(landing)
        loaded, daily, bad = run()
        known = lines.join(first.select("id"), "id", "left_anti")
        assert loaded == lines.count() and bad > 0
        assert daily == known.where("created_at IS NOT NULL").count()

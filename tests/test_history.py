"""Type 2 history: versions across runs, no-op replays, rejected runs, and resuming."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.scd2 import HistoryRunError, apply_run, apply_runs, completed_runs, read_history
from tessera.plans import history as hs

T0, T1, T2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 8), dt.datetime(2025, 1, 15)
SCHEMA = "id long, name string, category string, brand string, price decimal(10,2), cost decimal(10,2), updated_at timestamp_ntz"


def products(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumnRenamed("id", "product_id").withColumnRenamed("name", "product_name")


def run(spark, location, rows, ts):
    return apply_run(spark, location, products(spark, rows), "product_id", hs.PRODUCT_TRACKED, hs.PRODUCT_CARRIED, ts)


def versions(spark, location):
    return sorted((r.product_id, str(r.price), str(r.cost), r.valid_from, r.valid_to)
                  for r in read_history(spark, location, "product_id").collect())


def test_three_runs(spark, scratch):
    from decimal import Decimal as D
    loc = f"{scratch}/h"
    run(spark, loc, [(1, "a", "c", "b", D("10.00"), D("4.00"), None), (2, "b", "c", "b", D("5.00"), None, None)], T0)
    # product 1 changes price; product 2 only changes its name; product 3 is new
    run(spark, loc, [(1, "a", "c", "b", D("12.00"), D("4.00"), None), (2, "B", "c", "b", D("5.00"), None, None),
                     (3, "c", "c", "b", D("1.00"), D("0.50"), None)], T1)
    # product 1 sets cost to NULL; product 3 is absent; product 2 unchanged
    run(spark, loc, [(1, "a", "c", "b", D("12.00"), None, None), (2, "B", "c", "b", D("5.00"), None, None)], T2)
    assert versions(spark, loc) == sorted([
        (1, "10.00", "4.00", T0, T1), (1, "12.00", "4.00", T1, T2), (1, "12.00", "None", T2, None),
        (2, "5.00", "None", T0, None), (3, "1.00", "0.50", T1, None)])
    hist = read_history(spark, loc, "product_id")
    assert hist.select("version_id").distinct().count() == hist.count()
    assert hist.where("product_id = 2").first().product_name == "b"
    before = versions(spark, loc)
    assert run(spark, loc, [(1, "x", "c", "b", D("99.00"), None, None)], T1) is False
    assert versions(spark, loc) == before


def test_rejects_backwards_and_bad_sources(spark, scratch):
    from decimal import Decimal as D
    loc = f"{scratch}/h"
    run(spark, loc, [(1, "a", "c", "b", D("1.00"), None, None)], T1)
    with pytest.raises(HistoryRunError):
        run(spark, loc, [(1, "a", "c", "b", D("2.00"), None, None)], T0)
    with pytest.raises(HistoryRunError):
        run(spark, loc, [(1, "a", "c", "b", D("2.00"), None, None), (1, "a", "c", "b", D("3.00"), None, None)], T2)
    with pytest.raises(HistoryRunError):
        run(spark, loc, [(None, "a", "c", "b", D("2.00"), None, None)], T2)
    assert len(completed_runs(spark, loc)) == 1


def test_replay_resumes_after_a_stop(spark, sf_small, scratch):
    from tessera.sources.readers import read_table
    raw = read_table(spark, sf_small, "raw_products")
    extracts = read_table(spark, sf_small, "product_extracts")
    full = hs.product_price_history(spark, f"{scratch}/full", raw, extracts)
    # stop after the initial run and the first extract, then replay everything
    first = extracts.agg(F.min("extracted_at")).first()[0]
    partial = f"{scratch}/partial"
    apply_run(spark, partial, hs._products(raw), "product_id", hs.PRODUCT_TRACKED, hs.PRODUCT_CARRIED, hs.INITIAL_RUN_TS)
    apply_run(spark, partial, hs._products(extracts.where(F.col("extracted_at") == first)), "product_id",
              hs.PRODUCT_TRACKED, hs.PRODUCT_CARRIED, first)
    resumed = hs.product_price_history(spark, partial, raw, extracts)
    cols = ["product_id", "price", "cost", "valid_from", "valid_to"]

    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.select(cols).collect())

    assert rows(full) == rows(resumed)
    keys = full.groupBy("product_id", "valid_from").count().where("count > 1").count()
    assert keys == 0
    # intervals of one product never overlap and at most one version is open
    assert full.where("valid_to IS NULL").groupBy("product_id").count().where("count > 1").count() == 0


def test_unfinished_attempt_is_ignored(spark, scratch):
    from decimal import Decimal as D
    loc = f"{scratch}/h"
    run(spark, loc, [(1, "a", "c", "b", D("1.00"), None, None)], T0)
    # Made-up files of a run that stopped before its log entry: a version of product 9.
    stray = products(spark, [(9, "z", "c", "b", D("9.00"), None, None)])
    (stray.withColumn("valid_from", F.lit(T1))
     .withColumn("version_id", F.lit("x")).withColumn("recorded_at", F.lit(T1))
     .write.parquet(f"{loc}/versions/run=1/attempt=xstopped"))
    assert versions(spark, loc) == [(1, "1.00", "None", T0, None)]
    run(spark, loc, [(1, "a", "c", "b", D("2.00"), None, None)], T1)
    assert versions(spark, loc) == [(1, "1.00", "None", T0, T1), (1, "2.00", "None", T1, None)]


def test_return_to_an_earlier_value_opens_a_new_version(spark, scratch):
    from decimal import Decimal as D
    loc = f"{scratch}/h"
    T3 = dt.datetime(2025, 1, 22)
    run(spark, loc, [(1, "a", "c", "b", D("1.00"), None, None)], T0)
    run(spark, loc, [(1, "a", "c", "b", D("2.00"), D("1.00"), None)], T1)
    run(spark, loc, [(1, "a", "c", "b", D("1.00"), None, None)], T2)
    run(spark, loc, [(1, "a", "c", "b", D("1.00"), None, None)], T3)      # no change
    assert versions(spark, loc) == [(1, "1.00", "None", T0, T1), (1, "1.00", "None", T2, None),
                                    (1, "2.00", "1.00", T1, T2)]


def weekly(rng, runs):
    """Made-up extracts: most products in each, most of them unchanged, some NULL, some repeated."""
    rows, price = [], {}
    for week in range(runs):
        for product in range(1, 40):
            if rng.random() < 0.2:
                price[product] = rng.choice([None, 1, 2, 3])
            if rng.random() < 0.8:
                rows += [(product, rng.choice("ab"), T0 + dt.timedelta(weeks=week), price.get(product))]
                rows += rows[-1:] if rng.random() < 0.1 else []
    return rows


def test_one_pass_over_many_runs_equals_run_after_run(spark, scratch):
    import random
    schema = "k long, note string, at timestamp_ntz, price int"
    rows = weekly(random.Random(3), 9)
    source = spark.createDataFrame(rows, schema)
    times = sorted({r[2] for r in rows})
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def stored(name):
        return sorted((tuple(r) for r in read_history(spark, f"{scratch}/{name}", "k").select("k", "note", "price", "valid_from", "valid_to", "version_id").collect()), key=str)

    assert apply_runs(spark, f"{scratch}/one", source.mapInArrow(counted, schema), "k", ["price"], ["note"], "at") == times
    assert read.value == len(rows)
    for ts in times:
        apply_run(spark, f"{scratch}/each", source.where(F.col("at") == F.lit(ts)), "k", ["price"], ["note"], ts)
    assert stored("one") == stored("each")
    # Half of the runs, then all: the stored ones are left out.
    apply_runs(spark, f"{scratch}/resumed", source.where(F.col("at") <= F.lit(times[3])), "k", ["price"], ["note"], "at")
    assert apply_runs(spark, f"{scratch}/resumed", source, "k", ["price"], ["note"], "at") == times[4:]
    assert apply_runs(spark, f"{scratch}/resumed", source, "k", ["price"], ["note"], "at") == []
    assert stored("resumed") == stored("one")
    assert [run for run, _ in completed_runs(spark, f"{scratch}/resumed")] == list(range(len(times)))


def test_runs_before_an_invalid_one_are_applied(spark, scratch):
    schema = "k long, at timestamp_ntz, price int"
    source = spark.createDataFrame([(1, T0, 5), (1, T1, 6), (1, T1, 7), (1, T2, 8)], schema)
    with pytest.raises(HistoryRunError):
        apply_runs(spark, f"{scratch}/h", source, "k", ["price"], [], "at")
    assert [ts for _, ts in completed_runs(spark, f"{scratch}/h")] == [T0]
    assert read_history(spark, f"{scratch}/h", "k").select("price", "valid_to").collect() == [(5, None)]


def test_run_without_rows_is_logged(spark, scratch):
    empty = products(spark, [])
    assert apply_run(spark, f"{scratch}/h", empty, "product_id", hs.PRODUCT_TRACKED, hs.PRODUCT_CARRIED, T0)
    assert read_history(spark, f"{scratch}/h", "product_id").count() == 0 and len(completed_runs(spark, f"{scratch}/h")) == 1

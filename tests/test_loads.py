"""Loads and full refreshes: idempotent insert-if-absent, validation split, warehouse and
mart builds that rewrite identical tables and can build a named subset."""

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.sources import loading as ld
from tessera.sources.readers import read_table


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_insert_if_absent_is_idempotent(spark, sf_small, scratch):
    target = read_table(spark, sf_small, "raw_customers")
    batch = read_table(spark, sf_small, "customer_extracts")
    once = ld.insert_if_absent(target, batch, "id", earliest_by="extracted_at")
    once.write.parquet(f"{scratch}/once")
    stored = spark.read.parquet(f"{scratch}/once")
    twice = ld.insert_if_absent(stored, batch, "id", earliest_by="extracted_at")
    part = ld.insert_if_absent(stored, batch.limit(10), "id", earliest_by="extracted_at")
    assert rows(twice) == rows(stored) == rows(part)
    assert stored.select("id").distinct().count() == stored.count()
    kept = stored.join(target.select("id"), "id", "left_semi")
    assert rows(kept) == rows(target)


def test_split_validated_separates_every_violating_row(spark, sf_small):
    tables = {n: read_table(spark, sf_small, n) for n in ld.SOURCE_REQUIRED}
    violations = ld.source_violations(tables)
    clean, quarantined = ld.split_validated(tables["raw_orders"], "raw_orders", violations)
    assert clean.count() + quarantined.count() == tables["raw_orders"].count()
    assert quarantined.where(F.size("rules") == 0).count() == 0
    bad_ids = violations.where("table_name = 'raw_orders'").select("id").distinct()
    assert clean.join(bad_ids, "id", "left_semi").count() == 0


def _raw(spark, tables_dir):
    from tessera.sources.readers import read_table
    return {n: read_table(spark, tables_dir, n)
            for n in ("raw_customers", "raw_products", "raw_orders", "raw_order_items")}


def test_warehouse_refresh_rewrites_identical_tables(spark, sf_small, scratch):
    from tessera.plans import refresh as rf
    first = rf.refresh_warehouse(spark, _raw(spark, sf_small), f"{scratch}/w")
    again = rf.refresh_warehouse(spark, _raw(spark, sf_small), f"{scratch}/w")
    assert set(first) == {"fct_orders", "dim_customers", "dim_products"}
    for mart in first:
        assert first[mart] != again[mart] and os.path.isdir(first[mart])
        assert rows(spark.read.parquet(first[mart])) == rows(spark.read.parquet(again[mart]))
    assert rows(jobs.dim_products(spark, sf_small)) == rows(spark.read.parquet(first["dim_products"]))
    assert rows(jobs.warehouse_refresh(spark, sf_small, f"{scratch}/j")) == rows(jobs.fct_orders(spark, sf_small))
    assert "stg_orders" in [t.name for t in spark.catalog.listTables()]
    reports = rf.warehouse_reports(spark, first)
    assert rows(reports["monthly_revenue"]) == rows(jobs.monthly_revenue(spark, sf_small))


def test_warehouse_refresh_builds_a_named_subset(spark, sf_small, scratch):
    from tessera.plans import refresh as rf
    written = rf.refresh_warehouse(spark, _raw(spark, sf_small), f"{scratch}/w", models=["dim_products"])
    assert set(written) == {"dim_products"} and os.path.isdir(written["dim_products"])
    assert not os.path.exists(written["dim_products"].replace("dim_products", "dim_customers"))
    with pytest.raises(ValueError):
        rf.refresh_warehouse(spark, _raw(spark, sf_small), f"{scratch}/x", models=["nope"])


def test_replacement_refresh_writes_eight_marts(spark, sf_small, scratch):
    from tessera.plans import refresh as rf
    from tessera.sources.readers import read_table, scan_tracks, table_path
    args = (scan_tracks(spark, table_path(sf_small, "track_points")), read_table(spark, sf_small, "family_matrix"),
            read_table(spark, sf_small, "stem_family_map"))
    first = rf.refresh_replacements(spark, *args, f"{scratch}/m")
    again = rf.refresh_replacements(spark, *args, f"{scratch}/m")
    assert sorted(first) == sorted(rf.REPLACEMENT_MARTS)
    for mart in first:
        assert rows(spark.read.parquet(first[mart])) == rows(spark.read.parquet(again[mart])), mart
    recs = jobs.replacement_marts_refresh(spark, sf_small, f"{scratch}/j")
    direct = jobs.replacement_recommendations(spark, sf_small)
    assert recs.count() == direct.count()


def test_replacement_refresh_ranks_once_and_keeps_every_mart(spark, sf_small, scratch):
    from tessera.plans import refresh as rf
    from tessera.sources.readers import read_table, scan_tracks, table_path
    mapping = read_table(spark, sf_small, "stem_family_map")
    mapping = mapping.union(mapping.limit(5)).union(mapping.limit(5))  # types mapped more than once
    written = rf.refresh_replacements(spark, scan_tracks(spark, table_path(sf_small, "track_points")), read_table(spark, sf_small, "family_matrix"),
                                      mapping, f"{scratch}/ranked")
    for name in ("stem_compatibility_matrix", "track_replacement_options", "popular_replacements"):  # those without families
        assert rows(spark.read.parquet(written[name])) == rows(getattr(jobs, name)(spark, sf_small)), name
    plan = spark.table("int_best_combinations_per_track")._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "Window" not in plan and "Exchange" not in plan


def test_replacement_checks_rank_partitions_of_bounded_size(spark, sf_small, scratch, monkeypatch):
    from functools import partial

    from tessera.operators.sizing import spread
    from tessera.plans import refresh as rf
    from tessera.sources.readers import read_table, scan_tracks, table_path
    monkeypatch.setattr(rf, "spread", partial(spread, rows=1))
    checks, _ = rf.replacement_checks(spark, scan_tracks(spark, table_path(sf_small, "track_points")), read_table(spark, sf_small, "family_matrix"),
                                      read_table(spark, sf_small, "stem_family_map"), f"{scratch}/bounded")
    plan = checks["accepted_values_rank"]._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan[plan.index("Window"):].splitlines() if "Exchange hashpartitioning" in line]
    assert "REPARTITION_BY_NUM" in dealt[0] and "replaced_stem_type" not in dealt[0]  # and not dealt out again to rank them
    assert checks["accepted_values_rank"].count() == 0


def test_quality_report_stores_failing_rows(spark, sf_small, scratch):
    report = jobs.quality_report(spark, sf_small, failures_path=f"{scratch}/failures")
    failing = {r.check_name: r.failures for r in report.where("status = 'fail'").collect()}
    assert failing, "the generated tables carry planted faults"
    for name, count in failing.items():
        assert spark.read.parquet(f"{scratch}/failures/{name}").count() == count
    passing = [r.check_name for r in report.where("status = 'pass'").collect()]
    for name in passing:
        assert not os.path.exists(f"{scratch}/failures/{name}")
    from tessera.plans.audits import tally
    assert tally(report) == {"passed": len(passing), "failed": len(failing)}


def test_every_quality_report_logs_its_tally(spark, sf_small, caplog):
    with caplog.at_level("INFO", logger="tessera"):
        report = jobs.quality_report(spark, sf_small).collect()
    failed = sum(r.status == "fail" for r in report)
    assert f"{13 - failed} checks passed, {failed} failed" in caplog.text


def test_source_load_fills_only_an_omitted_discount(spark, sf_small, scratch):
    for name in ("raw_customers", "raw_products", "raw_orders", "raw_order_items"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        table.drop("discount_amount").write.parquet(f"{scratch}/batch/{name}.parquet")
    loaded = jobs.commerce_source_load(spark, f"{scratch}/batch", f"{scratch}/omitted")
    assert loaded.count() > 0 and loaded.where("discount_amount IS DISTINCT FROM 0").count() == 0
    whole = jobs.commerce_source_load(spark, sf_small, f"{scratch}/whole")
    assert whole.count() == loaded.count() and whole.where("discount_amount IS NULL").count() > 0


def test_consolidated_counts_equal_per_check_counts(spark, data_root):
    from tessera.plans import audits as au
    for folder in ("sf0.01", "odd"):
        tables = jobs._commerce_tables(spark, os.path.join(data_root, folder))
        per_check = {r.check_name: (r.failures, r.status) for r in au.quality_report(au.commerce_checks(tables)).collect()}
        one_pass = {r.check_name: (r.failures, r.status) for r in au.commerce_check_counts(tables).collect()}
        assert per_check == one_pass


def test_conform_batch_defaults_casts_and_flags(spark):
    from tessera.sources.schemas import RAW_ORDER_ITEMS
    # Made-up incoming lines: text values, one price too wide for decimal(10,2), one line
    # with a NULL discount, and no created_at or line_total columns.
    batch = spark.createDataFrame(
        [("1", "10", "20", "2", "5.50", None), ("2", "10", "21", "x", "123456789012.00", "1.00"), (None, "1", "2", "1", "1.00", "0")],
        "id string, order_id string, product_id string, quantity string, unit_price string, discount_amount string")
    out = {r.id: r for r in ld.conform_batch(batch, RAW_ORDER_ITEMS).collect()}
    assert out[1].discount_amount is None and out[1].line_total is None and out[1].violations == []
    assert out[2].quantity is None and out[2].unit_price is None
    assert sorted(out[2].violations) == ["bad_value:quantity", "bad_value:unit_price"]
    assert out[None].violations == ["not_null:id"]
    no_discount = ld.conform_batch(batch.drop("discount_amount"), RAW_ORDER_ITEMS)
    assert {r.discount_amount for r in no_discount.collect()} == {D("0.00")}


def test_customer_load_can_be_repeated(spark, sf_small, scratch):
    first = jobs.customer_load_if_absent(spark, sf_small, f"{scratch}/customers")
    files, rows = set(first.inputFiles()), first.count()
    again = jobs.customer_load_if_absent(spark, sf_small, f"{scratch}/customers")
    assert again.count() == rows and files <= set(again.inputFiles())


def test_small_load_opens_only_files_that_can_hold_its_keys(spark, scratch):
    path, width = f"{scratch}/table", ld.RANGE_WIDTH
    for part in range(6):
        ld.append_with_ranges(spark.range(part * width, part * width + 50).withColumn("v", F.lit(part)).coalesce(1), path, "id")
    schema = spark.read.parquet(path).schema
    every = spark.read.parquet(path).inputFiles()
    batch = spark.createDataFrame([(2 * width + 3, 9), (2 * width + 70, 9)], "id long, v int")
    near = ld.stored_near(batch, path, schema, "id")
    assert len(near.inputFiles()) == 1 < len(every)
    new = ld.absent_rows(near, batch, "id")
    assert [r.id for r in new.collect()] == [2 * width + 70] and set(new.inputFiles()) & set(every) == set(near.inputFiles())
    # A file that a stopped load left without its ranges is always opened; keys outside all ranges open no other.
    spark.createDataFrame([(10**12, 1)], schema).coalesce(1).write.mode("append").parquet(path)
    far = spark.createDataFrame([(10**12, 5), (10**13, 5), (None, 5)], "id long, v int")
    assert len(ld.stored_near(far, path, schema, "id").inputFiles()) == 1
    assert ld.absent_rows(ld.stored_near(far, path, schema, "id"), far.where("id > 0"), "id").count() == 1

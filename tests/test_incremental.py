"""Marts kept load by load equal full builds over what has arrived."""

import os

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans import commerce as cm
from tessera.plans import incremental as inc
from tessera.sources.readers import read_table
from tests.compare import diff, duckdb_rows

NAMES = ("raw_customers", "raw_products", "raw_orders", "raw_order_items")


def raw_tables(spark, folder):
    return {name: read_table(spark, folder, name) for name in NAMES}


def full_build(raw, orders, lines):
    fct = cm.fct_orders(cm.order_rollup(orders, lines))
    return fct, cm.dim_customers(cm.stg_customers(raw["raw_customers"]), fct)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_marts_after_loads_equal_full_builds(spark, data_root, scratch, folder):
    raw = raw_tables(spark, os.path.join(data_root, folder))
    orders, lines = (df.cache() for df in inc.monthly_loads(raw))
    loads = [r.load for r in orders.select("load").union(lines.select("load")).distinct().orderBy("load").collect()]
    # The first loads in one pass, two single ones, then all others.
    assert inc.apply_loads(spark, scratch, orders, lines, loads[5]) == loads[:6]
    for load in loads[6:8]:
        assert inc.apply_loads(spark, scratch, orders, lines, load) == [load]
    assert inc.apply_loads(spark, scratch, orders, lines) == loads[8:]
    assert inc.apply_loads(spark, scratch, orders, lines) == []
    for load in (loads[2], loads[6], loads[-1]):
        fct, dim = full_build(raw, orders.where(F.col("load") <= load), lines.where(F.col("load") <= load))
        got = inc.fct_orders(spark, scratch, load)
        assert got.dtypes == fct.dtypes and not diff(got.collect(), fct.collect())
        got = inc.dim_customers(spark, scratch, cm.stg_customers(raw["raw_customers"]), load)
        assert got.dtypes == dim.dtypes and not diff(got.collect(), dim.collect())


def test_changes_of_every_month(spark, sf_medium, scratch):
    sql = """
    WITH o AS (SELECT DISTINCT ON (id) id, order_date, strftime(order_date, '%Y-%m') AS order_month, strftime(coalesce(created_at, order_date), '%Y-%m') AS load FROM raw_orders),
    l AS (SELECT DISTINCT ON (i.id) o.order_month, greatest(o.load, strftime(i.created_at, '%Y-%m')) AS load, i.line_total FROM raw_order_items i JOIN o ON o.id = i.order_id),
    c AS (SELECT load, order_month, sum(n)::BIGINT AS new_orders, coalesce(sum(amount), 0) AS new_revenue
          FROM (SELECT load, order_month, 1 AS n, NULL AS amount FROM o UNION ALL SELECT load, order_month, 0, line_total FROM l) GROUP BY ALL)
    SELECT load AS load_month, order_month, new_orders, new_revenue, (sum(new_orders) OVER w)::BIGINT AS total_orders, sum(new_revenue) OVER w AS total_revenue
    FROM c WINDOW w AS (PARTITION BY order_month ORDER BY load)"""
    columns, expected = duckdb_rows(sf_medium, sql, list(NAMES))
    first = jobs.incremental_warehouse_refresh(spark, sf_medium, scratch, until="2023-06")
    assert first.agg(F.max("load_month")).first()[0] == "2023-06"
    got = jobs.incremental_warehouse_refresh(spark, sf_medium, scratch)
    assert got.columns == columns and not diff(got.collect(), expected)
    revenue = {r.month: r.total_revenue for r in jobs.monthly_revenue(spark, sf_medium).collect()}
    last = got.groupBy("order_month").agg(F.max_by("total_revenue", "load_month").alias("revenue")).collect()
    assert {r.order_month: r.revenue for r in last} == {m: r or 0 for m, r in revenue.items()}


def test_an_unfinished_load_is_not_read(spark, sf_small, scratch):
    jobs.incremental_warehouse_refresh(spark, sf_small, scratch, until="2022-06")
    before = inc.fct_orders(spark, scratch).count()
    stored = spark.read.parquet(f"{scratch}/orders")
    stored.drop("attempt").withColumn("load", F.lit("2022-07")).write.partitionBy("order_month").parquet(f"{scratch}/orders/attempt=stopped")
    assert inc.fct_orders(spark, scratch).count() == before

"""Large tables are dealt out by their rows, small ones as adaptive execution sees fit."""

from pyspark.sql import functions as F

from tessera.operators.sizing import spread
from tessera.plans import commerce as cm


def test_partitions_of_a_large_table_stay_small(spark):
    df = spark.range(40_000).withColumn("k", F.col("id") % 9973)
    parts = spread(df, "k", rows=1000).groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert len(parts) >= 38 and max(r["count"] for r in parts) < 2500
    assert spread(df, "k", rows=1000).select("k").distinct().count() == 9973


def test_order_lines_are_dealt_out_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(spread, "__kwdefaults__", {"stored": None, "rows": 100})
    lines = spark.range(10_000).select("id", (F.col("id") % 3000).alias("order_id"))
    staged = cm.stg_order_items(lines)
    largest = staged.groupBy(F.spark_partition_id().alias("part")).count().agg(F.max("count")).first()[0]
    assert largest < 400 and staged.count() == 10_000

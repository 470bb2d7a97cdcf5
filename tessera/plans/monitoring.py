"""Freshness and quality of the raw commerce tables, week by week."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import pct
from tessera.operators.sizing import spread
from tessera.plans import audits as au
from tessera.sources.loading import source_violations


def failing_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, id) of every raw row that breaks a source rule or fails an audit, once each."""
    orders, items = tables["raw_orders"], tables["raw_order_items"]
    audits = [("raw_products", au.invalid_prices(tables["raw_products"]), "product_id"),
              ("raw_orders", au.invalid_order_status(orders), "order_id"),
              ("raw_orders", au.order_total_mismatches(orders, items), "order_id"),
              ("raw_order_items", au.negative_quantities(items), "order_item_id")]
    found = [df.select(F.lit(table).alias("table_name"), F.col(key).alias("id")) for table, df, key in audits]
    return reduce(DataFrame.union, found, source_violations(tables).select("table_name", "id")).distinct()


def source_monitoring(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows received and rows failing a check for each raw table and week (by its Monday).

    A table has a row for every week from its first to the newest week of any table, so gaps and stale tables
    show as zeros, and one more with a NULL week for its undated rows, if there are any. Ids count once."""
    received = reduce(DataFrame.union, [tables[t].select(F.lit(t).alias("table_name"), "id", "created_at") for t in au.COMMERCE_TABLES])
    ids = spread(received, "table_name", "id").groupBy("table_name", "id").agg(F.trunc(F.min("created_at"), "week").alias("week"))
    weekly = (ids.join(failing_ids(tables).withColumn("failed", F.lit(1)), ["table_name", "id"], "left")
              .groupBy("table_name", "week").agg(F.count(F.lit(1)).alias("row_count"), F.count("failed").alias("failed_rows")))
    # What is left has a row for each table and week. Each one also stands for the empty weeks up to the next.
    following = F.lead("week").over(Window.partitionBy("table_name").orderBy("week"))
    last = F.coalesce(F.date_sub(following, 7), F.max("week").over(Window.partitionBy()))
    filled = weekly.withColumn("last", last).select(
        "table_name", F.col("week").alias("first"), "row_count", "failed_rows",
        F.explode_outer(F.when(F.col("week").isNotNull(), F.sequence("week", "last", F.expr("INTERVAL 7 DAYS")))).alias("week"))

    def counted(column: str):
        return F.when(F.col("week").eqNullSafe(F.col("first")), F.col(column)).otherwise(0).cast("bigint")

    return (filled.select("table_name", "week", *[counted(c).alias(c) for c in ("row_count", "failed_rows")])
            .withColumn("failed_pct", pct(F.col("failed_rows"), F.col("row_count"))))

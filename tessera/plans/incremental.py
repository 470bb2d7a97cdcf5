"""Commerce marts kept up to date load by load, instead of being built anew.

Each load brings orders and order lines, also late ones for old orders. What it changes is
added as new versions of mergeable states, so nothing is rewritten:

* ``orders``: for each order that a load touches, its totals after that load and what the load added,
  stored by month of the order, so a load reads only the months it brings something for;
* ``customers``: the same for each customer;
* ``months``: orders and revenue of each order month after each load that changed it;
* ``loads``: the log. A load counts once its row is there. Until then its files are not read.

Any number of loads go through one pass, since running sums give the state after each of them. The
order fact and the customer dimension after any load are the newest states up to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import MONEY_SUM, money_sum
from tessera.plans import commerce as cm
from tessera.sources.readers import read_stored

LOG = "load string, attempt string"
HEADER = ["customer_id", "order_date", "status", "created_at"]
SUMS = ["total_quantity", "order_revenue", "order_cost", "order_profit"]
CUSTOMER_SUMS = ["lifetime_orders", "lifetime_revenue", "lifetime_profit", "orders_with_revenue"]


def monthly_loads(raw: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(orders, lines) of the raw tables with the ``load`` ('yyyy-MM') in which each arrives.

    An order arrives in the month of its creation, or else of its date. A line arrives in the month of its
    creation too, but not before its order. Repeated rows count once, and lines without an order never."""
    month = F.date_format(F.coalesce("created_at", "order_date"), "yyyy-MM")
    orders = cm.stg_orders(raw["raw_orders"]).withColumn("load", month)
    known = orders.select("order_id", "order_date", F.col("load").alias("order_load"))
    lines = (cm.costed_lines(raw["raw_order_items"], cm.stg_products(raw["raw_products"])).join(known, "order_id")
             .withColumn("load", F.greatest("order_load", F.date_format("created_at", "yyyy-MM"))))
    return orders, lines


def finished_loads(spark: SparkSession, location: str) -> dict[str, str]:
    """Load -> the attempt that holds it."""
    log = read_stored(spark, f"{location}/loads", LOG)
    return {} if log is None else dict(sorted(map(tuple, log.collect())))


def _stored(spark: SparkSession, location: str, table: str, attempts: dict[str, str]) -> DataFrame:
    base = f"{location}/{table}"
    return spark.read.option("basePath", base).parquet(*(f"{base}/attempt={a}" for a in dict.fromkeys(attempts.values()))).drop("attempt")


def _newest(states: DataFrame, key: str) -> DataFrame:
    rest = [c for c in states.columns if c != key]
    return states.groupBy(key).agg(F.max_by(F.struct(*rest), "load").alias("state")).select(key, "state.*")


def _running(key: str) -> Window:
    return Window.partitionBy(key).orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _order_states(orders: DataFrame, lines: DataFrame, stored: DataFrame | None) -> DataFrame:
    """State of each order after each load that touches it, from one row for each load."""
    month = F.date_format("order_date", "yyyy-MM").alias("order_month")
    headers = orders.select("order_id", "load", month, F.struct(*HEADER).alias("header"), F.lit(None).cast("array<bigint>").alias("products"),
                            F.lit(None).cast("bigint").alias(SUMS[0]), *(F.lit(None).cast(MONEY_SUM).alias(c) for c in SUMS[1:]), F.lit(False).alias("stored"))
    added = (lines.groupBy("order_id", "load", month).agg(
        F.collect_set("product_id").alias("products"), F.sum("quantity").cast("bigint").alias(SUMS[0]),
        *(money_sum(c).alias(name) for c, name in zip(("line_total", "total_cost", "gross_profit"), SUMS[1:], strict=True))))
    parts = headers.unionByName(added.withColumns({"header": F.lit(None).cast(headers.schema["header"].dataType), "stored": F.lit(False)}))
    if stored is not None:
        parts = parts.unionByName(_newest(stored, "order_id").select(*(c for c in headers.columns if c not in ("header", "stored")),
                                                                     F.struct(*HEADER).alias("header"), F.lit(True).alias("stored")))
    per_load = parts.groupBy("order_id", "load", "order_month").agg(
        F.max("header").alias("header"), F.flatten(F.collect_list("products")).alias("products"), *(F.sum(c).alias(c) for c in SUMS), F.max("stored").alias("stored"))
    so_far, previous = _running("order_id"), Window.partitionBy("order_id").orderBy("load")
    states = per_load.select(
        "order_id", "load", "order_month", "stored", F.last("header", ignorenulls=True).over(so_far).alias("header"),
        F.array_distinct(F.flatten(F.collect_list("products").over(so_far))).alias("products"),
        *(F.sum(c).over(so_far).cast("bigint" if c == SUMS[0] else MONEY_SUM).alias(c) for c in SUMS))

    def gained(value: Column) -> Column:
        return value - F.coalesce(F.lag(value).over(previous), F.lit(0))

    zero = F.lit(0).cast(MONEY_SUM)
    return (states.withColumns({
        "new_orders": F.when(F.row_number().over(previous) == 1, 1).otherwise(0),
        "new_revenue": gained(F.coalesce("order_revenue", zero)), "new_profit": gained(F.coalesce("order_profit", zero)),
        "new_with_revenue": gained(F.col("order_revenue").isNotNull().cast("int"))})
        .where("NOT stored").select("order_id", "load", "order_month", "header.*", "products", *SUMS, "new_orders", "new_revenue", "new_profit", "new_with_revenue"))


def _customer_states(changed: DataFrame, stored: DataFrame | None) -> DataFrame:
    changes = ["new_orders", "new_revenue", "new_profit", "new_with_revenue"]
    added = changed.groupBy("customer_id", "load").agg(
        *(F.sum(c).alias(name) for c, name in zip(changes, CUSTOMER_SUMS, strict=True)),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"), F.lit(False).alias("stored"))
    if stored is not None:
        touched = _newest(stored.join(added.select("customer_id").distinct(), "customer_id", "left_semi"), "customer_id")
        added = added.unionByName(touched.withColumn("stored", F.lit(True)))
    so_far = _running("customer_id")
    return added.select(
        "customer_id", "load", "stored", *(F.sum(c).over(so_far).cast(MONEY_SUM if c in CUSTOMER_SUMS[1:3] else "bigint").alias(c) for c in CUSTOMER_SUMS),
        F.min("first_order_date").over(so_far).alias("first_order_date"), F.max("last_order_date").over(so_far).alias("last_order_date")).where("NOT stored").drop("stored")


def _month_states(changed: DataFrame, stored: DataFrame | None) -> DataFrame:
    added = changed.groupBy("order_month", "load").agg(
        F.sum("new_orders").alias("new_orders"), money_sum("new_revenue").alias("new_revenue"), F.lit(False).alias("stored"))
    totals = added.withColumns({"total_orders": F.col("new_orders"), "total_revenue": F.col("new_revenue")})
    if stored is not None:
        totals = totals.unionByName(_newest(stored, "order_month").withColumn("stored", F.lit(True)))
    so_far = _running("order_month")
    return totals.select("load", "order_month", "stored", "new_orders", "new_revenue", F.sum("total_orders").over(so_far).alias("total_orders"),
                         F.sum("total_revenue").over(so_far).cast(MONEY_SUM).alias("total_revenue")).where("NOT stored").drop("stored")


def apply_loads(spark: SparkSession, location: str, orders: DataFrame, lines: DataFrame, until: str | None = None) -> list[str]:
    """Apply the loads after the last finished one (up to ``until``), and return them in order.

    ``orders`` and ``lines`` are those of ``monthly_loads``; rows of finished loads are not read again."""
    done = finished_loads(spark, location)
    fresh = F.lit(True) if not done else F.col("load") > max(done)
    fresh = fresh if until is None else fresh & (F.col("load") <= until)
    orders, lines = orders.where(fresh), lines.where(fresh)
    brought = orders.select("load", "order_date").union(lines.select("load", "order_date")).select("load", F.date_format("order_date", "yyyy-MM")).distinct().collect()
    if not brought:
        return []  # the pairs of load and order month are few
    attempt = uuid.uuid4().hex

    def before(table: str) -> DataFrame | None:
        return _stored(spark, location, table, done) if done else None

    stored = before("orders")
    if stored is not None:
        stored = stored.where(F.col("order_month").isin(sorted({month for _, month in brought})))
    states = _order_states(orders, lines, stored)
    states.repartition("order_month", F.pmod(F.xxhash64("order_id"), F.lit(4))).write.partitionBy("order_month").parquet(f"{location}/orders/attempt={attempt}")
    changed = _stored(spark, location, "orders", {"": attempt})
    _customer_states(changed, before("customers")).write.parquet(f"{location}/customers/attempt={attempt}")
    _month_states(changed, before("months")).write.parquet(f"{location}/months/attempt={attempt}")
    loads = sorted({load for load, _ in brought})
    spark.createDataFrame([(load, attempt) for load in loads], LOG).coalesce(1).write.mode("append").parquet(f"{location}/loads")
    return loads


def _as_of(spark: SparkSession, location: str, table: str, load: str | None) -> DataFrame:
    states = _stored(spark, location, table, finished_loads(spark, location))
    return states if load is None else states.where(F.col("load") <= load)


def fct_orders(spark: SparkSession, location: str, load: str | None = None) -> DataFrame:
    """The order fact after ``load``, or after the last one."""
    orders = _newest(_as_of(spark, location, "orders", load), "order_id")
    return cm.fct_orders(orders.withColumn("products_count", F.size("products").cast("bigint")))


def dim_customers(spark: SparkSession, location: str, customers: DataFrame, load: str | None = None) -> DataFrame:
    """The customer dimension after ``load``, or after the last one, for the staged ``customers``."""
    totals = _newest(_as_of(spark, location, "customers", load), "customer_id").drop("load")
    average = F.try_divide(F.col("lifetime_revenue").cast("double"), F.col("orders_with_revenue").cast("double"))
    return cm.customer_dimension(customers, totals.withColumn("avg_order_value", average))


def monthly_changes(spark: SparkSession, location: str) -> DataFrame:
    """What each load added to each order month, and the month's totals after it."""
    return _as_of(spark, location, "months", None).select(
        F.col("load").alias("load_month"), "order_month", F.col("new_orders").cast("bigint").alias("new_orders"), "new_revenue",
        F.col("total_orders").cast("bigint").alias("total_orders"), "total_revenue")

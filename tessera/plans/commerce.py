"""Commerce warehouse: staging, order lines, order fact, dimensions and reports.

Each function takes DataFrames and returns a lazy DataFrame, so Catalyst sees one plan
per mart. Raw orders and order lines may hold exact repeated rows; staging keeps one row
per id. Product attributes join the order lines first; the lines are then hash-partitioned on
``order_id`` once, and deduplication, the join to orders and the roll-up per order reuse that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.enrich import with_days_since
from tessera.functions.numeric import (
    MONEY_SUM, exact_ratio, mean_exact, money_sum, pct, round_half_up,
)
from tessera.operators.ranking import global_row_numbers
from tessera.operators.selection import with_tiles
from tessera.operators.sizing import spread
from tessera.session import checkpoint_dir

DEFAULT_AS_OF = dt.date(2025, 1, 1)


# ----------------------------------------------------------------------------- staging

def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers with ``id`` as ``customer_id``. Customer ids are unique in the source,
    so staging needs no deduplication (and no shuffle)."""
    return raw.withColumnRenamed("id", "customer_id")


def stg_products(raw: DataFrame) -> DataFrame:
    """Products with ``id`` as ``product_id`` and ``name`` as ``product_name``; ids are
    unique in the source."""
    return raw.withColumnRenamed("id", "product_id").withColumnRenamed("name", "product_name")


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders with ``id`` as ``order_id``; exact repeated rows count once."""
    return raw.dropDuplicates(["id"]).withColumnRenamed("id", "order_id")


def stg_order_items(raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Order lines with ``id`` as ``order_item_id``; exact repeated rows count once.

    The lines are hash-partitioned on ``order_id`` before deduplicating on
    (order_id, id), which equals deduplicating on id because copies are identical; every
    later step keyed by order reuses this partitioning. The number of partitions follows from the rows
    (of the ``stored`` table, if ``raw`` has joins), so the memory of a task doesn't grow with the table.
    """
    return (spread(raw, "order_id", stored=stored)
            .dropDuplicates(["order_id", "id"])
            .withColumnRenamed("id", "order_item_id"))


# ------------------------------------------------------------------- intermediate layer

ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price",
                "discount_amount", "line_total", "created_at"]


def costed_lines(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines, once per id, with their product's attributes and cost. Products are joined before
    the lines are partitioned by order, so a join that shuffles can still be split where a product is hot."""
    prod = products.select("product_id", "product_name", "category", "subcategory", "brand",
                           F.col("cost").alias("product_cost"))
    total_cost = (F.col("quantity") * F.col("product_cost")).cast(MONEY_SUM)
    return (stg_order_items(raw_items.join(prod, "product_id", "left"), raw_items)
            .select(*ITEM_COLUMNS, *prod.columns[1:])
            .withColumn("total_cost", total_cost)
            .withColumn("gross_profit", (F.col("line_total") - F.col("total_cost")).cast(MONEY_SUM)))


def order_lines(costed: DataFrame, orders: DataFrame) -> DataFrame:
    """Each of the ``costed_lines`` with its product's attributes and *current* cost, its order's
    customer, date and status, and the line's cost and gross profit. Lines whose product
    or order is missing stay, with those columns NULL; ``line_total`` is taken as given."""
    ords = orders.select("order_id", "customer_id", "order_date",
                         F.col("status").alias("order_status"))
    lines = costed.join(ords, "order_id", "left")
    return lines.select(*ITEM_COLUMNS, "product_name", "category", "subcategory", "brand",
                        "product_cost", "customer_id", "order_date", "order_status",
                        "total_cost", "gross_profit")


def order_rollup(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order with distinct products, units, revenue, cost and profit of its
    lines. Every status counts; revenue comes from lines, never ``total_amount``. An order
    without lines has ``products_count`` 0 and NULL sums; lines of unknown orders are not
    counted."""
    per_order = lines.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("products_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum("line_total").alias("order_revenue"),
        money_sum("total_cost").alias("order_cost"),
        money_sum("gross_profit").alias("order_profit"),
    )
    return (orders.join(per_order, "order_id", "left")
            .select("customer_id", "order_id", "order_date", "status", "total_amount",
                    F.coalesce("products_count", F.lit(0)).cast("bigint").alias("products_count"),
                    "total_quantity", "order_revenue", "order_cost", "order_profit", "created_at"))


def rollup_from_raw(raw_items: DataFrame, raw_products: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """``order_rollup`` straight from the raw tables; only product cost is joined to the
    lines, since the order's own columns come from the orders side."""
    lines = costed_lines(raw_items, stg_products(raw_products))
    return order_rollup(stg_orders(raw_orders), lines)


# ------------------------------------------------------------------------------ marts

def _exact_mean(col: str) -> Column:
    """Unrounded mean as a double: the exact decimal sum and the count, each converted to
    double once, divided once (the correctly rounded quotient of those two)."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def _margin_pct(profit: Column, revenue: Column) -> Column:
    """profit / revenue x 100, unrounded; 0 unless revenue is positive."""
    ratio = profit.cast("double") / revenue.cast("double") * 100.0
    return F.when(revenue > 0, ratio).otherwise(F.lit(0.0))


def fct_orders(rollup: DataFrame) -> DataFrame:
    """Order fact: the roll-up without ``total_amount`` plus the unrounded margin; 0 when
    revenue is NULL, zero or negative, NULL when revenue is positive and profit NULL."""
    return rollup.select(
        "order_id", "customer_id", "order_date", "status", "products_count", "total_quantity",
        "order_revenue", "order_cost", "order_profit",
        _margin_pct(F.col("order_profit"), F.col("order_revenue")).alias("profit_margin_pct"),
        "created_at")


def customer_segment(orders_count: Column) -> Column:
    return (F.when(orders_count >= 10, "VIP").when(orders_count >= 5, "Loyal")
            .when(orders_count >= 2, "Regular").when(orders_count == 1, "One-time")
            .otherwise("New"))


def dim_customers(customers: DataFrame, fct: DataFrame) -> DataFrame:
    """Customer dimension with lifetime orders, revenue, profit, average order value, first
    and last order and a five-way segment. Orders are aggregated per customer before the
    join (map-side partial aggregation absorbs a customer with many orders)."""
    per_customer = fct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lifetime_orders"),
        money_sum("order_revenue").alias("lifetime_revenue"),
        money_sum("order_profit").alias("lifetime_profit"),
        _exact_mean("order_revenue").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return customer_dimension(customers, per_customer)


def customer_dimension(customers: DataFrame, per_customer: DataFrame) -> DataFrame:
    """Customers with the totals of their orders, which are 0 for those without any."""
    orders_count = F.coalesce("lifetime_orders", F.lit(0)).cast("bigint")
    zero = F.lit(0).cast(MONEY_SUM)
    return (customers.join(per_customer, "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "email", "phone", "address",
                    "city", "state", "zip_code", "country",
                    F.col("created_at").alias("customer_created_at"),
                    orders_count.alias("lifetime_orders"),
                    F.coalesce("lifetime_revenue", zero).alias("lifetime_revenue"),
                    F.coalesce("lifetime_profit", zero).alias("lifetime_profit"),
                    F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
                    "first_order_date", "last_order_date",
                    customer_segment(orders_count).alias("customer_segment")))


def segment_migration(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """How many customers move from one segment to another in each month, or stay in theirs.

    Only the months in which a customer orders can move them. The others are counted without a row for
    each: who stays in a segment is its size, from all moves so far, less those who leave. So what is
    left after the first aggregation is a few rows for each month."""
    monthly = (orders.where("order_date IS NOT NULL").join(customers.select("customer_id"), "customer_id", "left_semi")
               .groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("orders")))
    so_far = F.sum("orders").over(Window.partitionBy("customer_id").orderBy("month"))
    moves = (monthly.select("month", customer_segment(so_far - F.col("orders")).alias("from_segment"), customer_segment(so_far).alias("to_segment"))
             .groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")))
    gone = moves.where("from_segment <> to_segment")
    months = moves.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    everyone = customers.agg(F.count(F.lit(1)).alias("everyone"))
    segments = months.select("month", F.explode(F.array(*map(F.lit, ("New", "One-time", "Regular", "Loyal", "VIP")))).alias("segment"))
    change = (gone.select("month", F.inline(F.array(
        F.struct(F.col("from_segment").alias("segment"), F.col("customers").alias("left"), F.lit(0).alias("joined")),
        F.struct(F.col("to_segment").alias("segment"), F.lit(0).alias("left"), F.col("customers").alias("joined")))))
        .groupBy("month", "segment").agg(F.sum("left").alias("left"), F.sum("joined").alias("joined")))
    before = Window.partitionBy("segment").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    size = (F.when(F.col("segment") == "New", F.col("everyone")).otherwise(0)
            + F.coalesce(F.sum(F.col("joined") - F.col("left")).over(before), F.lit(0)))
    stays = (segments.join(change, ["month", "segment"], "left").fillna(0, ["left", "joined"]).join(F.broadcast(everyone))
             .select("month", F.col("segment").alias("from_segment"), F.col("segment").alias("to_segment"), (size - F.col("left")).alias("customers")))
    return (gone.unionByName(stays).where("customers > 0")
            .select(F.date_format("month", "yyyy-MM").alias("month"), "from_segment", "to_segment", F.col("customers").cast("bigint").alias("customers")))


def product_performance_class(units: Column) -> Column:
    return (F.when(units >= 100, "Best Seller").when(units >= 50, "Popular")
            .when(units >= 10, "Moderate").when(units > 0, "Slow Moving").otherwise("No Sales"))


def dim_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Product dimension with distinct orders, units, revenue, profit, mean unit price per
    line and a five-way performance class. Lines are aggregated per product, partly before the
    shuffle, and only then joined to the products, so a best seller holding a large share of
    lines does not make one hot task. A product has one cost, so its lines' total profit is
    their revenue less that cost times their units."""
    both = F.col("quantity").isNotNull() & F.col("line_total").isNotNull()
    per_product = lines.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("times_ordered"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        money_sum("line_total").alias("total_revenue"),
        F.sum(F.when(both, F.col("quantity"))).alias("costed_units"),
        F.sum(F.when(both, F.col("line_total"))).alias("costed_revenue"),
        _exact_mean("unit_price").alias("avg_selling_price"),
    )
    zero = F.lit(0).cast(MONEY_SUM)
    units = F.coalesce("total_quantity_sold", F.lit(0)).cast("bigint")
    profit = (F.col("costed_revenue") - F.col("costed_units") * F.col("cost")).cast(MONEY_SUM)
    return (products.join(per_product, "product_id", "left")
            .select("product_id", "product_name", "category", "subcategory", "brand",
                    F.col("price").alias("current_price"), F.col("cost").alias("current_cost"),
                    "stock_quantity", F.col("created_at").alias("product_created_at"),
                    F.coalesce("times_ordered", F.lit(0)).cast("bigint").alias("times_ordered"),
                    units.alias("total_quantity_sold"),
                    F.coalesce("total_revenue", zero).alias("total_revenue"),
                    F.coalesce(profit, zero).alias("total_profit"),
                    F.coalesce("avg_selling_price", F.lit(0.0)).alias("avg_selling_price"),
                    product_performance_class(units).alias("product_performance")))


# ---------------------------------------------------------------------------- reports

def monthly_revenue(fct: DataFrame) -> DataFrame:
    """Monthly orders, customers, revenue, profit, average order value and margin, with
    growth against the previous month that has orders. The month window runs over one row
    per month, a bounded set, so its single partition is harmless."""
    margin = exact_ratio(F.col("order_profit") * F.lit(100), F.col("order_revenue"))
    margin = F.when(F.col("order_revenue") > 0, margin).otherwise(F.lit(0))
    monthly = (fct.withColumn("month", F.date_format(F.col("order_date"), "yyyy-MM"))
               .withColumn("__margin", F.when(F.col("profit_margin_pct").isNotNull(), margin))
               .groupBy("month").agg(
                   # order_id is unique in the fact, so a plain count is its distinct count
                   F.count("order_id").alias("total_orders"),
                   F.count_distinct("customer_id").alias("unique_customers"),
                   money_sum("order_revenue").alias("total_revenue"),
                   money_sum("order_profit").alias("total_profit"),
                   mean_exact("order_revenue", 2).alias("avg_order_value"),
                   round_half_up(exact_ratio(F.sum("__margin"), F.count("__margin")), 2).alias("avg_margin_pct"),
               ))
    prev = F.lag("total_revenue").over(Window.orderBy("month"))
    growth = F.when(prev != 0, pct(F.col("total_revenue") - prev, prev))
    return (monthly.withColumn("revenue_growth_pct", growth)
            .select("month", "total_orders", "unique_customers", "total_revenue", "total_profit",
                    "avg_order_value", "avg_margin_pct",
                    F.col("revenue_growth_pct").cast(MONEY_SUM).alias("revenue_growth_pct"))
            .orderBy(F.col("month").desc()))


def customer_cohorts(dim: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order: size, orders, revenue,
    averages, segment mix and the share of one-time customers."""
    seg = F.col("customer_segment")
    return (dim.where(F.col("first_order_date").isNotNull())
            .withColumn("cohort", F.date_format("first_order_date", "yyyy-MM"))
            .groupBy("cohort").agg(
                F.count(F.lit(1)).alias("cohort_size"),
                F.sum("lifetime_orders").cast("bigint").alias("total_orders"),
                money_sum("lifetime_revenue").alias("total_revenue"),
                mean_exact("lifetime_orders", 2).alias("avg_orders_per_customer"),
                mean_exact("lifetime_revenue", 2).alias("avg_ltv"),
                F.count_if(seg == "VIP").alias("vip_customers"),
                F.count_if(seg == "Loyal").alias("loyal_customers"),
                F.count_if(seg == "Regular").alias("regular_customers"),
                F.count_if(seg == "One-time").alias("onetime_customers"),
            )
            .withColumn("churn_rate_pct", pct(F.col("onetime_customers"), F.col("cohort_size")))
            .orderBy(F.col("cohort").desc()))


def cohort_retention(customers: DataFrame, fct: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again some months later, and what they spend.

    Orders become one row per customer and month before anything else, so a customer with very
    many orders is aggregated before the shuffle. Orders without a date are left out."""
    month = F.trunc("order_date", "month")
    monthly = (fct.where(F.col("order_date").isNotNull()).join(customers.select("customer_id"), "customer_id", "left_semi")
               .groupBy("customer_id", month.alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), money_sum("order_revenue").alias("revenue"))
               .withColumn("first", F.min("month").over(Window.partitionBy("customer_id"))))
    cells = monthly.groupBy(F.date_format("first", "yyyy-MM").alias("cohort"),
                            F.months_between("month", "first").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").cast("bigint").alias("orders"),
        F.coalesce(money_sum("revenue"), F.lit(0).cast(MONEY_SUM)).alias("revenue"))
    # All customers of a cohort order in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return (cells.withColumn("cohort_size", size)
            .select("cohort", "months_since", "cohort_size", "active_customers", "orders", "revenue",
                    pct(F.col("active_customers"), F.col("cohort_size")).cast(MONEY_SUM).alias("retention_pct")))


def products_bought_together(raw_items: DataFrame, block: int = 1000) -> DataFrame:
    """Pairs of products that share an order, how many orders they share, and how many times
    more that is than if products met by chance (lift). Each product counts once per order."""
    baskets = (raw_items.select("order_id", "product_id").where("order_id IS NOT NULL AND product_id IS NOT NULL")
               .repartition("order_id").distinct())
    # An order of more than ``block`` products is cut into blocks, and each pair of blocks is a join key of its own.
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    blocked = baskets.join(sizes, "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    first = blocked.select("order_id", F.col("product_id").alias("product_a"), F.col("own").alias("block_a"), others.alias("block_b"))
    second = blocked.select("order_id", F.col("product_id").alias("product_b"), F.col("own").alias("block_b"), others.alias("block_a"))
    pairs = (first.join(second, ["order_id", "block_a", "block_b"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    orders = raw_items.agg(F.count_distinct("order_id").cast("double")).scalar()
    return (pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(sold.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal Customers")
            .when((r >= 4) & (f <= 2), "New Customers")
            .when((r <= 2) & (f >= 4), "At Risk")
            .when((r <= 2) & (f <= 2), "Lost")
            .when(m >= 4, "Big Spenders")
            .otherwise("Others"))


def customer_rfm(dim: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintiles (5 is best) and seven RFM segments.

    The customers at which a quintile ends are found first (see ``tessera.operators.selection``), and
    the scores follow by comparison with them; ties are broken by ``customer_id``."""
    base = with_days_since(dim.where(F.col("last_order_date").isNotNull()),
                           "last_order_date", as_of, "recency_days")
    base = base.select("customer_id", "first_name", "last_name", "recency_days",
                       F.col("lifetime_orders").alias("frequency"),
                       F.col("lifetime_revenue").alias("monetary"))
    checkpoint_dir(dim.sparkSession)
    # Customers seen longest ago come first, and those without revenue before all others.
    ordered = base.withColumns({"r": -F.col("recency_days"), "f": F.coalesce("frequency", F.lit(-1)),
                                "m": F.coalesce("monetary", F.lit(-10**15))}).checkpoint()
    scored = with_tiles(ordered, ["r", "f", "m"], "customer_id", 5)
    r, f, m = F.col("r_tile"), F.col("f_tile"), F.col("m_tile")
    return (scored.select(
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "recency_days", "frequency", "monetary",
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_code"),
        (r + f + m).cast("int").alias("rfm_total_score"),
        rfm_segment(r, f, m).alias("customer_rfm_segment"))
        .orderBy(F.col("rfm_total_score").desc(), F.col("monetary").desc()))


def product_performance(dim: DataFrame) -> DataFrame:
    """Margins, stock-to-sales ratio, performance class and three global ranks (1 is the
    largest; ties by ``product_id``), computed as distributed row numbers."""
    price, cost = F.col("current_price"), F.col("current_cost")
    revenue, profit, units = F.col("total_revenue"), F.col("total_profit"), F.col("total_quantity_sold")
    base = dim.select(
        "product_id", "product_name", "category", "brand", "current_price", "current_cost",
        "stock_quantity", "total_quantity_sold", "total_revenue", "total_profit",
        F.when(price > 0, pct(price - cost, price)).otherwise(F.lit(0).cast(MONEY_SUM)).alias("current_margin_pct"),
        F.when(revenue > 0, pct(profit, revenue)).otherwise(F.lit(0).cast(MONEY_SUM)).alias("realized_margin_pct"),
        F.when(units > 0, round_half_up(exact_ratio(F.col("stock_quantity"), units), 2)).alias("inventory_turnover_ratio"),
        "product_performance")
    ranked = global_row_numbers(base, "product_id", {"revenue_rank": revenue, "profit_rank": profit, "quantity_rank": units})
    return ranked.drop("product_id").orderBy("revenue_rank")


def segment_counts(dim: DataFrame) -> DataFrame:
    """Customers per segment present."""
    return dim.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customer_count"))


def top_products(dim: DataFrame, n: int = 5) -> DataFrame:
    """Name and revenue of the ``n`` products with the highest revenue."""
    return (dim.orderBy(F.col("total_revenue").desc(), F.col("product_id").asc()).limit(n)
            .select("product_name", "total_revenue"))


def order_kpis(fct: DataFrame) -> DataFrame:
    """Number of orders, total revenue and mean profit per order, as one row."""
    return fct.agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("order_revenue").alias("total_revenue"),
        _exact_mean("order_profit").alias("avg_profit"))


def recent_orders(fct: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest orders, newest first (a sort with a limit: per-task top-n, then a
    merge of at most n rows per task)."""
    return fct.orderBy(F.col("order_date").desc_nulls_last(), F.col("order_id").asc()).limit(n)

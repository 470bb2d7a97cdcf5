"""Commerce jobs on small built tables: joins that leave rows out or in, every ladder
threshold, and report edge cases."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tessera.plans import commerce as cm
from tessera.sources import schemas

T = dt.datetime


def customers(spark, n):
    # Made-up customers with invented names.
    return spark.createDataFrame([(i, f"F{i}", None if i == 3 else f"L{i}", f"c{i}@x.io", None, None, None, None, None,
                                   None, T(2021, 1, 1), None) for i in range(1, n + 1)], schemas.RAW_CUSTOMERS)


def test_joins_ladders_and_reports(spark):
    products = spark.createDataFrame([
        (10, "Widget", "A", None, "B", D("10.00"), D("4.00"), 5, T(2020, 1, 1), None),
        (11, "Gadget", "A", None, "B", D("20.00"), None, 0, T(2020, 1, 1), None),     # NULL cost
        (12, "Unsold", "A", None, "B", D("0.00"), D("1.00"), 3, T(2020, 1, 1), None),
    ], schemas.RAW_PRODUCTS)
    # customer 1: 10 orders, 2: 5 orders, 3: 2, 4: 1 order without lines, 5: none
    orders, items, oid, iid = [], [], 100, 1000
    plan = {1: 10, 2: 5, 3: 2, 4: 1}
    for cust, count in plan.items():
        for k in range(count):
            status = "cancelled" if (cust, k) == (1, 0) else "completed"
            orders.append((oid, cust, T(2024, 1 + k % 3, 15), status, D("0.00"), None, None, None, None, None,
                           T(2024, 1, 1), None))
            if cust != 4:
                items.append((iid, oid, 10, 1, D("10.00"), D("0.00"), D("10.00"), None)); iid += 1
                if cust == 1:
                    # the same product twice in one order, and a line of a product with NULL cost
                    items.append((iid, oid, 10, 2, D("10.00"), D("0.00"), D("20.00"), None)); iid += 1
                    items.append((iid, oid, 11, 1, D("20.00"), None, D("20.00"), None)); iid += 1
            oid += 1
    items.append((iid, 999, 10, 1, D("10.00"), D("0.00"), D("10.00"), None))      # orphan line
    raw_orders = spark.createDataFrame(orders, schemas.RAW_ORDERS)
    raw_items = spark.createDataFrame(items, schemas.RAW_ORDER_ITEMS)
    rollup = cm.rollup_from_raw(raw_items, products, raw_orders)
    fct = cm.fct_orders(rollup)
    by_order = {r.order_id: r for r in fct.collect()}
    assert by_order[100].products_count == 2 and by_order[100].order_revenue == D("50.00")
    # the NULL-cost line has NULL cost and profit, which the sums skip
    assert by_order[100].order_cost == D("12.00") and by_order[100].order_profit == D("18.00")
    assert by_order[100].profit_margin_pct == 36.0
    empty = [r for r in by_order.values() if r.customer_id == 4][0]
    assert empty.products_count == 0 and empty.order_revenue is None and empty.profit_margin_pct == 0.0
    assert 999 not in by_order and len(by_order) == sum(plan.values())

    dim = {r.customer_id: r for r in cm.dim_customers(cm.stg_customers(customers(spark, 5)), fct).collect()}
    assert [dim[i].customer_segment for i in range(1, 6)] == ["VIP", "Loyal", "Regular", "One-time", "New"]
    assert dim[4].lifetime_orders == 1 and dim[4].avg_order_value == 0.0 and dim[5].first_order_date is None
    assert dim[1].lifetime_revenue == D("500.00")

    lines = cm.costed_lines(raw_items, cm.stg_products(products))
    dp = {r.product_id: r for r in cm.dim_products(cm.stg_products(products), lines).collect()}
    assert dp[10].total_quantity_sold == 1 * 17 + 2 * 10 + 1 and dp[10].product_performance == "Moderate"
    assert dp[12].product_performance == "No Sales" and dp[12].total_revenue == D("0.00")
    perf = {r.product_name: r for r in cm.product_performance(cm.dim_products(cm.stg_products(products), lines)).collect()}
    assert perf["Unsold"].current_margin_pct == D("0.00") and perf["Unsold"].inventory_turnover_ratio is None
    assert sorted(r.revenue_rank for r in perf.values()) == [1, 2, 3]

    monthly = cm.monthly_revenue(fct).collect()
    assert [r.month for r in monthly] == ["2024-03", "2024-02", "2024-01"]
    assert monthly[-1].revenue_growth_pct is None

    rfm = cm.customer_rfm(cm.dim_customers(cm.stg_customers(customers(spark, 5)), fct)).collect()
    assert len(rfm) == 4 and sum(r.customer_name is None for r in rfm) == 1


def test_product_performance_ladder(spark):
    units = [0, 1, 9, 10, 49, 50, 99, 100]
    expected = ["No Sales", "Slow Moving", "Slow Moving", "Moderate", "Moderate", "Popular", "Popular", "Best Seller"]
    df = spark.createDataFrame([(u,) for u in units], "u long")
    got = [r.p for r in df.select(cm.product_performance_class(F.col("u")).alias("p")).collect()]
    assert got == expected


def test_segment_ladder(spark):
    counts = [0, 1, 2, 4, 5, 9, 10]
    expected = ["New", "One-time", "Regular", "Regular", "Loyal", "Loyal", "VIP"]
    df = spark.createDataFrame([(c,) for c in counts], "c long")
    assert [r.s for r in df.select(cm.customer_segment(F.col("c")).alias("s")).collect()] == expected


def test_growth_after_zero_month_is_null_and_missing_month_skipped(spark):
    fct = spark.createDataFrame([
        (1, 1, T(2024, 1, 5), "completed", 1, 1, D("0.00"), D("0.00"), D("0.00"), 0.0, None),
        (2, 1, T(2024, 3, 5), "completed", 1, 1, D("10.00"), D("5.00"), D("5.00"), 50.0, None),
        (3, 2, T(2024, 4, 5), "completed", 1, 1, D("15.00"), D("5.00"), D("10.00"), 66.6, None),
        (4, 2, T(2024, 4, 6), "completed", 0, None, None, None, None, 0.0, None),
    ], "order_id long, customer_id long, order_date timestamp_ntz, status string, products_count long, "
       "total_quantity long, order_revenue decimal(18,2), order_cost decimal(18,2), order_profit decimal(18,2), "
       "profit_margin_pct double, created_at timestamp_ntz")
    rows = {r.month: r for r in cm.monthly_revenue(fct).collect()}
    assert set(rows) == {"2024-01", "2024-03", "2024-04"}
    assert rows["2024-03"].revenue_growth_pct is None          # previous month with orders had 0 revenue
    assert rows["2024-04"].revenue_growth_pct == D("50.00")
    assert rows["2024-04"].avg_order_value == D("15.00") and rows["2024-04"].total_orders == 2


def test_segment_migration_laws(spark, sf_medium):
    from tessera import jobs
    rows = jobs.segment_migration(spark, sf_medium).collect()
    months = sorted({r.month for r in rows})
    customers = spark.read.parquet(f"{sf_medium}/raw_customers.parquet").count()

    def sizes(month, side):
        out = {}
        for r in rows:
            if r.month == month:
                out[r[side]] = out.get(r[side], 0) + r.customers
        return out

    assert sizes(months[0], "from_segment") == {"New": customers}
    for month, following in zip(months, months[1:]):
        assert sizes(month, "to_segment") == sizes(following, "from_segment")
    assert sizes(months[-1], "to_segment") == {r.customer_segment: r.customer_count for r in jobs.segment_counts(spark, sf_medium).collect()}


def test_large_orders_are_paired_by_blocks(spark):
    rows = [(order, (order * 7 + i * i) % 23) for order in range(6) for i in range(4 * order + 1)] + [(1, None), (None, 1)]
    items = spark.createDataFrame(rows, "order_id long, product_id long")
    whole, cut = (sorted(map(tuple, cm.products_bought_together(items, block).collect())) for block in (1000, 2))
    assert whole == cut and len(whole) > 20

"""Properties: revenue agrees across the order lines, fact and dimensions where keys
resolve; distributed ranks equal the built-in window for generated data with ties."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators.ranking import global_ntile, global_row_number


def total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_revenue_agrees_across_marts(spark, sf_medium):
    lines = jobs.order_lines(spark, sf_medium)
    fct = jobs.fct_orders(spark, sf_medium)
    dim_c = jobs.dim_customers(spark, sf_medium)
    dim_p = jobs.dim_products(spark, sf_medium)
    # lines whose order exists make up the fact's revenue
    assert total(lines.where(F.col("order_date").isNotNull()), "line_total") == total(fct, "order_revenue")
    # lines whose product exists make up the product dimension's revenue
    assert total(lines.where(F.col("product_name").isNotNull()), "line_total") == total(dim_p, "total_revenue")
    # orders of known customers make up the customer dimension's revenue
    known = fct.join(dim_c.select("customer_id"), "customer_id", "left_semi")
    assert total(known, "order_revenue") == total(dim_c, "lifetime_revenue")
    assert dim_c.agg(F.sum("lifetime_orders")).first()[0] == known.count()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=-3, max_value=3), min_size=1, max_size=60),
       parts=st.integers(min_value=1, max_value=7), tiles=st.integers(min_value=1, max_value=9))
def test_ranks_equal_window(spark, values, parts, tiles):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    ours = global_ntile(global_row_number(df, order, "rn", num_partitions=parts), order, tiles, "t",
                        num_partitions=parts)
    w = Window.orderBy(*order)
    theirs = df.select("id", F.row_number().over(w).alias("rn"), F.ntile(tiles).over(w).alias("t"))
    assert sorted(map(tuple, ours.select("id", "rn", "t").collect())) == sorted(map(tuple, theirs.collect()))

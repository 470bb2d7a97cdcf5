"""Plan shape: no row-at-a-time Python UDFs, no Cartesian products in the data-scale jobs,
no single-partition window over customers or products, and pruned, filtered scans."""

import pytest

from tessera import jobs

DATA_SCALE_JOBS = [
    "order_lines", "fct_orders", "dim_customers", "dim_products", "monthly_revenue", "order_total_mismatches",
    "source_validation", "similar_tracks", "stem_matches", "staged_combinations", "top_combinations",
    "track_metadata_export", "quality_report",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DATA_SCALE_JOBS)
def test_no_python_rows_and_no_cartesian(spark, sf_small, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["customer_rfm", "product_performance"])
def test_global_ranks_are_not_one_partition_windows(spark, sf_small, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_small))
    assert "ntile(" not in plan
    assert "row_number()" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_of(jobs.order_total_mismatches(spark, sf_small))
    assert "ReadSchema: struct<id:bigint,order_id:bigint,product_id:bigint,quantity:int,unit_price" not in plan
    assert "ReadSchema: struct<id:bigint,total_amount:decimal(10,2)>" in plan


def test_order_lines_shuffle_once_on_order(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.fct_orders(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("hashpartitioning(order_id") == 1


def test_order_totals_shuffle_lines_once(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.order_total_mismatches(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("hashpartitioning(order_id") == 1


def test_similarity_is_tiled_arrow_cogroup_with_map_side_limit(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.similar_tracks(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "FlatMapCoGroupsInArrow" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "CartesianProduct" not in plan


def test_top_options_window_is_limited_before_the_shuffle(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.top_combinations(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit [track_path" in plan and ", Partial" in plan


def test_track_filters_reach_the_scan(spark, sf_small):
    plan = plan_of(jobs.eligible_tracks(spark, sf_small))
    assert "PushedFilters: [IsNotNull(vector.audio), IsNotNull(payload.key), Not(EqualTo(payload.key,))" in plan
    # nested schema pruning: only the payload fields the filter and projection use are read
    assert "ReadSchema: struct<id:bigint,payload:struct<key:string,tempo:int,stem_1_type:string" in plan
    assert "genre" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_product_totals_come_before_the_product_join(spark, sf_small):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = plan_of(jobs.dim_products(spark, sf_small))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert plan.count("SortMergeJoin") <= 2 and "partial_sum" in plan
    assert plan.index("SortMergeJoin") < plan.index("partial_sum")

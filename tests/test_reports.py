"""Small reports over the marts, and jobs that no SQL over the raw tables states, on hand-made rows
with ties, values at their limits and NULLs."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans import catalog as ct
from tessera.plans import refresh as rf
from tessera.plans import replacements as rp
from tessera.sources import schemas
from tessera.sources.loading import load_batch
from tessera.sources.readers import read_table


def test_priority_recommendations(spark):
    rows = [("b", "x", 4, D("80.00")), ("a", "y", 4, D("80.00")), ("a", "x", 4, D("80.00")), ("c", "x", 5, D("70.00")), ("d", "x", 3, D("99.00"))]
    recs = spark.createDataFrame(rows, "track_path string, replaced_stem_type string, recommendation_priority int, composite_quality_score decimal(5,2)")
    for name in ("genre", "mood", "replacing_stem_type", "recommendation"):
        recs = recs.withColumn(name, F.lit(None).cast("string"))
    found = [(r.track_path, r.replaced_stem_type) for r in rp.priority_recommendations(recs).collect()]
    assert found == [("c", "x"), ("a", "x"), ("a", "y"), ("b", "x")]
    assert rp.priority_recommendations(recs, n=2).count() == 2


def test_options_of_one_track(spark):
    best = spark.createDataFrame([("t", "piano", 2), ("t", "piano", 1), ("t", "bass", 1), ("u", "bass", 1), (None, "bass", 1)],
                                 "track_path string, replaced_stem_type string, rank_within_stem int")
    found = [tuple(r)[1:] for r in rp.replacements_for_track(best, "t").collect()]
    assert found == [("bass", 1), ("piano", 1), ("piano", 2)]
    assert rp.replacements_for_track(best, "none").count() == 0


def test_strong_family_pairs_need_more_than_half(spark):
    rows = [("Keys", D("50.00"), D("9.00")), ("Pad", D("50.01"), D("7.00")), ("Bass", D("99.00"), D("8.00")), ("Lead", None, D("8.00"))]
    families = spark.createDataFrame(rows, "replaced_stem_family string, pct_high_quality decimal(5,2), avg_quality_score decimal(5,2)")
    families = families.select("*", *[F.lit("x").alias(c) for c in ("replacing_stem_family", "replacement_type", "total_combinations")])
    assert [r.replaced_stem_family for r in rp.strong_family_pairs(families).collect()] == ["Bass", "Pad"]


def test_patterns_are_sorted(spark):
    genres = spark.createDataFrame([("rock", None, 2, 1, D("50.00"), "x"), (None, "calm", 9, 3, None, "x")],
                                   "genre string, mood string, total_combinations long, unique_tracks long, pct_high_quality decimal(5,2), energy string")
    assert [tuple(r) for r in rp.genre_patterns(genres).collect()] == [(None, "calm", 9, 3, None), ("rock", None, 2, 1, D("50.00"))]
    keys = spark.createDataFrame([("D", "Slow", 1, D("0.00")), ("C", "Slow", 2, None), ("C", "Fast", 3, D("1.00"))],
                                 "key string, tempo_range string, total_combinations long, pct_high_quality decimal(5,2)")
    assert [r.total_combinations for r in rp.key_tempo_patterns(keys).collect()] == [3, 2, 1]


def test_top_lists_break_ties_by_name(spark):
    matrix = spark.createDataFrame([("b", "a", 0.9), ("a", "b", 0.9), ("a", "a", 0.9), ("c", "c", 0.95), ("d", "d", None)],
                                   "replaced_stem_type string, replacing_stem_type string, avg_similarity double")
    assert [tuple(r)[:2] for r in rp.most_compatible_stems(matrix, 3).collect()] == [("c", "c"), ("a", "a"), ("a", "b")]
    options = spark.createDataFrame([("b", 3), ("a", 3), ("c", 4), ("d", 1)], "track_path string, total_replacement_options long")
    assert [r.track_path for r in rp.most_flexible_tracks(options, 3).collect()] == ["c", "a", "b"]
    popular = spark.createDataFrame([("p", "y", 2), ("p", "x", 2), ("o", "z", 2), ("q", "x", 5), ("r", "x", 1)],
                                    "replacing_stem_path string, replacing_stem_type string, times_used_as_replacement long")
    assert [tuple(r)[:2] for r in rp.top_donor_stems(popular, 4).collect()] == [("q", "x"), ("o", "z"), ("p", "x"), ("p", "y")]


def test_neighbour_descriptions(spark):
    similar = spark.createDataFrame([(1, 7, 0.8), (1, 5, 0.8), (1, 6, 0.9), (2, 9, 0.7)], "query_id long, neighbour_id long, score double")
    tracks = spark.createDataFrame([(5, "rock", None, "high"), (6, None, None, None), (7, "", "calm", "low")], "id long, genre string, mood string, energy string")
    found = {(r.query_id, r.neighbour_id): (r.position, r.description) for r in ct.neighbour_descriptions(similar, tracks).collect()}
    assert found == {(1, 6): (0, "0 - Unknown - Unknown - Unknown"), (1, 5): (1, "1 - rock - Unknown - high"),
                     (1, 7): (2, "2 -  - calm - low"), (2, 9): (0, "0 - Unknown - Unknown - Unknown")}


def test_label_pair_grades(spark):
    labels = spark.createDataFrame([("piano",), ("Piano",), ("808 bass",), ("",)], "raw_label string")
    pairs = spark.createDataFrame([("Keys", "Bass")], "from_family string, to_family string")
    found = {(r.original_label, r.donor_label): r.match_type for r in ct.label_pair_grades(labels, pairs).collect()}
    assert len(found) == 16 and found["piano", "Piano"] == "exact" and found["", "piano"] == found["piano", ""] == "none"
    assert found["piano", "808 bass"] == "matrix_compatible" and found["808 bass", "piano"] == "none"


def test_histories_of_the_tables(spark, sf_small):
    history = jobs.customer_address_history(spark, sf_small)
    customers = read_table(spark, sf_small, "raw_customers").select("id").union(read_table(spark, sf_small, "customer_extracts").select("id"))
    assert history.where("valid_to IS NULL").count() == customers.distinct().count()
    assert history.where("valid_to <= valid_from").count() == 0 and history.where("valid_to IS NOT NULL").count() > 0
    prices = jobs.product_price_history(spark, sf_small)
    product = prices.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").first().product_id
    columns = ["product_id", "product_name", "price", "cost", "valid_from", "valid_to"]
    expected = prices.where(F.col("product_id") == product).select(columns).orderBy("valid_from").collect()
    assert len(expected) > 1 and jobs.version_timeline(spark, sf_small, product).collect() == expected
    assert jobs.version_timeline(spark, sf_small, -1).count() == 0


def test_replacement_quality_report(spark, sf_small, scratch):
    report = {r.check_name: (r.failures, r.status) for r in jobs.replacement_quality_report(spark, sf_small, f"{scratch}/failures").collect()}
    assert len(report) == 7 and all((n == 0) == (status == "pass") for n, status in report.values())
    assert report["accepted_values_rank"] == report["unique_track_metadata_path"] == (0, "pass")
    # The mapping has families outside the accepted ones.
    assert report["accepted_values_stem_family"][1] == "fail" and os.path.isdir(f"{scratch}/failures/accepted_values_stem_family")


def test_coverage_and_ids_agree_with_the_candidates(spark, sf_small):
    candidates = jobs.stem_candidate_generation(spark, sf_small).cache()
    with_ids = jobs.stem_candidate_export_paths(spark, sf_small).cache()
    assert sorted(map(tuple, with_ids.drop(*ct.STEM_SWAP_IDS).collect())) == sorted(map(tuple, candidates.collect()))
    assert with_ids.select(ct.STEM_SWAP_IDS).distinct().count() == with_ids.count()
    coverage = jobs.replacement_coverage(spark, sf_small).cache()
    assert coverage.count() == read_table(spark, sf_small, "track_points").count()
    assert coverage.agg(F.sum("candidates")).first()[0] == candidates.count()
    assert coverage.where("(outcome = 'has_candidates') <> (candidates > 0)").count() == 0
    families = rp.with_stem_families(rp.stage_combinations(candidates), read_table(spark, sf_small, "stem_family_map"))
    unmapped = jobs.unmapped_stem_types(spark, sf_small).agg(F.sum("as_replaced"), F.sum("as_replacing")).first()
    missing = families.agg(F.count_if(F.isnull("replaced_stem_family")), F.count_if(F.isnull("replacing_stem_family"))).first()
    assert tuple(x or 0 for x in unmapped) == tuple(missing)


def test_reports_come_from_the_newest_finished_build(spark, sf_small, scratch):
    location = f"{scratch}/w"
    assert rf.current_tables(spark, location) == {}
    found = {r.table_name: (r.row_count, r.revenue) for r in jobs.warehouse_reports(spark, sf_small, location).collect()}
    revenue = {name: total for name, (_, total) in found.items()}
    assert len(found) == 7 and revenue["fct_orders"] == revenue["monthly_revenue"] > 0
    assert revenue["dim_customers"] == revenue["customer_cohorts"] == revenue["customer_rfm"]
    assert revenue["dim_products"] == revenue["product_performance"]
    assert spark.table("mart_fct_orders").count() == found["fct_orders"][0]
    before = rf.current_tables(spark, location)
    # A made-up build that stopped after one table.
    spark.range(1).write.parquet(f"{location}/build=99990101T000000-stopped/fct_orders")
    assert rf.current_tables(spark, location) == before
    jobs.warehouse_refresh(spark, sf_small, location, models=["dim_products"])
    after = rf.current_tables(spark, location)
    assert {name for name in after if after[name] != before[name]} == {"dim_products"}


def test_checked_load_follows_parents_and_repeats(spark, scratch):
    # Made-up batch: customer 2 lacks an email, so order 20 and its line go too; line 102 has no product.
    def table(schema, rows):
        names = schema.fieldNames()
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)

    day, one = dt.datetime(2024, 1, 1), D("1.00")
    line = {"quantity": 1, "unit_price": one, "line_total": one}
    batch = {
        "raw_customers": table(schemas.RAW_CUSTOMERS, [{"id": 1, "email": "a@b.c"}, {"id": 2}]),
        "raw_products": table(schemas.RAW_PRODUCTS, [{"id": 5, "name": "x", "price": one}, {"id": 6, "name": "x" * 256, "price": one}]),
        "raw_orders": table(schemas.RAW_ORDERS, [{"id": 10, "customer_id": 1, "order_date": day}, {"id": 20, "customer_id": 2, "order_date": day}]),
        "raw_order_items": table(schemas.RAW_ORDER_ITEMS, [
            {"id": 100, "order_id": 10, "product_id": 5, **line}, {"id": 100, "order_id": 10, "product_id": 5, **line},
            {"id": 101, "order_id": 20, "product_id": 5, **line}, {"id": 102, "order_id": 10, "product_id": 6, **line}]),
    }
    for _ in range(2):
        loaded = load_batch(batch, f"{scratch}/shop")
        assert [(r.id, r.discount_amount) for r in loaded["raw_order_items"].collect()] == [(100, None)]
        rejected = spark.read.parquet(f"{scratch}/shop/quarantine/raw_order_items").collect()
        assert {r.id: r.violations for r in rejected} == {101: ["missing_parent:order_id"], 102: ["missing_parent:product_id"]}
        assert len(rejected) == 2
    # A column that the batch omits takes its default.
    omitted = batch | {"raw_order_items": batch["raw_order_items"].drop("discount_amount")}
    assert load_batch(omitted, f"{scratch}/other")["raw_order_items"].first().discount_amount == D("0.00")


@pytest.mark.parametrize("job", [jobs.order_lines, jobs.fct_orders])
def test_lines_move_at_most_twice(spark, sf_small, job):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    # Lines and products by product, lines by order, orders by id.
    assert plan.count("Exchange hashpartitioning") <= 5 and plan.count("Exchange hashpartitioning(order_id") == 1

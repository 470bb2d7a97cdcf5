"""Full-refresh builds: the commerce star schema and the stem-replacement marts.

Each build stages its inputs, exposes staging and intermediate results as temporary
views for SQL users, writes complete new copies of its marts as Parquet tables into a new
build folder, and reads shared intermediates back from what it wrote, so no lineage is
recomputed per mart. Rerunning over unchanged inputs writes identical tables.

A finished build adds its tables to a log under the location. ``current_tables`` reads it, so
each table is found by its name, and a build that stopped halfway is never seen.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sizing import spread
from tessera.plans import audits as au
from tessera.plans import catalog as ct
from tessera.plans import commerce as cm
from tessera.plans import replacements as rp
from tessera.sources.readers import read_stored
from tessera.sources.schemas import MONEY_SUM
from tessera.sources.sinks import publish_table, publish_tables, publish_view

WAREHOUSE_MARTS = ["fct_orders", "dim_customers", "dim_products"]
REPLACEMENT_MARTS = ["stem_compatibility_matrix", "track_replacement_options", "popular_replacements",
                     "family_compatibility", "genre_mood_analysis", "key_tempo_compatibility",
                     "best_replacements", "replacement_recommendations"]
# Tracks of one partition of their combinations, of which a track has a few dozen.
PARTITION_TRACKS = 10_000


def _mart(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


TABLE_LOG = "table_name string, path string, built_at timestamp_ntz"
# The column of each commerce table that holds its revenue.
REVENUE = {"fct_orders": "order_revenue", "dim_customers": "lifetime_revenue", "dim_products": "total_revenue",
           "monthly_revenue": "total_revenue", "customer_cohorts": "total_revenue", "customer_rfm": "monetary",
           "product_performance": "total_revenue"}


def log_build(spark: SparkSession, location: str, written: dict[str, str]) -> None:
    """Make the tables of a finished build the current ones of ``location``, all at once: they are one file."""
    rows = spark.createDataFrame(list(written.items()), "table_name string, path string").coalesce(1)
    (rows.withColumn("built_at", F.current_timestamp().cast("timestamp_ntz"))
     .write.mode("append").parquet(_mart(location, "tables")))


def current_tables(spark: SparkSession, location: str) -> dict[str, str]:
    """Name -> path of the newest finished copy of each table under ``location``."""
    log = read_stored(spark, _mart(location, "tables"), TABLE_LOG)
    if log is None:
        return {}
    newest = log.groupBy("table_name").agg(F.max_by("path", "built_at").alias("path"))
    return {row.table_name: row.path for row in newest.collect()}  # one row for each mart


def new_build_folder(location: str) -> str:
    """A new folder for one full build under ``location``: ``build=<UTC time>-<random>``.
    Each refresh writes complete new copies there; earlier builds are left in place."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{location.rstrip('/')}/build={stamp}-{uuid.uuid4().hex[:8]}"


def refresh_warehouse(spark: SparkSession, raw: dict[str, DataFrame], location: str,
                      models: Iterable[str] | None = None) -> dict[str, str]:
    """Build the star schema from the four raw tables and write the selected marts
    (default: all of fct_orders, dim_customers, dim_products) into a new build folder
    under ``location``. Returns mart -> path."""
    root, location = location, new_build_folder(location)
    selected = list(models) if models is not None else list(WAREHOUSE_MARTS)
    unknown = set(selected) - set(WAREHOUSE_MARTS)
    if unknown:
        raise ValueError(f"unknown models: {sorted(unknown)}")
    customers = cm.stg_customers(raw["raw_customers"])
    products = cm.stg_products(raw["raw_products"])
    orders = cm.stg_orders(raw["raw_orders"])
    items = cm.stg_order_items(raw["raw_order_items"])
    for name, df in [("customers", customers), ("products", products), ("orders", orders),
                     ("order_items", items)]:
        publish_view(df, "stg", name)
    costed = cm.costed_lines(raw["raw_order_items"], products)
    publish_view(cm.order_lines(costed, orders), "int", "order_lines")
    rollup = cm.order_rollup(orders, costed)
    publish_view(rollup, "int", "order_rollup")

    written: dict[str, str] = {}
    fct = cm.fct_orders(rollup)
    if "fct_orders" in selected or "dim_customers" in selected:
        written["fct_orders"] = publish_table(fct, _mart(location, "fct_orders"))
        fct = spark.read.parquet(written["fct_orders"])
    dims = {}
    if "dim_customers" in selected:
        dims["dim_customers"] = (lambda: cm.dim_customers(customers, fct), _mart(location, "dim_customers"))
    if "dim_products" in selected:
        dims["dim_products"] = (lambda: cm.dim_products(products, items), _mart(location, "dim_products"))
    written.update(publish_tables(dims))
    if "fct_orders" not in selected:
        written.pop("fct_orders", None)
    log_build(spark, root, written)
    return written


def warehouse_reports(spark: SparkSession, marts: dict[str, str]) -> dict[str, DataFrame]:
    """The analyses over the written marts (mart -> path, as returned by a build)."""
    fct = spark.read.parquet(marts["fct_orders"])
    dim_c = spark.read.parquet(marts["dim_customers"])
    dim_p = spark.read.parquet(marts["dim_products"])
    return {"monthly_revenue": cm.monthly_revenue(fct), "customer_cohorts": cm.customer_cohorts(dim_c),
            "customer_rfm": cm.customer_rfm(dim_c), "product_performance": cm.product_performance(dim_p)}


def publish_reports(spark: SparkSession, location: str) -> DataFrame:
    """Write the four reports over the current marts of ``location``, expose all seven current
    tables as ``mart_<name>`` views and return each one's row count and revenue."""
    folder = new_build_folder(location)
    reports = warehouse_reports(spark, current_tables(spark, location))
    log_build(spark, location, publish_tables({name: (lambda r=report: r, _mart(folder, name)) for name, report in reports.items()}))
    summary = None
    for name, path in current_tables(spark, location).items():
        if name in REVENUE:
            table = spark.read.parquet(path)
            publish_view(table, "mart", name)
            revenue = F.coalesce(F.sum(REVENUE[name]), F.lit(0)).cast(MONEY_SUM)
            row = table.agg(F.count(F.lit(1)).alias("row_count"), revenue.alias("revenue")).select(F.lit(name).alias("table_name"), "*")
            summary = row if summary is None else summary.union(row)
    return summary


def refresh_replacements(spark: SparkSession, tracks: DataFrame, matrix: DataFrame, mapping: DataFrame,
                         location: str) -> dict[str, str]:
    """Generate candidates from the track points and build every replacement mart.
    The combinations are dealt out by track once, then scored, ranked and written as one intermediate
    table. Every view and mart reads that, where the rows of a track lie together. Everything goes into a
    new build folder under ``location``. Returns mart -> path."""
    root, location = location, new_build_folder(location)
    candidates = spread(ct.stem_candidates(tracks, matrix), "track_path", stored=tracks, rows=PARTITION_TRACKS)
    staged = rp.stage_combinations(candidates)
    with_meta = rp.with_track_metadata(staged, ct.track_metadata(tracks))
    # A type mapped twice repeats its combinations; those before that step are the first ones.
    with_fam = rp.with_stem_families(with_meta, mapping, first="first_mapping")
    scored = rp.quality_scored(with_fam)
    ranked = spark.read.parquet(publish_table(rp.ranked_combinations(scored), _mart(location, "intermediate/ranked_combinations")))
    staged, with_meta = (ranked.where("first_mapping").select(*df.columns) for df in (staged, with_meta))
    with_fam, scored = (ranked.select(*df.columns).drop("first_mapping") for df in (with_fam, scored))
    top = ranked.where(F.col("rank_within_stem") <= rp.TOP_PER_STEM).drop("first_mapping")
    for layer, name, df in [("stg", "stem_combinations", staged), ("int", "combinations_with_metadata", with_meta),
                            ("int", "combinations_with_families", with_fam), ("int", "quality_scored", scored),
                            ("int", "best_combinations_per_track", top)]:
        publish_view(df, layer, name)
    builders = {
        "stem_compatibility_matrix": lambda: rp.stem_compatibility_matrix(staged),
        "track_replacement_options": lambda: rp.track_replacement_options(staged),
        "popular_replacements": lambda: rp.popular_replacements(rp.uses_of_popular_donors(staged)),
        "family_compatibility": lambda: rp.family_compatibility(scored),
        "genre_mood_analysis": lambda: rp.genre_mood_analysis(scored),
        "key_tempo_compatibility": lambda: rp.key_tempo_compatibility(scored),
        "best_replacements": lambda: rp.best_replacements(top),
        "replacement_recommendations": lambda: rp.replacement_recommendations(top),
    }
    written = publish_tables({name: (build, _mart(location, name)) for name, build in builders.items()})
    log_build(spark, root, written)
    return written


def replacement_checks(spark: SparkSession, tracks: DataFrame, matrix: DataFrame, mapping: DataFrame,
                       location: str) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """The declared checks of the replacement analytics, each a DataFrame of violating
    rows, plus the column to sum per check where it is not a row count. Candidates are
    written once into a new folder under ``location`` and shared by the checks."""
    location = new_build_folder(location)
    cand_path = publish_table(ct.stem_candidates(tracks, matrix), _mart(location, "stem_candidates"))
    candidates = spark.read.parquet(cand_path)
    metadata = ct.track_metadata(tracks)
    with_meta = rp.with_track_metadata(rp.stage_combinations(spread(candidates, "track_path")), metadata)
    scored = rp.quality_scored(rp.with_stem_families(with_meta, mapping))
    top = rp.top_combinations(scored)
    any_null = None
    for c in candidates.columns:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    checks = {
        "not_null_combinations": candidates.where(any_null),
        "unique_track_metadata_path": au.check_unique(metadata, "track_path"),
        "not_null_track_metadata_path": au.check_not_null(metadata, "track_path"),
        "not_null_family_map": mapping.where(F.col("stem_type").isNull() | F.col("stem_family").isNull()),
        "accepted_values_stem_family": au.family_accepted_values(mapping),
        "not_null_with_metadata_path": au.check_not_null(with_meta, "track_path"),
        "accepted_values_rank": top.where(~F.col("rank_within_stem").isin(1, 2, 3)),
    }
    return checks, {"accepted_values_stem_family": "occurrences"}

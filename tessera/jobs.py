"""Job entry points: each reads the tables stored as ``<name>.parquet`` in ``tables_dir``
and returns the result of one job as a DataFrame.

These are the functions a scheduler or notebook calls; all the work is in
``tessera.plans``, ``tessera.operators`` and ``tessera.streaming``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import enrich as en
from tessera.plans import audits as au
from tessera.plans import catalog as ct
from tessera.plans import commerce as cm
from tessera.plans import history as hs
from tessera.plans import identities as idn
from tessera.plans import incremental as inc
from tessera.plans import monitoring as mon
from tessera.plans import refresh as rf
from tessera.plans import replacements as rp
from tessera.plans import repurchase as rep
from tessera.session import new_work_dir
from tessera.sources import loading as ld
from tessera.sources.readers import read_stored, read_table, scan_tracks, table_path
from tessera.sources.sinks import export_csv, publish_table, publish_tables
from tessera.streaming import order_items as st

LOG = logging.getLogger("tessera")


# ---------------------------------------------------------------------------- commerce

def _raw(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line (once per id) with product attributes and current cost, the order's
    customer, date and status, and the line's cost and gross profit."""
    items, products, orders = _raw(spark, tables_dir, "raw_order_items", "raw_products", "raw_orders")
    return cm.order_lines(cm.costed_lines(items, cm.stg_products(products)), cm.stg_orders(orders))


def order_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order with distinct products, units, revenue, cost and profit of its lines."""
    items, products, orders = _raw(spark, tables_dir, "raw_order_items", "raw_products", "raw_orders")
    return cm.rollup_from_raw(items, products, orders)


def fct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact: the per-order roll-up with its unrounded profit margin."""
    return cm.fct_orders(order_rollup(spark, tables_dir))


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension: lifetime orders, revenue, profit, average order value, first/last order and segment."""
    (customers,) = _raw(spark, tables_dir, "raw_customers")
    return cm.dim_customers(cm.stg_customers(customers), fct_orders(spark, tables_dir))


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension: orders, units, revenue, profit, mean selling price and performance class."""
    products, items = _raw(spark, tables_dir, "raw_products", "raw_order_items")
    return cm.dim_products(cm.stg_products(products), cm.stg_order_items(items))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders, customers, revenue, profit, averages and growth against the previous month with orders."""
    return cm.monthly_revenue(fct_orders(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped by the month of their first order, with size, value and segment mix."""
    return cm.customer_cohorts(dim_customers(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-order month who order again in each later month, and their spending."""
    (customers,) = _raw(spark, tables_dir, "raw_customers")
    return cm.cohort_retention(cm.stg_customers(customers), fct_orders(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance."""
    return cm.products_bought_together(*_raw(spark, tables_dir, "raw_order_items"))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the segments at the start and end of each month."""
    customers, orders = _raw(spark, tables_dir, "raw_customers", "raw_orders")
    return cm.segment_migration(cm.stg_customers(customers), cm.stg_orders(orders))


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer accounts of one person, by every email they ever had, with the person's orders and segment."""
    return idn.customer_identities(*_raw(spark, tables_dir, "raw_customers", "customer_extracts", "raw_orders"))


def repurchase_scores(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """How likely each customer is to order again within the 92 days from ``as_of``."""
    return rep.repurchase_scores(*_raw(spark, tables_dir, "raw_customers", "raw_orders"), as_of)


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintiles and RFM segments of customers with orders."""
    return cm.customer_rfm(dim_customers(spark, tables_dir))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margins, stock-to-sales ratio, performance class and global revenue, profit and quantity ranks."""
    return cm.product_performance(dim_products(spark, tables_dir))


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of customers in each segment."""
    return cm.segment_counts(dim_customers(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products with the most revenue."""
    return cm.top_products(dim_products(spark, tables_dir))


def order_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders, total revenue and mean profit per order."""
    return cm.order_kpis(fct_orders(spark, tables_dir))


def recent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten latest orders of the order fact."""
    return cm.recent_orders(fct_orders(spark, tables_dir))


# ----------------------------------------------------------------- enrichment and flags

def _orders_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_orders").dropDuplicates(["id"])


def _items_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_order_items").dropDuplicates(["id"])


def quantity_sign_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line's quantity with a non-negative flag."""
    items = _items_once(spark, tables_dir).select(F.col("id").alias("order_item_id"), "quantity")
    return en.flag_non_negative(items, "quantity")


def customer_phone_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's phone with a flag for the short 'NNN-NNNN' form."""
    customers = read_table(spark, tables_dir, "raw_customers")
    return en.flag_valid_phone(customers.select(F.col("id").alias("customer_id"), "phone"), "phone")


def customer_email_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's email with a flag for a valid shape."""
    customers = read_table(spark, tables_dir, "raw_customers")
    return en.flag_valid_email(customers.select(F.col("id").alias("customer_id"), "email"), "email")


def order_profit_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's revenue, cost and margin rounded to 2 places."""
    fct = fct_orders(spark, tables_dir).select("order_id", "order_revenue", "order_cost")
    return en.with_profit_margin(fct, "order_revenue", "order_cost", "margin_pct")


def days_since_last_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days from each customer's last order to the as-of date (default 2025-01-01)."""
    dim = dim_customers(spark, tables_dir).select("customer_id", "last_order_date")
    return en.with_days_since(dim, "last_order_date", cm.DEFAULT_AS_OF, "days_since_last_order")


def order_item_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An MD5 surrogate key of each line's order, product and discount."""
    items = _items_once(spark, tables_dir)
    keyed = en.with_surrogate_key(items, ["order_id", "product_id", "discount_amount"], "line_key")
    return keyed.select(F.col("id").alias("order_item_id"), "line_key")


def order_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day, quarter and padded weekday and month names of each order date."""
    orders = _orders_once(spark, tables_dir).select(F.col("id").alias("order_id"), "order_date")
    return en.with_date_parts(orders, "order_date")


def order_fiscal_years(spark: SparkSession, tables_dir: str, start_month: int = 1) -> DataFrame:
    """The fiscal year of each order date, named by the year in which it starts."""
    orders = _orders_once(spark, tables_dir).select(F.col("id").alias("order_id"), "order_date")
    return en.with_fiscal_year(orders, "order_date", start_month)


# ------------------------------------------------------------------------------ audits

def _commerce_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    names = ["raw_customers", "raw_products", "raw_orders", "raw_order_items", "stem_family_map"]
    return {name: read_table(spark, tables_dir, name) for name in names}


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: ids occurring in more than one row of a raw commerce table."""
    return au.duplicate_keys(_commerce_tables(spark, tables_dir))


def missing_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: required columns holding NULLs, with row counts."""
    return au.missing_required(_commerce_tables(spark, tables_dir))


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: foreign keys of orders and lines without a parent row."""
    return au.orphan_keys(_commerce_tables(spark, tables_dir))


def family_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: family names in the stem family mapping outside the seven accepted ones."""
    return au.family_accepted_values(read_table(spark, tables_dir, "stem_family_map"))


def order_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: orders whose header total differs from their lines by more than a cent."""
    return au.order_total_mismatches(read_table(spark, tables_dir, "raw_orders"),
                                     read_table(spark, tables_dir, "raw_order_items"))


def negative_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: order lines with a negative quantity."""
    return au.negative_quantities(read_table(spark, tables_dir, "raw_order_items"))


def invalid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: products with a non-positive price or negative cost."""
    return au.invalid_prices(read_table(spark, tables_dir, "raw_products"))


def invalid_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit: orders with a status outside the six known values."""
    return au.invalid_order_status(read_table(spark, tables_dir, "raw_orders"))


def duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails shared by more than one customer."""
    return au.duplicate_emails(dim_customers(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str, failures_path: str | None = None) -> DataFrame:
    """One pass/fail row per data check of the raw commerce tables and the family
    mapping. The tally is logged; with ``failures_path`` the failing rows of each check are stored."""
    tables = _commerce_tables(spark, tables_dir)
    counts = au.commerce_check_counts(tables)
    rows = counts.collect()  # one for each of the 13 checks
    report = spark.createDataFrame(rows, counts.schema)
    passed = sum(row.status == "pass" for row in rows)
    LOG.info("quality report: %d checks passed, %d failed", passed, len(rows) - passed)
    if failures_path:
        au.store_failures(report, au.commerce_checks(tables), failures_path)
    return report


def source_validation(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Each (table, id, rule) that a raw row breaks: duplicate key, missing value, length or
    parent. The violations, each raw table's validated rows and its quarantined rows (with
    their rules) are written under ``location`` (default: a new work folder); the stored
    violations are returned."""
    location = location or new_work_dir(spark, "source_validation")
    tables = _commerce_tables(spark, tables_dir)
    publish_table(ld.source_violations(tables), f"{location}/violations")
    violations = spark.read.parquet(f"{location}/violations")
    targets = {}
    for name in ld.SOURCE_REQUIRED:
        validated, quarantined = ld.split_validated(tables[name], name, violations)
        targets[f"validated/{name}"] = (lambda df=validated: df, f"{location}/validated/{name}")
        targets[f"quarantine/{name}"] = (lambda df=quarantined: df, f"{location}/quarantine/{name}")
    publish_tables(targets)
    return violations


def source_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows received per raw table and week, missing weeks included, and how many of them fail a check."""
    return mon.source_monitoring(_commerce_tables(spark, tables_dir))


def customer_load_if_absent(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> DataFrame:
    """Load the customer extracts into the customer table and return the stored result.

    The first run stores ``raw_customers`` at ``target_path``; every run appends the extracts'
    customers that are not stored yet, so a repeated run adds nothing and rewrites nothing."""
    customers = read_table(spark, tables_dir, "raw_customers")
    batch = read_table(spark, tables_dir, "customer_extracts")
    path = target_path or new_work_dir(spark, "customer_load")
    if read_stored(spark, path, customers.schema) is None:
        ld.append_with_ranges(customers, path, "id")
    stored = ld.stored_near(batch, path, customers.schema, "id")
    ld.append_with_ranges(ld.absent_rows(stored, batch, "id", earliest_by="extracted_at"), path, "id")
    return spark.read.schema(customers.schema).parquet(path)


def commerce_source_load(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Load the four raw tables as one checked batch, quarantine what breaks a rule and return the loaded order lines.

    The batch is read with the columns it has, so one that it omits gets its default."""
    names = ("raw_customers", "raw_products", "raw_orders", "raw_order_items")
    batch = {name: spark.read.parquet(table_path(tables_dir, name)) for name in names}
    return ld.load_batch(batch, location or new_work_dir(spark, "source_load"))["raw_order_items"]


# ------------------------------------------------------------------ track catalogue

def _tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_tracks(spark, table_path(tables_dir, "track_points"))


def track_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The track collection as one flat, typed row per track with its audio vector."""
    return _tracks(spark, tables_dir)


def eligible_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks that can be searched: a vector, a key, a tempo and a usable stem in slots 1-5."""
    return ct.eligible_tracks(_tracks(spark, tables_dir)).select("id", "key", "tempo")


def similar_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible track's most similar tracks by audio cosine within its key and tempo."""
    return ct.similar_tracks(_tracks(spark, tables_dir))


def approx_similar_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similar-track search with SimHash buckets inside very large key and tempo blocks."""
    return ct.approx_similar_tracks(_tracks(spark, tables_dir))


def key_tempo_suggestions(spark: SparkSession, tables_dir: str, index: str | None = None) -> DataFrame:
    """Key and tempo for the tracks that lack them, from each one's most similar track.

    ``index`` is the folder of the search index, which is kept there for the next run."""
    tracks, index = _tracks(spark, tables_dir), index or new_work_dir(spark, "track_index")
    ct.index_tracks(tracks, index)
    return ct.key_tempo_suggestions(tracks, index)


def duplicate_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recording that each track is a copy of, by its path or its audio, and the number of copies."""
    return idn.duplicate_recordings(_tracks(spark, tables_dir))


def neighbour_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each similar track labelled with its position and its genre, mood and energy."""
    tracks = _tracks(spark, tables_dir)
    return ct.neighbour_descriptions(ct.similar_tracks(tracks), tracks)


def stem_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable stem slot, as original (slots 1-5) and donor (slots 1-7)."""
    return ct.stem_slots(_tracks(spark, tables_dir))


def canonical_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue instrument label with its canonical form."""
    return ct.canonical_labels(ct.catalogue_labels(_tracks(spark, tables_dir)))


def label_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue instrument label with its canonical form and instrument family."""
    return ct.label_families(ct.catalogue_labels(_tracks(spark, tables_dir)))


def compatibility_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed family pairs that the compatibility grid allows."""
    return ct.compatibility_pairs(read_table(spark, tables_dir, "family_matrix"))


def label_pair_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match grade of every ordered pair of catalogue labels."""
    labels = ct.catalogue_labels(_tracks(spark, tables_dir))
    return ct.label_pair_grades(labels, ct.compatibility_pairs(read_table(spark, tables_dir, "family_matrix")))


def stem_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded pairs of original stems and similar tracks' stems, ranked per original stem."""
    tracks = _tracks(spark, tables_dir)
    matrix = read_table(spark, tables_dir, "family_matrix")
    return ct.stem_matches(tracks, matrix, ct.similar_tracks(tracks)).select(*ct.STEM_MATCH_COLUMNS)


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.stem_candidates(_tracks(spark, tables_dir), read_table(spark, tables_dir, "family_matrix"))


def _exported(spark: SparkSession, rows: DataFrame, name: str, export_path: str | None, order_by: list[str] | None = None) -> DataFrame:
    """Store ``rows``, export them as CSV from there and return the stored rows, so they are computed once."""
    stored = spark.read.parquet(publish_table(rows, new_work_dir(spark, name)))
    export_csv(stored, export_path or new_work_dir(spark, f"{name}_csv"), order_by=order_by)
    return stored.orderBy(*order_by) if order_by else stored


def stem_candidate_generation(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """Generate the candidates, export them as CSV and return them."""
    return _exported(spark, _candidates(spark, tables_dir), "stem_candidates", export_path)


def stem_candidate_export_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidates with the ids of both tracks and both stem slots."""
    return ct.stem_candidates_with_ids(_tracks(spark, tables_dir), read_table(spark, tables_dir, "family_matrix"))


def replacement_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many similar tracks, matches and candidates every track has, and where it drops out."""
    tracks = _tracks(spark, tables_dir)
    similar = spark.read.parquet(publish_table(ct.similar_tracks(tracks), new_work_dir(spark, "similar_tracks")))
    return ct.replacement_coverage(tracks, read_table(spark, tables_dir, "family_matrix"), similar)


def family_matrix_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the family grid that are neither YES nor NO, and families without a column."""
    return ct.family_matrix_audit(read_table(spark, tables_dir, "family_matrix"))


def unmapped_stem_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stem types of the candidates that the family mapping does not cover."""
    return rp.unmapped_stem_types(_candidates(spark, tables_dir), read_table(spark, tables_dir, "stem_family_map"))


def track_metadata_export(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """Export the per-path metadata as CSV sorted by path (to ``export_path`` or a new
    work folder) and return it with empty text kept as ''."""
    return _exported(spark, ct.track_metadata(_tracks(spark, tables_dir)), "track_metadata", export_path, ["track_path"])


def metadata_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track count, distinct genres, moods and keys, and tempo range of the exported metadata."""
    return ct.metadata_summary(ct.track_metadata(_tracks(spark, tables_dir)))


# ------------------------------------------------------------- replacement analytics

def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.stage_combinations(_candidates(spark, tables_dir))


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    tracks = _tracks(spark, tables_dir)
    candidates = ct.stem_candidates(tracks, read_table(spark, tables_dir, "family_matrix"))
    with_meta = rp.with_track_metadata(rp.stage_combinations(candidates), ct.track_metadata(tracks))
    families = rp.with_stem_families(with_meta, read_table(spark, tables_dir, "stem_family_map"))
    return rp.quality_scored(families)


def staged_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate swaps with a similarity category and the track and donor folders."""
    return _staged(spark, tables_dir)


def combinations_with_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged swaps with the track's genre, mood, energy, key, tempo and source."""
    tracks = _tracks(spark, tables_dir)
    candidates = ct.stem_candidates(tracks, read_table(spark, tables_dir, "family_matrix"))
    return rp.with_track_metadata(rp.stage_combinations(candidates), ct.track_metadata(tracks))


def combinations_with_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swaps with the families of the replaced and replacing types from the mapping."""
    return rp.with_stem_families(combinations_with_metadata(spark, tables_dir),
                                 read_table(spark, tables_dir, "stem_family_map"))


def quality_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swaps with quality tier, same-family flag and weighted composite score."""
    return _scored(spark, tables_dir)


def exclusive_replacements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One replacement plan for the whole catalogue in which every donor stem is used at most once."""
    return rp.exclusive_replacements(_scored(spark, tables_dir))


def top_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best options per stem type of each track."""
    return rp.top_combinations(_scored(spark, tables_dir))


def stem_compatibility_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity statistics per pair of replaced and replacing stem types."""
    return rp.stem_compatibility_matrix(_staged(spark, tables_dir))


def track_replacement_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and quality of replacement options per track."""
    return rp.track_replacement_options(_staged(spark, tables_dir))


def popular_replacements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred donor stems used most often."""
    return rp.popular_replacements(_staged(spark, tables_dir))


def family_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality-tier distribution and scores per pair of families."""
    return rp.family_compatibility(_scored(spark, tables_dir))


def genre_mood_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replacement volume and quality per genre, mood and energy."""
    return rp.genre_mood_analysis(_scored(spark, tables_dir))


def key_tempo_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replacement volume and quality per key and tempo band."""
    return rp.key_tempo_compatibility(_scored(spark, tables_dir))


def best_replacements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top options per stem as a sorted 17-column mart."""
    return rp.best_replacements(top_combinations(spark, tables_dir))


def replacement_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best option per stem when good enough, with advice and a priority."""
    return rp.replacement_recommendations(top_combinations(spark, tables_dir))


def priority_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty highest-priority recommendations."""
    return rp.priority_recommendations(replacement_recommendations(spark, tables_dir))


def replacements_for_track(spark: SparkSession, tables_dir: str, track_path: str | None = None) -> DataFrame:
    """Options of one track; without ``track_path``, of the first path in sort order
    (found by a one-row aggregate joined back, so the plan runs once)."""
    best = best_replacements(spark, tables_dir)
    if track_path is not None:
        return rp.replacements_for_track(best, track_path)
    first = best.agg(F.min("track_path").alias("track_path"))
    return (best.join(F.broadcast(first), "track_path", "left_semi")
            .orderBy("replaced_stem_type", "rank_within_stem"))


def strong_family_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family pairs where most replacements are high quality."""
    return rp.strong_family_pairs(family_compatibility(spark, tables_dir))


def genre_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and quality share per genre and mood."""
    return rp.genre_patterns(genre_mood_analysis(spark, tables_dir))


def key_tempo_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and quality share per key and tempo band."""
    return rp.key_tempo_patterns(key_tempo_compatibility(spark, tables_dir))


def most_compatible_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stem type pairs with the highest average similarity."""
    return rp.most_compatible_stems(stem_compatibility_matrix(spark, tables_dir))


def most_flexible_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tracks with the most replacement options."""
    return rp.most_flexible_tracks(track_replacement_options(spark, tables_dir))


def top_donor_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most used donor stems."""
    return rp.top_donor_stems(popular_replacements(spark, tables_dir))


# ---------------------------------------------------------------------------- history

DEFAULT_TIMELINE_PRODUCT = 2000000000007


def product_price_history(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Type 2 price and cost history, replaying the product table and each weekly extract."""
    return hs.product_price_history(spark, location or new_work_dir(spark, "product_price_history"),
                                    read_table(spark, tables_dir, "raw_products"),
                                    read_table(spark, tables_dir, "product_extracts"))


def customer_address_history(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Type 2 address history, replaying the customer table and each weekly extract."""
    return hs.customer_address_history(spark, location or new_work_dir(spark, "customer_address_history"),
                                       read_table(spark, tables_dir, "raw_customers"),
                                       read_table(spark, tables_dir, "customer_extracts"))


def version_timeline(spark: SparkSession, tables_dir: str, product_id: int = DEFAULT_TIMELINE_PRODUCT) -> DataFrame:
    """One product's price versions, oldest first. Only this product's rows are replayed."""
    initial, extracts = (read_table(spark, tables_dir, name).where(F.col("id") == product_id) for name in ("raw_products", "product_extracts"))
    history = hs.product_price_history(spark, new_work_dir(spark, "version_timeline"), initial, extracts)
    return hs.version_timeline(history, product_id)


# -------------------------------------------------------------------------- streaming

def _landed_lines(tables_dir: str) -> str:
    """Glob of the landed order-line files: the table's file and any later drops."""
    return f"{tables_dir.rstrip('/')}/raw_order_items*.parquet"


def incremental_order_item_load(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Load landed order-line files into a line table, each id once, resumable."""
    work = work or new_work_dir(spark, "order_item_load")
    return st.incremental_load(spark, _landed_lines(tables_dir), f"{work}/lines",
                               f"{work}/checkpoint")


def streaming_daily_revenue(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Daily lines, units and revenue kept up to date from landed order lines."""
    work = work or new_work_dir(spark, "daily_revenue")
    return st.daily_revenue(spark, _landed_lines(tables_dir), f"{work}/daily", work)


def streaming_line_quarantine(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Route landed order lines to a clean table or a quarantine with reasons."""
    work = work or new_work_dir(spark, "line_quarantine")
    return st.quarantine(spark, _landed_lines(tables_dir),
                         read_table(spark, tables_dir, "raw_orders"), read_table(spark, tables_dir, "raw_products"),
                         f"{work}/clean", f"{work}/quarantine", work)


# ---------------------------------------------------------------------- full refreshes

def warehouse_refresh(spark: SparkSession, tables_dir: str, location: str | None = None,
                      models: list[str] | None = None) -> DataFrame:
    """Build and write the star schema (or the named ``models``); return the order fact,
    as written when it is among the built models."""
    location = location or new_work_dir(spark, "warehouse")
    raw = {n: read_table(spark, tables_dir, n)
           for n in ("raw_customers", "raw_products", "raw_orders", "raw_order_items")}
    written = rf.refresh_warehouse(spark, raw, location, models)
    if "fct_orders" in written:
        return spark.read.parquet(written["fct_orders"])
    return fct_orders(spark, tables_dir)


def warehouse_reports(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Refresh the star schema, publish the four reports from it and list all seven current tables."""
    location = location or new_work_dir(spark, "warehouse")
    warehouse_refresh(spark, tables_dir, location)
    return rf.publish_reports(spark, location)


def incremental_warehouse_refresh(spark: SparkSession, tables_dir: str, location: str | None = None, until: str | None = None) -> DataFrame:
    """Bring the order fact and customer dimension at ``location`` up to date with the monthly loads that are
    not in them yet (up to ``until``), and show how each load changed the revenue of every month."""
    location = location or new_work_dir(spark, "incremental_warehouse")
    names = ("raw_products", "raw_orders", "raw_order_items")
    inc.apply_loads(spark, location, *inc.monthly_loads(dict(zip(names, _raw(spark, tables_dir, *names), strict=True))), until)
    return inc.monthly_changes(spark, location)


def replacement_marts_refresh(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Build and write the eight replacement marts; return the recommendations mart."""
    location = location or new_work_dir(spark, "replacement_marts")
    written = rf.refresh_replacements(spark, _tracks(spark, tables_dir), read_table(spark, tables_dir, "family_matrix"),
                                      read_table(spark, tables_dir, "stem_family_map"), location)
    recs = spark.read.parquet(written["replacement_recommendations"])
    return recs.select(
        "track_path", "genre", "mood", "energy", "key", "tempo", "replaced_stem_type", "replaced_stem_family",
        "replacing_stem_type", "replacing_stem_family", "replacing_stem_path", "similarity_score",
        "composite_quality_score", "quality_tier", "same_family_replacement", "rank_within_stem",
        "recommendation", "recommendation_priority",
    ).orderBy(F.col("recommendation_priority").desc(), F.col("composite_quality_score").desc())


def replacement_quality_report(spark: SparkSession, tables_dir: str, failures_path: str | None = None,
                               location: str | None = None) -> DataFrame:
    """One pass/fail row per declared check of the replacement analytics."""
    location = location or new_work_dir(spark, "replacement_checks")
    checks, weights = rf.replacement_checks(spark, _tracks(spark, tables_dir),
                                            read_table(spark, tables_dir, "family_matrix"),
                                            read_table(spark, tables_dir, "stem_family_map"), location)
    return au.quality_report(checks, failures_path, weights)

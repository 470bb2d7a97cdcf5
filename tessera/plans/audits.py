"""Data-quality audits over the raw commerce tables and the stem family mapping.

Every audit returns the violating rows (or keys with counts); no rows means the check
passes. ``quality_report`` runs a set of audits and reports one pass/fail row per check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tessera.functions.numeric import MONEY_SUM
from tessera.operators.sizing import spread

# Order statuses a clean order may carry, compared exactly.
KNOWN_STATUSES = ["pending", "processing", "shipped", "completed", "cancelled", "refunded"]
# Instrument families accepted in the stem family mapping, compared exactly.
ACCEPTED_FAMILIES = ["Keys", "Bass", "Drums", "Guitar", "Lead", "Pad", "Chords"]

# Required (never NULL) columns of each table.
REQUIRED_COLUMNS = {
    "raw_customers": ["id", "email"],
    "raw_products": ["id", "name", "price"],
    "raw_orders": ["id", "customer_id", "order_date"],
    "raw_order_items": ["id", "order_id", "product_id", "quantity", "unit_price", "line_total"],
    "stem_family_map": ["stem_type", "stem_family"],
}

# (child table, child column, parent table); the parent key is ``id``.
RELATIONSHIPS = [
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_order_items", "order_id", "raw_orders"),
    ("raw_order_items", "product_id", "raw_products"),
]

# Tables whose rows may arrive twice as exact copies (equal in id).
REPEATED_ROW_TABLES = {"raw_orders", "raw_order_items"}

COMMERCE_TABLES = ["raw_customers", "raw_products", "raw_orders", "raw_order_items"]


# --------------------------------------------------------------------- generic checks

def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str = "id") -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Non-NULL values outside ``values``, with counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(values)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")))


# --------------------------------------------------------------------- named audits

def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary key values that occur in more than one row of each raw table."""
    parts = [check_unique(tables[name], "id")
             .select(F.lit(name).alias("table_name"), F.col("id").alias("key_value"), "occurrences")
             for name in COMMERCE_TABLES]
    return _union(parts)


def missing_required(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Required columns holding NULLs, with the number of such rows (repeated rows once).
    One aggregation pass per table counts every required column at once."""
    parts = []
    for name, columns in REQUIRED_COLUMNS.items():
        df = tables[name]
        if name in REPEATED_ROW_TABLES:
            df = df.dropDuplicates(["id"])
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.unpivot([], columns, "column_name", "null_rows")
        parts.append(stacked.select(F.lit(name).alias("table_name"), "column_name",
                                    F.col("null_rows").cast("bigint").alias("null_rows")))
    return _union(parts).where("null_rows > 0")


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Foreign key values without a parent row, with their child row counts."""
    parts = []
    for child, column, parent in RELATIONSHIPS:
        orphans = check_relationship(tables[child].dropDuplicates(["id"]), column, tables[parent])
        parts.append(orphans.groupBy(column).agg(F.count(F.lit(1)).alias("child_rows"))
                     .select(F.lit(f"{child}.{column}").alias("relationship"),
                             F.col(column).alias("key_value"), "child_rows"))
    return _union(parts)


def family_accepted_values(mapping: DataFrame) -> DataFrame:
    return check_accepted_values(mapping, "stem_family", ACCEPTED_FAMILIES)


def order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose header total differs from the sum of their line totals by more than
    one cent; orders without lines and NULL totals are not reported."""
    # Partition lines on order_id once; deduplicating on (order_id, id) equals deduplicating
    # on id (copies are identical) and the per-order sum reuses the same partitioning.
    sums = (spread(items, "order_id").dropDuplicates(["order_id", "id"]).groupBy("order_id")
            .agg(F.sum("line_total").cast(MONEY_SUM).alias("calculated_total")))
    heads = orders.dropDuplicates(["id"]).select(F.col("id").alias("order_id"),
                                                 F.col("total_amount").alias("order_total"))
    diff = F.abs(F.col("order_total") - F.col("calculated_total")).cast(MONEY_SUM)
    return (heads.join(sums, "order_id").withColumn("difference", diff)
            .where(F.col("difference") > F.lit(0.01).cast(MONEY_SUM)))


def negative_quantities(items: DataFrame) -> DataFrame:
    return (items.where(F.col("quantity") < 0).dropDuplicates(["id"])
            .select(F.col("id").alias("order_item_id"), "order_id", "product_id", "quantity"))


def invalid_prices(products: DataFrame) -> DataFrame:
    return (products.where((F.col("price") <= 0) | (F.col("cost") < 0))
            .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price", "cost"))


def invalid_order_status(orders: DataFrame) -> DataFrame:
    s = F.col("status")
    return (orders.where(s.isNotNull() & ~s.isin(KNOWN_STATUSES)).dropDuplicates(["id"])
            .select(F.col("id").alias("order_id"), "status"))


def duplicate_emails(dim_customers: DataFrame) -> DataFrame:
    """Emails held by more than one customer; NULL emails form one group."""
    return (dim_customers.groupBy("email").agg(F.count(F.lit(1)).alias("email_count"))
            .where("email_count > 1"))


# --------------------------------------------------------------------------- report

def commerce_checks(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The named checks of the raw commerce tables and the family mapping, each a
    DataFrame whose row count is its number of failures."""
    dups = duplicate_keys(tables)
    orphans = orphan_keys(tables)
    checks = {f"unique_{t}_id": dups.where(F.col("table_name") == t) for t in COMMERCE_TABLES}
    checks["not_null_required"] = missing_required(tables)
    for child, column, _ in RELATIONSHIPS:
        checks[f"relationships_{child}_{column}"] = orphans.where(
            F.col("relationship") == f"{child}.{column}")
    checks["accepted_values_stem_family"] = family_accepted_values(tables["stem_family_map"])
    checks["order_totals_match"] = order_total_mismatches(tables["raw_orders"], tables["raw_order_items"])
    checks["no_negative_quantities"] = negative_quantities(tables["raw_order_items"])
    checks["positive_prices"] = invalid_prices(tables["raw_products"])
    checks["valid_order_status"] = invalid_order_status(tables["raw_orders"])
    return checks


def quality_report(checks: Mapping[str, DataFrame], failures_path: str | None = None,
                   weights: Mapping[str, str] | None = None) -> DataFrame:
    """One row per check: ``check_name``, ``failures`` and ``status`` ('pass' at 0).

    ``weights`` names, per check, a column to sum instead of counting rows. With
    ``failures_path`` (a new folder) each failing check's rows are stored under
    ``<path>/<check_name>``.
    The counts of all checks are computed in a single job.
    """
    weights = weights or {}
    parts = []
    for name, df in checks.items():
        measure = F.sum(weights[name]) if name in weights else F.count(F.lit(1))
        parts.append(df.agg(F.coalesce(measure, F.lit(0)).cast("bigint").alias("failures"))
                     .select(F.lit(name).alias("check_name"), "failures"))
    report = _union(parts).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    if failures_path:
        report = report.cache()
        store_failures(report, checks, failures_path, weights)
    return report


def store_failures(report: DataFrame, checks: Mapping[str, DataFrame], path: str, weights: Mapping[str, str] | None = None) -> None:
    """Store the rows of each failing check under ``<path>/<check_name>``.

    They are counted as they are written; a count other than that of ``report`` means that the tables
    changed in between, and raises an error."""
    for check in report.where("status = 'fail'").collect():
        name, seen = check.check_name, Observation()
        measure = F.sum(weights[name]) if weights and name in weights else F.count(F.lit(1))
        checks[name].observe(seen, measure.cast("bigint").alias("failures")).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{name}")
        if seen.get["failures"] != check.failures:
            raise RuntimeError(f"{name}: {check.failures} failures reported, {seen.get['failures']} stored")


def tally(report: DataFrame) -> dict[str, int]:
    """Pass and fail counts of a report (one small aggregate)."""
    row = report.agg(F.count_if(F.col("status") == "pass").alias("passed"),
                     F.count_if(F.col("status") == "fail").alias("failed")).first()
    return {"passed": row.passed, "failed": row.failed}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- consolidated counts

def _ids(df: DataFrame, name: str) -> DataFrame:
    return (df.select(F.col("id").alias(name)).where(F.col(name).isNotNull()).distinct()
            .withColumn(f"{name}__hit", F.lit(True)))


def _stack(one_row: DataFrame, names: list[str]) -> DataFrame:
    """A one-row aggregate as (check_name, failures) rows."""
    return one_row.unpivot([], names, "check_name", "failures").select(
        "check_name", F.coalesce(F.col("failures").cast("bigint"), F.lit(0)).alias("failures"))


def commerce_check_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failure counts of every commerce check, reading each raw table once.

    Each table is grouped once on its key, which both finds repeated ids and (for the
    tables with repeated rows) keeps one row per id; every check of that table is then a
    conditional count over the same grouped rows. Order lines are hash-partitioned on
    order_id once: their deduplication and the per-order sums share that partitioning.
    The counts equal the row counts of the audits in ``commerce_checks``.
    """
    n = F.count(F.lit(1))
    dup = F.count_if(F.col("id").isNotNull() & (F.col("n") > 1))

    def nulls(frame: str, column: str) -> Column:
        return F.count_if(F.col(column).isNull()).alias(f"null__{frame}__{column}")

    customers = tables["raw_customers"].groupBy("id").agg(n.alias("n"), F.count_if(F.col("email").isNull()).alias("e"))
    products = tables["raw_products"].groupBy("id").agg(
        n.alias("n"), F.count_if(F.col("name").isNull()).alias("nm"), F.count_if(F.col("price").isNull()).alias("pr"),
        F.count_if((F.col("price") <= 0) | (F.col("cost") < 0)).alias("bad"))
    orders = (tables["raw_orders"].groupBy("id")
              .agg(n.alias("n"), *[F.first(x).alias(x) for x in ("customer_id", "order_date", "status", "total_amount")]))
    items = (spread(tables["raw_order_items"], "order_id").groupBy("order_id", "id")
             .agg(n.alias("n"), *[F.first(x).alias(x) for x in ("product_id", "quantity", "unit_price", "line_total")]))
    sums = items.groupBy("order_id").agg(F.sum("line_total").cast(MONEY_SUM).alias("calc"))
    orders = orders.join(_ids(tables["raw_customers"], "customer_id"), "customer_id", "left")
    items = (items.join(_ids(tables["raw_orders"], "order_id"), "order_id", "left")
             .join(_ids(tables["raw_products"], "product_id"), "product_id", "left"))

    def null_id_rows() -> Column:
        return F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0))

    per_table = [
        _stack(customers.agg(dup.alias("unique_raw_customers_id"), null_id_rows().alias("null__c__id"),
                             F.sum("e").alias("null__c__email")),
               ["unique_raw_customers_id", "null__c__id", "null__c__email"]),
        _stack(products.agg(dup.alias("unique_raw_products_id"), null_id_rows().alias("null__p__id"),
                            F.sum("nm").alias("null__p__name"), F.sum("pr").alias("null__p__price"),
                            F.sum("bad").alias("positive_prices")),
               ["unique_raw_products_id", "null__p__id", "null__p__name", "null__p__price", "positive_prices"]),
        _stack(orders.agg(dup.alias("unique_raw_orders_id"), nulls("o", "id"), nulls("o", "customer_id"),
                          nulls("o", "order_date"),
                          F.count_distinct(F.when(F.col("customer_id__hit").isNull(), F.col("customer_id")))
                          .alias("relationships_raw_orders_customer_id"),
                          F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(KNOWN_STATUSES))
                          .alias("valid_order_status")),
               ["unique_raw_orders_id", "null__o__id", "null__o__customer_id", "null__o__order_date",
                "relationships_raw_orders_customer_id", "valid_order_status"]),
        _stack(items.agg(dup.alias("unique_raw_order_items_id"),
                         *[nulls("i", x) for x in ("id", "order_id", "product_id", "quantity", "unit_price", "line_total")],
                         F.count_distinct(F.when(F.col("order_id__hit").isNull(), F.col("order_id")))
                         .alias("relationships_raw_order_items_order_id"),
                         F.count_distinct(F.when(F.col("product_id__hit").isNull(), F.col("product_id")))
                         .alias("relationships_raw_order_items_product_id"),
                         F.count_if(F.col("quantity") < 0).alias("no_negative_quantities")),
               ["unique_raw_order_items_id", "null__i__id", "null__i__order_id", "null__i__product_id", "null__i__quantity",
                "null__i__unit_price", "null__i__line_total", "relationships_raw_order_items_order_id",
                "relationships_raw_order_items_product_id", "no_negative_quantities"]),
        _stack(tables["stem_family_map"].agg(nulls("m", "stem_type"), nulls("m", "stem_family")),
               ["null__m__stem_type", "null__m__stem_family"]),
        _stack(family_accepted_values(tables["stem_family_map"]).agg(n.alias("accepted_values_stem_family")),
               ["accepted_values_stem_family"]),
        _stack(orders.select(F.col("id").alias("order_id"), "total_amount").join(sums, "order_id")
               .agg(F.count_if(F.abs(F.col("total_amount") - F.col("calc")) > F.lit(0.01).cast(MONEY_SUM))
                    .alias("order_totals_match")), ["order_totals_match"]),
    ]
    counts = _union(per_table)
    is_null = F.col("check_name").startswith("null__")
    required = (counts.where(is_null).agg(F.count_if(F.col("failures") > 0).cast("bigint").alias("failures"))
                .select(F.lit("not_null_required").alias("check_name"), "failures"))
    return (counts.where(~is_null).unionByName(required)
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))

"""Loads into raw tables: idempotent insert-if-absent and validation against the declared
source rules (keys, required columns, lengths, parents) with a quarantine."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.storagelevel import StorageLevel

from tessera.operators.sizing import spread
from tessera.sources.readers import read_stored
from tessera.sources.schemas import TABLES


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str, earliest_by: str | None = None) -> DataFrame:
    """The target after loading ``batch``: every target row stays as it is, and ``absent_rows`` are added."""
    return target.unionByName(absent_rows(target, batch, key, earliest_by))


def absent_rows(target: DataFrame, batch: DataFrame, key: str, earliest_by: str | None = None) -> DataFrame:
    """One row for each batch key the target lacks (the earliest by ``earliest_by`` when given).

    The batch is reduced to one row per key with ``min_by`` (partial aggregation, so a
    key repeated many times never lands whole in one task), then anti-joined to the
    target's keys. Loading the same batch again adds nothing.
    """
    columns = target.columns
    if earliest_by:
        one = (batch.groupBy(key)
               .agg(F.min_by(F.struct(*[c for c in columns if c != key]), F.col(earliest_by)).alias("__row"))
               .select(key, "__row.*"))
    else:
        one = batch.dropDuplicates([key])
    return one.select(*columns).join(target.select(key), key, "left_anti")


# The ranges of keys that each stored file holds are kept inside the table's folder; readers skip such names.
RANGES, RANGE_SCHEMA, RANGE_WIDTH = "_key_ranges", "file string, range bigint", 1 << 16


def _range(key: str) -> Column:
    return F.floor(F.col(key) / RANGE_WIDTH)


def append_with_ranges(rows: DataFrame, path: str, key: str) -> None:
    """Add ``rows`` to the table at ``path``, sorted by their integer ``key``, and note the key ranges of the new files."""
    spark, schema = rows.sparkSession, rows.schema
    stored = read_stored(spark, path, schema)
    before = set() if stored is None else set(stored.inputFiles())
    rows.repartitionByRange(key).sortWithinPartitions(key).write.mode("append").parquet(path)
    new = sorted(set(spark.read.schema(schema).parquet(path).inputFiles()) - before)
    if new:
        (spark.read.schema(schema).parquet(*new).select(F.input_file_name().alias("file"), _range(key).alias("range")).distinct()
         .coalesce(1).write.mode("append").parquet(f"{path}/{RANGES}"))


def stored_near(batch: DataFrame, path: str, schema: StructType, key: str) -> DataFrame:
    """The rows at ``path`` from the files that can hold a key of ``batch``.

    Files without noted ranges, as after a load that stopped early, always count as such."""
    spark = batch.sparkSession
    files = spark.read.schema(schema).parquet(path).inputFiles()
    ranges = read_stored(spark, f"{path}/{RANGES}", RANGE_SCHEMA)
    if ranges is not None:
        touched = ranges.join(batch.select(_range(key).alias("range")).distinct(), "range", "left_semi").select("file").distinct()
        known, hit = ({r.file for r in df.collect()} for df in (ranges.select("file").distinct(), touched))  # names of files
        files = [f for f in files if f in hit or f not in known]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


# Declared maximum lengths (characters) of the raw string columns; others allow 100.
LENGTH_LIMITS = {
    "email": 255, "address": 255, "name": 255, "shipping_address": 255,
    "state": 50, "status": 50, "shipping_state": 50,
    "phone": 20, "zip_code": 20, "shipping_zip_code": 20,
}
DEFAULT_LENGTH = 100

# Required columns checked at load, besides the key.
SOURCE_REQUIRED = {
    "raw_customers": ["email"],
    "raw_products": ["name", "price"],
    "raw_orders": ["customer_id", "order_date"],
    "raw_order_items": ["order_id", "product_id", "quantity", "unit_price", "line_total"],
}

# (child table, column, parent table): parent key is ``id``.
SOURCE_PARENTS = [
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_order_items", "order_id", "raw_orders"),
    ("raw_order_items", "product_id", "raw_products"),
]


def _row_flags(df: DataFrame, table: str) -> dict[str, Column]:
    """Per-row booleans of the row rules of ``table``: a required column is NULL; a
    string exceeds its declared length."""
    flags: dict[str, Column] = {}
    required = SOURCE_REQUIRED.get(table, [])
    if required:
        missing = F.col(required[0]).isNull()
        for c in required[1:]:
            missing = missing | F.col(c).isNull()
        flags["not_null"] = missing
    too_long = [F.coalesce(F.length(F.col(f.name)) > LENGTH_LIMITS.get(f.name, DEFAULT_LENGTH), F.lit(False))
                for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if too_long:
        any_long = too_long[0]
        for cond in too_long[1:]:
            any_long = any_long | cond
        flags["too_long"] = any_long
    return flags


def source_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table_name, id, rule) that a raw row breaks: 'duplicate_key',
    'not_null', 'too_long' or 'missing_parent'.

    Each table is grouped once on its id: the group's row count finds repeated ids and
    a ``max`` over per-row flags carries the row rules, so every id yields each of its
    rules exactly once. Parent keys are checked by left joins to the parents' distinct
    ids (their foreign keys are the same in every copy of a row)."""
    parents: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in SOURCE_PARENTS:
        parents.setdefault(child, []).append((column, parent))
    parts = []
    for table in SOURCE_REQUIRED:
        df = tables[table]
        flags = _row_flags(df, table)
        fk = [column for column, _ in parents.get(table, [])]
        slim = df.select("id", *fk, *[cond.cast("int").alias(f"__{name}") for name, cond in flags.items()])
        grouped = spread(slim, "id", stored=df).groupBy("id").agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.max(f"__{name}").alias(f"__{name}") for name in flags],
            *[F.first(column, ignorenulls=True).alias(column) for column in fk])
        missing = F.lit(False)
        for column, parent in parents.get(table, []):
            hit = f"__{column}_hit"
            keys = (tables[parent].select(F.col("id").alias(column)).where(F.col(column).isNotNull())
                    .distinct().withColumn(hit, F.lit(True)))
            grouped = grouped.join(keys, column, "left")
            missing = missing | (F.col(column).isNotNull() & F.col(hit).isNull())
        rules = [F.when(F.col("__n") > 1, F.lit("duplicate_key"))]
        rules += [F.when(F.col(f"__{name}") == 1, F.lit(name)) for name in flags]
        rules.append(F.when(missing, F.lit("missing_parent")))
        parts.append(grouped.select(F.lit(table).alias("table_name"), "id",
                                    F.explode(F.array_compact(F.array(*rules))).alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_validated(raw: DataFrame, table: str, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(validated rows, quarantined rows with an array of their rules) of one raw table."""
    rules = (violations.where(F.col("table_name") == table).groupBy("id")
             .agg(F.sort_array(F.collect_set("rule")).alias("rules")))
    return raw.join(rules, "id", "left_anti"), raw.join(rules, "id", "inner")


# Columns that take a default when a batch omits them entirely (a NULL stays NULL).
OMITTED_DEFAULTS = {"discount_amount": 0}


def conform_batch(batch: DataFrame, schema: StructType, key: str = "id",
                  defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Shape an incoming batch to a declared schema, row by row, with a ``violations``
    array per row so callers can fail the load or quarantine rows.

    Columns the batch lacks are added: with their default when one is declared (only
    for an omitted column; a NULL value stays NULL), else NULL. Every column is cast to
    its declared type with ``try_cast``; a non-NULL value that does not fit (a number too
    wide for its decimal precision, text that is no number) becomes NULL and adds
    'bad_value:<column>'. A NULL key adds 'not_null:<key>'."""
    defaults = OMITTED_DEFAULTS if defaults is None else defaults
    present = set(batch.columns)
    columns, problems = [], []
    for field in schema.fields:
        if field.name in present:
            raw = F.col(field.name)
            cast = raw.try_cast(field.dataType)
            problems.append(F.when(raw.isNotNull() & cast.isNull(), F.lit(f"bad_value:{field.name}")))
        elif field.name in defaults:
            cast = F.lit(defaults[field.name]).cast(field.dataType)
        else:
            cast = F.lit(None).cast(field.dataType)
        columns.append(cast.alias(field.name))
    if key in present:
        problems.append(F.when(F.col(key).isNull(), F.lit(f"not_null:{key}")))
    violations = F.array_compact(F.array(*problems)) if problems else F.array().cast("array<string>")
    return batch.select(*columns, violations.alias("violations"))


def load_batch(batch: Mapping[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Load a batch of the four commerce tables under ``location``, parents first; return the stored tables.

    Rows with one id count once. A row is quarantined with its ``violations`` if any copy of it has a value
    that does not fit, lacks a required one or is too long, or if a parent is not loaded; so a
    rejected customer's orders and their lines are rejected too. Ids that are already stored are
    left as they are, so loading a batch again adds nothing."""
    loaded: dict[str, DataFrame] = {}
    for table in SOURCE_REQUIRED:
        rows = conform_batch(batch[table], TABLES[table])
        broken = F.array_compact(F.array(*[F.when(flag, F.lit(rule)) for rule, flag in _row_flags(rows, table).items()]))
        others = [c for c in rows.columns if c not in ("id", "violations")]
        rows = (rows.withColumn("violations", F.concat("violations", broken)).groupBy("id")
                .agg(F.min(F.struct(*others)).alias("first"), F.array_distinct(F.flatten(F.collect_set("violations"))).alias("violations"))
                .select("id", "first.*", "violations"))
        for child, column, parent in SOURCE_PARENTS:
            if child == table:
                keys = loaded[parent].select(F.col("id").alias(column), F.lit(True).alias("found"))
                missing = F.when(F.col(column).isNotNull() & F.col("found").isNull(), F.lit(f"missing_parent:{column}"))
                rows = (rows.join(keys, column, "left")
                        .withColumn("violations", F.concat("violations", F.array_compact(F.array(missing)))).drop("found"))
        rows = rows.persist(StorageLevel.DISK_ONLY)
        clean = F.size("violations") == 0
        loaded[table] = _append_new(rows.where(clean).select("id", *others), f"{location}/{table}")
        _append_new(rows.where(~clean), f"{location}/quarantine/{table}")
        rows.unpersist()
    return loaded


def _append_new(rows: DataFrame, path: str) -> DataFrame:
    """Store the rows whose ids ``path`` lacks, and return all that is stored there."""
    stored = read_stored(rows.sparkSession, path, rows.schema)
    new = rows if stored is None else rows.join(stored.select(F.col("id").alias("known")), F.col("id").eqNullSafe(F.col("known")), "left_anti")
    new.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

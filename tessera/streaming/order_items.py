"""Streaming jobs over order lines landing as Parquet files.

All three read the landed files with the declared order-line schema, keep their progress
in a checkpoint folder, and write with ``foreachBatch``. Each micro-batch writes only its
own ``batch=<id>`` partitions, so a batch replayed after a crash (between writing and
committing) replaces only the partition it wrote itself instead of adding to it; no
other output is ever replaced or deleted.

"Each id once" is kept without unbounded stream state: each micro-batch stores the ids it took, sorted, as a
run. Every ten runs are merged into one of the next level, every ten of those into one above, and so on. So after
n batches a new one reads about log(n) runs, and Parquet's statistics let it skip what lies outside its
own ids. Which runs hold the ids of all earlier batches follows from the batch's number alone. A replayed
batch therefore sees what it saw the first time, and replaces only runs that it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.functions.numeric import MONEY_SUM
from tessera.sources.readers import path_exists, read_stored
from tessera.sources.schemas import RAW_ORDER_ITEMS

BATCH = "batch"
MERGE = 10  # runs of ids that become one of the next level
LINES_SCHEMA = StructType([*RAW_ORDER_ITEMS.fields, StructField(BATCH, LongType())])
DAILY_SCHEMA = f"day date, lines bigint, units bigint, revenue {MONEY_SUM.simpleString()}, {BATCH} bigint"
QUARANTINE_SCHEMA = f"order_item_id bigint, reason string, {BATCH} bigint"


def read_line_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_ORDER_ITEMS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def _stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table kept by these jobs; without rows if no batch has written any yet."""
    found = read_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def runs_before(batch_id: int) -> list[tuple[int, int]]:
    """(level, number) of the runs that together hold the ids of all batches before ``batch_id``, each once."""
    runs, level, left = [], 0, batch_id
    while left:
        left, open_runs = divmod(left, MERGE)
        runs += [(level, left * MERGE + i) for i in range(open_runs)]
        level += 1
    return runs


def _read_runs(spark: SparkSession, seen: str, runs: list[tuple[int, int]]) -> DataFrame:
    """The ids in some runs; batches that took no id have none."""
    paths = [f"{seen}/level={level}/{BATCH}={number}" for level, number in runs]
    paths = [p for p in paths if path_exists(spark, p)]
    return spark.read.schema("id bigint").parquet(*paths) if paths else spark.createDataFrame([], "id bigint")


def first_seen(spark: SparkSession, batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The batch's lines (one per id) whose id no earlier batch has recorded in ``seen``."""
    low, high = batch.agg(F.min("id"), F.max("id")).first()
    earlier = _read_runs(spark, seen, runs_before(batch_id))
    if low is not None:
        earlier = earlier.where(F.col("id").between(low, high))
    return batch.dropDuplicates(["id"]).join(earlier, "id", "left_anti")


def _record_seen(lines: DataFrame, seen: str, batch_id: int) -> None:
    """Store the ids that a batch took as a run, and merge the runs that it completes."""
    def store(ids: DataFrame, level: int, number: int) -> None:
        _write_batch(ids.repartitionByRange("id").sortWithinPartitions("id"), f"{seen}/level={level}", number)

    store(lines.select("id"), 0, batch_id)
    level, number = 0, batch_id
    while number % MERGE == MERGE - 1:
        done = [(level, i) for i in range(number - MERGE + 1, number + 1)]
        level, number = level + 1, number // MERGE
        store(_read_runs(lines.sparkSession, seen, done), level, number)


# ------------------------------------------------------------------- incremental load

def load_new_lines(spark: SparkSession, target: str, seen: str):
    """foreachBatch function appending the batch's lines whose id no earlier batch has recorded in ``seen``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        _write_batch(first_seen(spark, batch, seen, batch_id), target, batch_id)
        _record_seen(_stored(spark, target, LINES_SCHEMA).where(F.col(BATCH) == batch_id), seen, batch_id)

    return load


def incremental_load(spark: SparkSession, source: str, target: str, checkpoint: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Load every landed line into ``target`` exactly once per id and return the table.
    Progress is kept in ``checkpoint``, and the ids taken beside it; rerunning resumes with the files not yet read."""
    stream = read_line_stream(spark, source, files_per_trigger)
    _run(stream.writeStream.foreachBatch(load_new_lines(spark, target, f"{checkpoint.rstrip('/')}_ids")), checkpoint)
    return read_loaded(spark, target)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    return _stored(spark, target, LINES_SCHEMA).select(*RAW_ORDER_ITEMS.fieldNames())


# ------------------------------------------------------------------- daily revenue

def daily_totals(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per calendar day of created_at; NULL days left out."""
    return (lines.where(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("line_total").cast(MONEY_SUM).alias("revenue")))


def daily_revenue(spark: SparkSession, source: str, output: str, work: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily totals up to date as lines arrive. Each micro-batch adds the totals of
    its first-seen lines as a per-day delta (a late line lands in its own day), then
    writes a snapshot of the daily table, the sum of all deltas so far (one row per
    day), as ``output/batch=<id>``. ``latest_daily`` reads the newest snapshot."""
    seen, deltas = f"{work}/seen", f"{work}/deltas"

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = first_seen(spark, batch, seen, batch_id).persist()
        _write_batch(daily_totals(fresh), deltas, batch_id)
        _record_seen(fresh, seen, batch_id)
        fresh.unpersist()
        snapshot = (_stored(spark, deltas, DAILY_SCHEMA).where(F.col(BATCH) <= batch_id).groupBy("day")
                    .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                         F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
        _write_batch(snapshot, output, batch_id)

    stream = read_line_stream(spark, source, files_per_trigger)
    _run(stream.writeStream.foreachBatch(publish), f"{work}/checkpoint")
    return latest_daily(spark, output)


def latest_daily(spark: SparkSession, output: str) -> DataFrame:
    """The newest daily snapshot (one small row per day)."""
    snapshots = _stored(spark, output, DAILY_SCHEMA)
    last = snapshots.agg(F.max(BATCH)).first()[0]
    return snapshots.where(F.col(BATCH) == last).drop(BATCH)


# ------------------------------------------------------------------------ quarantine

def line_reasons(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with ``reasons``: 'negative_quantity', 'unknown_order', 'unknown_product'
    (empty when the line is clean). Order and product ids are fixed tables joined to each
    batch; each is reduced to distinct ids first."""
    order_ids = orders.select(F.col("id").alias("order_id")).distinct().withColumn("__order", F.lit(True))
    product_ids = products.select(F.col("id").alias("product_id")).distinct().withColumn("__product", F.lit(True))
    checked = lines.join(order_ids, "order_id", "left").join(product_ids, "product_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("quantity") < 0, F.lit("negative_quantity")),
        F.when(F.col("__order").isNull(), F.lit("unknown_order")),
        F.when(F.col("__product").isNull(), F.lit("unknown_product"))))
    return checked.withColumn("reasons", reasons).drop("__order", "__product")


def quarantine(spark: SparkSession, source: str, orders: DataFrame, products: DataFrame, clean: str,
               quarantined: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Route streamed lines (ids once) to ``clean`` or, with their reasons, to
    ``quarantined``; returns (order_item_id, reason) rows of the quarantine."""
    seen = f"{work}/seen"

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = line_reasons(first_seen(spark, batch, seen, batch_id), orders, products).persist()
        _write_batch(checked.where(F.size("reasons") == 0).drop("reasons"), clean, batch_id)
        _write_batch(checked.where(F.size("reasons") > 0)
                     .select(F.col("id").alias("order_item_id"), F.explode("reasons").alias("reason")),
                     quarantined, batch_id)
        _record_seen(checked, seen, batch_id)
        checked.unpersist()

    stream = read_line_stream(spark, source, files_per_trigger)
    _run(stream.writeStream.foreachBatch(route), f"{work}/checkpoint")
    return _stored(spark, quarantined, QUARANTINE_SCHEMA).drop(BATCH)

"""Global row numbers and quantile tiles without a one-partition window.

``Window.orderBy(...)`` with no partition moves every row to a single task. Here rows are
range-partitioned on the full sort key and sorted within each partition; each row takes
its position inside its partition, and a per-partition count (one row per partition, a
bound set by configuration, not by data) gives each partition's offset. The ranked rows
are checkpointed before counting so both passes see the same partition contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

_PART, _LOCAL, _OFFSET, _TOTAL = "__part", "__local", "__offset", "__total"


def _ranked(df: DataFrame, order_by: list[Column], num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id().cast("long")
    ordered = (df.repartitionByRange(parts, *order_by)
               .sortWithinPartitions(*order_by)
               .withColumn(_PART, part)
               # monotonically_increasing_id holds the partition id in its upper 31 bits
               # and the record's position within the partition in the lower 33.
               .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(part, 33)))
    ordered = ordered.checkpoint(eager=True)
    everything = Window.partitionBy()
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
               .withColumn(_OFFSET, F.coalesce(F.sum("__n").over(before), F.lit(0)))
               .withColumn(_TOTAL, F.sum("__n").over(everything))
               .drop("__n"))
    return ordered.join(F.broadcast(offsets), _PART)


def global_row_number(df: DataFrame, order_by: list[Column], name: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n over the whole DataFrame in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique key) for stable results.
    """
    out = _ranked(df, order_by, num_partitions)
    return (out.withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("int"))
            .drop(_PART, _LOCAL, _OFFSET, _TOTAL))


def global_ntile(df: DataFrame, order_by: list[Column], tiles: int, name: str,
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the tile 1..tiles of each row, as SQL ``ntile``: with n rows the first
    n mod tiles tiles hold one row more than the rest."""
    out = _ranked(df, order_by, num_partitions)
    rn = F.col(_OFFSET) + F.col(_LOCAL) + 1
    total = F.col(_TOTAL)
    q = F.floor(total / tiles).cast("long")
    r = total - q * tiles
    big = r * (q + 1)
    tile = (F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1)
            .otherwise(r + F.floor(F.try_divide(rn - big - 1, q)) + 1))
    return out.withColumn(name, tile.cast("int")).drop(_PART, _LOCAL, _OFFSET, _TOTAL)


def global_row_numbers(df: DataFrame, key: str, orders: dict[str, Column]) -> DataFrame:
    """Add several global row numbers at once: name -> a numeric column, the largest first, ties by ``key``.

    The rows of all orders share one range partitioning and one checkpoint, and carry only their key and value.
    ``key`` is unique; NULL values come last.
    """
    measures = F.array(*(F.struct(F.lit(name).alias("order"), column.cast("decimal(38,2)").alias("value")) for name, column in orders.items()))
    long = df.select(F.col(key).alias("key"), F.inline(measures))
    spark = df.sparkSession
    checkpoint_dir(spark)
    order_by = [F.col("order").asc(), F.col("value").desc(), F.col("key").asc()]
    part = F.spark_partition_id().cast("long")
    placed = (long.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order_by).sortWithinPartitions(*order_by)
              .select("order", "key", part.alias(_PART), (F.monotonically_increasing_id() - F.shiftleft(part, 33)).alias(_LOCAL)).checkpoint(eager=True))
    # One row for each partition and order in it. An order's first rows in a partition may come after others.
    counts = placed.groupBy("order", _PART).agg(F.count(F.lit(1)).alias("__n"), F.min(_LOCAL).alias("__first"))
    before = Window.partitionBy("order").orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("order", _PART, (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias(_OFFSET))
    numbers = (placed.join(F.broadcast(offsets), ["order", _PART]).groupBy(F.col("key").alias(key))
               .agg(*(F.max(F.when(F.col("order") == name, F.col(_OFFSET) + F.col(_LOCAL) + 1)).cast("int").alias(name) for name in orders)))
    return df.join(numbers, key)

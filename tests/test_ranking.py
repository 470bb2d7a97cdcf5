"""Distributed global row numbers and tiles equal Spark's one-partition window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ranking import global_ntile, global_row_number, global_row_numbers
from tessera.operators.selection import keys_at, with_tiles


@pytest.mark.parametrize("n", [1, 4, 7, 23, 500])
def test_ntile_and_row_number_match_window(spark, n):
    df = spark.range(n).select(F.col("id"), (F.col("id") * 7919 % 13).alias("v"))
    order = [F.col("v").desc(), F.col("id").asc()]
    ours = global_ntile(global_row_number(df, order, "rn", num_partitions=3), order, 5, "tile", num_partitions=4)
    w = Window.orderBy(*order)
    theirs = df.select("id", F.row_number().over(w).alias("rn"), F.ntile(5).over(w).alias("tile"))
    assert sorted(map(tuple, ours.select("id", "rn", "tile").collect())) == sorted(map(tuple, theirs.collect()))


def test_seven_rows_give_uneven_quintiles(spark):
    df = spark.range(7)
    tiles = [r.t for r in global_ntile(df, [F.col("id").asc()], 5, "t").orderBy("id").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]


@pytest.mark.parametrize("n", [0, 1, 3, 5, 11, 400])
def test_several_row_numbers_at_once_match_windows(spark, n):
    df = spark.range(n).select("id", (F.col("id") * 7919 % 13).alias("v"), F.when(F.col("id") % 3 > 0, (F.col("id") * 31 % 7).cast("decimal(10,2)")).alias("w"))
    ours = global_row_numbers(df, "id", {"by_v": F.col("v"), "by_w": F.col("w"), "by_minus": -F.col("id")})
    theirs = df.select("*", *(F.row_number().over(Window.orderBy(c.desc(), "id")) for c in (F.col("v"), F.col("w"), -F.col("id"))))
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, theirs.collect()), key=str)


@pytest.mark.parametrize("n", [0, 1, 2, 4, 5, 7, 23, 5000])
def test_tiles_from_cut_rows_match_ntile(spark, monkeypatch, n):
    """Few rows may be fetched, so that the search has to narrow; one value has most of the rows."""
    monkeypatch.setattr(keys_at, "__defaults__", (3,))
    v = F.when(F.col("id") % 10 < 7, 1).otherwise(F.col("id") * 7919 % 97)
    df = spark.range(n).select((F.col("id") * 2654435761 % 1000003).alias("id"), v.alias("v"), (F.col("id") * 31 % 1009).cast("decimal(12,2)").alias("w"), F.lit(5).alias("same")).cache()
    ours = with_tiles(df, ["v", "w", "same"], "id", 5)
    theirs = df.select("*", *(F.ntile(5).over(Window.orderBy(c, "id")) for c in ("v", "w", "same")))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, theirs.collect()))

"""Price and address histories: the initial table and each later weekly extract are runs of a
type 2 history (see ``tessera.operators.scd2``), applied in one pass."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.scd2 import apply_runs, read_history, wall_clock

INITIAL_RUN_TS = dt.datetime(2025, 1, 1)

PRODUCT_TRACKED = ["price", "cost"]
PRODUCT_CARRIED = ["product_name", "category", "brand", "updated_at"]
CUSTOMER_TRACKED = ["address", "city", "state", "zip_code", "country"]
CUSTOMER_CARRIED = ["first_name", "last_name", "email", "updated_at"]


def _products(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "product_id").withColumnRenamed("name", "product_name")


def _customers(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "customer_id")


def replay(spark: SparkSession, location: str, initial: DataFrame, extracts: DataFrame, key: str,
           tracked: list[str], carried: list[str], initial_ts: dt.datetime = INITIAL_RUN_TS) -> DataFrame:
    """Apply the initial table as the run of ``initial_ts``, and the rows of each distinct ``extracted_at``
    as a run of that time. Runs that are stored already are left out. Returns the history after the last run."""
    columns = [key, *tracked, *carried]
    runs = initial.select(*columns, wall_clock(initial_ts).alias("run_ts")).union(extracts.select(*columns, "extracted_at"))
    apply_runs(spark, location, runs, key, tracked, carried, times=[initial_ts])
    return read_history(spark, location, key)


def product_price_history(spark: SparkSession, location: str, products: DataFrame, extracts: DataFrame) -> DataFrame:
    history = replay(spark, location, _products(products), _products(extracts), "product_id",
                     PRODUCT_TRACKED, PRODUCT_CARRIED)
    return history.select("product_id", "product_name", "category", "brand", "price", "cost", "updated_at",
                          "valid_from", "valid_to", "version_id", "recorded_at")


def customer_address_history(spark: SparkSession, location: str, customers: DataFrame, extracts: DataFrame) -> DataFrame:
    history = replay(spark, location, _customers(customers), _customers(extracts), "customer_id",
                     CUSTOMER_TRACKED, CUSTOMER_CARRIED)
    return history.select("customer_id", "first_name", "last_name", "email", "address", "city", "state",
                          "zip_code", "country", "updated_at", "valid_from", "valid_to", "version_id",
                          "recorded_at")


def version_timeline(history: DataFrame, product_id: int) -> DataFrame:
    """One product's versions with their validity bounds, oldest first."""
    return (history.where(F.col("product_id") == F.lit(product_id))
            .select("product_id", "product_name", "price", "cost", "valid_from", "valid_to")
            .orderBy("valid_from"))

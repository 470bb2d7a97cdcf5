"""Type 2 slowly changing history on plain Parquet files.

A history is kept under one folder:

* ``versions/attempt=<a>``: the versions that one pass over one or more runs opened;
* ``runs``: the run log, one row (run, time, attempt) for each completed run.

Versions are only ever added: a version ends when the next one of its key starts, so ``valid_to``
is derived on reading, and a pass writes no more than what changed. Readers take only the
attempts the log names, so the files of an attempt that stopped before its log rows were
written are ignored.

Any number of runs go through one pass: each row is compared with the one before it of its key, which is
the key's row in an earlier run or its newest stored version. So a backfill reads its extracts once, however many
there are. Runs already logged are left out, and a run time before the last logged one is rejected.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tessera.sources.readers import read_stored

RUN_LOG_SCHEMA = StructType([StructField("run", LongType(), False),
                             StructField("run_ts", TimestampNTZType(), False),
                             StructField("attempt", StringType(), False)])


class HistoryRunError(ValueError):
    """A run cannot be applied: its time goes backwards or its source is inconsistent."""


def completed_runs(spark: SparkSession, location: str) -> list[tuple[int, dt.datetime]]:
    """(run, run time) of every completed run, in order; the log is one row per run."""
    return [(run, ts) for run, ts, _ in _run_log(spark, location)]


def _run_log(spark: SparkSession, location: str) -> list[tuple[int, dt.datetime, str]]:
    log = read_stored(spark, f"{location}/runs", RUN_LOG_SCHEMA)
    if log is None:
        return []
    return sorted((r.run, r.run_ts, r.attempt) for r in log.collect())


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with the same wall-clock time, whatever the session's
    or the process's time zone (a plain ``lit`` of a naive datetime goes through both)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(TimestampNTZType())


def apply_runs(spark: SparkSession, location: str, source: DataFrame, key: str, tracked: list[str], carried: list[str],
               time_column: str = "run_ts", times: Iterable[dt.datetime] = ()) -> list[dt.datetime]:
    """Apply all runs in ``source`` that are not logged yet, and return their times in order.

    ``source`` has the rows of every run, told apart by ``time_column``; exact repeats within a run count once.
    ``times`` names runs that may have no rows, which are logged all the same.
    New keys open a version, and so does a key whose tracked columns differ from its open version
    (NULL compared as a value), which ends there. Carried columns alone never make a version, and absent keys
    keep theirs open.

    A NULL key, or different rows for one key, make their run invalid. The runs before it are applied, and
    then it is rejected. Rows are shuffled once, by key.
    """
    log = _run_log(spark, location)
    last = log[-1][1] if log else None
    when, row = F.col(time_column).cast(TimestampNTZType()), F.struct(*tracked, *carried)
    rows = source.select(F.col(key), when.alias("run_ts"), row.alias("row"), F.lit(False).alias("stored"))
    known = {ts for _, ts, _ in log}
    named = set(times) - known
    if last:
        # Nearly always this leaves only later runs to read; of others, only the times are looked at.
        late = {r.run_ts for r in rows.where(F.col("run_ts") <= wall_clock(last)).select("run_ts").distinct().collect()} - known
        late |= {ts for ts in named if ts <= last}
        if late:
            raise HistoryRunError(f"run time {min(late)} is not after the last run {last}")
        rows = rows.where(F.col("run_ts") > wall_clock(last))
        if not named and rows.isEmpty():
            return []
        rows = rows.union(_logged_versions(spark, location, log).select(key, "valid_from", row, F.lit(True)))

    per_run = (rows.repartition(key).groupBy(key, "run_ts", "stored").agg(F.min("row").alias("row"), F.max("row").alias("other")))
    previous = F.lag(F.struct(*(F.col(f"row.{c}") for c in tracked))).over(Window.partitionBy(key).orderBy("run_ts"))
    compared = per_run.withColumn("previous", previous)
    invalid = ~F.col("stored") & (F.col(key).isNull() | ~F.col("row").eqNullSafe(F.col("other")))
    seen = Observation()
    compared = compared.observe(seen, F.min(F.when(invalid, F.col("run_ts"))).alias("invalid"),
                                F.collect_set(F.when(~F.col("stored"), F.col("run_ts").cast("string"))).alias("times"))
    opened = ~F.col("stored") & (F.col("previous").isNull() | ~F.col("previous").eqNullSafe(F.struct(*(F.col(f"row.{c}") for c in tracked))))
    versions = compared.where(opened).select(
        key, *(F.col(f"row.{c}").alias(c) for c in (*carried, *tracked)), F.col("run_ts").alias("valid_from"),
        F.md5(F.concat_ws("|", F.col(key).cast("string"), F.col("run_ts").cast("string"))).alias("version_id"),
        F.current_timestamp().cast(TimestampNTZType()).alias("recorded_at"))
    attempt = f"x{uuid.uuid4().hex}"
    versions.write.mode("errorifexists").parquet(f"{location}/versions/attempt={attempt}")
    found = seen.get
    if found["invalid"] is not None:
        earlier = source.where(when < wall_clock(found["invalid"]))
        apply_runs(spark, location, earlier, key, tracked, carried, time_column, [ts for ts in named if ts < found["invalid"]])
        raise HistoryRunError(f"the run of {found['invalid']} has a NULL {key}, or different rows for one {key}")
    applied = sorted(named.union(map(dt.datetime.fromisoformat, found["times"])))
    if applied:
        first = log[-1][0] + 1 if log else 0
        done = [(first + number, ts, attempt) for number, ts in enumerate(applied)]
        spark.createDataFrame(done, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{location}/runs")
    return applied


def apply_run(spark: SparkSession, location: str, source: DataFrame, key: str, tracked: list[str],
              carried: list[str], run_ts: dt.datetime) -> bool:
    """Apply one run (see ``apply_runs``). False when its time is logged already, and nothing changes."""
    return bool(apply_runs(spark, location, source.withColumn("run_ts", wall_clock(run_ts)), key, tracked, carried, times=[run_ts]))


def _logged_versions(spark: SparkSession, location: str, log: list[tuple[int, dt.datetime, str]]) -> DataFrame:
    """Version rows of completed runs only: the logged attempts' folders are read directly, so stray
    attempts are never even listed."""
    base = f"{location}/versions"
    folders = [f"{base}/attempt={attempt}" for attempt in dict.fromkeys(attempt for _, _, attempt in log)]
    return spark.read.option("basePath", base).parquet(*folders).drop("attempt")


def read_history(spark: SparkSession, location: str, key: str) -> DataFrame:
    """Every version of completed runs; ``valid_to`` is where the next version of its ``key`` starts."""
    log = _run_log(spark, location)
    if not log:
        raise HistoryRunError(f"no completed run at {location}")
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return _logged_versions(spark, location, log).withColumn("valid_to", following)

"""Sinks: CSV export, views for SQL, and new Parquet tables (never written over an existing path)."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write CSV files with a header and no index column to ``path``, which must not exist
    yet. Values are written as they are: outer spaces are kept and quotes are doubled.

    With ``order_by`` the rows are range-partitioned and sorted, so the part files read in
    order give the sorted table; no single task has to hold all rows.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode("errorifexists").option("header", "true").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "").csv(path))


def publish_view(df: DataFrame, layer: str, name: str) -> str:
    """Expose a staging or intermediate result to SQL as ``<layer>_<name>``."""
    view = f"{layer}_{name}"
    df.createOrReplaceTempView(view)
    return view


def publish_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> str:
    """Store a mart as Parquet at ``location``, which must not exist yet. A full refresh
    writes a complete new copy into a new folder (see ``tessera.plans.refresh``) and
    never deletes an earlier one."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return location


def publish_tables(targets: Mapping[str, tuple[Callable[[], DataFrame], str]], workers: int = 4) -> dict[str, str]:
    """Store independent tables as concurrent Spark jobs, submitted from a few threads,
    so small tables do not leave the cluster idle one after another. ``targets`` maps a
    name to (a function building the DataFrame, its location). Returns name -> path."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(lambda b=build, p=path: publish_table(b(), p))
                   for name, (build, path) in targets.items()}
        return {name: future.result() for name, future in futures.items()}

"""Readers: declared raw tables, CSV seeds and the exported track collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tessera.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Scan a raw table with its declared schema (never inferred)."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(location)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables of ``tables_dir`` as Parquet with its declared schema."""
    return read_source(spark, table_path(tables_dir, name), schemas.TABLES[name])


def load_seed(spark: SparkSession, path: str, schema: StructType | None = None,
              column_types: dict[str, DataType] | None = None) -> DataFrame:
    """Load a CSV seed with a header; an empty field reads as NULL.

    With ``schema`` every column type is declared. Otherwise types are inferred, except
    the columns named in ``column_types``: the inferred schema is patched with them and
    the file is read once with the result, so a zip code or a decimal given as an
    override is parsed as such instead of as a number."""
    def reader():
        return (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
                .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
                .option("nullValue", ""))

    if schema is None:
        inferred = reader().option("inferSchema", "true").csv(path).schema
        overrides = column_types or {}
        schema = StructType([StructField(f.name, overrides.get(f.name, f.dataType), True) for f in inferred.fields])
    return reader().schema(schema).option("mode", "FAILFAST").csv(path)


def flatten_tracks(points: DataFrame) -> DataFrame:
    """One flat row per track point: id, every payload field, and ``audio``."""
    return points.select("id", "payload.*", F.col("vector.audio").alias("audio"))


def scan_tracks(spark: SparkSession, location: str, with_vectors: bool = True, fmt: str = "parquet") -> DataFrame:
    """Full scan of exported track points with the declared schema.

    Any read error fails the job; there is no partial output. Without vectors only the
    payload columns are read (the vector column is pruned at the scan).
    """
    flat = flatten_tracks(spark.read.schema(schemas.TRACK_POINTS).format(fmt).load(location))
    return flat if with_vectors else flat.drop("audio")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()).exists(target)


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """A table that a job keeps, with its declared columns; None if nothing is stored at ``path`` yet.

    Only a missing path counts as nothing: any failure to read is raised."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None

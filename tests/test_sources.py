"""Sources and sinks: CSV export and seed load round-trip exactly; declared schemas hold."""

from decimal import Decimal as D

import pytest

from tessera import jobs
from tessera.plans import catalog as ct
from tessera.sources import schemas
from tessera.sources.readers import load_seed, read_table, scan_tracks, table_path
from tessera.sources.sinks import export_csv, publish_table, publish_view


def test_csv_round_trip_keeps_types_and_values(spark, scratch):
    # Made-up rows: a decimal price, a zip code with a leading zero, text with a comma,
    # a quote and non-ASCII letters, and NULLs.
    df = spark.createDataFrame([
        (1, "Grand, \"Piano\"", "Keys", None, "Bösendorfer", D("10.50"), None, 3, None, None),
        (2, "01234", "Bass", "Sub", None, D("0.00"), D("-1.25"), None, None, None),
    ], schemas.RAW_PRODUCTS)
    export_csv(df, f"{scratch}/products", order_by=["id"])
    back = load_seed(spark, f"{scratch}/products", schemas.RAW_PRODUCTS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_family_mapping_seed_round_trip(spark, sf_small, scratch):
    mapping = read_table(spark, sf_small, "stem_family_map")
    export_csv(mapping, f"{scratch}/map")
    back = load_seed(spark, f"{scratch}/map", schemas.STEM_FAMILY_MAP)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, mapping.collect()))


def test_track_scan_is_flat_and_typed(spark, sf_small):
    tracks = scan_tracks(spark, table_path(sf_small, "track_points"))
    assert tracks.columns[:3] == ["id", "key", "tempo"] and tracks.columns[-1] == "audio"
    assert dict(tracks.dtypes)["audio"] == "array<float>"
    assert "audio" not in scan_tracks(spark, table_path(sf_small, "track_points"), with_vectors=False).columns


def test_metadata_export_sorted_csv(spark, sf_small, scratch):
    tracks = scan_tracks(spark, table_path(sf_small, "track_points"))
    metadata = ct.track_metadata(tracks)
    export_csv(metadata, f"{scratch}/meta", order_by=["track_path"])
    text = spark.read.option("header", "true").csv(f"{scratch}/meta")
    assert text.count() == metadata.count()
    paths = [r.track_path for r in jobs.track_metadata_export(spark, sf_small).collect()]
    assert paths == sorted(paths)


def test_views_and_tables(spark, sf_small, scratch):
    df = read_table(spark, sf_small, "raw_products")
    assert publish_view(df, "stg", "products_check") == "stg_products_check"
    assert spark.table("stg_products_check").count() == df.count()
    publish_table(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == df.count()
    with pytest.raises(Exception):
        publish_table(df, f"{scratch}/t")
    with pytest.raises(Exception):
        export_csv(df, f"{scratch}/t")


def test_command_line_lists_and_runs_jobs(spark, sf_small, scratch, capsys):
    from tessera.__main__ import job_names, main
    names = job_names()
    assert "monthly_revenue" in names and "stem_candidate_generation" in names
    assert main(["segment_counts", sf_small, "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_seed_types_inferred_unless_overridden(spark, scratch):
    from pyspark.sql.types import DecimalType, StringType
    # Made-up seed rows: a zip code with a leading zero and a money column.
    path = f"{scratch}/seed.csv"
    with open(path, "w") as fh:
        fh.write("id,zip_code,price,tempo\n1,01234,10.50,120\n2,98765,3.10,\n")
    plain = load_seed(spark, path)
    assert dict(plain.dtypes)["zip_code"] == "int"
    typed = load_seed(spark, path, column_types={"zip_code": StringType(), "price": DecimalType(10, 2)})
    rows = sorted(typed.collect())
    assert dict(typed.dtypes)["tempo"] == "int"
    assert rows[0].zip_code == "01234" and rows[0].price == D("10.50") and rows[1].tempo is None

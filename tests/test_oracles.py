"""Every query with a DuckDB statement returns the same rows as that statement, on the
generated tables and on the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from tessera import jobs
from tests.compare import SQL_DIR, diff, duckdb_rows

TABLES = ["raw_customers", "raw_products", "raw_orders", "raw_order_items", "customer_extracts",
          "product_extracts", "track_points", "stem_family_map", "family_matrix"]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    result = getattr(jobs, name)(spark, tables_dir)
    columns, expected = duckdb_rows(tables_dir, (SQL_DIR / f"{name}.sql").read_text(), TABLES)
    assert result.columns == columns
    problem = diff(result.collect(), expected)
    assert not problem, problem

"""Each job against the DuckDB statement of its rules, on a delivery and on odd data."""

import duckdb
import pytest

from fxledger.plans import (
    warehouse,
)
from tests.compare import diff, duck_rows, spark_rows


def _connect(folder):
    con = duckdb.connect()
    for t in ("customers_raw", "customer_files_raw", "transactions_raw", "exchange_rates_raw"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("delivery", ["sf0.001", "odd"])
def test_star_schema_matches_rule_sql(spark, data_dir, delivery):
    folder = f"{data_dir}/{delivery}"
    got = warehouse.star_schema_load(spark, folder).drop("customer_version_key")
    want = duck_rows(_connect(folder), warehouse.STAR_SCHEMA_LOAD_SQL)
    assert not diff(spark_rows(got), want), diff(spark_rows(got), want)

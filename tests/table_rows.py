"""Test tables and comparison of Spark results with DuckDB rows."""

from __future__ import annotations

import decimal
import os

TABLES = [
    "sales_feed", "geography_feed", "employee_sheet", "customer_batches", "employee_batches", "column_mappings",
    "landing_records",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _order(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def same_bag(spark_rows: list[tuple], duck_rows: list[tuple]) -> bool:
    """Equal as multisets of rows."""
    return sorted(spark_rows, key=_order) == sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_order)

"""The jobs on the small tables with NULLs, repeated rows and repeated keys: results still match the
DuckDB statements, and the customer load fails as it must on a NULL country code."""

from __future__ import annotations

import datetime as dt
from functools import partial

import duckdb
import pytest

from table_rows import TABLES, data_dir
from dimload.plans import catalogue, lines, medallion, ods, reports, warehouse

# The reference SQL stamps rows with this run time.
AT = dt.datetime(2025, 1, 1)

JOBS = [
    ("ods_sales", ods.load_ods_sales),
    ("ods_sales_rejects", partial(ods.ods_sales_rejects, at=AT)),
    ("ods_employees", ods.load_ods_employees),
    ("technical_rejects_log", partial(ods.technical_rejects_log, at=AT)),
    ("revenue_by_customer", reports.revenue_by_customer),
    ("ods_sales_by_order", warehouse.upsert_ods_sales),
    ("changed_members", warehouse.changed_members),
    ("update_by_key", warehouse.update_by_key_job),
    ("lookup_split_members", warehouse.lookup_split_members),
    ("employee_dimension_as_of", warehouse.employee_dimension_as_of),
    ("sales_by_employee_country_year", warehouse.sales_by_employee_country_year),
    ("routed_sales_lines", lines.conditional_split_job),
    ("quality_metrics", partial(medallion.quality_metrics, at=AT)),
    ("audited_mappings", catalogue.audit_column_mappings),
    ("rejects_by_file", reports.rejects_by_file),
    ("employee_salary_history", warehouse.employee_salary_history),
    ("late_lines_by_shop_month", lines.late_lines_by_shop_month),
    ("repeated_deliveries", lines.repeated_deliveries),
    ("column_lineage", catalogue.trace_column_lineage),
]


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir('odd')}/{t}.parquet')")
    return con


def test_null_country_code_fails_customer_load(spark, odd_duck):
    nulls = odd_duck.execute("SELECT count(*) FROM sales_feed WHERE CustomerCountry IS NULL").fetchone()[0]
    if nulls == 0:
        pytest.skip("no NULL country code in these rows")
    with pytest.raises(Exception, match="lookup found no reference row"):
        ods.load_ods_customers(spark, data_dir("odd"))

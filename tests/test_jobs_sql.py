"""Warehouse, catalogue, quality and line jobs against independent DuckDB statements."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest

from table_rows import data_dir, rows_of, same_bag
from dimload.plans import catalogue, lines, medallion, order_status, reports, warehouse
from dimload.plans.sql import reference_sql

# The reference SQL stamps rows with this run time.
AT = dt.datetime(2025, 1, 1)

UNORDERED = [
    ("lookup_split_members", warehouse.lookup_split_members),
    ("changed_members", warehouse.changed_members),
    ("update_by_key", warehouse.update_by_key_job),
    ("ods_sales_by_order", warehouse.upsert_ods_sales),
    ("employee_dimension_as_of", warehouse.employee_dimension_as_of),
    ("sales_by_employee_country_year", warehouse.sales_by_employee_country_year),
    ("fact_unknown_members", warehouse.fact_unknown_members),
    ("routed_sales_lines", lines.conditional_split_job),
    ("employee_extracts_widened", lines.convert_types_strict),
    ("employee_sheet_widths", lines.enforce_widths_redirect),
    ("expectation_counts", medallion.check_expectations_job),
    ("column_profiles", medallion.profile_columns_job),
    ("quality_metrics", partial(medallion.quality_metrics, at=AT)),
    ("mapping_issues", catalogue.audit_mapping_issues),
    ("mapping_warnings", catalogue.audit_mapping_warnings),
    ("audited_mappings", catalogue.audit_column_mappings),
    ("mapping_audit_summary", catalogue.audit_mapping_summary),
    ("appended_employees", warehouse.append_with_column_map),
    ("gold_fact_sales", partial(medallion.gold_fact_table, at=AT)),
    ("silver_sales", partial(medallion.silver_mapped_table, at=AT)),
    ("column_lineage", catalogue.trace_column_lineage),
    ("warehouse_counts", warehouse.load_warehouse),
    ("late_lines_by_shop_month", lines.late_lines_by_shop_month),
    ("repeated_deliveries", lines.repeated_deliveries),
    ("rejects_by_file", reports.rejects_by_file),
    ("employee_salary_history", warehouse.employee_salary_history),
    ("reconciled_customers", warehouse.reconcile_customer_dimension),
    ("order_status", order_status.order_status_stream),
]
ORDERED = [
    ("sales_lines_in_file_order", lines.sales_lines_in_file_order),
    ("merged_corrections", lines.merge_corrections),
]


@pytest.mark.parametrize("name,job", UNORDERED, ids=[c[0] for c in UNORDERED])
def test_job_matches_sql(spark, duck, name, job):
    got = rows_of(job(spark, data_dir()))
    want = duck.execute(reference_sql(name)).fetchall()
    assert len(got) == len(want)
    assert same_bag(got, want)


@pytest.mark.parametrize("name,job", ORDERED, ids=[c[0] for c in ORDERED])
def test_order_matches_sql(spark, duck, name, job):
    got = rows_of(job(spark, data_dir()))
    want = duck.execute(reference_sql(name)).fetchall()
    assert same_bag(got, want)
    positions = {"sales_lines_in_file_order": [16, 17], "merged_corrections": [0, 16, 17]}[name]
    assert [tuple(r[i] for i in positions) for r in got] == [tuple(r[i] for i in positions) for r in want]

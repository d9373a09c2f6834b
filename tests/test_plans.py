"""Plan checks: the loads run as JVM-side relational plans with no Python evaluation, no cartesian
product and no nested-loop join, and scans read only the columns they need."""

from __future__ import annotations

import contextlib
import io

import pytest

from table_rows import data_dir
from dimload.plans import catalogue, ods, reports, warehouse
from dimload.plans.inputs import read_input

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _frame(spark, name):
    f = data_dir()
    sales = read_input(spark, f, "sales_feed")
    geo = read_input(spark, f, "geography_feed")
    customers = read_input(spark, f, "customer_batches")
    employees = read_input(spark, f, "employee_batches")
    builders = {
        "ods_sales": lambda: ods.ods_sales_rows(sales),
        "ods_customers": lambda: ods.ods_customer_rows(sales, geo),
        "revenue_by_continent_year": lambda: reports.revenue_by_continent_year_rows(sales, geo),
        "conflicts": lambda: reports.conflicts(ods.ods_customer_rows(sales, geo)),
        "fact": lambda: warehouse.fact_rows(sales, warehouse.customer_dimension(customers), warehouse.employee_dimension(employees)),
        "scd2_history": lambda: warehouse.employee_dimension(employees, 2, "history"),
        "upserts": lambda: warehouse.sales_upserts(sales),
        "audit": lambda: catalogue.audit_column_mappings(spark, f),
    }
    return builders[name]()


@pytest.mark.parametrize(
    "name", ["ods_sales", "ods_customers", "revenue_by_continent_year", "conflicts", "fact", "scd2_history", "upserts", "audit"]
)
def test_no_python_or_cartesian_in_plan(spark, name):
    plan = _plan(_frame(spark, name))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan holds {op}"


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(reports.revenue_by_customer_rows(read_input(spark, data_dir(), "sales_feed")))
    assert "ReadSchema: struct<OrderDate:string,ShipDate:string,CustomerAccountNumber:string,SubTotal:string,TotalCost:string>" in plan

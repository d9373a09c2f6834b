"""Operational loads and reports against independent DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import os
import time
from functools import partial

import pytest
from table_rows import data_dir

from dimload.functions import parse_amount, parse_date, parse_int
from dimload.operators.dimensions import init_dimension, stamp_fact
from dimload.plans import ods, reports
from dimload.sources.files import read_delimited

# The reference SQL stamps rejects with this run time.
AT = dt.datetime(2025, 1, 1)

CASES = [
    ("ods_sales", lambda s, f: ods.load_ods_sales(s, f)),
    ("ods_sales_rejects", partial(ods.ods_sales_rejects, at=AT)),
    ("ods_customers", ods.load_ods_customers),
    ("ods_employees", ods.load_ods_employees),
    ("ods_employee_rejects", partial(ods.ods_employee_rejects, at=AT)),
    ("technical_rejects_log", partial(ods.technical_rejects_log, at=AT)),
    ("reject_summary", reports.reject_summary),
    ("revenue_by_continent_year", reports.revenue_by_continent_year),
    ("revenue_by_customer", reports.revenue_by_customer),
    ("customer_conflicts", reports.customer_conflicts_report),
]


def test_good_plus_rejected_is_input(spark):
    from dimload.plans.inputs import read_input

    sales = read_input(spark, data_dir(), "sales_feed")
    good = ods.ods_sales_rows(sales).count()
    bad = ods.sales_reject_rows(sales, ods.run_time(None)).count()
    assert good + bad == sales.count()


def test_reports_leave_the_shared_reject_log_alone(spark):
    ods.load_ods_sales(spark, data_dir())
    before = spark.table(ods.REJECT_LOG).count()
    reports.reject_summary(spark, data_dir()).collect()
    assert before > 0
    assert spark.table(ods.REJECT_LOG).count() == before


def test_run_time_reads_the_same_in_any_time_zone(spark):
    at = dt.datetime(2025, 1, 1)
    zone = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    try:
        rejects = ods.ods_sales_rejects(spark, data_dir(), at).selectExpr("cast(Error_Date as string) t").distinct().collect()
        fact = stamp_fact(spark.range(1), at).selectExpr("cast(last_updated as string) t", "cast(load_date as string) d").first()
        member = init_dimension(spark.range(1), at).selectExpr("cast(effective_start_date as string) t").first()
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()
    assert [r.t for r in rejects] == ["2025-01-01 00:00:00"]
    assert (fact.t, fact.d, member.t) == ("2025-01-01 00:00:00", "2025-01-01", "2025-01-01 00:00:00")


def test_numbers_and_dates_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("12,5\n", "52300\n", "01/02/2020\n")], "a string, b string, c string")
    assert row.select(parse_amount("a"), parse_int("b"), parse_date("c")).first() == (None, None, None)


def test_blank_line_fails_a_delimited_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x;y\n1;2\n\n3;4\n")
    with pytest.raises(ValueError, match="blank line"):
        read_delimited(spark, str(tmp_path), ["x", "y"], ";")

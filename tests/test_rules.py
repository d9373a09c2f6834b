"""Conversion, lookup and width rules on small hand-built rows, including every path that must fail."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from dimload.functions import file_date, make_email, parse_amount, parse_date, parse_int, strip_currency
from dimload.operators.lookups import changed_rows, flag_known, lookup_enrich
from dimload.operators.transforms import (
    Check,
    conditional_split,
    convert_or_reject,
    convert_types,
    enforce_widths,
    good_rows,
    reject_records,
)
from dimload.plans import ods

AT = dt.datetime(2025, 1, 1)
SALES_SCHEMA = (
    "CustomerAccountNumber string, OrderNumber string, OrderDate string, ShipDate string, "
    "EmployeeIdentifier string, SubTotal string, TotalCost string, CustomerFirstName string, "
    "CustomerLastName string, CustomerAddr string, CustomerCity string, CustomerCountry string"
)
GEO_SCHEMA = "CountryCode string, CountryName string, Continent string"


def _sale(spark, rows):
    full = [r + ("F", "L", "Addr", "City", "DE") if len(r) == 7 else r for r in rows]
    return spark.createDataFrame(full, SALES_SCHEMA)


def test_salary_cleaning(spark):
    df = spark.createDataFrame([("$1,234",), ("12.5",), ("",), (None,), ("$9,876,543,210",), ("-7",)], "s string")
    got = [r[0] for r in df.select(parse_int(strip_currency("s"))).collect()]
    assert got == [1234, None, None, None, None, -7]


def test_dates_are_strict_and_real(spark):
    df = spark.createDataFrame([("31/02/2021",), ("00/13/2022",), ("2021-03-05",), ("",), ("1/3/2020",), ("29/02/2020",)], "s string")
    assert [r[0] for r in df.select(parse_date("s")).collect()] == [None, None, None, None, None, dt.date(2020, 2, 29)]


def test_amounts(spark):
    raw = ["999999,9999", "1000000", "1.234,50", " 12,5 ", "12.50", "n/a", "", "-0,00005", "1,00005"]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    got = [r[0] for r in df.select(parse_amount("s")).collect()]
    d = decimal.Decimal
    assert got == [d("999999.9999"), None, None, None, d("12.5000"), None, None, d("-0.0001"), d("1.0001")]


def test_email_propagates_null_without_trimming(spark):
    df = spark.createDataFrame([(" Ann", "Lee"), (None, "Lee")], "f string, l string")
    assert [r[0] for r in df.select(make_email("f", "l", "corp.example")).collect()] == [" Ann.Lee@corp.example", None]


def test_first_failure_wins_and_keeps_raw_value(spark):
    sales = _sale(spark, [("AC1", "SO1", "31/02/2021", "01/01/2021", "E1", "n/a", "1,0")])
    rejects = ods.sales_reject_rows(sales, AT).collect()
    assert len(rejects) == 1
    assert rejects[0].Error_Column == "OrderDate"
    assert rejects[0].Error_Message == "The value 31/02/2021 is not a correct date format"
    empty = _sale(spark, [("AC1", "SO1", "01/01/2021", "", "E1", "1,0", " 12,5 ")])
    assert ods.sales_reject_rows(empty, AT).first().Error_Message == "The value  is not a correct date format"


def test_null_converts_and_good_plus_bad_is_input(spark):
    sales = _sale(
        spark,
        [
            ("AC1", "SO1", None, None, "E1", None, None),
            ("AC1", "SO2", "01/02/2021", "", "E1", "1,0", "1,0"),
            ("AC1", "SO3", "01/02/2021", "02/02/2021", "E1", "1000000", "1,0"),
        ],
    )
    good = ods.ods_sales_rows(sales).collect()
    bad = ods.sales_reject_rows(sales, AT).collect()
    assert [r.OrderNumber for r in good] == ["SO1"]
    assert sorted(r.Error_Column for r in bad) == ["ShipDate", "SubTotal"]


def test_unknown_country_fails_the_customer_load(spark):
    sales = _sale(spark, [("AC1", "SO1", "01/01/2021", "", "E1", "1", "1")])
    geo = spark.createDataFrame([("FR", "France", "Europe")], GEO_SCHEMA)
    with pytest.raises(Exception, match="lookup found no reference row"):
        ods.ods_customer_rows(sales, geo).collect()


def test_duplicate_country_code_keeps_row_count_and_takes_least_pair(spark):
    sales = _sale(spark, [("AC1", "SO1", "01/01/2021", "", "E1", "1", "1")])
    geo = spark.createDataFrame([("DE", "Germany", "Europe"), ("DE", "Deutschland", "Europe"), ("DE", None, "Europe")], GEO_SCHEMA)
    rows = ods.ods_customer_rows(sales, geo).collect()
    assert len(rows) == 1 and rows[0].Country is None


def test_over_wide_account_fails_the_customer_load(spark):
    sales = _sale(spark, [("AC123456789", "SO1", "01/01/2021", "", "E1", "1", "1")])
    geo = spark.createDataFrame([("DE", "Germany", "Europe")], GEO_SCHEMA)
    with pytest.raises(Exception, match="value wider than allowed"):
        ods.ods_customer_rows(sales, geo).collect()


def test_width_check_fires_even_when_the_column_is_not_selected(spark):
    df = spark.createDataFrame([("x" * 11, 1)], "a string, b int")
    with pytest.raises(Exception, match="value wider"):
        enforce_widths(df, {"a": 10}).select("b").collect()


def test_redirect_names_first_overflow_and_never_truncates(spark):
    df = spark.createDataFrame([("ab", "abc"), ("abcd", "x"), (None, None)], "a string, b string")
    out = enforce_widths(df, {"a": 3, "b": 2}, "redirect").collect()
    assert [(r.a, r.b, r.overflow_column) for r in out] == [("ab", "abc", "b"), ("abcd", "x", "a"), (None, None, None)]


def test_strict_conversion_fails_whole_job(spark):
    df = spark.createDataFrame([("1",), ("x",)], "v string")
    with pytest.raises(Exception, match="cannot convert"):
        convert_types(df, {"v": "int"}).collect()
    assert [r.v for r in convert_types(df, {"v": "int"}, on_error="null").collect()] == [1, None]


def test_generic_checks_and_reject_records(spark):
    df = spark.createDataFrame([("1", "a"), ("x", "b")], "n string, t string")
    tagged = convert_or_reject(df, [Check("n", parse_int("n"), " is not a number")])
    assert [r.n for r in good_rows(tagged).collect()] == [1]
    rec = reject_records(tagged, "P", "T", AT).first()
    assert (rec.Error_Package, rec.Error_Task, rec.Error_Column, rec.Error_Message) == ("P", "T", "n", "The value x is not a number")


def test_conditional_split_treats_null_as_false(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "v int")
    out = conditional_split(df, [("small", F.col("v") < 3), ("big", F.col("v") > 3)], "other").collect()
    assert [r.output_name for r in out] == ["small", "other", "big"]


def test_file_date(spark):
    df = spark.createDataFrame([("sales_s03_20210305.csv",), ("sales_s03_20210305_corrections.csv",), ("x.csv",)], "f string")
    assert [r[0] for r in df.select(file_date("f")).collect()] == [dt.date(2021, 3, 5), dt.date(2021, 3, 5), None]


def test_lookup_never_multiplies_rows(spark):
    rows = spark.createDataFrame([("A",), ("A",), ("B",)], "k string")
    ref = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "k string, v int")
    out = lookup_enrich(rows, ref, "k", ["v"]).collect()
    assert sorted((r.k, r.v) for r in out) == [("A", 1), ("A", 1), ("B", 3)]
    flagged = flag_known(rows, ref, "k").collect()
    assert len(flagged) == 3 and all(r.is_known for r in flagged)


def test_changed_rows_null_equal_to_null(spark):
    prev = spark.createDataFrame([("E1", None), ("E2", "a")], "k string, v string")
    cur = spark.createDataFrame([("E1", None), ("E2", "b"), ("E3", "c")], "k string, v string")
    assert [tuple(r) for r in changed_rows(cur, prev, ["k"], ["v"]).collect()] == [("E2", "b")]


def test_stage_as_text_and_derive_columns(spark):
    from dimload.operators.transforms import derive_columns, stage_as_text

    df = spark.createDataFrame([(1, dt.date(2021, 3, 5), None)], "n int, d date, s string")
    text = stage_as_text(df)
    assert [f.dataType.simpleString() for f in text.schema.fields] == ["string", "string", "string"]
    assert tuple(text.first()) == ("1", "2021-03-05", None)
    out = derive_columns(df, {"n": "n + 1", "t": F.lit("x")}).first()
    assert (out.n, out.t) == (2, "x")

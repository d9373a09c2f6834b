"""Parsers against plain-Python definitions on generated text, and row numbering on generated rows;
many values per Spark job."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimload.functions import parse_amount, parse_date, parse_int, strip_currency

DIGITS_AND_MARKS = st.text(alphabet="0123456789,.-$ /", min_size=0, max_size=14)
DATES = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2099, 12, 31)).map(lambda d: d.strftime("%d/%m/%Y")),
    st.text(alphabet="0123456789/-", min_size=0, max_size=11),
    st.builds(lambda d, m, y: f"{d:02d}/{m:02d}/{y:04d}", st.integers(0, 39), st.integers(0, 14), st.integers(1, 2400)),
)


def amount(text: str | None):
    """Decimal comma read as point; optional '-', 1 to 6 digits, optional fraction; half-up to 4 places."""
    if text is None:
        return None
    t = text.replace(",", ".")
    if not re.fullmatch(r"-?[0-9]{1,6}(\.[0-9]+)?", t):
        return None
    v = decimal.Decimal(t).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
    return v if abs(v) < decimal.Decimal("1000000") else None


def day(text: str | None):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    d, m, y = int(text[:2]), int(text[3:5]), int(text[6:])
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def integer(text: str | None):
    if text is None:
        return None
    t = text.replace("$", "").replace(",", "")
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), DIGITS_AND_MARKS), min_size=50, max_size=300))
def test_amounts_match_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_amount("s")).collect()]
    assert got == [amount(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), DATES), min_size=50, max_size=300))
def test_days_match_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [day(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), DIGITS_AND_MARKS), min_size=50, max_size=300))
def test_salaries_match_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_int(strip_currency("s"))).collect()]
    assert got == [integer(v) for v in values]


KEYS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None, "é"]), st.integers(0, 3)), min_size=1, max_size=60)


@SETTINGS
@given(KEYS, st.integers(1, 7))
def test_row_numbers_cover_one_to_n_whatever_the_partitioning(spark, rows, parts):
    from dimload.operators.dimensions import number_rows

    df = spark.createDataFrame(rows, "k string, v int")
    a = number_rows(df, "n", start=10, copies=True).collect()
    b = number_rows(df.repartition(parts), "n", start=10, copies=True).collect()
    assert sorted(r.n for r in a) == list(range(11, 11 + len(rows)))
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert sorted((r.k, r.v) for r in a if r.k is not None) == sorted((k, v) for k, v in rows if k is not None)

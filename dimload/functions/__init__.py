"""Scalar Column expressions used by the loads.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Parsers return NULL for text that does not convert; callers decide whether that is a reject
(``raw IS NOT NULL AND converted IS NULL``) or a failure.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty(c: ColumnOrName) -> Column:
    """True for NULL and ''."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def strip_currency(c: ColumnOrName) -> Column:
    """Remove every '$' and ',' (``$52,300`` -> ``52300``)."""
    return F.translate(_col(c), "$,", "")


def make_email(first: ColumnOrName, last: ColumnOrName, domain: str) -> Column:
    """``first.last@domain`` with no trimming or case change; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit("."), _col(last), F.lit("@" + domain))


def date_shape(fmt: str) -> str:
    """Regular expression that text must match before it is parsed with ``fmt``.

    Every pattern letter stands for one digit, so ``dd/MM/yyyy`` demands two-digit day and month and a
    four-digit year; the parser alone would accept ``1/3/2020``.
    """
    return "^" + "".join("[0-9]" if ch.isalpha() else re.escape(ch) for ch in fmt) + r"\z"


def parse_date(c: ColumnOrName, formats: str | Sequence[str] = "dd/MM/yyyy") -> Column:
    """Text in exactly the shape of one of ``formats`` naming a real calendar day, as a date; otherwise NULL.

    The first format that gives a day counts."""
    c = _col(c)
    formats = [formats] if isinstance(formats, str) else formats
    return F.coalesce(*(F.when(c.rlike(date_shape(f)), F.try_to_date(c, f)) for f in formats))


def date_rule(column: str, formats: Sequence[str]) -> str:
    """:func:`parse_date` at midnight as SQL text, for the rules of column mappings."""
    days = [f"CASE WHEN `{column}` RLIKE r'{date_shape(f)}' THEN try_to_date(`{column}`, '{f}') END" for f in formats]
    return f"CAST(coalesce({', '.join(days)}) AS TIMESTAMP_NTZ)"


def parse_day_start(c: ColumnOrName, formats: str | Sequence[str] = "dd/MM/yyyy") -> Column:
    """As :func:`parse_date`, at midnight of that day (``timestamp_ntz``)."""
    return parse_date(c, formats).cast("timestamp_ntz")


def amount_shape(max_int_digits: int) -> str:
    """Optional '-', 1 to ``max_int_digits`` digits, optionally '.' and digits."""
    return rf"^-?[0-9]{{1,{max_int_digits}}}(\.[0-9]+)?\z"


def parse_amount(c: ColumnOrName, precision: int = 10, scale: int = 4, decimal_mark: str = ",") -> Column:
    """Text amount to ``decimal(precision, scale)``, rounding half up beyond ``scale`` places.

    ``decimal_mark`` is read as the decimal point. No trimming, no thousands separators; more digits
    before the point than the type holds give NULL.
    """
    c = _col(c)
    text = F.translate(c, decimal_mark, ".") if decimal_mark != "." else c
    return F.when(text.rlike(amount_shape(precision - scale)), text.try_cast(f"decimal({precision},{scale})"))


def parse_int(c: ColumnOrName) -> Column:
    """Optional '-' and digits within int range, as int; otherwise NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("int"))


def file_date(file_name: ColumnOrName) -> Column:
    """The ``yyyyMMdd`` day in a sales file name such as ``sales_s03_20210305_corrections.csv``."""
    digits = F.regexp_extract(_col(file_name), r"_([0-9]{8})(_[A-Za-z]+)?\.[A-Za-z]+$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def exact_time(at: _dt.datetime) -> Column:
    """The date and clock time of ``at`` as text, which casts to the same reading in any time zone."""
    return F.lit(at.replace(tzinfo=None).isoformat(sep=" "))


def fail_if(condition: Column, message: Column | str) -> Column:
    """``true``, or a job failure where ``condition`` holds. Use it in a filter so it always runs."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(F.lit(True))

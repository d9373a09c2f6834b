"""Row-wise transforms: staging as text, derived columns, checked conversions with a reject side,
text widths, conditional splits, distinct rows, unions and sorts.

Operators with two outputs (good and rejected, matched and not) return one *tagged* DataFrame; the
outputs are filters of it. To write both, write the tagged frame once split by outcome
(:func:`dimload.sources.tables.write_outcomes`) rather than scanning the input twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimload.functions import exact_time, fail_if

REJECT_COLUMN = "_reject_column"
REJECT_MESSAGE = "_reject_message"
OVERFLOW_COLUMN = "overflow_column"

# Columns of the shared technical reject log.
REJECT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("Error_Date", T.TimestampNTZType()),
        T.StructField("Error_Package", T.StringType()),
        T.StructField("Error_Task", T.StringType()),
        T.StructField("Error_Column", T.StringType()),
        T.StructField("Error_Message", T.StringType()),
    ]
)


def stage_as_text(df: DataFrame) -> DataFrame:
    """Every column as text, as staging tables hold them."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Add columns or replace them in place; values are Columns or Spark SQL text."""
    return df.withColumns({name: F.expr(e) if isinstance(e, str) else e for name, e in exprs.items()})


def convert_types(df: DataFrame, types: Mapping[str, T.DataType | str], on_error: str = "fail") -> DataFrame:
    """Cast columns to new types; other columns keep theirs and the column order stays.

    ``on_error="fail"`` fails the job on any non-NULL value that does not convert (the check sits in
    a filter, so it runs whatever the caller selects); ``"null"`` turns such values into NULL.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    converted = {c: F.col(c).try_cast(t) for c, t in types.items()}
    out = df
    if on_error == "fail":
        check = F.lit(True)
        for c, conv in converted.items():
            bad = F.col(c).isNotNull() & conv.isNull()
            msg = F.concat(F.lit(f"cannot convert {c} value '"), F.col(c).cast("string"), F.lit(f"' to {types[c]}"))
            check = check & fail_if(bad, msg)
        out = out.filter(check)
    return out.select([converted[c].alias(c) if c in converted else F.col(c) for c in df.columns])


@dataclass(frozen=True)
class Check:
    """One ordered conversion of :func:`convert_or_reject`.

    ``column`` is the raw column whose non-NULL value must convert; ``converted`` is the typed value
    (NULL when it fails), written to ``target`` (default ``column``); the reject message is
    ``'The value ' + shown + suffix``, ``shown`` defaulting to the raw value.
    """

    column: str
    converted: Column
    suffix: str
    shown: Column | None = None
    target: str | None = None

    @property
    def output(self) -> str:
        """Column that receives the converted value."""
        return self.target or self.column


def convert_or_reject(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Apply conversions in order; a row is rejected at its **first** failing one.

    Returns the input with each checked column replaced by its converted value, plus
    ``_reject_column`` and ``_reject_message`` (NULL for good rows). NULL converts to NULL and is not a
    reject; '' is. Raw values are kept for messages, so good and bad rows come from one projection.
    """
    column, message = F.lit(None).cast("string"), F.lit(None).cast("string")
    for chk in reversed(checks):
        failed = F.col(chk.column).isNotNull() & chk.converted.isNull()
        shown = chk.shown if chk.shown is not None else F.col(chk.column)
        column = F.when(failed, F.lit(chk.column)).otherwise(column)
        message = F.when(failed, F.concat(F.lit("The value "), shown, F.lit(chk.suffix))).otherwise(message)
    tagged = df.withColumns({REJECT_COLUMN: column, REJECT_MESSAGE: message})
    return tagged.withColumns({chk.output: chk.converted for chk in checks})


def good_rows(tagged: DataFrame) -> DataFrame:
    """Rows of a tagged frame that passed every check, without the tag columns."""
    return tagged.filter(F.col(REJECT_COLUMN).isNull()).drop(REJECT_COLUMN, REJECT_MESSAGE)


def reject_records(tagged: DataFrame, package: str, task: str, at: _dt.datetime) -> DataFrame:
    """Reject-log rows for the failed rows of a tagged frame, stamped with run time ``at``."""
    return tagged.filter(F.col(REJECT_COLUMN).isNotNull()).select(
        exact_time(at).cast("timestamp_ntz").alias("Error_Date"),
        F.lit(package).alias("Error_Package"),
        F.lit(task).alias("Error_Task"),
        F.col(REJECT_COLUMN).alias("Error_Column"),
        F.col(REJECT_MESSAGE).alias("Error_Message"),
    )


def overflow_column(widths: Mapping[str, int]) -> Column:
    """Name of the first column, in ``widths`` order, longer than its width in characters; else NULL."""
    out = F.lit(None).cast("string")
    for c, w in reversed(list(widths.items())):
        out = F.when(F.length(F.col(c)) > w, F.lit(c)).otherwise(out)
    return out


def enforce_widths(df: DataFrame, widths: Mapping[str, int], on_overflow: str = "fail") -> DataFrame:
    """Check text widths; never truncate.

    ``"fail"`` fails the job on a value longer than its width (NULL never overflows). ``"redirect"``
    adds ``overflow_column``: the first over-long column, NULL if none; filter on it for the outputs.
    """
    tag = overflow_column(widths)
    if on_overflow == "fail":
        msg = F.concat(F.lit("value wider than allowed in column "), tag)
        return df.filter(fail_if(tag.isNotNull(), msg))
    if on_overflow == "redirect":
        return df.withColumn(OVERFLOW_COLUMN, tag)
    raise ValueError("on_overflow must be 'fail' or 'redirect'")


def conditional_split(df: DataFrame, cases: Sequence[tuple[str, Column]], default: str, name: str = "output_name") -> DataFrame:
    """Tag each row with the output of the first true condition; NULL counts as false."""
    out = F.lit(default)
    for output, cond in reversed(cases):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(output)).otherwise(out)
    return df.withColumn(name, out)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``columns`` (NULL equal to NULL).

    Partial aggregation runs before the shuffle, so a hot combination collapses on the map side.
    """
    return df.select(*columns).distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from an input is NULL there."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Total order on ``keys`` (ascending, NULL first, strings by code point); a range-partitioned sort."""
    return df.orderBy(*keys)


def merge_sorted(dfs: Sequence[DataFrame], keys: Sequence[str | Column]) -> DataFrame:
    """Ordered union of inputs sorted on the same keys."""
    return sort_rows(union_all(*dfs), keys)

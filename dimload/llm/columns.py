"""Joins that leave the columns of their input alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table that tells most rows without a match apart; 64 of them make a row, sent to every task.
TABLE_BITS = 1 << 22


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def split_by_ids(df: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``column`` may be in ``ids`` (one column), and rows where it surely isn't.

    A bit table of fixed size decides, so no row is shuffled. The more ids there are, the more other rows fall into the first
    part; an exact join of that part must follow.
    """
    spread = F.pmod(F.xxhash64(ids.columns[0]), F.lit(TABLE_BITS))
    row, bits = unused(df, "bit_row"), unused(df, "bit_set")
    marks = ids.select((spread / 64).cast("int").alias(row), (spread % 64).cast("int").alias("bit"), F.lit(1).cast("long").alias("one"))
    table = F.broadcast(marks.groupBy(row).agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias(bits)).checkpoint())
    own = F.pmod(F.xxhash64(F.col(f"`{column}`")), F.lit(TABLE_BITS))
    marked = df.join(table, (own / 64).cast("int") == F.col(row), "left")
    found = F.coalesce(F.getbit(bits, (own % 64).cast("int")) == 1, F.lit(False))
    return marked.filter(found).drop(row, bits), marked.filter(~found).drop(row, bits)


def without_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``df`` without the rows whose ``column`` is in ``ids`` (one column, null matching nothing). Rows that can't match aren't shuffled."""
    possible, safe = split_by_ids(df, column, ids)
    gone = unused(df, "gone")
    return possible.join(ids.toDF(gone), F.col(f"`{column}`") == F.col(gone), "left_anti").union(safe)

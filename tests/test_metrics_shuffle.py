"""Distinct rows of wide tables are counted without moving the rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from dimload.operators.quality import table_metrics


def _distinct(df) -> int:
    return table_metrics({"made_up": df}, dt.datetime(2024, 1, 1)).first()["distinct_count"]


def test_wide_rows_are_not_shuffled(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> dict[Path, int]:
        return {f: f.stat().st_size for folder in manager.localDirsString() for f in Path(folder).rglob("shuffle_*.data")}

    wide = spark.range(2000).selectExpr(*(f"sha2(concat(id % 1500, '-{i}'), 512) as c{i}" for i in range(10)))
    before = shuffled()
    assert _distinct(wide) == 1500
    assert sum(size for file, size in shuffled().items() if file not in before) < 200_000  # the rows have 2.5 MB


def test_nulls_count_as_values(spark):
    rows = [("a", None, ["x", None]), (None, "a", ["x", None]), ("a", None, ["x"]), ("a", None, ["x"]), (None, None, None), (None, None, None)]
    assert _distinct(spark.createDataFrame(rows, "`a.b` string, c string, d array<string>")) == 4

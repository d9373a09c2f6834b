"""Equi-lookups against a reference table.

The reference is reduced to one row per key before the join, so a duplicated reference key never
multiplies rows. The join strategy is left to Spark: adaptive execution broadcasts the reduced
reference only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and uses a
sort-merge join (with skew splitting) otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimload.functions import fail_if

_MATCH = "_lookup_matched"


def _keys(on: str | Sequence[str] | Mapping[str, str]) -> dict[str, str]:
    if isinstance(on, str):
        return {on: on}
    if isinstance(on, Mapping):
        return dict(on)
    return {k: k for k in on}


def lookup_enrich(
    df: DataFrame,
    ref: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    take: Mapping[str, str] | Sequence[str],
    on_miss: str = "fail",
) -> DataFrame:
    """Copy reference columns onto each row by exact key match.

    ``on`` maps input key columns to reference key columns; ``take`` maps reference columns to output
    names. Several reference rows for one key resolve to the least ``take`` tuple (NULL lowest).
    ``on_miss="fail"`` fails the job when a row (NULL key included) matches nothing; ``"null"`` leaves
    the taken columns NULL. The row count never changes.
    """
    keys = _keys(on)
    take = dict(take) if isinstance(take, Mapping) else {c: c for c in take}
    ref_cols = list(take)
    alias = {rk: f"_lk_{i}" for i, rk in enumerate(keys.values())}
    reduced = ref.groupBy([F.col(rk).alias(alias[rk]) for rk in keys.values()]).agg(
        F.min(F.struct(*ref_cols)).alias("_lk_best")
    ).withColumn(_MATCH, F.lit(True))
    cond = None
    for dk, rk in keys.items():
        c = df[dk] == reduced[alias[rk]]
        cond = c if cond is None else cond & c
    joined = df.join(reduced, cond, "left")
    if on_miss == "fail":
        missing = F.concat(F.lit("lookup found no reference row for "), F.to_json(F.struct(*[df[k] for k in keys]), {"ignoreNullFields": "false"}))
        joined = joined.filter(fail_if(F.col(_MATCH).isNull(), missing))
    elif on_miss != "null":
        raise ValueError("on_miss must be 'fail' or 'null'")
    return joined.select(*[df[c] for c in df.columns], *[F.col("_lk_best")[rc].alias(out) for rc, out in take.items()])


def flag_known(df: DataFrame, ref: DataFrame, on: str | Mapping[str, str], flag: str = "is_known") -> DataFrame:
    """Add ``flag``: true where the key equals some reference key (exact), else false.

    The reference keys are made distinct first, so rows are never lost or repeated. Filter on the
    flag for the matched and unmatched outputs.
    """
    keys = _keys(on)
    ref_keys = ref.select([F.col(rk).alias(f"_rk_{i}") for i, rk in enumerate(keys.values())]).distinct()
    cond = None
    for i, dk in enumerate(keys):
        c = df[dk] == ref_keys[f"_rk_{i}"]
        cond = c if cond is None else cond & c
    marked = ref_keys.withColumn(_MATCH, F.lit(True))
    return df.join(marked, cond, "left").select(
        *[df[c] for c in df.columns], F.coalesce(F.col(_MATCH), F.lit(False)).alias(flag)
    )


def lookup_split(df: DataFrame, ref: DataFrame, on: str | Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """(matched, unmatched): rows whose key exists in ``ref`` and rows whose key does not."""
    keys = _keys(on)
    ref_keys = ref.select([F.col(rk).alias(f"_rk_{i}") for i, rk in enumerate(keys.values())])
    cond = None
    for i, dk in enumerate(keys):
        c = df[dk] == ref_keys[f"_rk_{i}"]
        cond = c if cond is None else cond & c
    return df.join(ref_keys, cond, "left_semi"), df.join(ref_keys, cond, "left_anti")


def null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str], prefix: str = "") -> Column:
    """Join condition: every column equal, NULL equal to NULL (right columns may carry ``prefix``)."""
    cond = None
    for c in columns:
        e = left[c].eqNullSafe(right[prefix + c])
        cond = e if cond is None else cond & e
    return cond


def changed_rows(df: DataFrame, ref: DataFrame, key: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Distinct rows whose key exists in ``ref`` but whose key and tracked values match no ``ref`` row.

    Comparison is exact and case-sensitive with NULL equal to NULL, so an unchanged NULL attribute
    never looks changed.
    """
    cols = [*key, *tracked]
    rows = df.select(*cols).distinct()
    ref_rows = ref.select([F.col(c).alias("_ref_" + c) for c in cols]).distinct()
    known, _ = lookup_split(rows, ref.select(*key), {k: k for k in key})
    return known.join(ref_rows, null_safe_match(known, ref_rows, cols, "_ref_"), "left_anti")

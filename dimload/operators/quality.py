"""Data-quality operators: inferred expectations, per-table metrics, column profiles, and the
mapping-driven silver projection.

Every metric is one aggregation per table (partial aggregates on the map side, a handful of rows
after the shuffle); no row is removed or collected.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimload.functions import exact_time
from dimload.types import spark_type

_INTEGER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = (T.DoubleType, T.DecimalType)
_TIMESTAMP = (T.TimestampType, T.TimestampNTZType)


def infer_expectations(schema: T.StructType) -> dict[str, Column]:
    """Rules inferred from column names and types, in column order.

    A lower-cased name containing ``id`` or ``key`` (a substring test) gives ``<c>_not_null``; an
    integer column ``<c>_is_integer``; a double or decimal one ``<c>_is_numeric``; a timestamp one
    ``<c>_is_timestamp``. Each passes where the value is not NULL.
    """
    rules: dict[str, Column] = {}
    for f in schema.fields:
        lower = f.name.lower()
        if "id" in lower or "key" in lower:
            rules[f"{f.name}_not_null"] = F.col(f.name).isNotNull()
        if isinstance(f.dataType, _INTEGER):
            rules[f"{f.name}_is_integer"] = F.col(f.name).isNotNull()
        elif isinstance(f.dataType, _NUMERIC):
            rules[f"{f.name}_is_numeric"] = F.col(f.name).isNotNull()
        elif isinstance(f.dataType, _TIMESTAMP):
            rules[f"{f.name}_is_timestamp"] = F.col(f.name).isNotNull()
    return rules


def expectation_counts(rules: Mapping[str, Column]) -> list[Column]:
    """Aggregates counting the rows that pass each rule (NULL fails) and all rows."""
    return [F.count_if(F.coalesce(r, F.lit(False))).alias(f"_p{i}") for i, r in enumerate(rules.values())] + [
        F.count(F.lit(1)).alias("_rows")
    ]


def _unpivot_counts(counted: DataFrame, names: Sequence[str], table_name: str | None) -> DataFrame:
    entries = [
        F.struct(F.lit(n).alias("rule"), F.col(f"_p{i}").alias("passed"), (F.col("_rows") - F.col(f"_p{i}")).alias("failed"))
        for i, n in enumerate(names)
    ]
    out = counted.select(F.inline(F.array(*entries)))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def check_expectations(df: DataFrame, rules: Mapping[str, Column] | None = None, table_name: str | None = None) -> DataFrame:
    """``(rule, passed, failed)`` per rule (default: inferred), rows counted with copies; one pass."""
    rules = dict(rules) if rules is not None else infer_expectations(df.schema)
    if not rules:
        schema = "table_name string, rule string, passed bigint, failed bigint" if table_name else "rule string, passed bigint, failed bigint"
        return df.sparkSession.createDataFrame([], schema)
    return _unpivot_counts(df.agg(*expectation_counts(rules)), list(rules), table_name)


def observe_expectations(df: DataFrame, name: str, rules: Mapping[str, Column] | None = None) -> tuple[DataFrame, Observation, list[str]]:
    """Attach expectation counts to ``df`` as an observation, filled in by the next action (the write)."""
    rules = dict(rules) if rules is not None else infer_expectations(df.schema)
    obs = Observation(name)
    return df.observe(obs, *expectation_counts(rules)), obs, list(rules)


def _row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of the whole row, computed in generated code. Each column is followed by its
    NULL flag, so rows that differ only in where a NULL sits hash differently."""
    return F.xxhash64(*[x for c in df.columns for x in (F.col(c), F.col(c).isNull())])


def _row_digest(df: DataFrame) -> Column:
    """128 bits of hash in place of the plain columns of a row. Nested columns stay, as hashes skip NULLs inside them."""
    plain = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType, T.VariantType))]
    hashes = [F.xxhash64(F.lit(seed), *(x for c in plain for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull()))) for seed in (1, 2)]
    return F.struct(*hashes, *(F.col(f"`{c}`") for c in df.columns if c not in plain))


def table_metrics(tables: Mapping[str, DataFrame], at: _dt.datetime, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per table: ``row_count`` and the number of distinct whole rows (NULL equal to NULL).

    Rows are told apart by 128 bits of hash, so that the shuffle moves 16 bytes for each row, however wide it is.
    ``approx=True`` estimates the distinct count with HyperLogLog++ (relative error ``rsd``) instead
    of counting it exactly, as ``approx_distinct_count`` (double). Each table is aggregated alone and
    the one-row results are unioned.
    """
    parts = []
    for name, df in tables.items():
        if approx:
            distinct = F.approx_count_distinct(_row_hash(df), rsd).cast("double").alias("approx_distinct_count")
        else:
            distinct = F.count_distinct(_row_digest(df)).alias("distinct_count")
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), distinct))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("measurement_time", exact_time(at).cast("timestamp"))


def profile_columns(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric columns in one pass.

    NULLs are ignored; the deviation is NULL below two values, mean/min/max NULL without values.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"_n{i}"), F.avg(c).alias(f"_a{i}"), F.stddev_samp(c).alias(f"_s{i}"),
            F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"),
        ]
    entries = [
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(f"_n{i}").cast("bigint").alias("count"), F.col(f"_a{i}").cast("double").alias("mean"),
            F.col(f"_s{i}").cast("double").alias("stddev"),
            F.col(f"_lo{i}").cast("bigint").alias("min"), F.col(f"_hi{i}").cast("bigint").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def reconcile(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str], names: tuple[str, str]) -> DataFrame:
    """Compare rows of ``left``, of which a key may have several, with the one row that ``right`` has for the key.

    Returns ``key, status, differing`` for every key on either side. ``status`` is ``only_<name>`` if the other side lacks the key,
    ``equal`` if a left row agrees in all ``columns``, else ``different``; then ``differing`` names, in alphabetical order, the columns in which no
    left row agrees. NULL equals NULL, as a key too. Left rows are compared one by one and reduced before the last shuffle.
    """
    other, own = right.select(F.col(key).alias("_key"), F.struct(*columns).alias("_right")), left.select(F.col(key).alias("_own"), F.struct(*columns).alias("_left"))
    pairs = own.distinct().join(other, F.col("_own").eqNullSafe(F.col("_key")), "full")
    same = [F.col(f"_left.`{c}`").eqNullSafe(F.col(f"_right.`{c}`")) for c in columns]
    found = pairs.groupBy(F.when(F.col("_left").isNull(), F.col("_key")).otherwise(F.col("_own")).alias(key)).agg(
        F.bool_or(F.col("_left").isNotNull()).alias("_in_left"), F.bool_or(F.col("_right").isNotNull()).alias("_in_right"),
        F.bool_or(reduce(Column.__and__, same)).alias("_equal"), *(F.bool_or(s).alias(f"_same{i}") for i, s in enumerate(same)),
    )
    status = (
        F.when(~F.col("_in_right"), F.lit(f"only_{names[0]}")).when(~F.col("_in_left"), F.lit(f"only_{names[1]}"))
        .when(F.col("_equal"), F.lit("equal")).otherwise(F.lit("different"))
    )
    differing = F.array_compact(F.array(*(F.when(~F.col(f"_same{i}"), F.lit(c)) for c, i in sorted((c, i) for i, c in enumerate(columns)))))
    return found.select(key, status.alias("status"), F.when(status == "different", differing).alias("differing"))


def _same_family(have: T.DataType, want: T.DataType) -> bool:
    if isinstance(want, T.DecimalType) and isinstance(have, T.DecimalType):
        return True
    return type(have) is type(want)


def _mapped_columns(source: DataFrame, rows: Sequence[Row]) -> list[Column]:
    exprs = []
    for r in rows:
        if r.transformation_rule:
            e = F.expr(r.transformation_rule)
            have = source.select(e.alias("_x")).schema["_x"].dataType
            want = spark_type(r.data_type)
            if r.data_type and not _same_family(have, want):
                e = e.try_cast(want)
        else:
            e = F.col(r.source_column)
        exprs.append(e.alias(r.target_column))
    return exprs


def apply_mapping(source: DataFrame | Mapping[str, DataFrame], mappings: DataFrame, target: str, at: _dt.datetime | None = None) -> DataFrame:
    """Silver projection for ``target`` through its column mappings, from one source or from several by name.

    Each target column is its ``transformation_rule`` (Spark SQL) when there is one, else its source
    column unchanged; a rule's result is cast to the mapped type unless it already has that type
    (a rule producing a decimal keeps its precision). Adds ``_processed_time`` (``at``, default now).

    With several sources, each is read through the mappings of its ``source_table`` and ``source_name`` tells them apart. The target
    has the columns of all of them in the order of the mappings, each with the type of its first mapping; a column that
    a source isn't mapped to is NULL there, and a value that doesn't convert to that type is NULL. All rows are kept.
    Only the mapping rows of ``target`` reach the Spark driver: bounded metadata, one row per column.
    """
    rows = (
        mappings.filter(F.col("target_table") == target)
        .select("mapping_id", "source_table", "source_column", "target_column", "data_type", "transformation_rule")
        .orderBy("mapping_id")
        .collect()
    )
    if not rows:
        raise ValueError(f"no column mappings for {target}")
    stamp = (F.current_timestamp() if at is None else exact_time(at).cast("timestamp")).alias("_processed_time")
    if isinstance(source, DataFrame):
        return source.select(*_mapped_columns(source, rows), stamp)
    unknown = {r.source_table for r in rows} ^ set(source)
    if unknown:
        raise ValueError(f"sources and mappings of {target} differ in {sorted(map(str, unknown))}")
    parts = {name: df.select(_mapped_columns(df, [r for r in rows if r.source_table == name])) for name, df in source.items()}
    types: dict[str, T.DataType] = {}
    for r in rows:
        types.setdefault(r.target_column, parts[r.source_table].schema[r.target_column].dataType)
    aligned = [
        df.select(F.lit(name).alias("source_name"), *((F.col(c) if c in df.columns else F.lit(None)).try_cast(t).alias(c) for c, t in types.items()), stamp)
        for name, df in parts.items()
    ]
    return reduce(DataFrame.unionByName, aligned)

"""Table sinks: full refresh that keeps the old content until the new one is complete, and appends
through an explicit column mapping.

A published table is a catalog table over Parquet. A full refresh writes the new rows to a fresh
folder first, so every check of the load fires before anything else changes; only then is the
catalog table pointed at the new folder. A failed load therefore leaves the previous content whole.
Earlier folders are left in place (they are the previous versions); removing them is a retention
decision for the operator of the warehouse.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimload.session import new_folder, path_exists


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether catalog table ``name`` exists."""
    return spark.catalog.tableExists(name)


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _point(spark: SparkSession, name: str, location: str, schema: T.StructType) -> None:
    """Point catalog table ``name`` at ``location``; a table of another shape is re-declared (it is
    an external table, so dropping its entry removes no file)."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if table_exists(spark, name) and _shape(spark.table(name).schema) == _shape(schema):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {_quote(name)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        try:
            spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING parquet LOCATION '{location}'")
        except Exception as exc:
            # Another load declared the table in between: point it at this load's rows instead.
            if "ALREADY_EXISTS" not in str(exc):
                raise
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {_quote(name)}")


def reload_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Replace the content of catalog table ``name`` with ``df`` (full refresh) and return it.

    The rows are written to ``location`` (default: a new folder under the shared folder) and the
    table is repointed only after that write succeeded. Returns the new content read from its folder.
    """
    spark = df.sparkSession
    location = location or new_folder(spark, "tables", name)
    df.write.mode("errorifexists").parquet(location)
    return publish_folder(spark, name, location, df.schema)


def publish_folder(spark: SparkSession, name: str, location: str, schema: T.StructType) -> DataFrame:
    """Point catalog table ``name`` at rows that were written to ``location``, and return them."""
    _point(spark, name, location, schema)
    return spark.read.parquet(location)


OUTCOME = "_outcome"


def write_outcomes(df: DataFrame, outcome: Column, name: str) -> str:
    """Write ``df`` once, split by the value of ``outcome`` into sub-folders ``_outcome=<value>``.

    One scan and one write give every output of a multi-output flow (for example loaded rows and
    rejected rows) without caching the input. Returns the folder; see :func:`read_outcome`.
    """
    spark = df.sparkSession
    location = new_folder(spark, "outcomes", name)
    df.withColumn(OUTCOME, outcome).write.partitionBy(OUTCOME).mode("errorifexists").parquet(location)
    return location


def read_outcome(spark: SparkSession, location: str, value: str, schema: T.StructType) -> DataFrame:
    """Rows of one outcome written by :func:`write_outcomes`, with ``schema`` (empty if none)."""
    path = f"{location}/{OUTCOME}={value}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def publish_outcome(spark: SparkSession, name: str, location: str, value: str, schema: T.StructType) -> DataFrame:
    """Point catalog table ``name`` (with ``schema``) at one outcome of :func:`write_outcomes`, so
    the rows are published without being written again."""
    path = f"{location}/{OUTCOME}={value}"
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)
    _point(spark, name, path, schema)
    return spark.read.schema(schema).parquet(path)


def create_empty(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None) -> DataFrame:
    """Create (or reset to empty) catalog table ``name`` with ``schema`` in a new folder."""
    return reload_table(spark.createDataFrame([], schema), name, location)


def append_table(df: DataFrame, name: str, column_map: Mapping[str, str] | None = None) -> DataFrame:
    """Insert ``df`` into existing table ``name`` and return the table's content.

    ``column_map`` maps target columns to input columns; target columns it leaves out get NULL, input
    columns it leaves out are dropped. Without a map, columns bind by name. Rows are only added:
    appending the same rows twice doubles them.
    """
    spark = df.sparkSession
    target = spark.table(name)
    mapping = dict(column_map) if column_map is not None else {c: c for c in target.columns if c in df.columns}
    unknown = [c for c in mapping if c not in target.columns]
    if unknown:
        raise ValueError(f"columns {unknown} are not in table {name}")
    types = {f.name: f.dataType for f in target.schema.fields}
    rows = df.select(
        [
            (F.col(mapping[c]) if c in mapping else F.lit(None)).cast(types[c]).alias(c)
            for c in target.columns
        ]
    )
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").filter(F.col("col_name") == "Location").first()[1]
    rows.write.mode("append").parquet(location)
    spark.sql(f"REFRESH TABLE {_quote(name)}")
    return spark.read.schema(target.schema).parquet(location)

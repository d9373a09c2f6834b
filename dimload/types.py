"""Warehouse type names and their Spark types.

Package designers name types with short codes (``wstr``, ``i4``, ``dt`` ...) and mapping catalogues
with words (``String``, ``Integer`` ...). Both map to Spark types here. Unsigned integers are widened
because Spark has no unsigned types (200 does not fit a Spark byte).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Package type codes and their Spark types; ``cy`` (currency) is decimal(19,4).
CODE_TYPES: dict[str, T.DataType] = {
    "wstr": T.StringType(),
    "str": T.StringType(),
    "i1": T.ByteType(),
    "i2": T.ShortType(),
    "i4": T.IntegerType(),
    "i8": T.LongType(),
    "ui1": T.ShortType(),
    "ui2": T.IntegerType(),
    "ui4": T.LongType(),
    "r4": T.FloatType(),
    "r8": T.DoubleType(),
    "bool": T.BooleanType(),
    "numeric": T.DecimalType(38, 18),
    "decimal": T.DecimalType(38, 18),
    "cy": T.DecimalType(19, 4),
    "date": T.DateType(),
    "dbdate": T.DateType(),
    "dt": T.TimestampNTZType(),
    "dbtimestamp": T.TimestampNTZType(),
    "bytes": T.BinaryType(),
}

# Type words of mapping catalogues, lower-cased, and their Spark types.
WORD_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "varchar": T.StringType(),
    "integer": T.IntegerType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "bigint": T.LongType(),
    "short": T.ShortType(),
    "byte": T.ByteType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "decimal": T.DecimalType(38, 18),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
    "binary": T.BinaryType(),
}


def spark_type(name: str | None) -> T.DataType:
    """Spark type for a package code or catalogue word; unknown or empty names are text."""
    if not name:
        return T.StringType()
    key = name.strip().lower()
    if key in CODE_TYPES:
        return CODE_TYPES[key]
    if key in WORD_TYPES:
        return WORD_TYPES[key]
    return T.StringType()


def text_schema(columns: list[str]) -> T.StructType:
    """All-text schema for staged files and sheets."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])

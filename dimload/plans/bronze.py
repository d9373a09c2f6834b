"""Bronze layer jobs: landed JSON order files and the append-only sales table, ingested as streams."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimload.plans.inputs import read_input
from dimload.session import shared_dir
from dimload.streaming import (
    ingest_evolving,
    ingest_file_stream,
    ingest_logged,
    ingest_table_stream,
    read_bronze,
    run_summary,
)

ORDER_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("event_time", T.TimestampNTZType()),
    ]
)
ORDER_EVENT_COLUMNS = [
    ("order_number", "string"), ("account", "string"), ("event_type", "string"), ("amount", "double"),
    ("event_time", "timestamp_ntz"), ("_source_file", "string"), ("_ingestion_time", "timestamp"),
]
EVOLVING_COLUMNS = [
    ("order_number", "string"), ("account", "string"), ("event_type", "string"), ("amount", "double"),
    ("event_time", "string"), ("channel", "string"), ("note", "string"), ("_source_file", "string"),
    ("_ingestion_time", "timestamp"),
]


class BronzeTable:
    """Locations of one bronze table: its Parquet folder, stream checkpoint and schema state.

    They stay the same for the same ``name`` and ``source``, so that a later run takes only what is new."""

    def __init__(self, spark: SparkSession, name: str, source: str):
        root = f"{shared_dir(spark)}/dimload/bronze/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"
        self.path, self.checkpoint, self.state = f"{root}/data", f"{root}/_checkpoint", f"{root}/_schema"
        self.log, self.silver, self.gold, self.expectations = (f"{root}/{part}" for part in ("log", "silver", "gold", "expectations"))


def ingest_orders(spark: SparkSession, landing: str, table: BronzeTable) -> None:
    """One run of the fixed-schema order-event ingestion (every file under ``landing`` taken once)."""
    ingest_file_stream(spark, landing, ORDER_EVENT_SCHEMA, table.path, table.checkpoint)


def ingest_orders_evolving(spark: SparkSession, landing: str, table: BronzeTable) -> T.StructType:
    """One run of the evolving order-event ingestion; new fields widen the saved schema."""
    return ingest_evolving(spark, landing, table.path, table.checkpoint, table.state)


def take_order_events(spark: SparkSession, landing: str, table: BronzeTable, run: str, carry=None) -> None:
    """One logged run of the order-event ingestion, named ``run``; see :func:`dimload.streaming.ingest_logged`."""
    ingest_logged(spark, landing, ORDER_EVENT_SCHEMA, table.path, table.checkpoint, table.log, run, carry)


def order_event_runs(spark: SparkSession, table: BronzeTable) -> DataFrame:
    """What each run of :func:`take_order_events` took, in the order of their names, and the rows of the table after it.

    The log has one entry for each batch in the table, so both always agree, after an interrupted run as well."""
    runs = run_summary(spark, table.log)  # a row for each run
    so_far = F.sum("records").over(Window.orderBy("run"))
    return runs.select(
        "run", F.col("files").alias("new_files"), F.col("records").alias("new_records"), F.col("invalid").alias("invalid_records"), so_far.alias("bronze_rows")
    )


def order_events(spark: SparkSession, table: BronzeTable) -> DataFrame:
    """Rows of the fixed-schema order-event bronze table."""
    return read_bronze(spark, table.path, ORDER_EVENT_COLUMNS)


def evolving_order_events(spark: SparkSession, table: BronzeTable) -> DataFrame:
    """Rows of the evolving order-event bronze table; fields no file had yet are NULL."""
    return read_bronze(spark, table.path, EVOLVING_COLUMNS)


def follow_sales_lines(spark: SparkSession, folder: str) -> BronzeTable:
    """Take the sales lines that earlier runs have not taken yet into their bronze table."""
    # A table stored as one file is followed through a glob that matches exactly that file.
    source = f"{folder.rstrip('/')}/sales_feed.parque[t]"
    table = BronzeTable(spark, "sales_lines", source)
    ingest_table_stream(spark, source, table.path, table.checkpoint)
    return table


def bronze_table_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the append-only sales table into a bronze table (a run after a stop resumes)."""
    table = follow_sales_lines(spark, folder)
    columns = read_input(spark, folder, "sales_feed").columns
    return spark.read.parquet(table.path).select(*columns, "_ingestion_time")

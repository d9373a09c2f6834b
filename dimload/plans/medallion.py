"""Mapping-driven bronze/silver/gold layers and their quality metrics.

Silver tables are projections of bronze tables through the column-mapping catalogue; gold tables
are published as dimensions (name contains ``dim``) or facts. Quality metrics and expectation
results are tables of their own, appended per run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimload.functions import date_rule
from dimload.operators.dimensions import init_dimension, stamp_fact
from dimload.operators.quality import (
    apply_mapping,
    check_expectations,
    infer_expectations,
    observe_expectations,
    profile_columns,
    table_metrics,
)
from dimload.plans.bronze import BronzeTable, follow_sales_lines, take_order_events
from dimload.plans.inputs import read_input, run_time
from dimload.plans.ods import ods_sales_rows
from dimload.sources.tables import append_table, create_empty, reload_table
from dimload.streaming import batch_folder, read_batches

# The source tables of the warehouse load, measured by the quality jobs.
SOURCE_TABLES = [
    "sales_feed", "geography_feed", "employee_sheet", "customer_batches", "employee_batches", "column_mappings",
    "landing_records",
]
# Integer columns profiled per source table.
PROFILED_COLUMNS = [
    ("sales_feed", "line_no"),
    ("employee_sheet", "row_no"),
    ("employee_batches", "Salary"),
    ("column_mappings", "mapping_id"),
    ("landing_records", "line_no"),
]
EXPECTATION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("passed", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("measured_at", T.TimestampType()),
    ]
)
EXPECTATION_LOG = "expectation_results"

# Column mappings of the silver sales table: (target column, source column, type, rule).
SILVER_SALES_MAPPINGS = [
    ("order_number", "OrderNumber", "String", None),
    ("account", "CustomerAccountNumber", "String", None),
    (
        "order_date", "OrderDate", "Timestamp",
        "CASE WHEN OrderDate RLIKE '^[0-9]{2}/[0-9]{2}/[0-9]{4}\\\\z' "
        "THEN CAST(try_to_date(OrderDate, 'dd/MM/yyyy') AS TIMESTAMP_NTZ) END",
    ),
    (
        "sub_total", "SubTotal", "Decimal",
        "CASE WHEN translate(SubTotal, ',', '.') RLIKE '^-?[0-9]{1,6}([.][0-9]+)?\\\\z' "
        "THEN try_cast(translate(SubTotal, ',', '.') AS DECIMAL(10,4)) END",
    ),
    ("file_name", "file_name", "String", None),
]


AMOUNT_RULE = (
    "CASE WHEN translate({0}, ',', '.') RLIKE '^-?[0-9]{{1,6}}([.][0-9]+)?\\\\z' THEN try_cast(translate({0}, ',', '.') AS DECIMAL(10,4)) END"
)
# Column mappings of the silver order activity, by source table.
ORDER_ACTIVITY_MAPPINGS = {
    "sales_feed": [
        ("order_number", "OrderNumber", "String", None),
        ("account", "CustomerAccountNumber", "String", None),
        ("employee", "EmployeeIdentifier", "String", None),
        ("activity", None, "String", "'ordered'"),
        ("activity_time", "OrderDate", "Timestamp", date_rule("OrderDate", ["dd/MM/yyyy", "yyyy-MM-dd"])),
        ("amount", "TotalCost", "Decimal", AMOUNT_RULE.format("TotalCost")),
    ],
    "landing_records": [
        ("order_number", "order_number", "String", None),
        ("account", "account", "String", None),
        ("activity", "event_type", "String", None),
        ("activity_time", "event_time", "Timestamp", None),
        ("amount", "amount", "Decimal", "try_cast(amount AS DECIMAL(10,4))"),
    ],
}
GOLD_ORDER_EVENTS = (
    "order_number string, account string, event_type string, event_time timestamp_ntz, amount decimal(10,4), file_path string, "
    "load_date date, last_updated timestamp"
)
# Silver columns of the order events that are carried on run by run.
ORDER_EVENT_MAPPINGS = [
    *((c, c, None, None) for c in ("order_number", "account", "event_type", "event_time")),
    ("amount", "amount", "Decimal", "try_cast(amount AS DECIMAL(10,4))"),
    ("file_path", "_source_file", None, None),
]


def mapping_table(spark: SparkSession, source_table: str, target_table: str, rows) -> DataFrame:
    """A column-mapping catalogue for one target table from (target, source, type, rule) tuples."""
    data = [
        (i + 1, source_table, None, src, target_table, tgt, dtype, rule, None, None, rule is not None)
        for i, (tgt, src, dtype, rule) in enumerate(rows)
    ]
    schema = (
        "mapping_id bigint, source_table string, source_file string, source_column string, target_table string, "
        "target_column string, data_type string, transformation_rule string, validation_name string, "
        "transformation_name string, is_derived boolean"
    )
    return spark.createDataFrame(data, schema)


def publish_silver(bronze: DataFrame | dict[str, DataFrame], mappings: DataFrame, target: str, at: _dt.datetime | None = None) -> DataFrame:
    """Write the silver table of ``target`` and append its expectation counts, measured while writing.
    ``_processed_time`` is the run time ``at``."""
    spark = mappings.sparkSession
    at = run_time(at)
    silver = apply_mapping(bronze, mappings, target, at)
    rules = infer_expectations(silver.drop("_processed_time").schema)
    observed, obs, names = observe_expectations(silver, target, rules)
    table = reload_table(observed, target)
    counts = obs.get
    results = [(target, n, int(counts[f"_p{i}"]), int(counts["_rows"] - counts[f"_p{i}"]), at) for i, n in enumerate(names)]
    if not spark.catalog.tableExists(EXPECTATION_LOG):
        create_empty(spark, EXPECTATION_LOG, EXPECTATION_LOG_SCHEMA)
    append_table(spark.createDataFrame(results, EXPECTATION_LOG_SCHEMA), EXPECTATION_LOG)
    return table


def publish_gold(silver: DataFrame, name: str, at: _dt.datetime) -> DataFrame:
    """Gold table ``name``: a dimension (validity, current flag, surrogate key) when the name contains
    ``dim``, otherwise a fact stamped with load date and update time."""
    gold = init_dimension(silver, at) if "dim" in name.lower() else stamp_fact(silver, at)
    return reload_table(gold, name)


# ----------------------------------------------------------------------------- jobs


def silver_mapped_table(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Silver sales from the bronze sales lines through the silver_sales column mappings."""
    mappings = mapping_table(spark, "bronze_sales", "silver_sales", SILVER_SALES_MAPPINGS)
    return publish_silver(read_input(spark, folder, "sales_feed"), mappings, "silver_sales", at)


def silver_order_activity(spark: SparkSession, folder: str, events: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """One silver table of all that happened to orders: the sales lines of ``folder`` and the bronze order ``events``, each
    through its own column mappings. Order days come in two formats."""
    tables = [mapping_table(spark, source, "silver_order_activity", rows) for source, rows in ORDER_ACTIVITY_MAPPINGS.items()]
    sources = {"sales_feed": read_input(spark, folder, "sales_feed"), "landing_records": events}
    return publish_silver(sources, tables[0].union(tables[1]), "silver_order_activity", at)


def carry_order_events(spark: SparkSession, landing: str, root: str, table: BronzeTable, at: _dt.datetime) -> None:
    """One run that takes new order files below ``root`` into bronze and passes exactly their rows on to silver and gold.

    ``landing`` is the glob of the files. Every batch has a folder of its own in each layer and in the expectation counts, and a repeated
    attempt replaces them, so earlier rows keep their content and stamps. Without new files no rows are written."""
    mappings = mapping_table(spark, "bronze_orders", "silver_order_events", ORDER_EVENT_MAPPINGS).checkpoint()
    inside = F.substring_index("file_path", root.rstrip("/").rsplit(":", 1)[-1] + "/", -1)

    def carry(rows: DataFrame, batch: int) -> None:
        session = rows.sparkSession
        silver = apply_mapping(rows, mappings, "silver_order_events", at).drop("_processed_time").withColumn("file_path", inside)
        observed, counted, names = observe_expectations(silver, f"silver_{batch}")
        observed.write.mode("overwrite").parquet(batch_folder(table.silver, batch))
        counts = counted.get
        results = [("silver_order_events", n, int(counts[f"_p{i}"]), int(counts["_rows"] - counts[f"_p{i}"]), at) for i, n in enumerate(names)]
        session.createDataFrame(results, EXPECTATION_LOG_SCHEMA).write.mode("overwrite").parquet(batch_folder(table.expectations, batch))
        kept = session.read.schema(silver.schema).parquet(batch_folder(table.silver, batch))
        stamp_fact(kept, at).write.mode("overwrite").parquet(batch_folder(table.gold, batch))

    take_order_events(spark, landing, table, at.date().isoformat(), carry)


def gold_order_events(spark: SparkSession, table: BronzeTable) -> DataFrame:
    """The gold table that :func:`carry_order_events` has filled."""
    return read_batches(spark, table.gold, GOLD_ORDER_EVENTS)


def gold_dimension_table(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Publish the customer extracts as the gold customer dimension, valid from the run time."""
    return publish_gold(read_input(spark, folder, "customer_batches"), "gold_dim_customer", run_time(at))


def gold_fact_table(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Publish the passing ODS sales rows as the gold sales fact, stamped with load day and time."""
    return publish_gold(ods_sales_rows(read_input(spark, folder, "sales_feed")), "gold_fact_sales", run_time(at))


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_input(spark, folder, t) for t in SOURCE_TABLES}


def quality_metrics(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Row count and exact distinct whole rows per source table, written as the metrics table."""
    return reload_table(table_metrics(_sources(spark, folder), run_time(at)), "quality_metrics")


def approx_quality_metrics(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """As :func:`quality_metrics` with an estimated distinct count (HyperLogLog++, 1% relative error).

    Sketches are merged instead of distinct rows being shuffled, so the cost does not grow with the
    number of distinct rows."""
    return table_metrics(_sources(spark, folder), run_time(at), approx=True)


def check_expectations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred expectations of the customer and employee extracts, passed and failed counts."""
    parts = [check_expectations(read_input(spark, folder, t), table_name=t) for t in ("customer_batches", "employee_batches")]
    return parts[0].unionByName(parts[1])


def profile_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of the integer columns of the source tables, one pass per table."""
    parts = [profile_columns(read_input(spark, folder, t), [c], t) for t, c in PROFILED_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expectations_of(spark: SparkSession, target: str) -> DataFrame:
    """Logged expectation results of ``target``."""
    return spark.table(EXPECTATION_LOG).filter(F.col("table_name") == target)


def load_medallion(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Bronze -> silver -> gold -> metrics in one run.

    The sales lines are followed as a table stream into bronze; bronze is projected into silver through
    the silver_sales mappings with expectation counts (rows are kept, violations only counted); every
    silver row becomes the gold sales fact and the customer extracts the gold customer dimension; the
    metrics of the four tables are written last and returned.
    """
    at = run_time(at)
    bronze_rows = spark.read.parquet(follow_sales_lines(spark, folder).path)
    mappings = mapping_table(spark, "bronze_sales", "silver_sales", SILVER_SALES_MAPPINGS)
    silver = publish_silver(bronze_rows, mappings, "silver_sales", at)
    gold_fact = publish_gold(silver.drop("_processed_time"), "gold_sales", at)
    gold_dim = publish_gold(read_input(spark, folder, "customer_batches"), "gold_dim_customer", at)
    tables = {"bronze_sales": bronze_rows, "silver_sales": silver, "gold_sales": gold_fact, "gold_dim_customer": gold_dim}
    return reload_table(table_metrics(tables, at), "medallion_metrics")

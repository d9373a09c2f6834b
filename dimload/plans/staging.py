"""Staging layer: land delimited files and workbooks as all-text tables (full refresh), plus the
generic readers and exporters the loads use.

A staging load reads and checks every file before the table is repointed, so a bad field or line
fails the load and the staging table keeps its previous content.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimload.plans.inputs import (
    EMPLOYEE_SHEET,
    EMPLOYEE_SHEET_COLUMNS,
    GEOGRAPHY_COLUMNS,
    SALES_COLUMNS,
    read_input,
)
from dimload.session import new_folder
from dimload.sources.files import (
    BadLines,
    count_rows_by_extension,
    export_delimited,
    export_json,
    read_delimited,
    read_table,
    read_workbooks,
    read_xml,
    reload_from_files,
)
from dimload.sources.tables import create_empty, reload_table
from dimload.types import text_schema

FILE_ENCODING = "windows-1252"
FIELD_WIDTH = 50
STAGING_TABLES = {"Sales": "sta_sales", "Geography": "sta_geography", "Employees": "sta_employees"}


def staged_employees(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Rows of the employee sheet of every HR workbook under ``folder``, with source file and sheet."""
    rows = read_workbooks(spark, folder, EMPLOYEE_SHEET, EMPLOYEE_SHEET_COLUMNS, at)
    return rows.select(*EMPLOYEE_SHEET_COLUMNS, "_source_file", "_sheet_name", "_extraction_time")


def stage_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Empty and reload the staging sales table from the ';'-separated sales files in ``folder``."""
    return reload_from_files(spark, folder, SALES_COLUMNS, ";", STAGING_TABLES["Sales"], FILE_ENCODING, FIELD_WIDTH)[0]


def stage_sales_nights(spark: SparkSession, nights: Mapping[_dt.date, str]) -> DataFrame:
    """Run one staging load for each night (day -> folder of its sales files), in the order of the days.

    A night with bad lines fails as a whole: the staging table keeps its content and the next night goes on. Returns a row for each
    night: ``loaded``, ``bad_lines``, and of the table after it ``row_count``, the night it comes from and its first and last order number.
    """
    table, log = STAGING_TABLES["Sales"], []
    create_empty(spark, table, text_schema(SALES_COLUMNS))
    content = (0, None, None, None)
    for day, folder in sorted(nights.items()):
        bad = 0
        try:
            orders = {"first": F.min("OrderNumber"), "last": F.max("OrderNumber")}
            _, found = reload_from_files(spark, folder, SALES_COLUMNS, ";", table, FILE_ENCODING, FIELD_WIDTH, orders)
            content = (found["rows"], day, found["first"], found["last"])
        except BadLines as lines:
            bad = lines.count
        log.append((day, not bad, bad, *content))
    return spark.createDataFrame(
        log, "load_date date, loaded boolean, bad_lines long, row_count long, content_from date, first_order string, last_order string"
    )


def stage_geography_file(spark: SparkSession, path: str) -> DataFrame:
    """Empty and reload the staging geography table from the '|'-separated country list at ``path``."""
    return reload_from_files(spark, path, GEOGRAPHY_COLUMNS, "|", STAGING_TABLES["Geography"], FILE_ENCODING, FIELD_WIDTH)[0]


def stage_employee_workbooks(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Empty and reload the staging employee table from the workbooks in ``folder``."""
    return reload_table(staged_employees(spark, folder, at), STAGING_TABLES["Employees"])


def load_staging(spark: SparkSession, sales_folder: str, geography_path: str, workbook_folder: str) -> DataFrame:
    """Refresh the three staging tables; one row per table with the rows written.

    Each table is checked and written to a new folder before it is repointed, so a table whose load
    fails keeps its content, and the first failure fails the run.
    """
    written = {
        "Sales": stage_sales_files(spark, sales_folder),
        "Geography": stage_geography_file(spark, geography_path),
        "Employees": stage_employee_workbooks(spark, workbook_folder),
    }
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_table_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Five columns of the sales lines read as a sliced table scan (slices on line_no)."""
    return read_table(
        spark,
        f"{folder.rstrip('/')}/sales_feed.parquet",
        ["OrderNumber", "CustomerAccountNumber", "SubTotal", "file_name", "line_no"],
        partitioning={"column": "line_no", "lowerBound": 1, "upperBound": 1000, "numPartitions": 16},
    )


def read_files_by_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per file of a folder of mixed inputs, each read in the format of its extension."""
    return count_rows_by_extension(spark, folder, sheet=EMPLOYEE_SHEET, encoding=FILE_ENCODING)


def read_employee_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Employee records of the XML files in ``folder``, one row per ``<Employee>`` element."""
    return read_xml(spark, folder, "Employee", text_schema(EMPLOYEE_SHEET_COLUMNS))


def export_delimited_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the employee sheet as '|'-separated files with a header and read them back."""
    out = new_folder(spark, "exports", "employee_sheet")
    sheet = read_input(spark, folder, "employee_sheet")
    export_delimited(sheet, out, "|")
    return read_delimited(spark, out, sheet.columns, "|", "UTF-8")


def export_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Export the mapping catalogue as JSON records and read them back with the same schema."""
    out = new_folder(spark, "exports", "column_mappings")
    mappings = read_input(spark, folder, "column_mappings")
    export_json(mappings, out)
    return spark.read.schema(mappings.schema).json(out)


def reload_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh a geography table twice from the country list: the second run replaces the
    first run's content, and each new content is complete before the table points at it."""
    geography = read_input(spark, folder, "geography_feed").select(*GEOGRAPHY_COLUMNS)
    reload_table(geography, "geography")
    return reload_table(geography, "geography")


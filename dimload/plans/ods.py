"""Operational store loads: typed and checked sales, distinct customers, cleaned employees, and the
shared technical reject log.

Each load is a composition of operators (``*_rows`` functions, DataFrame in, DataFrame out) and a job
that reads the staged inputs from a landing folder and publishes the result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimload.functions import fail_if, make_email, parse_amount, parse_date, parse_day_start, parse_int, strip_currency
from dimload.operators.lookups import lookup_enrich
from dimload.operators.transforms import (
    REJECT_COLUMN,
    REJECT_LOG_SCHEMA,
    REJECT_MESSAGE,
    Check,
    convert_or_reject,
    distinct_rows,
    enforce_widths,
    good_rows,
    overflow_column,
    reject_records,
)
from dimload.plans.inputs import EMPLOYEE_SHEET, read_input, run_time
from dimload.sources.tables import append_table, create_empty, publish_outcome, read_outcome, reload_table, write_outcomes

ODS_SALES_COLUMNS = [
    "CustomerAccountNumber", "OrderNumber", "OrderDate", "ShipDate", "EmployeeIdentifier", "SubTotal", "TotalCost",
]
ODS_CUSTOMER_COLUMNS = ["CustomerAccountNumber", "FirstName", "LastName", "Address", "City", "Country", "Continent"]
ODS_EMPLOYEE_COLUMNS = [
    "EmployeeID", "FirstName", "LastName", "Email", "BirthDate", "Salary", "AddressLine", "City", "Country",
]

# Package and task names written to the reject log.
SALES_PACKAGE, SALES_TASK = "ODS - Sales", "DFT - Load Sales"
EMPLOYEE_PACKAGE, EMPLOYEE_TASK = "ODS - Employees", "DFT - Load ODS Employees"
EMAIL_DOMAIN = "corp.example"

CUSTOMER_WIDTHS = {
    "CustomerAccountNumber": 10, "FirstName": 50, "LastName": 50, "Address": 100, "City": 50, "Country": 50,
    "Continent": 50,
}
EMPLOYEE_WIDTHS = {
    "EmployeeID": 10, "FirstName": 50, "LastName": 50, "Email": 110, "AddressLine": 100, "City": 50, "Country": 50,
}
REJECT_LOG = "technical_rejects"


# ----------------------------------------------------------------------------- sales


def sales_checks() -> list[Check]:
    """Ordered checks of the sales load: two day-first dates, then two decimal-comma amounts."""
    date_msg, amount_msg = " is not a correct date format", " is not a valid number"
    return [
        Check("OrderDate", parse_day_start("OrderDate"), date_msg),
        Check("ShipDate", parse_day_start("ShipDate"), date_msg),
        Check("SubTotal", parse_amount("SubTotal", 10, 4, ","), amount_msg),
        Check("TotalCost", parse_amount("TotalCost", 10, 4, ","), amount_msg),
    ]


def tag_sales(staged_sales: DataFrame) -> DataFrame:
    """Staged sales lines, seven columns, checked and typed, tagged with their first failure."""
    return convert_or_reject(staged_sales.select(*ODS_SALES_COLUMNS), sales_checks())


def ods_sales_rows(staged_sales: DataFrame) -> DataFrame:
    """Rows that pass every check: dates at midnight, amounts as decimal(10,4)."""
    return good_rows(tag_sales(staged_sales))


def sales_reject_rows(staged_sales: DataFrame, at: _dt.datetime) -> DataFrame:
    """One reject record per failing sales row, for its first failed check."""
    return reject_records(tag_sales(staged_sales), SALES_PACKAGE, SALES_TASK, at)


# ----------------------------------------------------------------------------- customers


def ods_customer_rows(staged_sales: DataFrame, geography: DataFrame) -> DataFrame:
    """Distinct customers of the sales lines with country name and continent.

    Distinct on the six customer columns comes first (partial aggregation collapses the hot
    accounts before any shuffle), then the country lookup, which fails on an unknown code, then the
    width checks, which fail on an over-long value.
    """
    cols = ["CustomerAccountNumber", "CustomerFirstName", "CustomerLastName", "CustomerAddr", "CustomerCity", "CustomerCountry"]
    customers = distinct_rows(staged_sales, cols)
    enriched = lookup_enrich(
        customers, geography, {"CustomerCountry": "CountryCode"}, {"CountryName": "Country", "Continent": "Continent"}
    )
    out = enriched.select(
        "CustomerAccountNumber",
        F.col("CustomerFirstName").alias("FirstName"),
        F.col("CustomerLastName").alias("LastName"),
        F.col("CustomerAddr").alias("Address"),
        F.col("CustomerCity").alias("City"),
        "Country",
        "Continent",
    )
    return enforce_widths(out, CUSTOMER_WIDTHS, "fail")


# ----------------------------------------------------------------------------- employees


def tag_employees(staged_employees: DataFrame, geography: DataFrame) -> DataFrame:
    """Employee rows with email, stripped salary and country name, checked in order (birth date,
    then salary) and tagged with their first failure. An unknown country code fails the job."""
    derived = staged_employees.withColumns(
        {"Email": make_email("FirstName", "LastName", EMAIL_DOMAIN), "Salary": strip_currency("Salary")}
    )
    enriched = lookup_enrich(derived, geography, {"CountryCode": "CountryCode"}, {"CountryName": "Country"})
    checks = [
        Check("BirthDate", parse_date("BirthDate"), " is not a correct date"),
        Check("Salary", parse_int("Salary"), " is not a valid integer"),
    ]
    return convert_or_reject(enriched, checks)


def ods_employee_rows(staged_employees: DataFrame, geography: DataFrame) -> DataFrame:
    """Employees that pass both checks, typed; an over-long value fails the job."""
    good = good_rows(tag_employees(staged_employees, geography)).select(*ODS_EMPLOYEE_COLUMNS)
    return enforce_widths(good, EMPLOYEE_WIDTHS, "fail")


def employee_reject_rows(staged_employees: DataFrame, geography: DataFrame, at: _dt.datetime) -> DataFrame:
    """One reject record per failing employee row, for its first failed check."""
    return reject_records(tag_employees(staged_employees, geography), EMPLOYEE_PACKAGE, EMPLOYEE_TASK, at)


def staged_employee_sheet(sheet_rows: DataFrame) -> DataFrame:
    """Rows of the employee sheet only (other sheets hold remarks)."""
    return sheet_rows.filter(F.col("sheet_name") == EMPLOYEE_SHEET)


# ----------------------------------------------------------------------------- jobs


def _reject_log(spark: SparkSession) -> str:
    if not spark.catalog.tableExists(REJECT_LOG):
        create_empty(spark, REJECT_LOG, REJECT_LOG_SCHEMA)
    return REJECT_LOG


def load_ods_sales(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Empty and reload the ODS sales table from the staged sales lines; append the rejects to the
    technical reject log. Checks and typing happen in one projection whose result feeds both writes."""
    return _sales_load(spark, folder, at)[0]


def _sales_load(spark: SparkSession, folder: str, at: _dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    tagged = tag_sales(read_input(spark, folder, "sales_feed"))
    return _publish_with_rejects(spark, tagged, "ods_sales", ODS_SALES_COLUMNS, SALES_PACKAGE, SALES_TASK, run_time(at))


def _publish_with_rejects(
    spark: SparkSession, tagged: DataFrame, name: str, columns: list[str], package: str, task: str, at: _dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """One scan and one write split the tagged rows into loaded and rejected; the loaded part becomes
    table ``name`` as written, the rejected part is turned into reject records appended to the reject log.
    Returns the table and the reject records (read from the written rejected rows)."""
    outcome = F.when(F.col(REJECT_COLUMN).isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    location = write_outcomes(tagged.select(*columns, REJECT_COLUMN, REJECT_MESSAGE), outcome, name)
    loaded_schema = T.StructType([tagged.schema[c] for c in columns])
    table = publish_outcome(spark, name, location, "loaded", loaded_schema)
    rejected = read_outcome(spark, location, "rejected", T.StructType([tagged.schema[REJECT_COLUMN], tagged.schema[REJECT_MESSAGE]]))
    rejects = reject_records(rejected, package, task, at)
    append_table(rejects, _reject_log(spark))
    return table, rejects


def ods_sales_rejects(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Reject records of the sales load (the load runs, and appends them to the technical reject log)."""
    return _sales_load(spark, folder, at)[1]


def load_ods_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the ODS customers table with the distinct customers of the staged sales lines."""
    rows = ods_customer_rows(read_input(spark, folder, "sales_feed"), read_input(spark, folder, "geography_feed"))
    return reload_table(rows, "ods_customers")


def load_ods_employees(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Replace the ODS employees table from the staged workbook rows; append rejects to the log."""
    return _employee_load(spark, folder, at)[0]


def _employee_load(spark: SparkSession, folder: str, at: _dt.datetime | None) -> tuple[DataFrame, DataFrame]:
    staged = staged_employee_sheet(read_input(spark, folder, "employee_sheet"))
    tagged = tag_employees(staged, read_input(spark, folder, "geography_feed"))
    # Widths are checked on loaded rows only; a failed check fails the one write, so nothing is published.
    widths = F.when(F.col(REJECT_COLUMN).isNull(), overflow_column(EMPLOYEE_WIDTHS))
    checked = tagged.filter(fail_if(widths.isNotNull(), F.concat(F.lit("value wider than allowed in column "), widths)))
    return _publish_with_rejects(
        spark, checked, "ods_employees", ODS_EMPLOYEE_COLUMNS, EMPLOYEE_PACKAGE, EMPLOYEE_TASK, run_time(at)
    )


def ods_employee_rejects(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Reject records of the employee load (the load runs, and appends them to the technical reject log)."""
    return _employee_load(spark, folder, at)[1]


def technical_rejects_log(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Run the employee load and then the sales load, which append their rejects to the shared log, and return what
    this run appended. Rows of earlier runs stay in the log."""
    at = run_time(at)
    employees = _employee_load(spark, folder, at)[1]
    return employees.unionByName(_sales_load(spark, folder, at)[1])

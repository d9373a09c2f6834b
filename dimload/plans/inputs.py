"""Landing-area layout shared by the jobs: one Parquet table per source under a folder."""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

# Staged sales file columns, in file order.
SALES_COLUMNS = [
    "OrderNumber", "OrderDate", "ShipDate", "EmployeeIdentifier", "EmployeeFirstName", "EmployeeLastName",
    "CustomerAccountNumber", "CustomerFirstName", "CustomerLastName", "CustomerAddr", "CustomerCity",
    "CustomerCountry", "SubTotal", "TotalCost", "TaxAmount", "FreightAmount",
]
# Sales lines as landed: the file columns plus the file and line they came from.
SALES_LINE_COLUMNS = [*SALES_COLUMNS, "file_name", "line_no"]
GEOGRAPHY_COLUMNS = ["CountryCode", "CountryName", "Continent"]
# Columns of the employee sheet of the HR workbooks, in sheet order.
EMPLOYEE_SHEET_COLUMNS = [
    "EmployeeID", "FirstName", "LastName", "AddressLine", "City", "CountryCode", "BirthDate", "Salary",
]
EMPLOYEE_SHEET = "Employees$"

CUSTOMER_ATTRS = ["FirstName", "LastName", "Address", "City", "Country", "Continent"]
EMPLOYEE_ATTRS = ["FirstName", "LastName", "Email", "BirthDate", "Salary", "AddressLine", "City", "Country"]


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Source table ``name`` of the landing folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def run_time(at: _dt.datetime | None) -> _dt.datetime:
    """The given run time, or the current time on the clock of the session's time zone."""
    if at is not None:
        return at
    zone = ZoneInfo(SparkSession.active().conf.get("spark.sql.session.timeZone"))
    return _dt.datetime.now(zone).replace(tzinfo=None)

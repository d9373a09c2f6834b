"""Reports over the operational loads: revenue by continent and year, revenue per customer, customer
conflicts and reject counts.

Order rows are summed per account (or account and year) before any join, so the partial
aggregation collapses heavily skewed accounts on the map side and only one row per account meets
the customer table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimload.plans.inputs import CUSTOMER_ATTRS, read_input, run_time
from dimload.operators.transforms import REJECT_COLUMN, convert_or_reject
from dimload.plans.ods import (
    ODS_SALES_COLUMNS,
    employee_reject_rows,
    ods_customer_rows,
    ods_sales_rows,
    sales_checks,
    sales_reject_rows,
    staged_employee_sheet,
)

MONEY = "decimal(20,4)"


def revenue_by_continent_year_rows(sales: DataFrame, geography: DataFrame, customer_lines: DataFrame | None = None) -> DataFrame:
    """Valid orders and revenue per customer continent and order year.

    An account's continent is the least of its customer rows (NULL account matches the NULL account's
    rows). Fails if the customer load fails (unknown country, over-long value). ``customer_lines`` is the
    same sales input read for the customer side when it should be read differently (default ``sales``).
    """
    orders = ods_sales_rows(sales)
    customers = ods_customer_rows(sales if customer_lines is None else customer_lines, geography)
    continent = customers.groupBy("CustomerAccountNumber").agg(
        F.min("Continent").alias("Continent")
    ).withColumnRenamed("CustomerAccountNumber", "_acct")
    per_account = orders.groupBy("CustomerAccountNumber", F.year("OrderDate").alias("order_year")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TotalCost").alias("_rev")
    )
    joined = per_account.join(continent, per_account["CustomerAccountNumber"].eqNullSafe(continent["_acct"]), "left")
    return joined.groupBy("Continent", "order_year").agg(
        F.sum("_n").cast("bigint").alias("order_count"), F.sum("_rev").cast(MONEY).alias("revenue")
    )


def revenue_by_continent_year(spark: SparkSession, folder: str) -> DataFrame:
    """Valid revenue and orders per customer continent and order year."""
    sales = read_input(spark, folder, "sales_feed")
    lines = read_input(spark, folder, "sales_feed")
    return revenue_by_continent_year_rows(sales, read_input(spark, folder, "geography_feed"), lines)


def revenue_by_customer_rows(sales: DataFrame) -> DataFrame:
    """Orders, revenue and first and last order per account (NULL account is one group)."""
    return ods_sales_rows(sales).groupBy("CustomerAccountNumber").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("TotalCost").cast(MONEY).alias("revenue"),
        F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order"),
    )


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and first and last order day per customer account."""
    return revenue_by_customer_rows(read_input(spark, folder, "sales_feed"))


def conflicts(customers: DataFrame, key: str = "CustomerAccountNumber", columns=tuple(CUSTOMER_ATTRS)) -> DataFrame:
    """Keys with several rows: ``variant_count`` and the sorted names of the columns whose values
    differ (NULL a value of its own). Uses only algebraic aggregates: a column differs when its
    least and greatest values differ, or when some but not all of its values are NULL."""
    aggs = [F.count(F.lit(1)).alias("variant_count")]
    for c in columns:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_nn_{c}")]
    per_key = customers.groupBy(key).agg(*aggs).filter(F.col("variant_count") > 1)
    flags = []
    for c in sorted(columns):
        differs = (F.col(f"_lo_{c}") != F.col(f"_hi_{c}")) | (
            (F.col(f"_nn_{c}") > 0) & (F.col(f"_nn_{c}") < F.col("variant_count"))
        )
        flags.append(F.when(F.coalesce(differs, F.lit(False)), F.lit(c)))
    return per_key.select(key, F.col("variant_count").cast("bigint"), F.array_compact(F.array(*flags)).alias("differing"))


def customer_conflicts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that reach the ODS customer table with several differing rows, and what differs."""
    customers = ods_customer_rows(read_input(spark, folder, "sales_feed"), read_input(spark, folder, "geography_feed"))
    return conflicts(customers)


def reject_counts(log: DataFrame) -> DataFrame:
    """Rejected rows and distinct messages per package and column."""
    return log.groupBy("Error_Package", "Error_Column").agg(
        F.count(F.lit(1)).alias("reject_count"), F.count_distinct("Error_Message").alias("distinct_values")
    )


def reject_summary(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """Reject counts of one run of the employee and sales loads."""
    at = run_time(at)
    sheet = staged_employee_sheet(read_input(spark, folder, "employee_sheet"))
    employees = employee_reject_rows(sheet, read_input(spark, folder, "geography_feed"), at)
    return reject_counts(employees.unionByName(sales_reject_rows(read_input(spark, folder, "sales_feed"), at)))


def rejects_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected sales lines per file and failed column (first failure per line, copies counted), so a
    shop can be sent back the lines it has to correct. One aggregation over the checked lines."""
    lines = read_input(spark, folder, "sales_feed").select(*ODS_SALES_COLUMNS, "file_name")
    tagged = convert_or_reject(lines, sales_checks())
    return tagged.filter(F.col(REJECT_COLUMN).isNotNull()).groupBy("file_name", F.col(REJECT_COLUMN).alias("Error_Column")).agg(
        F.count(F.lit(1)).alias("reject_count")
    )

"""Jobs over staged sales lines and extracts: ordering, routing, strict typing and width checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimload.functions import file_date, parse_date
from dimload.operators.transforms import conditional_split, convert_types, enforce_widths, merge_sorted, sort_rows
from dimload.plans.inputs import EMPLOYEE_SHEET_COLUMNS, read_input
from dimload.plans.ods import staged_employee_sheet

LATE_AFTER_DAYS = 2
SHEET_WIDTHS = {"EmployeeID": 10, "FirstName": 50, "LastName": 50, "AddressLine": 50, "City": 50, "CountryCode": 2}


def sales_lines_in_file_order(spark: SparkSession, folder: str) -> DataFrame:
    """All sales lines ordered by file name (code point) then line number."""
    return sort_rows(read_input(spark, folder, "sales_feed"), ["file_name", "line_no"])


def merge_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Correction-file lines and regular lines merged into one order on (OrderNumber, file, line)."""
    sales = read_input(spark, folder, "sales_feed")
    is_correction = F.col("file_name").endswith("_corrections.csv")
    keys = [F.col("OrderNumber").asc_nulls_first(), "file_name", "line_no"]
    return merge_sorted([sales.filter(is_correction), sales.filter(~is_correction)], keys)


def route_sales_lines(sales: DataFrame) -> DataFrame:
    """Tag each line 'correction' (from a corrections file), 'late' (a valid order date more than two
    days before the file's date) or 'regular'."""
    late = parse_date("OrderDate") < F.date_sub(file_date("file_name"), LATE_AFTER_DAYS)
    return conditional_split(
        sales, [("correction", F.col("file_name").endswith("_corrections.csv")), ("late", late)], "regular"
    )


def conditional_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line with the name of the output it is routed to."""
    return route_sales_lines(read_input(spark, folder, "sales_feed"))


def convert_types_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Employee extracts widened to warehouse types; any value that does not convert fails the job."""
    batches = read_input(spark, folder, "employee_batches")
    return convert_types(
        batches, {"Salary": "decimal(19,4)", "BirthDate": "timestamp_ntz", "batch_date": "timestamp_ntz"}, "fail"
    )


def enforce_widths_redirect(spark: SparkSession, folder: str) -> DataFrame:
    """Employee sheet rows with the first over-wide column named in ``overflow_column`` (NULL when all
    fit); rows are redirected, never truncated."""
    rows = staged_employee_sheet(read_input(spark, folder, "employee_sheet")).select(*EMPLOYEE_SHEET_COLUMNS)
    return enforce_widths(rows, SHEET_WIDTHS, "redirect")


def late_lines_by_shop_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monitoring of the sales feed: per sending shop (``sNN`` in the file name) and file month, the
    lines received, the lines routed as corrections, and the late lines (a valid order date more than
    two days before the file's date), with the late share of the non-correction lines.

    The routing is the conditional split of the staging layer; the counts are one aggregation.
    """
    routed = route_sales_lines(read_input(spark, folder, "sales_feed"))
    shop = F.regexp_extract("file_name", r"_(s[0-9]+)_", 1)
    month = F.date_trunc("month", file_date("file_name")).cast("date")
    counts = routed.groupBy(shop.alias("shop"), month.alias("file_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("output_name") == "correction").alias("correction_lines"),
        F.count_if(F.col("output_name") == "late").alias("late_lines"),
    )
    share = F.when(
        F.col("lines") > F.col("correction_lines"),
        F.col("late_lines") / (F.col("lines") - F.col("correction_lines")),
    )
    return counts.withColumn("late_share", share.cast("double"))


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Sales files delivered more than once: per file, the distinct lines and the extra copies
    received (every line of a re-delivered file arrives again, unchanged)."""
    lines = read_input(spark, folder, "sales_feed")
    per_line = lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("distinct_lines"), (F.sum("_copies") - F.count(F.lit(1))).alias("extra_copies")
    )
    return per_file.filter(F.col("extra_copies") > 0)

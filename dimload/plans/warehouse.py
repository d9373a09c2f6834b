"""Warehouse loads: customer and employee dimensions from periodic extracts, the sales fact, and
the keyed maintenance steps they are built from.

Dimension jobs replay every extract in one pass (see :mod:`dimload.operators.dimensions`), which
gives the table that applying the extracts one by one in date order leaves, and publish it as the
next state of the dimension. :func:`apply_extract` is the daily, one-extract form.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimload.functions import file_date
from dimload.operators.dimensions import (
    as_of_view,
    assign_surrogate_keys,
    load_fact,
    merge_by_key,
    resolve_rows,
    scd0,
    scd0_replay,
    scd1,
    scd1_replay,
    scd2,
    scd2_replay,
    update_by_key,
)
from dimload.operators.lookups import changed_rows, flag_known
from dimload.operators.quality import reconcile
from dimload.operators.transforms import convert_or_reject, good_rows
from dimload.plans.inputs import CUSTOMER_ATTRS, EMPLOYEE_ATTRS, read_input
from dimload.plans.ods import ODS_SALES_COLUMNS, load_ods_customers, ods_sales_rows, sales_checks
from dimload.sources.tables import append_table, create_empty, reload_table

CUSTOMER_KEY, EMPLOYEE_KEY = ["CustomerAccountNumber"], ["EmployeeID"]
DIM_EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("EmployeeKey", T.LongType()),
        T.StructField("EmployeeID", T.StringType()),
        T.StructField("FirstName", T.StringType()),
        T.StructField("LastName", T.StringType()),
        T.StructField("Email", T.StringType()),
        T.StructField("BirthDate", T.DateType()),
        T.StructField("Salary", T.IntegerType()),
        T.StructField("AddressLine", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)
AS_OF_DAY = _dt.date(2022, 6, 30)


# ----------------------------------------------------------------------------- compositions


def customer_dimension(batches: DataFrame) -> DataFrame:
    """Type 1 customer dimension after every extract."""
    return scd1_replay(batches, CUSTOMER_KEY, CUSTOMER_ATTRS, "CustomerKey")


def employee_dimension(batches: DataFrame, scd_type: int = 2, compare: str = "current") -> DataFrame:
    """Employee dimension of type 0, 1 or 2 after every extract."""
    if scd_type == 0:
        return scd0_replay(batches, EMPLOYEE_KEY, EMPLOYEE_ATTRS, "EmployeeKey")
    if scd_type == 1:
        return scd1_replay(batches, EMPLOYEE_KEY, EMPLOYEE_ATTRS, "EmployeeKey")
    return scd2_replay(batches, EMPLOYEE_KEY, EMPLOYEE_ATTRS, "EmployeeKey", compare=compare)


def apply_extract(
    dim: DataFrame, extract: DataFrame, key: list[str], tracked: list[str], key_col: str, scd_type: int,
    as_of: _dt.date | None = None, compare: str = "current",
) -> DataFrame:
    """Next state of a dimension after one extract (resolved to one row per key first)."""
    batch = resolve_rows(extract, key, tracked).drop("extracted_at")
    if scd_type == 0:
        return scd0(dim, batch, key, tracked, key_col)
    if scd_type == 1:
        return scd1(dim, batch, key, tracked, key_col)
    if as_of is None:
        raise ValueError("a type 2 load needs as_of")
    return scd2(dim, batch, key, tracked, key_col, as_of, compare)


def fact_rows(sales: DataFrame, customers: DataFrame, employees: DataFrame, carry=()) -> DataFrame:
    """Passing ODS sales rows with customer and employee surrogate keys (-1 when unknown)."""
    return load_fact(ods_sales_rows(sales), customers, employees, carry=carry)


# ----------------------------------------------------------------------------- jobs


def dim_customer_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the type 1 customer dimension built from every customer extract."""
    return reload_table(customer_dimension(read_input(spark, folder, "customer_batches")), "dim_customer")


def dim_employee_scd0(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the type 0 employee dimension: each employee as first seen, never updated."""
    return reload_table(employee_dimension(read_input(spark, folder, "employee_batches"), 0), "dim_employee")


def dim_employee_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the type 1 employee dimension: each employee as last seen, keys kept."""
    return reload_table(employee_dimension(read_input(spark, folder, "employee_batches"), 1), "dim_employee")


def dim_employee_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the type 2 employee dimension: every version with its validity dates."""
    return reload_table(employee_dimension(read_input(spark, folder, "employee_batches"), 2), "dim_employee_scd2")


def dim_employee_scd2_history_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 where a row is a change only if it equals none of the key's versions."""
    dim = employee_dimension(read_input(spark, folder, "employee_batches"), 2, compare="history")
    return reload_table(dim, "dim_employee_scd2")


def employee_dimension_as_of(spark: SparkSession, folder: str, day: _dt.date = AS_OF_DAY) -> DataFrame:
    """Each employee's type 2 version valid on ``day``."""
    versions = employee_dimension(read_input(spark, folder, "employee_batches"), 2)
    return as_of_view(versions, EMPLOYEE_KEY, day).select(*EMPLOYEE_KEY, *EMPLOYEE_ATTRS, "StartDate")


def load_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both dimensions, then the sales fact keyed against what was published."""
    customers = dim_customer_scd1(spark, folder)
    employees = dim_employee_scd2(spark, folder)
    facts = fact_rows(read_input(spark, folder, "sales_feed"), customers, employees)
    return reload_table(facts, "fact_sales")


def fact_unknown_members(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose customer or employee was not found in the dimensions."""
    facts = load_fact_sales(spark, folder)
    totals = facts.agg(
        F.count_if(F.col("CustomerKey") == -1).alias("c"),
        F.count_if(F.col("EmployeeKey") == -1).alias("e"),
        F.count(F.lit(1)).alias("n"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("customer").alias("dimension"), F.col("c").alias("unknown_count"), F.col("n").alias("fact_rows")),
                F.struct(F.lit("employee").alias("dimension"), F.col("e").alias("unknown_count"), F.col("n").alias("fact_rows")),
            )
        )
    )


def sales_by_employee_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per country of the selling employee's version on the order day, and order year.

    Orders are first summed per employee and day (map-side, so hot sellers collapse early); only
    those sums meet the dimension versions in the date-range join.
    """
    orders = ods_sales_rows(read_input(spark, folder, "sales_feed"))
    versions = employee_dimension(read_input(spark, folder, "employee_batches"), 2)
    per_day = orders.groupBy("EmployeeIdentifier", F.to_date("OrderDate").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TotalCost").alias("_rev")
    )
    v = versions.select(F.col("EmployeeID").alias("_id"), "StartDate", "EndDate", F.col("Country").alias("_country"))
    cond = (
        (per_day["EmployeeIdentifier"] == v["_id"]) & (v["StartDate"] <= per_day["_day"])
        & (v["EndDate"].isNull() | (per_day["_day"] <= v["EndDate"]))
    )
    matched = per_day.join(v, cond, "left")
    country = F.when(F.col("_id").isNull(), F.lit("Unknown")).otherwise(F.col("_country"))
    return matched.groupBy(country.alias("Country"), F.year("_day").alias("order_year")).agg(
        F.sum("_n").cast("bigint").alias("order_count"), F.sum("_rev").cast("decimal(20,4)").alias("revenue")
    )


def lookup_split_members(spark: SparkSession, folder: str) -> DataFrame:
    """Latest customer extract, each row flagged as known (its account is in an earlier extract) or new."""
    batches = read_input(spark, folder, "customer_batches")
    latest = batches.agg(F.max("batch_date")).first()[0]
    current = batches.filter(F.col("batch_date") == F.lit(latest))
    earlier = batches.filter(F.col("batch_date") < F.lit(latest))
    return flag_known(current, earlier, "CustomerAccountNumber")


def changed_members(spark: SparkSession, folder: str) -> DataFrame:
    """Employees of the latest extract whose key is in the previous one but whose values match none
    of its rows there."""
    batches = read_input(spark, folder, "employee_batches")
    days = [r[0] for r in batches.select("batch_date").distinct().orderBy(F.col("batch_date").desc()).limit(2).collect()]
    if len(days) < 2:
        return batches.select(*EMPLOYEE_KEY, *EMPLOYEE_ATTRS).limit(0)
    current = batches.filter(F.col("batch_date") == F.lit(days[0]))
    previous = batches.filter(F.col("batch_date") == F.lit(days[1]))
    return changed_rows(current, previous, EMPLOYEE_KEY, EMPLOYEE_ATTRS)


def update_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raise salaries of the earliest extract from the latest one: where a change row exists and the
    target salary is less than the change's, set Salary, AddressLine and City."""
    batches = read_input(spark, folder, "employee_batches")
    bounds = batches.agg(F.min("batch_date"), F.max("batch_date")).first()
    target = batches.filter(F.col("batch_date") == F.lit(bounds[0]))
    latest = batches.filter(F.col("batch_date") == F.lit(bounds[1]))
    others = [c for c in batches.columns if c not in ("EmployeeID", "extracted_at")]
    changes = resolve_rows(latest, EMPLOYEE_KEY, others)
    return update_by_key(
        target, changes, EMPLOYEE_KEY, ["Salary", "AddressLine", "City"], where=lambda new: F.col("Salary") < new("Salary")
    )


def assign_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys 1..n for the distinct customer accounts of the sales lines (NULL excluded)."""
    members = read_input(spark, folder, "sales_feed").select("CustomerAccountNumber").dropna().distinct()
    return assign_surrogate_keys(members, ["CustomerAccountNumber"], "CustomerKey", start=0)


def append_with_column_map(spark: SparkSession, folder: str) -> DataFrame:
    """Append employee extract rows to an empty DimEmployee through a by-name column mapping;
    EmployeeKey stays unmapped (NULL)."""
    create_empty(spark, "dim_employee_appended", DIM_EMPLOYEE_SCHEMA)
    mapping = {c: c for c in DIM_EMPLOYEE_SCHEMA.fieldNames() if c != "EmployeeKey"}
    return append_table(read_input(spark, folder, "employee_batches"), "dim_employee_appended", mapping)


def sales_upserts(sales: DataFrame) -> DataFrame:
    """ODS sales table after merging every sales file by order number, in file-date then file-name
    order; within a file the highest line wins; failing rows never change the table.

    The per-file merges are replayed as one keyed reduction: the passing row with the greatest
    (file date, file name, line) per order is exactly the row the last merge left.
    """
    lines = sales.select(*ODS_SALES_COLUMNS, "file_name", "line_no")
    passing = good_rows(convert_or_reject(lines, sales_checks())).withColumn("_file_day", file_date("file_name"))
    empty = passing.select(*ODS_SALES_COLUMNS).limit(0)
    return merge_by_key(empty, passing, ["OrderNumber"], ["_file_day", "file_name", "line_no"])


def upsert_ods_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ODS sales table keyed by order number after all sales files are merged."""
    return reload_table(sales_upserts(read_input(spark, folder, "sales_feed")), "ods_sales_by_order")


def merge_sales_file(table: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Merge one sales file into the keyed ODS sales table (the daily form of :func:`sales_upserts`)."""
    lines = file_lines.select(*ODS_SALES_COLUMNS, "line_no")
    passing = good_rows(convert_or_reject(lines, sales_checks()))
    return merge_by_key(table, passing, ["OrderNumber"], ["line_no"])


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """A daily warehouse run: the dimensions as they stood after the earlier extracts take the newest
    customer extract as type 1 and the newest employee extract as type 2 (as of its day), then the
    sales fact is keyed against the new dimensions. Returns the rows of each published table."""
    customers = read_input(spark, folder, "customer_batches")
    employees = read_input(spark, folder, "employee_batches")
    c_day = customers.agg(F.max("batch_date")).first()[0]
    e_day = employees.agg(F.max("batch_date")).first()[0]
    before_c = reload_table(customer_dimension(customers.filter(F.col("batch_date") < F.lit(c_day))), "dim_customer")
    before_e = reload_table(employee_dimension(employees.filter(F.col("batch_date") < F.lit(e_day))), "dim_employee_scd2")
    dim_c = reload_table(
        apply_extract(before_c, customers.filter(F.col("batch_date") == F.lit(c_day)), CUSTOMER_KEY, CUSTOMER_ATTRS, "CustomerKey", 1),
        "dim_customer",
    )
    dim_e = reload_table(
        apply_extract(before_e, employees.filter(F.col("batch_date") == F.lit(e_day)), EMPLOYEE_KEY, EMPLOYEE_ATTRS, "EmployeeKey", 2, as_of=e_day),
        "dim_employee_scd2",
    )
    facts = reload_table(fact_rows(read_input(spark, folder, "sales_feed"), dim_c, dim_e), "fact_sales")
    counts = [
        t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, t in (("dim_customer", dim_c), ("dim_employee_scd2", dim_e), ("fact_sales", facts))
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def employee_salary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per employee, from the type 2 dimension: the number of versions, the salary of the first and of
    the current version, and how many versions changed the salary. One window per employee over its
    versions (at most one per extract), then one aggregation."""
    return salary_history(employee_dimension(read_input(spark, folder, "employee_batches"), 2))


def salary_history(versions: DataFrame) -> DataFrame:
    """Versions, first and current salary, and salary changes per employee of a type 2 dimension."""
    ordered = Window.partitionBy("EmployeeID").orderBy("StartDate")
    marked = versions.withColumn(
        "_raise", F.coalesce(~F.col("Salary").eqNullSafe(F.lag("Salary").over(ordered)), F.lit(False))
        & F.lag("StartDate").over(ordered).isNotNull()
    )
    return marked.groupBy("EmployeeID").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("Salary", "StartDate").alias("first_salary"),
        F.max_by("Salary", "StartDate").alias("current_salary"),
        F.count_if("_raise").alias("salary_changes"),
    )


def dim_customer_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a type 2 customer dimension: every address, name and country version of each account
    with its validity dates, so facts can be keyed by the version valid on the order day."""
    batches = read_input(spark, folder, "customer_batches")
    return reload_table(scd2_replay(batches, CUSTOMER_KEY, CUSTOMER_ATTRS, "CustomerKey"), "dim_customer_scd2")


def reconcile_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Load the operational customer table and the customer dimension, and report for each account whether they agree."""
    store, dimension = load_ods_customers(spark, folder), dim_customer_scd1(spark, folder)
    return reconcile(store, dimension, "CustomerAccountNumber", CUSTOMER_ATTRS, ("store", "dimension"))

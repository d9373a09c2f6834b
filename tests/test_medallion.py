"""Medallion layers: sketch accuracy, gold surrogate keys, expectation counts recorded while writing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from table_rows import data_dir
from dimload.operators.dimensions import init_dimension
from dimload.plans import medallion
from dimload.plans.inputs import read_input
from dimload.plans.sql import reference_sql


def test_approx_distinct_within_five_percent(spark, duck):
    exact = {r[0]: r[2] for r in duck.execute(reference_sql("quality_metrics")).fetchall()}
    for r in medallion.approx_quality_metrics(spark, data_dir()).collect():
        assert abs(r.approx_distinct_count - exact[r.table_name]) <= 0.05 * exact[r.table_name]


def test_gold_keys_distinct_and_independent_of_partitioning(spark):
    rows = read_input(spark, data_dir(), "customer_batches")
    at = dt.datetime(2025, 1, 1)
    a = init_dimension(rows, at)
    b = init_dimension(rows.repartition(5).unionByName(rows.limit(0)), at)
    assert a.select("surrogate_key").distinct().count() == rows.count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    one = a.filter(F.col("is_current") & F.col("effective_end_date").isNull()).count()
    assert one == rows.count()


def test_silver_expectations_are_logged(spark, duck):
    silver = medallion.silver_mapped_table(spark, data_dir())
    logged = {r.rule: (r.passed, r.failed) for r in medallion.expectations_of(spark, "silver_sales").collect()}
    total = silver.count()
    dates = silver.filter(F.col("order_date").isNotNull()).count()
    amounts = silver.filter(F.col("sub_total").isNotNull()).count()
    assert logged["order_date_is_timestamp"] == (dates, total - dates)
    assert logged["sub_total_is_numeric"] == (amounts, total - amounts)


def test_medallion_run_counts_every_layer(spark, duck):
    metrics = {r.table_name: r for r in medallion.load_medallion(spark, data_dir()).collect()}
    sales = duck.execute("SELECT count(*) FROM sales_feed").fetchone()[0]
    customers = duck.execute("SELECT count(*) FROM customer_batches").fetchone()[0]
    assert metrics["bronze_sales"].row_count == sales
    assert metrics["silver_sales"].row_count == sales
    assert metrics["gold_sales"].row_count == sales
    assert metrics["gold_dim_customer"].row_count == customers
    assert metrics["gold_dim_customer"].distinct_count == customers


def test_metrics_table_is_published(spark):
    out = sorted(map(tuple, medallion.quality_metrics(spark, data_dir()).collect()))
    assert sorted(map(tuple, spark.table("quality_metrics").collect())) == out
    assert [r[0] for r in out] == sorted(medallion.SOURCE_TABLES)

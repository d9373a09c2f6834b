"""Slowly changing dimensions, surrogate keys and keyed updates.

The replayed dimensions are compared with the incremental operators applied batch by batch, which is
the brute-force definition of "apply every extract in date order".
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from table_rows import data_dir
from dimload.operators import dimensions as D
from dimload.plans.inputs import EMPLOYEE_ATTRS, read_input

KEY = ["EmployeeID"]
SCHEMA = "batch_date date, EmployeeID string, City string, Salary int, extracted_at timestamp_ntz"
TRACKED = ["City", "Salary"]


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _ts(day: dt.date, hour: int = 9) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


D1, D2, D3 = dt.date(2020, 1, 1), dt.date(2020, 7, 1), dt.date(2021, 1, 1)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _iterate(spark, batches, scd_type, compare="current"):
    """Apply the incremental operator extract by extract, in date order."""
    days = sorted(r[0] for r in batches.select("batch_date").distinct().collect())
    tracked = [c for c in batches.columns if c not in ("batch_date", "EmployeeID", "extracted_at")]
    if scd_type == 2:
        dim = spark.createDataFrame(
            [], "EmployeeKey bigint, EmployeeID string, "
            + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batches.schema.fields if f.name in tracked)
            + ", CurrentFlag int, StartDate date, EndDate date",
        )
    else:
        dim = spark.createDataFrame(
            [], "EmployeeKey bigint, EmployeeID string, "
            + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batches.schema.fields if f.name in tracked),
        )
    for day in days:
        batch = D.resolve_rows(batches.filter(F.col("batch_date") == F.lit(day)), KEY, tracked).drop("extracted_at")
        if scd_type == 0:
            dim = D.scd0(dim, batch, KEY, tracked, "EmployeeKey")
        elif scd_type == 1:
            dim = D.scd1(dim, batch, KEY, tracked, "EmployeeKey")
        else:
            dim = D.scd2(dim, batch, KEY, tracked, "EmployeeKey", day, compare)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    return dim


def test_a_b_a_gives_three_versions_and_two_with_history(spark):
    b = _batch(spark, [(D1, "E1", "A", 1, _ts(D1)), (D2, "E1", "B", 1, _ts(D2)), (D3, "E1", "A", 1, _ts(D3))])
    cur = D.scd2_replay(b, KEY, TRACKED, "EmployeeKey")
    assert _rows(cur, ["City", "CurrentFlag", "StartDate", "EndDate"]) == [
        ("A", 0, D1, D2 - dt.timedelta(days=1)),
        ("A", 1, D3, None),
        ("B", 0, D2, D3 - dt.timedelta(days=1)),
    ]
    hist = D.scd2_replay(b, KEY, TRACKED, "EmployeeKey", compare="history")
    assert _rows(hist, ["City", "CurrentFlag", "StartDate", "EndDate"]) == [
        ("A", 0, D1, D2 - dt.timedelta(days=1)),
        ("B", 1, D2, None),
    ]


def test_unchanged_null_attribute_adds_no_version(spark):
    b = _batch(spark, [(D1, "E1", None, 5, _ts(D1)), (D2, "E1", None, 5, _ts(D2))])
    assert D.scd2_replay(b, KEY, TRACKED, "EmployeeKey").count() == 1


def test_missing_member_stays_current(spark):
    b = _batch(spark, [(D1, "E1", "A", 1, _ts(D1)), (D1, "E2", "X", 1, _ts(D1)), (D2, "E2", "Y", 1, _ts(D2))])
    dim = D.scd2_replay(b, KEY, TRACKED, "EmployeeKey")
    current = {r.EmployeeID: r.City for r in dim.filter("CurrentFlag = 1").collect()}
    assert current == {"E1": "A", "E2": "Y"}


def test_copies_count_once_and_latest_extract_wins(spark):
    b = _batch(
        spark,
        [(D1, "E1", "A", 1, _ts(D1)), (D1, "E1", "A", 1, _ts(D1)), (D1, "E1", "B", 2, _ts(D1, 15))],
    )
    dim = D.scd1_replay(b, KEY, TRACKED, "EmployeeKey")
    assert _rows(dim, ["EmployeeKey", "City", "Salary"]) == [(1, "B", 2)]


def test_conflicting_rows_at_latest_time_fail(spark):
    b = _batch(spark, [(D1, "E1", "A", 1, _ts(D1)), (D1, "E1", "B", 1, _ts(D1))])
    with pytest.raises(Exception, match="conflicting rows"):
        D.scd1_replay(b, KEY, TRACKED, "EmployeeKey").collect()


def test_second_change_on_one_day_replaces_in_place(spark):
    dim = spark.createDataFrame(
        [(1, "E1", "A", 1, 1, D1, None)],
        "EmployeeKey bigint, EmployeeID string, City string, Salary int, CurrentFlag int, StartDate date, EndDate date",
    )
    once = D.scd2(dim, spark.createDataFrame([("E1", "B", 1)], "EmployeeID string, City string, Salary int"), KEY, TRACKED, "EmployeeKey", D2)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = D.scd2(once, spark.createDataFrame([("E1", "C", 1)], "EmployeeID string, City string, Salary int"), KEY, TRACKED, "EmployeeKey", D2)
    assert _rows(twice, ["City", "CurrentFlag", "StartDate", "EndDate"]) == [
        ("A", 0, D1, D2 - dt.timedelta(days=1)),
        ("C", 1, D2, None),
    ]
    with pytest.raises(ValueError):
        D.scd2(twice, spark.createDataFrame([("E1", "D", 1)], "EmployeeID string, City string, Salary int"), KEY, TRACKED, "EmployeeKey", D1)


def test_empty_batch_and_empty_dimension(spark):
    dim = spark.createDataFrame([(1, "E1", "A", 1)], "EmployeeKey bigint, EmployeeID string, City string, Salary int")
    empty = spark.createDataFrame([], "EmployeeID string, City string, Salary int")
    assert _rows(D.scd1(dim, empty, KEY, TRACKED, "EmployeeKey"), dim.columns) == _rows(dim, dim.columns)
    batch = spark.createDataFrame([("E1", "A", 1), ("E2", "B", 2)], "EmployeeID string, City string, Salary int")
    fresh = D.scd1(dim.limit(0), batch, KEY, TRACKED, "EmployeeKey")
    assert sorted(r.EmployeeKey for r in fresh.collect()) == [1, 2]


@pytest.mark.parametrize("scd_type,compare", [(0, "current"), (1, "current"), (2, "current"), (2, "history")])
def test_replay_equals_incremental_loads(spark, scd_type, compare):
    batches = read_input(spark, data_dir("sf0.001"), "employee_batches")
    if scd_type == 0:
        replay = D.scd0_replay(batches, KEY, EMPLOYEE_ATTRS, "EmployeeKey")
    elif scd_type == 1:
        replay = D.scd1_replay(batches, KEY, EMPLOYEE_ATTRS, "EmployeeKey")
    else:
        replay = D.scd2_replay(batches, KEY, EMPLOYEE_ATTRS, "EmployeeKey", compare=compare)
    iterated = _iterate(spark, batches, scd_type, compare)
    cols = iterated.columns
    assert _rows(replay.select(cols), cols) == _rows(iterated, cols)


def test_type2_versions_never_overlap(spark):
    dim = D.scd2_replay(read_input(spark, data_dir(), "employee_batches"), KEY, EMPLOYEE_ATTRS, "EmployeeKey")
    per_key = dim.groupBy("EmployeeID").agg(F.sum("CurrentFlag").alias("cur"))
    assert per_key.filter("cur != 1").count() == 0
    a, b = dim.alias("a"), dim.alias("b")
    overlap = a.join(
        b,
        (F.col("a.EmployeeID") == F.col("b.EmployeeID")) & (F.col("a.EmployeeKey") != F.col("b.EmployeeKey"))
        & (F.col("a.StartDate") <= F.coalesce(F.col("b.EndDate"), F.lit(dt.date(9999, 12, 31))))
        & (F.col("b.StartDate") <= F.coalesce(F.col("a.EndDate"), F.lit(dt.date(9999, 12, 31)))),
    )
    assert overlap.count() == 0
    assert dim.select("EmployeeKey").distinct().count() == dim.count()


def test_surrogate_keys_are_one_to_n_and_ignore_partitioning(spark):
    members = read_input(spark, data_dir(), "sales_feed").select("CustomerAccountNumber").dropna().distinct()
    a = D.assign_surrogate_keys(members, ["CustomerAccountNumber"], "CustomerKey")
    b = D.assign_surrogate_keys(members.repartition(3), ["CustomerAccountNumber"], "CustomerKey")
    keys = sorted(r.CustomerKey for r in a.collect())
    assert keys == list(range(1, len(keys) + 1))
    assert sorted(a.collect()) == sorted(b.collect())


def test_copies_get_distinct_keys_even_when_one_group_is_hot(spark):
    hot = spark.range(250_000).select(F.lit("same").alias("v"))
    other = spark.createDataFrame([("x",), ("y",), ("x",)], "v string")
    keyed = D.number_rows(hot.unionByName(other), "k", copies=True)
    stats = keyed.agg(F.count("*"), F.countDistinct("k"), F.min("k"), F.max("k")).first()
    assert tuple(stats) == (250_003, 250_003, 1, 250_003)
    assert keyed.filter("v = 'x'").count() == 2


def test_update_by_key_only_where_condition_holds(spark):
    target = spark.createDataFrame(
        [("E1", 10, "a"), ("E1", 10, "a"), ("E2", 50, "b"), ("E3", None, "c")], "EmployeeID string, Salary int, City string"
    )
    changes = spark.createDataFrame([("E1", 20, "A"), ("E2", 40, "B"), ("E3", 99, "C")], "EmployeeID string, Salary int, City string")
    out = D.update_by_key(target, changes, KEY, ["Salary", "City"], where=lambda new: F.col("Salary") < new("Salary"))
    assert _rows(out, ["EmployeeID", "Salary", "City"]) == [("E1", 20, "A"), ("E1", 20, "A"), ("E2", 50, "b"), ("E3", None, "c")]


def test_merge_by_key_replaces_and_is_idempotent(spark):
    table = spark.createDataFrame([("O1", 1), (None, 2)], "OrderNumber string, v int")
    changes = spark.createDataFrame([("O1", 5, 1), ("O1", 6, 2), (None, 7, 1), ("O2", 8, 1)], "OrderNumber string, v int, line int")
    once = D.merge_by_key(table, changes, ["OrderNumber"], ["line"])
    twice = D.merge_by_key(spark.createDataFrame(once.collect(), once.schema), changes, ["OrderNumber"], ["line"])
    expected = [(None, 7), ("O1", 6), ("O2", 8)]
    key = lambda r: (r[0] is not None, r[0] or "")
    assert sorted([tuple(r) for r in once.collect()], key=key) == expected
    assert sorted([tuple(r) for r in twice.collect()], key=key) == expected


def test_daily_run_equals_replay_of_all_extracts(spark):
    from dimload.plans import warehouse

    folder = data_dir("sf0.001")
    counts = {r.table_name: r.row_count for r in warehouse.load_warehouse(spark, folder).collect()}
    customers = spark.table("dim_customer")
    employees = spark.table("dim_employee_scd2")
    full_c = warehouse.customer_dimension(read_input(spark, folder, "customer_batches"))
    full_e = warehouse.employee_dimension(read_input(spark, folder, "employee_batches"))
    assert _rows(customers, customers.columns) == _rows(full_c.select(customers.columns), customers.columns)
    assert _rows(employees, employees.columns) == _rows(full_e.select(employees.columns), employees.columns)
    assert counts["fact_sales"] == spark.table("fact_sales").count()


def test_repeating_the_last_extract_changes_nothing(spark):
    from dimload.plans import warehouse

    batches = read_input(spark, data_dir("sf0.001"), "employee_batches")
    last_day = batches.agg(F.max("batch_date")).first()[0]
    last = batches.filter(F.col("batch_date") == F.lit(last_day))
    for scd_type in (1, 2):
        dim = warehouse.employee_dimension(batches, scd_type)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
        again = warehouse.apply_extract(dim, last, KEY, EMPLOYEE_ATTRS, "EmployeeKey", scd_type, as_of=last_day)
        assert _rows(again, dim.columns) == _rows(dim, dim.columns)


def test_fact_keys_point_at_the_right_members(spark):
    from dimload.plans import warehouse

    folder = data_dir("sf0.001")
    facts = warehouse.load_fact_sales(spark, folder).collect()
    customers = {r.CustomerAccountNumber: r.CustomerKey for r in spark.table("dim_customer").collect()}
    versions = spark.table("dim_employee_scd2").collect()
    for f in facts:
        assert f.CustomerKey == customers.get(f.CustomerAccountNumber, -1)
        day = f.OrderDate.date() if f.OrderDate else None
        match = [
            v for v in versions
            if day and v.EmployeeID == f.EmployeeIdentifier and v.StartDate <= day and (v.EndDate is None or day <= v.EndDate)
        ]
        assert len(match) <= 1
        assert f.EmployeeKey == (match[0].EmployeeKey if match else -1)
        assert f.EmployeeVersionStart == (match[0].StartDate if match else None)


def test_salary_history_keeps_a_null_first_salary(spark):
    from dimload.plans.warehouse import salary_history

    versions = spark.createDataFrame(
        [("E1", None, D1), ("E1", 50, D2), ("E1", 60, D3), ("E2", 40, D1)], "EmployeeID string, Salary int, StartDate date"
    )
    got = {r.EmployeeID: tuple(r)[1:] for r in salary_history(versions).collect()}
    assert got == {"E1": (3, None, 60, 2), "E2": (1, 40, 40, 0)}


def test_customer_type2_versions_cover_each_account_once_per_day(spark):
    from dimload.plans import warehouse

    dim = warehouse.dim_customer_scd2(spark, data_dir("sf0.001"))
    accounts = read_input(spark, data_dir("sf0.001"), "customer_batches").select("CustomerAccountNumber").distinct().count()
    assert dim.filter("CurrentFlag = 1").count() == accounts
    assert dim.select("CustomerKey").distinct().count() == dim.count()
    assert dim.filter(F.col("EndDate").isNotNull() & (F.col("EndDate") < F.col("StartDate"))).count() == 0

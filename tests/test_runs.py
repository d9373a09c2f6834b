"""Loads that come in separate runs: nothing is taken twice, and a failed load changes nothing. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from table_rows import data_dir

from dimload.functions import date_rule, parse_date
from dimload.operators.quality import apply_mapping, reconcile
from dimload.plans import medallion, ods
from dimload.plans.bronze import BronzeTable, order_event_runs
from dimload.sources.files import BadLines, reload_from_files
from dimload.streaming import ingest_evolving, read_batches, read_bronze, take_new_files


def _write(path: str, text: str, encoding: str = "utf-8") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_evolving_stream_takes_any_file_name(spark):
    root = tempfile.mkdtemp(prefix="dimload-names-")
    names = ["a%20b", "a[1]", "{x,y}", "st*r", "with space", "a+b", "what?"]
    for run, some in enumerate((names[:4], names[4:])):
        for i, name in enumerate(some):
            _write(f"{root}/land/{name}.json", f'{{"id": {10 * run + i}, "v": {"1" if run else "2.5"}}}\n')
        schema = ingest_evolving(spark, f"{root}/land/*.json", f"{root}/out", f"{root}/chk", f"{root}/state")
    rows = read_bronze(spark, f"{root}/out", [("id", "long"), ("v", "double"), ("other", "string")])
    assert sorted(r.id for r in rows.collect()) == [0, 1, 2, 3, 10, 11, 12]
    assert schema["v"].dataType.typeName() == "double"
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_interrupted_run_leaves_each_row_once_in_every_layer(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="dimload-layers-")
    table = BronzeTable(spark, "made_up_orders", root)
    line = '{{"order_number": "{0}", "event_type": "paid", "amount": {1}, "event_time": "2024-01-01T10:00:00"}}\n'
    real, stops = medallion.stamp_fact, [1]

    def stop_once(rows, at):
        if at.year == 2024 and stops:
            stops.pop()
            raise RuntimeError("executor lost")
        return real(rows, at)

    monkeypatch.setattr(medallion, "stamp_fact", stop_once)
    for year, names in ((2023, ["a", "b"]), (2024, ["c"]), (2025, [])):
        for name in names:
            _write(f"{root}/land/{name}.json", line.format(name, 1.00005) + line.format(name, 12345678) + '{"order_num\n')
        if year > 2023:  # delivered again: not read
            _write(f"{root}/land/a.json", line.format("again", 1) * 9)
        for _ in range(2):
            try:
                medallion.carry_order_events(spark, f"{root}/land/*.json", f"{root}/land", table, dt.datetime(year, 12, 31))
                break
            except StreamingQueryException:
                assert year == 2024
    assert not stops
    gold = medallion.gold_order_events(spark, table).collect()
    assert sorted((r.file_path, r.load_date.year) for r in gold) == [("a.json", 2023)] * 3 + [("b.json", 2023)] * 3 + [("c.json", 2024)] * 3
    assert sorted(str(r.amount) for r in gold if r.file_path == "c.json") == ["1.0001", "None", "None"]
    runs = [tuple(r) for r in order_event_runs(spark, table).orderBy("run").collect()]
    assert runs == [("2023-12-31", 2, 6, 2, 6), ("2024-12-31", 1, 3, 1, 9), ("2025-12-31", 0, 0, 0, 9)]
    counts = read_batches(spark, table.expectations, medallion.EXPECTATION_LOG_SCHEMA).filter("rule = 'amount_is_numeric'")
    assert [tuple(r) for r in counts.agg(F.sum("passed"), F.sum("failed")).collect()] == [(3, 6)]


def test_failed_refresh_keeps_the_table(spark):
    root = tempfile.mkdtemp(prefix="dimload-lines-")
    _write(f"{root}/good/1.csv", 'a|b\r\né"€|\r\n 1 |2\r\n', "cp1252")

    def read(folder):
        return reload_from_files(spark, f"{root}/{folder}", ["a", "b"], "|", "made_up_lines", "windows-1252", 5, {"least": F.min("a")})

    table, found = read("good")
    assert sorted(tuple(r) for r in table.collect()) == [(" 1 ", "2"), ('é"€', "")]
    assert found == {"rows": 2, "least": " 1 "}
    _write(f"{root}/bad/1.csv", "a|b\r\nx|y\r\n\r\nx\r\n1|2|3\r\n123456|\r\n", "cp1252")
    with pytest.raises(BadLines) as bad:
        read("bad")
    assert bad.value.count == 4
    _write(f"{root}/swapped/1.csv", "b|a\r\nx|y\r\n", "cp1252")
    with pytest.raises(ValueError, match="header"):
        read("swapped")
    assert spark.table("made_up_lines").count() == 2


def test_mapping_of_several_sources(spark):
    one = spark.createDataFrame([("A", "31/12/2020", "7"), ("A", "2020-02-30", "x")], "k string, day string, n string")
    two = spark.createDataFrame([("B", 1.5)], "k string, n double")
    rows = [(1, "one", "k", "t", "key", None, None), (2, "one", "day", "t", "day", "Timestamp", date_rule("day", ["dd/MM/yyyy", "yyyy-MM-dd"])),
            (3, "one", "n", "t", "n", "Integer", "try_cast(n AS INT)"), (4, "two", "k", "t", "key", None, None), (5, "two", "n", "t", "n", None, None)]
    schema = "mapping_id int, source_table string, source_column string, target_table string, target_column string, data_type string, transformation_rule string"
    mappings = spark.createDataFrame(rows, schema)
    got = apply_mapping({"one": one, "two": two}, mappings, "t").drop("_processed_time")
    assert {tuple(r) for r in got.collect()} == {("one", "A", dt.datetime(2020, 12, 31), 7), ("one", "A", None, None), ("two", "B", None, 1)}
    with pytest.raises(ValueError, match="three"):
        apply_mapping({"one": one, "two": two, "three": two}, mappings, "t")
    texts = spark.createDataFrame([("2020-02-29",), ("29/02/2020",), ("2020-2-29",), ("",)], "day string")
    assert [r[0] for r in texts.select(parse_date("day", ["dd/MM/yyyy", "yyyy-MM-dd"])).collect()] == [dt.date(2020, 2, 29)] * 2 + [None] * 2


def test_reject_log_keeps_earlier_runs(spark):
    folder = data_dir("sf0.001")
    before = spark.table(ods.REJECT_LOG).count() if spark.catalog.tableExists(ods.REJECT_LOG) else 0
    runs = [ods.technical_rejects_log(spark, folder, dt.datetime(2025, 1, day)).count() for day in (1, 2)]
    assert runs[0] == runs[1] > 0
    assert spark.table(ods.REJECT_LOG).count() == before + sum(runs)


def test_reconcile_with_null_keys_and_one_sided_keys(spark):
    schema = "k string, b int, a int"
    left = spark.createDataFrame([("1", 1, 1), ("1", 2, 2), ("2", 1, None), ("3", 1, 9), ("3", 9, 1), (None, 1, 1), ("l", None, None)], schema)
    right = spark.createDataFrame([("1", 2, 2), ("2", 5, 5), ("3", 1, 1), (None, 1, 2), ("r", None, None)], schema)
    got = {r.k: (r.status, r.differing) for r in reconcile(left, right, "k", ["b", "a"], ("left", "right")).collect()}
    assert got == {
        "1": ("equal", None), "2": ("different", ["a", "b"]), "3": ("different", []), None: ("different", ["a"]),
        "l": ("only_left", None), "r": ("only_right", None),
    }


def test_files_of_a_run_are_listed_by_few_tasks(spark, tmp_path):
    """The driver hears from every task, so their number must not grow with the files."""
    for i in range(60):
        _write(f"{tmp_path}/land/f{i}.json", "{}\n")
    sizes = []

    def take(session, paths, batch):
        session.sparkContext.setLocalProperty("spark.jobGroup.id", "listing")
        assert session.read.text(paths).count() == 60
        tracker = session.sparkContext.statusTracker()
        sizes.extend(tracker.getStageInfo(s).numTasks for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds)

    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    take_new_files(spark, f"{tmp_path}/land/*.json", f"{tmp_path}/chk", take)
    assert 0 < max(sizes) < 60
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before


def test_listing_files_sends_nothing_to_the_driver(spark, tmp_path):
    """Listing tasks send every file they find to the driver, so a stream over some folders must not have any."""
    for i in range(80):
        _write(f"{tmp_path}/land/{i % 40}/f{i}.json", "{}\n")
    seen = []
    spark.sparkContext.setJobGroup("stream start", "made-up files")
    take_new_files(spark, f"{tmp_path}/land/*", f"{tmp_path}/chk", lambda session, paths, batch: seen.extend(paths))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(set(seen)) == 80
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("stream start")


def test_refresh_does_not_fetch_file_names_one_by_one(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="dimload-many-")
    for i in range(3):
        _write(f"{root}/f{i}.csv", f"a;b\n{i};made up\n")
    monkeypatch.setattr(type(spark.range(1)), "inputFiles", lambda self: pytest.fail("a call for each file"))
    table, found = reload_from_files(spark, root, ["a", "b"], ";", "made_up_files")
    assert found["rows"] == table.count() == 3

"""Column lineage against a depth-first search in plain Python, and bronze streams across restarts."""

from __future__ import annotations

import os
import tempfile
import time

from table_rows import data_dir
from dimload.operators.mappings import trace_lineage
from dimload.plans.inputs import read_input
from dimload.streaming import ingest_evolving, ingest_file_stream, ingest_table_stream, read_bronze
from pyspark.errors import StreamingQueryException
from pyspark.sql import types as T

COLS = [
    "mapping_id", "source_table", "source_file", "source_column", "target_table", "target_column", "data_type",
    "transformation_rule", "validation_name", "transformation_name", "is_derived",
]


def _empty(v) -> bool:
    return v is None or v == ""


def brute_force_paths(rows: list[dict], max_depth: int) -> set[tuple]:
    by_id = {r["mapping_id"]: r for r in rows}
    upstream: dict[int, list[int]] = {}
    for r in rows:
        if _empty(r["source_table"]) or _empty(r["source_column"]):
            continue
        upstream[r["mapping_id"]] = [
            u["mapping_id"] for u in rows
            if not _empty(u["target_table"]) and not _empty(u["target_column"])
            and u["target_table"] == r["source_table"] and u["target_column"] == r["source_column"]
        ]
    out = set()

    def finish(path, cyclic):
        end = by_id[path[-1]]
        rules = [by_id[i]["transformation_rule"] for i in reversed(path) if not _empty(by_id[i]["transformation_rule"])]
        derived = any(bool(by_id[i]["is_derived"]) for i in path)
        out.add((path[0], tuple(path), end["source_table"], end["source_file"], end["source_column"],
                 " | ".join(rules) if rules else None, derived, cyclic))

    def walk(path):
        if len(path) == max_depth:
            finish(path, False)
            return
        ups = upstream.get(path[-1], [])
        if not ups:
            finish(path, False)
        for u in ups:
            if u in path:
                finish(path, True)
            else:
                walk(path + [u])

    for r in rows:
        walk([r["mapping_id"]])
    return out


def _as_set(df) -> set[tuple]:
    return {(r.mapping_id, tuple(r.path), r.origin_table, r.origin_file, r.origin_column, r.rules, r.is_derived, r.cyclic)
            for r in df.collect()}


def test_lineage_small_catalogue_with_branch_cycle_and_depth(spark):
    # Made-up catalogue: a chain, a branch, a two-row cycle and a long chain cut by the depth limit.
    rows = [
        (1, "silver", None, "a", "gold", "a", "String", "upper(a)", None, None, True),
        (2, "bronze", None, "a", "silver", "a", "String", "", None, None, False),
        (3, None, "f.csv", "a", "bronze", "a", "String", None, None, None, False),
        (4, "other", None, "a", "silver", "a", "String", "trim(a)", None, None, False),
        (5, "loop", None, "x", "loop", "y", "String", None, None, None, False),
        (6, "loop", None, "y", "loop", "x", "String", None, None, None, False),
    ] + [(100 + i, "c", None, f"k{i + 1}", "c", f"k{i}", "String", None, None, None, False) for i in range(12)]
    df = spark.createDataFrame(rows, ",".join(f"{c} {t}" for c, t in zip(COLS, ["bigint"] + ["string"] * 9 + ["boolean"])))
    expected = brute_force_paths([dict(zip(COLS, r)) for r in rows], 10)
    assert _as_set(trace_lineage(df, 10)) == expected
    assert (1, (1, 2, 3), None, "f.csv", "a", "upper(a)", True, False) in expected


def test_lineage_on_catalogue(spark):
    df = read_input(spark, data_dir(), "column_mappings")
    expected = brute_force_paths([r.asDict() for r in df.collect()], 10)
    assert _as_set(trace_lineage(df, 10)) == expected


SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.DoubleType())])


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_file_stream_reads_each_file_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="dimload-stream-")
    land, out, chk = f"{root}/land", f"{root}/out", f"{root}/chk"
    _write(f"{land}/d1/a.json", '{"id": 1, "v": 1.5}\n{"id": 2\n')
    ingest_file_stream(spark, f"{land}/*/*.json", SCHEMA, out, chk)
    _write(f"{land}/d2/b.json", '{"id": 3, "v": 2}\n')
    _write(f"{land}/d1/a.json", '{"id": 1, "v": 1.5}\n{"id": 2\n')
    ingest_file_stream(spark, f"{land}/*/*.json", SCHEMA, out, chk)
    ingest_file_stream(spark, f"{land}/*/*.json", SCHEMA, out, chk)
    rows = read_bronze(spark, out, [("id", "bigint"), ("v", "double"), ("_source_file", "string")]).collect()
    assert sorted((r.id is None, r.id, r.v) for r in rows) == [(False, 1, 1.5), (False, 3, 2.0), (True, None, None)]
    assert all(r._source_file.endswith(".json") for r in rows)


def test_evolving_stream_admits_new_fields(spark):
    root = tempfile.mkdtemp(prefix="dimload-evolve-")
    land, out, chk, state = f"{root}/land", f"{root}/out", f"{root}/chk", f"{root}/state"
    _write(f"{land}/d1/a.json", '{"id": 1, "v": 1}\n')
    first = ingest_evolving(spark, f"{land}/*/*.json", out, chk, state)
    assert first.fieldNames() == ["id", "v"]
    _write(f"{land}/d2/b.json", '{"id": 2, "v": 2.5, "note": "new ✓"}\n')
    second = ingest_evolving(spark, f"{land}/*/*.json", out, chk, state)
    assert second.fieldNames() == ["id", "v", "note"]
    rows = read_bronze(spark, out, [("id", "double"), ("v", "double"), ("note", "string")]).collect()
    assert sorted(tuple(r) for r in rows) == [(1.0, 1.0, None), (2.0, 2.5, "new ✓")]


def test_table_stream_takes_appended_rows_once(spark):
    root = tempfile.mkdtemp(prefix="dimload-tstream-")
    src, out, chk = f"{root}/src", f"{root}/out", f"{root}/chk"
    spark.range(3).write.parquet(src)
    ingest_table_stream(spark, src, out, chk)
    spark.range(3, 5).write.mode("append").parquet(src)
    ingest_table_stream(spark, src, out, chk)
    ingest_table_stream(spark, src, out, chk)
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == [0, 1, 2, 3, 4]


def test_evolving_csv_accepts_columns_only_at_the_end(spark):
    import pytest

    root = tempfile.mkdtemp(prefix="dimload-evolve-csv-")
    land, out, chk, state = f"{root}/land", f"{root}/out", f"{root}/chk", f"{root}/state"
    _write(f"{land}/d1/a.csv", "id,v\n1,x\n")
    ingest_evolving(spark, f"{land}/*/*.csv", out, chk, state, format="csv")
    _write(f"{land}/d2/b.csv", "id,v,w\n2,y,3.5\n")
    schema = ingest_evolving(spark, f"{land}/*/*.csv", out, chk, state, format="csv")
    assert schema.fieldNames() == ["id", "v", "w"]
    rows = read_bronze(spark, out, [("id", "double"), ("v", "string"), ("w", "double")]).collect()
    assert sorted(tuple(r) for r in rows) == [(1.0, "x", None), (2.0, "y", 3.5)]
    _write(f"{land}/d3/c.csv", "v,id\nz,3\n")
    with pytest.raises(StreamingQueryException, match="do not extend the saved columns"):
        ingest_evolving(spark, f"{land}/*/*.csv", out, chk, state, format="csv")


def test_streams_take_late_files_and_no_file_twice(spark):
    root = tempfile.mkdtemp(prefix="dimload-late-")
    day = 86_400
    land = f"{root}/land"
    for name, ingest in (("fixed", None), ("evolving", ingest_evolving)):
        out, chk, state = f"{root}/{name}/out", f"{root}/{name}/chk", f"{root}/{name}/state"
        folder = f"{land}/{name}"

        def run():
            if ingest:
                ingest(spark, f"{folder}/*.json", out, chk, state)
            else:
                ingest_file_stream(spark, f"{folder}/*.json", SCHEMA, out, chk)

        now = time.time()
        _write(f"{folder}/a.json", '{"id": 9007199254740993, "v": 1.5}\n')
        os.utime(f"{folder}/a.json", (now - 40 * day, now - 40 * day))
        run()
        _write(f"{folder}/b.json", '{"id": 2, "v": 2.5}\n')
        run()
        os.utime(f"{folder}/b.json", (now, now))
        _write(f"{folder}/c.json", '{"id": 3, "v": 3.5, "note": "late"}\n')  # older than a week on arrival
        os.utime(f"{folder}/c.json", (now - 20 * day, now - 20 * day))
        run()
        rows = read_bronze(spark, out, [("id", "bigint"), ("v", "double")]).collect()
        assert sorted(r.id for r in rows) == [2, 3, 9007199254740993]

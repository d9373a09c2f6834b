"""Sources and sinks round-trip through a fresh folder; failing loads leave tables untouched."""

from __future__ import annotations

import io
import os
import tempfile
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from dimload.sources.files import (
    count_rows_by_extension,
    export_delimited,
    export_json,
    longest_field,
    read_delimited,
    read_workbooks,
    read_xml,
)
from dimload.sources.tables import append_table, create_empty, reload_table
from dimload.sources.workbooks import xlsx_rows
from dimload.types import spark_type, text_schema


def _folder() -> str:
    return tempfile.mkdtemp(prefix="dimload-src-")


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_delimited_keeps_text_unchanged_in_code_page_1252(spark):
    folder = _folder()
    _write(f"{folder}/a.csv", "A;B;C\r\n é€\";;x \r\n1;2;3\r\n".encode("cp1252"))
    rows = read_delimited(spark, folder, ["A", "B", "C"], ";", "windows-1252", width=50).collect()
    assert sorted(tuple(r) for r in rows) == [(" é€\"", "", "x "), ("1", "2", "3")]


def test_delimited_fails_on_field_count_and_width(spark):
    folder = _folder()
    _write(f"{folder}/a.csv", b"A;B\r\n1;2;3\r\n")
    with pytest.raises(Exception):
        read_delimited(spark, folder, ["A", "B"], ";").collect()
    wide = _folder()
    _write(f"{wide}/a.csv", ("A;B\r\n" + "x" * 51 + ";1\r\n").encode())
    with pytest.raises(Exception, match="value wider"):
        read_delimited(spark, wide, ["A", "B"], ";", width=50).collect()


def test_header_must_name_the_columns(spark):
    folder = _folder()
    _write(f"{folder}/a.csv", b"A;X\r\n1;2\r\n")
    with pytest.raises(Exception):
        read_delimited(spark, folder, ["A", "B"], ";").collect()


def _xlsx(sheets: dict[str, list[list[str | None]]]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        names = list(sheets)
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>",
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml" Type="{rel}/worksheet"/>' for i in range(len(names)))
            + "</Relationships>",
        )
        shared = ["shared é"]
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>{shared[0]}</t></si></sst>')
        for i, n in enumerate(names):
            rows = []
            for r, cells in enumerate(sheets[n], start=1):
                cs = []
                for c, v in enumerate(cells):
                    if v is None:
                        continue
                    ref = f"{chr(65 + c)}{r}"
                    if v == shared[0]:
                        cs.append(f'<c r="{ref}" t="s"><v>0</v></c>')
                    else:
                        cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                rows.append(f'<row r="{r}">{"".join(cs)}</row>')
            zf.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbooks_read_one_sheet_by_header_name(spark):
    folder = _folder()
    _write(f"{folder}/hr/a.xlsx", _xlsx({"Employees$": [["B", "A"], ["b1", "a1"], [None, "shared é"]], "Notes$": [["A", "B"], ["n", "n"]]}))
    _write(f"{folder}/hr/b.xlsx", _xlsx({"Employees$": [["A", "B"], [" x ", None]]}))
    rows = read_workbooks(spark, folder, "Employees$", ["A", "B"]).select("A", "B", "_source_file", "_sheet_name").collect()
    assert sorted(tuple(r) for r in rows) == [
        (" x ", None, "b.xlsx", "Employees$"),
        ("a1", "b1", "a.xlsx", "Employees$"),
        ("shared é", None, "a.xlsx", "Employees$"),
    ]


def test_large_sheets_are_read_row_by_row(spark):
    rows = [[f"a{i}", f"b{i}"] for i in range(12_001)]
    book = _xlsx({"Employees$": [["A", "B"], *rows]})
    tracemalloc.start()
    assert sum(1 for _ in xlsx_rows(book, "Employees$")) == len(rows) + 1
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 << 20
    folder = _folder()
    _write(f"{folder}/a.xlsx", book)
    read = read_workbooks(spark, folder, "Employees$", ["A", "B"]).select("A", "B", "_row_no").collect()
    assert [tuple(r) for r in read] == [(*cells, i) for i, cells in enumerate(rows, start=2)]


def test_xml_records(spark):
    folder = _folder()
    _write(f"{folder}/x/e.xml", '<Employees><Employee><A> 1 </A><B>é&amp;€"</B></Employee><Employee><A>2</A></Employee></Employees>'.encode())
    rows = read_xml(spark, folder, "Employee", text_schema(["A", "B"])).collect()
    assert sorted(tuple(r) for r in rows) == [(" 1 ", 'é&€"'), ("2", None)]


def test_delimited_export_round_trip_and_refusal(spark):
    df = spark.createDataFrame([(" a ", None, 1), ("é€\"", "", 2)], "s string, t string, n long")
    out = f"{_folder()}/out"
    export_delimited(df, out, "|")
    back = read_delimited(spark, out, ["s", "t", "n"], "|").collect()
    assert sorted(tuple(r) for r in back) == [(" a ", "", "1"), ("é€\"", "", "2")]
    bad = spark.createDataFrame([("a|b",)], "s string")
    target = f"{_folder()}/bad"
    with pytest.raises(ValueError):
        export_delimited(bad, target, "|")
    assert not os.path.exists(target)


def test_json_export_round_trip(spark):
    df = spark.createDataFrame([(1, None, "", True), (2, "é€\"" + "x" * 120, "a", None)], "id long, s string, t string, b boolean")
    out = f"{_folder()}/json"
    export_json(df, out)
    assert sorted(spark.read.schema(df.schema).json(out).collect()) == sorted(df.collect())


def test_failed_reload_keeps_previous_content(spark):
    good = spark.createDataFrame([("a",)], "v string")
    reload_table(good, "t_reload")
    failing = spark.createDataFrame([("b",), ("c",)], "v string").filter(F.when(F.col("v") == "c", F.raise_error(F.lit("boom"))).otherwise(F.lit(True)))
    with pytest.raises(Exception):
        reload_table(failing, "t_reload")
    assert [r.v for r in spark.table("t_reload").collect()] == ["a"]
    assert [r.v for r in reload_table(spark.createDataFrame([("d",)], "v string"), "t_reload").collect()] == ["d"]


def test_append_with_column_map_leaves_unmapped_null(spark):
    create_empty(spark, "t_append", spark.createDataFrame([], "k bigint, a string, b int").schema)
    rows = spark.createDataFrame([("x", 1, "ignored")], "a string, b int, c string")
    once = append_table(rows, "t_append", {"a": "a", "b": "b"}).collect()
    twice = append_table(rows, "t_append", {"a": "a", "b": "b"}).collect()
    assert [tuple(r) for r in once] == [(None, "x", 1)]
    assert len(twice) == 2


def test_count_rows_by_extension(spark):
    folder = _folder()
    _write(f"{folder}/s/one.CSV", b"A;B\n1;2\n3;4\n")
    _write(f"{folder}/g.txt", b"A|B\n1|2\n")
    _write(f"{folder}/hr/w.xlsx", _xlsx({"Employees$": [["A"], ["1"], ["2"], ["3"]]}))
    spark.range(5).coalesce(1).write.parquet(f"{folder}/p")
    rows = {r.file_path: (r.format, r.row_count) for r in count_rows_by_extension(spark, folder).collect()}
    assert rows["s/one.CSV"] == ("csv", 2)
    assert rows["g.txt"] == ("delimited", 1)
    assert rows["hr/w.xlsx"] == ("workbook", 3)
    assert [v for k, v in rows.items() if k.startswith("p/") and k.endswith(".parquet")] == [("parquet", 5)]


def test_type_names():
    assert spark_type("wstr").simpleString() == "string"
    assert spark_type("i4").simpleString() == "int"
    assert spark_type("dt").simpleString() == "timestamp_ntz"
    assert spark_type("r8").simpleString() == "double"
    assert spark_type("bool").simpleString() == "boolean"
    assert spark_type("ui1").simpleString() == "smallint"
    assert spark_type("Integer").simpleString() == "int"
    assert spark_type(None).simpleString() == "string"


def test_mapping_file_header_is_checked_and_quotes_round_trip(spark):
    from dimload.plans.catalogue import MAPPING_SCHEMA, read_mapping_file, validate_mappings

    folder = _folder()
    header = ",".join(MAPPING_SCHEMA.fieldNames())
    # Made-up mapping rows: one with a quoted rule holding a comma and a newline, one with empty fields.
    _write(
        f"{folder}/m.csv",
        (header + '\n1,src,,Amount,tgt,select,Integer,"CASE WHEN a, b\nTHEN 1 END",,,true\n2,,,,,,,,,,false\n').encode(),
    )
    rows = {r.mapping_id: r for r in read_mapping_file(spark, folder).collect()}
    assert rows[1].transformation_rule == "CASE WHEN a, b\nTHEN 1 END"
    result = validate_mappings(read_mapping_file(spark, folder))
    got = {r.mapping_id: (r.issues, r.warnings, r.requires_review) for r in result.rows_with_issues.collect()}
    assert got[1] == (["amount_type"], ["complex_rule", "reserved_name"], True)
    assert got[2][0] == ["no_source", "no_source_column", "no_target_table", "no_target_column", "no_data_type"]
    assert tuple(result.summary.first()) == (2, 2, 2, 6, 2, 2)
    missing = _folder()
    _write(f"{missing}/m.csv", (",".join(MAPPING_SCHEMA.fieldNames()[:-1]) + "\n1,a,b,c,d,e,f,g,h,i\n").encode())
    with pytest.raises(Exception):
        read_mapping_file(spark, missing).collect()


def test_failed_staging_load_keeps_the_previous_table(spark):
    from dimload.plans.inputs import SALES_COLUMNS
    from dimload.plans.staging import stage_sales_files

    header = ";".join(SALES_COLUMNS)
    good = _folder()
    # Made-up sales lines: one well-formed file, then a folder with an over-wide field and one with a short line.
    _write(f"{good}/sales_s01_20210101.csv", (header + "\r\n" + ";".join(["x"] * 16) + "\r\n").encode("cp1252"))
    assert stage_sales_files(spark, good).count() == 1
    wide = _folder()
    _write(f"{wide}/sales_s01_20210102.csv", (header + "\r\n" + ";".join(["y" * 51] + ["y"] * 15) + "\r\n").encode("cp1252"))
    short = _folder()
    _write(f"{short}/sales_s01_20210103.csv", (header + "\r\n" + ";".join(["z"] * 15) + "\r\n").encode("cp1252"))
    for bad in (wide, short):
        with pytest.raises(Exception):
            stage_sales_files(spark, bad)
        assert [r.OrderNumber for r in spark.table("sta_sales").collect()] == ["x"]


def test_read_table_and_read_files(spark):
    from dimload.sources.files import read_files, read_table

    folder = _folder()
    spark.range(4).selectExpr("id", "id * 2 AS twice", "'x' AS s").write.parquet(f"{folder}/t.parquet")
    reload_table(spark.read.parquet(f"{folder}/t.parquet"), "t_source")
    by_name = read_table(spark, "t_source", ["id", "twice"])
    by_path = read_table(spark, f"{folder}/t.parquet", ["id", "twice"])
    assert by_name.columns == ["id", "twice"] and sorted(by_name.collect()) == sorted(by_path.collect())
    _write(f"{folder}/g.txt", b"A|B\nx|\n")
    assert [tuple(r) for r in read_files(spark, f"{folder}/g.txt", columns=["A", "B"]).collect()] == [("x", "")]
    assert read_files(spark, f"{folder}/t.parquet").count() == 4


def test_jdbc_url():
    from dimload.sources.files import jdbc_url

    assert jdbc_url("db01", "STA") == "jdbc:sqlserver://db01;databaseName=STA"
    assert jdbc_url("db01:5432", "ods", "postgresql") == "jdbc:postgresql://db01:5432/ods"


def test_export_files_dispatches_by_format(spark):
    from dimload.sources.files import export_files

    df = spark.createDataFrame([("a", 1)], "s string, n long")
    folder = _folder()
    export_files(df, f"{folder}/d", "delimited", ";")
    export_files(df, f"{folder}/j", "json")
    assert [tuple(r) for r in read_delimited(spark, f"{folder}/d", ["s", "n"], ";").collect()] == [("a", "1")]
    assert [tuple(r) for r in spark.read.schema(df.schema).json(f"{folder}/j").collect()] == [("a", 1)]
    with pytest.raises(ValueError):
        export_files(df, f"{folder}/x", "xml")


def test_load_staging_counts_and_fails_on_a_bad_file(spark):
    from dimload.plans.inputs import EMPLOYEE_SHEET_COLUMNS, GEOGRAPHY_COLUMNS, SALES_COLUMNS
    from dimload.plans.staging import load_staging

    # Made-up staging inputs: two sales lines, two countries, one employee row plus a remarks sheet.
    sales = _folder()
    _write(f"{sales}/sales_s01_20210101.csv", ("\r\n".join([";".join(SALES_COLUMNS)] + [";".join(["a"] * 16)] * 2) + "\r\n").encode("cp1252"))
    geo = _folder()
    _write(f"{geo}/geography.txt", ("|".join(GEOGRAPHY_COLUMNS) + "\r\nDE|Germany|Europe\r\nFR|France|Europe\r\n").encode("cp1252"))
    books = _folder()
    _write(f"{books}/hr/e.xlsx", _xlsx({"Employees$": [EMPLOYEE_SHEET_COLUMNS, ["E1"] + ["x"] * 7], "Notes$": [["A"], ["n"]]}))
    counts = {r.table_name: r.row_count for r in load_staging(spark, sales, f"{geo}/geography.txt", books).collect()}
    assert counts == {"Sales": 2, "Geography": 2, "Employees": 1}
    bad_geo = _folder()
    _write(f"{bad_geo}/geography.txt", ("|".join(GEOGRAPHY_COLUMNS) + "\r\nDE|Germany\r\n").encode("cp1252"))
    with pytest.raises(Exception):
        load_staging(spark, sales, f"{bad_geo}/geography.txt", books)
    assert spark.table("sta_geography").count() == 2


def test_longest_field_is_compiled(spark):
    rows = spark.createDataFrame([(["a", "bcd", "ef"],), (["", ""],), (["a"],)], "fields array<string>")
    found = rows.select(longest_field("fields", 3).alias("n"))
    assert [r.n for r in found.collect()] == [3, 0, 1]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.startswith("*(1) Project")  # the star marks compiled steps

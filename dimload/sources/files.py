"""File sources and sinks: delimited text, workbooks, Parquet, XML and JSON records.

Readers take explicit schemas (no inference on the hot path) and fail fast: a line with the wrong
number of fields, a header that does not name the expected columns, or an over-wide field fails the
job rather than producing partial rows.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimload.functions import exact_time
from dimload.operators.transforms import enforce_widths
from dimload.session import new_folder
from dimload.sources.tables import publish_folder
from dimload.types import text_schema

# Charsets the CSV source accepts without spark.sql.legacy.javaCharsets.
_STANDARD_CHARSETS = {"utf-8", "us-ascii", "iso-8859-1", "utf-16", "utf-16be", "utf-16le", "utf-32"}


def _allow_charset(spark: SparkSession, encoding: str) -> None:
    if encoding.lower() not in _STANDARD_CHARSETS:
        # Code pages such as windows-1252 are Java charsets that Spark only accepts with this flag.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    sep: str,
    encoding: str = "UTF-8",
    width: int | None = None,
    retain_nulls: bool = False,
) -> DataFrame:
    """Read header-first delimited text files with no text qualifier, every field as text.

    The header must name ``columns`` in order; a line with another number of fields, or a blank
    line, fails the job.
    Fields keep their spaces and case; an empty field is '' (NULL with ``retain_nulls=True``).
    ``width`` fails the job on a longer field (in characters). Folders are read recursively.
    """
    _allow_charset(spark, encoding)
    paths = path if isinstance(path, str) else list(path)
    # The CSV reader drops blank lines silently, so they are looked for in the raw text.
    raw = spark.read.text(paths, recursiveFileLookup=True) if encoding.lower()[:6] != "utf-16" else None
    if raw is not None and len(columns) > 1 and not raw.filter(F.trim("value") == "").isEmpty():
        raise ValueError(f"blank line in {path}")
    df = spark.read.csv(
        paths,
        schema=text_schema(list(columns)),
        header=True,
        sep=sep,
        quote="",
        encoding=encoding,
        mode="FAILFAST",
        enforceSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        recursiveFileLookup=True,
    )
    if not retain_nulls:
        df = df.fillna("", subset=list(columns))
    if width is not None:
        df = enforce_widths(df, {c: width for c in columns}, "fail")
    return df


class BadLines(ValueError):
    """A load found lines that don't fit their table; ``count`` of them."""

    def __init__(self, path: str, count: int):
        super().__init__(f"{count} lines of {path} have a wrong number of fields or a field that is too wide")
        self.count = count


def longest_field(fields: str, count: int) -> Column:
    """Characters of the longest of the first ``count`` texts in array column ``fields``. Each is named, as Spark compiles
    that, but no function over an array."""
    return F.greatest(F.lit(0), *(F.length(F.get(fields, F.lit(i))) for i in range(count)))


def reload_from_files(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str, table: str, encoding: str = "UTF-8", width: int | None = None,
    measures: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, dict]:
    """Replace catalog table ``table`` with the lines of the delimited files under ``path``, in one pass over them.

    Every file begins with a header that names ``columns`` in order; there is no text qualifier, and an empty field is ''. A line is bad if it
    has another number of fields (a blank line has one) or a field of more than ``width`` characters. The pass splits, checks, counts and
    writes all lines; the table takes the new content only if none was bad, and :class:`BadLines` is raised otherwise. Lines end in LF or
    CRLF, in an encoding that writes those as ASCII does. Returns the new content, and ``rows`` with the aggregates ``measures`` over it.
    """
    _allow_charset(spark, encoding)
    raw = spark.read.text(path, recursiveFileLookup=True)
    text = F.col("value") if encoding.lower() == "utf-8" else F.decode(F.col("value").cast("binary"), encoding)
    header = F.col("line") == sep.join(columns)
    fields = F.split("line", re.escape(sep), -1)
    bad = F.size("fields") != len(columns)
    if width is not None:
        bad |= longest_field("fields", len(columns)) > width
    lines = raw.select(text.alias("line"), F.col("_metadata.file_path").alias("file")).select(fields.alias("fields"), header.alias("header"), "file")
    named = lines.select("*", bad.alias("bad"), *(F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)))
    counts, measured = Observation(), Observation()
    is_row = ~F.col("header")
    totals = [
        F.count_if(is_row).alias("_rows"), F.count_if(is_row & F.col("bad")).alias("_bad"), F.count_if("header").alias("_headers"),
        F.size(F.collect_set(F.when(F.col("header"), F.col("file")))).alias("_files"),  # a short text for each file
    ]
    rows = named.observe(counts, *totals).filter(is_row).select(*columns)
    location = new_folder(spark, "tables", table)
    if measures:
        rows = rows.observe(measured, *(m.alias(name) for name, m in measures.items()))
    rows.write.parquet(location)
    found = counts.get
    files = len(raw._jdf.inputFiles())  # only their number leaves the JVM: names would come one by one
    if found["_headers"] != files or found["_files"] != files:
        raise ValueError(f"a file of {path} doesn't begin with the header {sep.join(columns)}")
    if found["_bad"]:
        raise BadLines(path, found["_bad"])
    return publish_folder(spark, table, location, text_schema(list(columns))), {"rows": found["_rows"], **(measured.get if measures else {})}


# Rows of a workbook that are handed back together.
WORKBOOK_BLOCK_ROWS = 5000
_WORKBOOK_META = [
    T.StructField("_source_path", T.StringType()),
    T.StructField("_sheet_name", T.StringType()),
    T.StructField("_row_no", T.LongType()),
]


def read_workbooks(
    spark: SparkSession,
    path: str | Sequence[str],
    sheet: str,
    columns: Sequence[str],
    at: _dt.datetime | None = None,
    glob: str = "*.xls*",
) -> DataFrame:
    """Rows of one sheet of every workbook under ``path``; row 1 is the header, every cell is text.

    Workbooks are decoded on executors from the ``binaryFile`` source, one file at a time, and their
    rows are handed back in blocks, so a task never holds a whole decoded sheet. Columns
    bind by header name; a workbook whose sheet lacks one of ``columns`` fails the job. Empty cells are
    NULL. Adds ``_source_file`` (base name), ``_sheet_name`` and ``_extraction_time`` (``at``, default now),
    and ``_source_path`` / ``_row_no`` for lineage.
    """
    cols = list(columns)
    out_schema = T.StructType([*text_schema(cols).fields, *_WORKBOOK_META])

    def decode(batches):
        from dimload.sources.workbooks import sheet_rows

        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                out = []
                header: list | None = None
                for row_no, cells in sheet_rows(p, bytes(content), sheet):
                    if header is None:
                        header = cells
                        missing = [c for c in cols if c not in header]
                        if missing:
                            raise ValueError(f"{p}: sheet {sheet} has no column {missing}")
                        index = [header.index(c) for c in cols]
                        continue
                    out.append([cells[i] if i < len(cells) else None for i in index] + [p, sheet, row_no])
                    if len(out) == WORKBOOK_BLOCK_ROWS:
                        yield pd.DataFrame(out, columns=out_schema.fieldNames())
                        out = []
                yield pd.DataFrame(out, columns=out_schema.fieldNames())

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path if isinstance(path, str) else list(path))
        .select("path", "content")
    )
    rows = files.mapInPandas(decode, out_schema)
    stamp = F.current_timestamp() if at is None else exact_time(at).cast("timestamp")
    return rows.withColumns(
        {"_source_file": F.regexp_extract("_source_path", r"([^/]+)$", 1), "_extraction_time": stamp}
    )


# JDBC URL prefixes of the database servers that warehouse connections name.
JDBC_PREFIXES = {"sqlserver": "jdbc:sqlserver://", "postgresql": "jdbc:postgresql://", "mysql": "jdbc:mysql://"}


def jdbc_url(server: str, database: str, kind: str = "sqlserver") -> str:
    """JDBC URL for a connection given as a server and a database name."""
    prefix = JDBC_PREFIXES[kind]
    if kind == "sqlserver":
        return f"{prefix}{server};databaseName={database}"
    return f"{prefix}{server}/{database}"


def read_table(
    spark: SparkSession,
    source: str,
    columns: Sequence[str],
    partitioning: dict | None = None,
    format: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read a column subset of a whole table.

    ``source`` is a JDBC URL (``jdbc:...``, with ``options["dbtable"]``), a catalog table name, or a
    path. For JDBC, ``partitioning = {"column", "lowerBound", "upperBound", "numPartitions"}`` reads in
    parallel slices; the bounds only divide the work, every row is read. File sources are already read
    in parallel splits, so ``partitioning`` needs no slices there; the column subset reaches the scan.
    """
    options = dict(options or {})
    if source.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", source).options(**options)
        if partitioning:
            reader = reader.options(**{k: str(v) for k, v in partitioning.items()})
        df = reader.load()
    elif "/" not in source and spark.catalog.tableExists(source):
        df = spark.table(source)
    else:
        df = spark.read.format(format).options(**options).load(source)
    return df.select(*columns)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType) -> DataFrame:
    """One row per ``row_tag`` element; child elements fill the columns of ``schema``.

    Text keeps its surrounding spaces; a missing or empty element is NULL.
    """
    return (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .schema(schema)
        .load(path)
    )


def format_of(path_col) -> F.Column:
    """Input format chosen from a file's extension (case ignored)."""
    ext = F.lower(F.regexp_extract(path_col, r"\.([^./]+)$", 1))
    return (
        F.when(ext.isin("xlsx", "xls"), F.lit("workbook"))
        .when(ext == "csv", F.lit("csv"))
        .when(ext == "parquet", F.lit("parquet"))
        .otherwise(F.lit("delimited"))
    )


def read_files(
    spark: SparkSession,
    path: str,
    format: str | None = None,
    columns: Sequence[str] | None = None,
    sheet: str = "Employees$",
    csv_sep: str = ";",
    delimited_sep: str = "|",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read ``path`` in the format its extension names (or ``format``): a workbook sheet, ';' CSV,
    Parquet, or '|'-delimited text, the text formats with a header and no text qualifier.

    Text formats need ``columns`` (read as text); Parquet keeps its own schema.
    """
    fmt = format or {"xlsx": "workbook", "xls": "workbook", "csv": "csv", "parquet": "parquet"}.get(
        path.rstrip("/").rsplit(".", 1)[-1].lower(), "delimited"
    )
    if fmt == "parquet":
        return spark.read.parquet(path)
    if columns is None:
        raise ValueError(f"reading {fmt} needs the column names")
    if fmt == "workbook":
        return read_workbooks(spark, path, sheet, columns, glob="*")
    return read_delimited(spark, path, columns, csv_sep if fmt == "csv" else delimited_sep, encoding)


def _plain_path(c) -> F.Column:
    return F.regexp_replace(c, r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")


def count_rows_by_extension(
    spark: SparkSession,
    folder: str,
    sheet: str = "Employees$",
    csv_sep: str = ";",
    delimited_sep: str = "|",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Data rows of every file under ``folder``, each read in the format of its extension.

    ``.xlsx``/``.xls``: rows of ``sheet`` below its header; ``.csv``: ``csv_sep``-separated with a
    header; ``.parquet``; anything else: ``delimited_sep``-separated with a header. Returns
    ``file_path`` (relative to the folder), ``format`` and ``row_count``. An unreadable file fails the job.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        .select(F.col("path"), format_of(F.col("path")).alias("format"))
    )
    ext = F.regexp_extract(F.regexp_extract(F.col("path"), r"([^/]*)$", 1), r"\.([^.]+)$", 1)
    # One row per format and extension as written (a handful), so each format is read as one folder
    # scan filtered by a glob, not as a list of file paths the Spark driver would check one by one.
    kinds = listing.select("format", ext.alias("ext")).distinct().collect()
    by_format: dict[str, set[str]] = {}
    for row in kinds:
        by_format.setdefault(row.format, set()).add(row.ext)
    _allow_charset(spark, encoding)
    counts = []
    meta = F.col("_metadata.file_path")
    for fmt, exts in by_format.items():
        named = sorted(e for e in exts if e)
        sources: list[tuple[str, str | None]] = []
        if named:
            sources.append((folder, "*." + (named[0] if len(named) == 1 else "{" + ",".join(named) + "}")))
        if "" in exts:
            # Files without an extension cannot be selected by a glob; they are read by name.
            bare = listing.filter((F.col("format") == fmt) & (ext == "")).select("path").collect()
            sources += [(r.path, None) for r in bare]
        for src, glob in sources:
            counts.append(_rows_per_file(spark, src, glob, fmt, sheet, csv_sep, delimited_sep, encoding, meta))
    found = counts[0]
    for c in counts[1:]:
        found = found.unionByName(c)
    found = found.select(_plain_path(F.col("p")).alias("_k"), "row_count")
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", folder.rstrip("/") + "/")
    files = listing.select(_plain_path(F.col("path")).alias("_k"), "format")
    return files.join(found, "_k", "left").select(
        F.expr(f"substring(_k, {len(root) + 1})").alias("file_path"),
        "format",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def _rows_per_file(spark, src, glob, fmt, sheet, csv_sep, delimited_sep, encoding, meta) -> DataFrame:
    if fmt == "workbook":
        rows = read_workbooks(spark, src, sheet, [], glob=glob or "*").select(F.col("_source_path").alias("p"))
    else:
        reader = spark.read.option("recursiveFileLookup", "true")
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if fmt == "parquet":
            rows = reader.parquet(src).select(meta.alias("p"))
        else:
            sep = csv_sep if fmt == "csv" else delimited_sep
            rows = (
                reader.option("header", True).option("sep", sep).option("quote", "").option("encoding", encoding)
                .option("mode", "FAILFAST").csv(src).select(meta.alias("p"))
            )
    return rows.groupBy("p").agg(F.count(F.lit(1)).alias("row_count"))


def check_no_separators(df: DataFrame, sep: str) -> None:
    """Fail (before anything is written) if a value holds ``sep``, CR or LF."""
    bad = None
    for c in df.columns:
        v = F.col(c).cast("string")
        cond = F.contains(v, F.lit(sep)) | F.contains(v, F.lit("\r")) | F.contains(v, F.lit("\n"))
        bad = cond if bad is None else bad | cond
    hit = df.filter(F.coalesce(bad, F.lit(False))).limit(1).collect()
    if hit:
        raise ValueError(f"a value holds the separator {sep!r}, CR or LF: {hit[0].asDict()}")


def export_delimited(df: DataFrame, path: str, sep: str = "|", encoding: str = "UTF-8") -> None:
    """Write ``df`` as ``sep``-separated text files with a header and no text qualifier.

    Values are written as text, unchanged (no trimming); NULL and '' both become an empty field. A
    value holding ``sep``, CR or LF could not be read back, so it fails the export before any file is
    written.
    """
    text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    check_no_separators(text, sep)
    (
        text.write.option("sep", sep).option("header", True).option("quote", "").option("escapeQuotes", False)
        .option("emptyValue", "").option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).option("encoding", encoding)
        .mode("errorifexists").csv(path)
    )


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 JSON records, one object per line (NULL fields are omitted)."""
    df.write.mode("errorifexists").json(path)


def export_files(df: DataFrame, path: str, format: str = "delimited", sep: str = "|") -> None:
    """Export ``df`` as ``"delimited"`` text (header, ``sep``, no text qualifier) or ``"json"`` records."""
    if format == "delimited":
        export_delimited(df, path, sep)
    elif format == "json":
        export_json(df, path)
    else:
        raise ValueError("format must be 'delimited' or 'json'")

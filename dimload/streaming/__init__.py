"""Bronze ingestion with Structured Streaming: landed files and append-only tables.

Each run uses ``trigger(availableNow=True)``: it takes everything that arrived since the last run
and stops. Progress lives in the checkpoint folder, so a restart after a stop or a lost executor
reads no file or row twice and skips none.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimload.session import path_exists, session_setting


def _with_file_lineage(stream: DataFrame) -> DataFrame:
    return stream.withColumns(
        {"_source_file": F.col("_metadata.file_path"), "_ingestion_time": F.current_timestamp()}
    )


def run_available(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append everything available now to Parquet ``target`` and stop; progress in ``checkpoint``."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Files per micro-batch: a backlog is taken in bounded batches, each committed on its own.
MAX_FILES_PER_BATCH = 1000
# The file source forgets files older than this, measured against the newest one; late files must still count.
MAX_FILE_AGE = "36500d"
# Folders and files up to this number are listed without tasks; more are listed by this many tasks together.
LISTED_WITHOUT_TASKS = 5000
LISTING_TASKS = 16


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside list their files, and those of every batch, with no tasks or few.

    Each path has a task of its own otherwise, and tasks send what they list to the driver, several times for each file."""
    discovery = "spark.sql.sources.parallelPartitionDiscovery"
    tasks = min(LISTING_TASKS, int(spark.conf.get(f"{discovery}.parallelism")))
    with session_setting(spark, f"{discovery}.parallelism", str(tasks)), session_setting(spark, f"{discovery}.threshold", str(LISTED_WITHOUT_TASKS)):
        yield


def ingest_file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    format: str = "json",
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    options: dict | None = None,
) -> None:
    """Append each new file under ``path`` (a folder or glob) to the bronze table at ``target``.

    Files are read with ``schema``; a record that does not parse gives NULL in every column. Adds
    ``_source_file`` (the file's path) and ``_ingestion_time``. A file already taken is never read
    again, even when it is delivered a second time.
    """
    with _few_listing_tasks(spark):
        stream = (
            spark.readStream.format(format).schema(schema).options(**(options or {}))
            .option("maxFilesPerTrigger", max_files_per_batch).option("maxFileAge", MAX_FILE_AGE).load(path)
        )
        run_available(_with_file_lineage(stream), target, checkpoint)


def merge_schema(
    saved: T.StructType | None, found: T.StructType, corrupt_column: str = "_corrupt_record", positional: bool = False
) -> T.StructType:
    """Saved columns keep their place; columns seen for the first time are added at the end.

    A column of whole numbers becomes double once fractions appear; any other change of type becomes text.
    ``positional`` formats (delimited text binds columns by position) accept new columns only after the saved
    ones, in the same order; anything else fails rather than shifting values."""
    fields = {f.name: f.dataType for f in saved.fields} if saved else {}
    if positional and fields and found.fields:
        names = [f.name for f in found.fields]
        if names[: len(fields)] != list(fields):
            raise ValueError(f"columns {names} do not extend the saved columns {list(fields)}")
    for f in found.fields:
        kind = T.LongType() if isinstance(f.dataType, T.IntegerType) else f.dataType
        old = fields.get(f.name, kind)
        if f.name != corrupt_column:
            numbers = {old.typeName(), kind.typeName()} <= {"long", "double"}
            fields[f.name] = old if old == kind else T.DoubleType() if numbers else T.StringType()
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields.items()])


def _saved_schema(spark: SparkSession, state: str) -> T.StructType | None:
    if not path_exists(spark, state):
        return None
    last = spark.read.schema("schema string, batch long").json(state).orderBy(F.col("batch").desc()).first()
    return T.StructType.fromJson(json.loads(last["schema"])) if last else None


def take_new_files(spark: SparkSession, path: str, checkpoint: str, take: Callable[[SparkSession, list[str], int], None]) -> None:
    """Hand every file under ``path`` (a folder or glob) that no earlier run has taken to ``take``. A glob of folders is listed
    faster than one of files.

    ``take`` gets the files of one batch, at most :data:`MAX_FILES_PER_BATCH` paths ready for a reader, and the number of the batch.
    A batch that was interrupted comes again with the same files and number, so ``take`` should replace what it wrote.
    Nothing happens while no file has landed.
    """

    def each(files: DataFrame, batch: int) -> None:
        # Readers expand patterns in paths, so marks of patterns in file names are escaped.
        paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", r[0]) for r in files.select("path").distinct().collect()]
        if paths:
            take(files.sparkSession, paths, batch)

    try:
        with _few_listing_tasks(spark):
            files = (
                spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
                .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH).option("maxFileAge", MAX_FILE_AGE).load(path).select("path")
            )
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):  # nothing has landed yet
            raise
        return
    with _few_listing_tasks(spark):
        files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def batch_folder(table: str, batch: int) -> str:
    """Where a table that is written batch by batch keeps one batch; writing it again replaces it."""
    return f"{table}/_batch={batch}"


def ingest_evolving(
    spark: SparkSession, path: str, target: str, checkpoint: str, state: str, format: str = "json",
    options: dict | None = None,
) -> T.StructType:
    """One run of an evolving bronze ingestion: takes the files that earlier runs have not taken.

    Each batch infers its types from exactly its own files and adds fields seen for the first time to the saved schema
    (JSON records under ``state``). Values are stored as text, so batches with different types still make one table;
    :func:`read_bronze` gives them their types. Fields that a file doesn't have are NULL. Returns the schema after the run.

    JSON and Parquet bind fields by name. Delimited text (``format="csv"``, header line, types inferred) binds by
    position, so a new column is only accepted at the end.
    """
    options = dict(options or {})
    if format == "csv":
        options = {"header": "true", "inferSchema": "true", **options}
    reading = {k: v for k, v in options.items() if k != "inferSchema"}

    def take(session: SparkSession, paths: list[str], batch: int) -> None:
        found = session.read.format(format).options(**options).load(paths).schema
        schema = merge_schema(_saved_schema(session, state), found, positional=format == "csv")
        reader = session.read.format(format).options(**reading)
        if format != "parquet":
            reader = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
        rows = _with_file_lineage(reader.load(paths))
        rows.select([F.col(f"`{c}`").cast("string").alias(c) if c not in LINEAGE else c for c in rows.columns]).write.mode("overwrite").parquet(
            batch_folder(target, batch)
        )
        saved = session.createDataFrame([(json.dumps(schema.jsonValue()), batch)], "schema string, batch long")
        saved.write.mode("append").json(state)

    take_new_files(spark, path, checkpoint, take)
    return _saved_schema(spark, state) or T.StructType([])


# Columns that ingestion adds to the fields of a file, with their types.
LINEAGE = {"_source_file": "string", "_ingestion_time": "timestamp"}


def read_bronze(spark: SparkSession, target: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Bronze rows with ``columns`` (name, type) in order; columns no file has yet are NULL.

    The table is read in one scan, however many batches it has."""
    if path_exists(spark, batch_folder(target, 0)):
        stored = spark.read.schema(", ".join(f"`{c}` {LINEAGE.get(c, 'string')}" for c, _ in columns)).parquet(target)
    else:
        stored = spark.read.parquet(target)
    return stored.select([(F.col(f"`{c}`") if c in stored.columns else F.lit(None)).cast(t).alias(c) for c, t in columns])


RUN_LOG_SCHEMA = "run string, files long, records long, invalid long"


def ingest_logged(
    spark: SparkSession, path: str, schema: T.StructType, target: str, checkpoint: str, log: str, run: str,
    carry: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """One run, named ``run``, that appends the JSON lines of new files to the bronze table ``target`` and logs what it took.

    Every batch has its own folder in the table and in the log, and a retry replaces both, so no line and no count comes
    twice. Lines that are not valid JSON have NULL in every field of ``schema`` and are counted. ``carry`` passes the rows of a
    batch on to further tables; it gets the number of the batch, too, and should replace what an earlier attempt wrote.
    See :func:`run_summary` and :func:`read_batches`.
    """

    def take(session: SparkSession, paths: list[str], batch: int) -> None:
        lines = _with_file_lineage(session.read.text(paths)).filter(F.trim("value") != "")
        counts = Observation()
        observed = lines.observe(counts, F.count(F.lit(1)).alias("records"), F.count_if(F.try_parse_json("value").isNull()).alias("invalid"))
        rows = observed.select(F.from_json("value", schema).alias("line"), *LINEAGE).select("line.*", *LINEAGE)
        rows.write.mode("overwrite").parquet(batch_folder(target, batch))
        if carry:
            carry(session.read.schema(rows.schema).parquet(batch_folder(target, batch)), batch)
        entry = (run, len(paths), counts.get["records"], counts.get["invalid"])
        session.createDataFrame([entry], RUN_LOG_SCHEMA).write.mode("overwrite").parquet(batch_folder(log, batch))

    # A run that finds nothing has an entry as well.
    spark.createDataFrame([(run, 0, 0, 0)], RUN_LOG_SCHEMA).write.mode("overwrite").parquet(f"{log}/_batch=-1/run={run}")
    take_new_files(spark, path, checkpoint, take)


def read_batches(spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
    """Rows of a table written batch by batch; an empty table if no batch was written."""
    found = path_exists(spark, table)
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table) if found else spark.createDataFrame([], schema)
    return rows


def run_summary(spark: SparkSession, log: str) -> DataFrame:
    """``run, files, records, invalid`` for every run in the log of :func:`ingest_logged`."""
    entries = read_batches(spark, log, RUN_LOG_SCHEMA)
    return entries.groupBy("run").agg(*(F.sum(c).alias(c) for c in ("files", "records", "invalid")))


def ingest_table_stream(spark: SparkSession, source: str, target: str, checkpoint: str, format: str = "parquet") -> None:
    """Follow an append-only table (a catalog table name, or a folder or glob of ``format`` files)
    into the bronze table at ``target``, adding ``_ingestion_time``. Rows appended later are taken
    once by a later run."""
    if "/" not in source and spark.catalog.tableExists(source):
        stream = spark.readStream.table(source)
    else:
        schema = spark.read.format(format).load(source).schema
        stream = (
            spark.readStream.format(format).schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
            .option("maxFileAge", MAX_FILE_AGE).load(source)
        )
    run_available(stream.withColumn("_ingestion_time", F.current_timestamp()), target, checkpoint)

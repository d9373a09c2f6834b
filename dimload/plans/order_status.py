"""The current status of every order, kept up to date from a stream of JSON order events.

A run takes the lines that landed since the last one, in numbered batches. Each batch leaves three things, in folders that a
repeated attempt replaces: the lines it brought, the earlier lines they supersede, and the status table after it. So an event counts once,
however often it is delivered or a run is interrupted. Only orders that a batch touches are worked out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimload.plans.bronze import BronzeTable
from dimload.session import path_exists
from dimload.sources.tables import reload_table
from dimload.streaming import MAX_FILE_AGE, MAX_FILES_PER_BATCH, batch_folder

LINE_KEY = ["file_path", "line_no"]
LINES_SCHEMA = (
    "file_path string, line_no long, arrived_at timestamp_ntz, order_number string, account string, event_type string, "
    "event_time timestamp_ntz, unusable string"
)
SUPERSEDED_SCHEMA = "file_path string, line_no long, arrived_at timestamp_ntz"
STATUS_SCHEMA = "order_number string, status string, account string, first_event timestamp_ntz, last_event timestamp_ntz, event_count long"
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?(Z|[+-]\d{2}:?\d{2})?\z"


def parse_events(lines: DataFrame) -> DataFrame:
    """Order events from ``file_path, line_no, arrived_at, record``; ``unusable`` holds the records that are none.

    An event is valid JSON with an order number and an ISO date and time. Of several deliveries of a line the earliest stays."""
    first = lines.groupBy(*LINE_KEY).agg(F.min_by("record", "arrived_at").alias("record"), F.min("arrived_at").alias("arrived_at"))
    event = F.from_json("record", "order_number string, account string, event_type string, event_time string")
    read = first.withColumn("event", event)
    time = F.when(F.col("event.event_time").rlike(ISO_TIME), F.col("event.event_time").try_cast("timestamp_ntz"))
    usable = F.try_parse_json("record").isNotNull() & F.col("event.order_number").isNotNull() & time.isNotNull()
    fields = [F.when(usable, F.col(f"event.{c}")).alias(c) for c in ("order_number", "account", "event_type")]
    return read.select(
        *LINE_KEY, F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"), *fields, F.when(usable, time).alias("event_time"),
        F.when(~F.coalesce(usable, F.lit(False)), F.coalesce("record", F.lit(""))).alias("unusable"),
    )


def summarise_orders(events: DataFrame) -> DataFrame:
    """One row for each order: the latest event by time (then type, then account) gives status and account."""
    latest = F.max(F.struct("event_time", "event_type", "account"))
    return events.groupBy("order_number").agg(
        latest.alias("latest"), F.min("event_time").alias("first_event"), F.count(F.lit(1)).alias("event_count")
    ).select(
        "order_number", F.col("latest.event_type").alias("status"), F.col("latest.account").alias("account"), "first_event",
        F.col("latest.event_time").alias("last_event"), "event_count",
    )


class OrderStatus:
    """Progress and tables of one status table; the same ``name`` and ``source`` continue where the last run stopped."""

    def __init__(self, spark: SparkSession, name: str, source: str):
        table = BronzeTable(spark, name, source)
        self.spark, self.checkpoint = spark, table.checkpoint
        self.lines, self.superseded, self.status = (f"{table.path}/{part}" for part in ("lines", "superseded", "status"))

    def _until(self, table: str, schema: str, batch: int) -> DataFrame:
        """Rows of the batches before ``batch``."""
        if not path_exists(self.spark, batch_folder(table, 0)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(f"{schema}, _batch long").parquet(table).filter(F.col("_batch") < batch).drop("_batch")

    def valid_lines(self, batch: int) -> DataFrame:
        """Lines of the batches before ``batch``, each in its earliest delivery."""
        replaced = self._until(self.superseded, SUPERSEDED_SCHEMA, batch)
        return self._until(self.lines, LINES_SCHEMA, batch).join(replaced, [*LINE_KEY, "arrived_at"], "left_anti")

    def take(self, landed: DataFrame, batch: int) -> None:
        """Work one batch of landed lines into the tables."""
        new = parse_events(landed)
        known = self.valid_lines(batch).select(*LINE_KEY, F.col("arrived_at").alias("known_at"), F.col("order_number").alias("known_order"))
        fresh = new.join(known, LINE_KEY, "left").filter("known_at is null or arrived_at < known_at")
        fresh.write.mode("overwrite").parquet(batch_folder(f"{self.lines}_compared", batch))
        fresh = self.spark.read.schema(f"{LINES_SCHEMA}, known_at timestamp_ntz, known_order string").parquet(batch_folder(f"{self.lines}_compared", batch))
        fresh.drop("known_at", "known_order").write.mode("overwrite").parquet(batch_folder(self.lines, batch))
        fresh.filter("known_at is not null").select(*LINE_KEY, F.col("known_at").alias("arrived_at")).write.mode("overwrite").parquet(
            batch_folder(self.superseded, batch)
        )
        touched = fresh.select(F.explode(F.array("order_number", "known_order")).alias("order_number")).filter("order_number is not null").distinct()
        again = summarise_orders(self.valid_lines(batch + 1).join(touched, "order_number", "left_semi"))
        self.after(batch - 1).join(touched, "order_number", "left_anti").unionByName(again).write.mode("overwrite").parquet(batch_folder(self.status, batch))

    def after(self, batch: int) -> DataFrame:
        """The status table as ``batch`` left it."""
        if batch < 0:
            return self.spark.createDataFrame([], STATUS_SCHEMA)
        return self.spark.read.schema(STATUS_SCHEMA).parquet(batch_folder(self.status, batch))

    def run(self, stream: DataFrame) -> int:
        """Take everything the stream has now; returns the number of the last batch, -1 if there never was one."""
        writer = stream.writeStream.foreachBatch(self.take).option("checkpointLocation", self.checkpoint)
        writer.trigger(availableNow=True).start().awaitTermination()
        last = -1
        while path_exists(self.spark, f"{batch_folder(self.status, last + 1)}/_SUCCESS"):
            last += 1
        return last


def order_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the landed order events and publish the status of every order, and the unusable lines in a table of their own."""
    source = f"{folder.rstrip('/')}/landing_records.parque[t]"  # a table stored as one file is followed as well
    orders = OrderStatus(spark, "order_status", source)
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_BATCH).option("maxFileAge", MAX_FILE_AGE).parquet(source)
    last = orders.run(stream)
    unusable = orders.valid_lines(last + 1).filter("unusable is not null")
    reload_table(unusable.select(*LINE_KEY, "arrived_at", F.col("unusable").alias("record")), "order_events_quarantine")
    return reload_table(orders.after(last), "order_status")

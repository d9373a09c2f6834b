"""The order in which the tables of a mapping catalogue can be loaded, at any depth, as joins over the catalogue.

Tables are taken off in waves: first those that need no other table, then those that need only tables taken before. What is left over lies in
a loop or needs a table that does. There, every table is named for the greatest table that can reach it; the tables of
one name that reach back to it are a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimload.functions import is_empty
from dimload.session import ensure_checkpoint_dir, new_folder


def _without(df: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    return df.join(gone.select(F.col("table").alias(column)), column, "left_anti")


def _trim(needs: DataFrame) -> DataFrame:
    """Leave out needs of tables that no table of ``needs`` needs, again and again: those are in no loop."""
    while True:
        kept = needs.join(needs.select(F.col("need").alias("table")).distinct(), "table", "left_semi").checkpoint()
        if kept.count() == needs.count():
            return kept
        needs = kept


def _name_by_greatest(needs: DataFrame) -> DataFrame:
    """``table, name``: the greatest table from which a chain of needs leads to it, or the table itself."""
    tables = needs.select("table").union(needs.select("need")).distinct()
    names = tables.withColumn("name", F.col("table")).checkpoint()
    while True:
        passed = needs.join(names, "table").select(F.col("need").alias("table"), "name")
        after = names.union(passed).groupBy("table").agg(F.max("name").alias("name")).checkpoint()
        if after.join(names, ["table", "name"], "left_anti").isEmpty():
            return after
        names = after


def tables_in_loops(needs: DataFrame) -> DataFrame:
    """``table`` for every table that needs itself, directly or through others. ``needs``: distinct ``table, need``."""
    found = needs.filter("table = need").select("table").checkpoint()
    needs = _trim(needs.filter("table != need").checkpoint())
    while not needs.isEmpty():
        names = _name_by_greatest(needs)
        same = (
            needs.join(names, "table").join(names.select(F.col("table").alias("need"), F.col("name").alias("need_name")), "need")
            .filter("name = need_name").select("table", "need", "name").checkpoint()
        )
        # From the table that gave the name, back along the needs of the same name.
        reached = names.filter("table = name").checkpoint()
        newest = reached
        while not newest.isEmpty():
            step = same.join(newest.select(F.col("table").alias("need"), "name"), ["need", "name"], "left_semi").select("table", "name").distinct()
            newest = step.join(reached, ["table", "name"], "left_anti").checkpoint()
            reached = reached.union(newest).checkpoint()
        several = reached.groupBy("name").count().filter("count > 1")
        found = found.union(reached.join(several, "name", "left_semi").select("table")).distinct().checkpoint()
        needs = _trim(_without(_without(needs, "table", reached), "need", reached).checkpoint())
    return found


def load_order(mappings: DataFrame) -> DataFrame:
    """``target_table, needs, in_loop, wave`` for every target table of a mapping catalogue.

    A table needs the tables among its sources that are targets themselves; files and other source tables are there from the start.
    ``needs`` counts them. ``wave`` is 1 without needs, else one more than the latest wave among them, and NULL for tables
    that are in a loop or need one that is. Names compare exactly; NULL and '' are no name. Repeated rows change nothing.
    """
    spark = mappings.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = mappings.filter(~is_empty("target_table")).select(F.col("target_table").alias("table"), F.col("source_table").alias("need")).distinct()
    tables = pairs.select("table").distinct().checkpoint()
    needs = pairs.join(tables.select(F.col("table").alias("need")), "need", "left_semi").select("table", "need").checkpoint()

    folder, wave, left, open_needs = new_folder(spark, "load_order"), 0, tables, needs
    while True:
        ready = _without(left, "table", open_needs).checkpoint()
        if wave and ready.isEmpty():
            break
        wave += 1
        ready.write.parquet(f"{folder}/wave={wave}")
        left = _without(left, "table", ready).checkpoint()
        open_needs = _without(open_needs, "need", ready).checkpoint()
    waves = spark.read.schema("table string, wave int").parquet(folder)
    loops = tables_in_loops(open_needs).withColumn("in_loop", F.lit(True))
    counts = needs.groupBy("table").agg(F.count(F.lit(1)).alias("needs"))
    return tables.join(counts, "table", "left").join(loops, "table", "left").join(waves, "table", "left").select(
        F.col("table").alias("target_table"), F.coalesce("needs", F.lit(0)).cast("long").alias("needs"), F.coalesce("in_loop", F.lit(False)).alias("in_loop"), "wave"
    )

"""Mixing documents of several sources to target token shares by entropy balancing.

Each document gets a rate, the number of times the mix should take it. Among all rates that give every source
its target number of words, the chosen ones stay closest to 1 in relative entropy. By convex duality they are
``min(max_repeat, exp(multiplier * tilt))`` with one multiplier for each source, found by Newton steps. The
tilt lies between 0.5 and 1 and grows with the size of the document: long documents move a source towards its
target most, so they take more of the change.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimload.llm.columns import unused
from dimload.session import ensure_checkpoint_dir

#: Documents that are rounded together, about; their rounding errors cancel out.
BLOCK_DOCS = 4096
#: Sums of words are taken in whole thousandths, so that their order doesn't change them.
UNIT = 1000
TOLERANCE = 1e-5
MAX_STEPS = 30


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources the ``weights`` in turn, by name, null last. ``sources`` has one short row for each
    source, which is all that the order runs over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    chosen = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.withColumn("weight", chosen)


def capped_targets(sources: DataFrame, max_repeat: float = 3.0) -> DataFrame:
    """Add ``target``: all words shared out by ``weight``, none above ``max_repeat`` times its source.

    What a capped source can't take goes to the others by weight. In the order of words for each unit of
    weight the capped sources come first, so running sums over the sources find where they end.
    """
    order = Window.orderBy((F.col("source_size") / F.col("weight")).asc(), F.col("source").asc_nulls_first())
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * F.lit(float(max_repeat))
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    leveled = sources.withColumn("_level", left / F.sum("weight").over(rest))
    level = F.first(F.when(F.col("weight") * F.col("_level") <= cap, F.col("_level")), ignorenulls=True).over(whole)
    return leveled.withColumn("target", F.least(cap, F.col("weight") * F.coalesce(level, F.lit(math.inf)))).drop("_level")


def _tilt() -> Column:
    return 0.5 + 0.5 * F.col("size") / (F.col("size") + F.col("mean_size"))


def _rate(max_repeat: float) -> Column:
    return F.least(F.lit(float(max_repeat)), F.exp(F.col("multiplier") * _tilt()))


def balance(cells: DataFrame, sources: DataFrame, max_repeat: float = 3.0) -> DataFrame:
    """Newton steps on the dual of every source at once; ``sources`` gains ``multiplier``.

    ``cells`` counts the documents ``n`` of each ``source`` and ``size``, which is all the dual depends on.
    A step sums the words taken and their slope over the cells; a bracket around the root catches steps that
    the cap at ``max_repeat`` misleads. The multipliers stay in a table, one row for each source.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    top = 2 * math.log(max_repeat) + 1
    ratio = F.log(F.greatest(F.col("target") / F.col("source_size"), F.lit(1e-12)))
    state = sources.filter("source_size > 0").select(
        F.col("source").alias("key"), "mean_size", "target", "source_size",
        F.least(F.greatest(2 * ratio, ratio), F.lit(top)).alias("high"),
        F.least(2 * ratio, ratio).alias("low"),
        F.least(ratio * 4 / 3, F.lit(top)).alias("multiplier"),
        F.lit(False).alias("done"),
    ).withColumn("high", F.when(F.col("target") > F.col("source_size"), F.lit(top)).otherwise(F.col("high")))
    words = F.col("n") * F.col("size") * _rate(max_repeat)
    free = F.exp(F.col("multiplier") * _tilt()) < float(max_repeat)
    for _ in range(MAX_STEPS):
        sums = (
            cells.join(state, F.col("source").eqNullSafe(F.col("key")))
            .groupBy("key", "mean_size", "target", "source_size", "high", "low", "multiplier")
            .agg(
                F.sum(F.round(words * UNIT).cast("long")).alias("taken"),
                F.sum(F.when(free, F.round(words * _tilt() * UNIT)).otherwise(0).cast("long")).alias("slope"),
            )
        )
        error = F.col("taken") / UNIT - F.col("target")
        done = F.abs(error) <= TOLERANCE * F.col("source_size")
        low = F.when(error < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(error > 0, F.col("multiplier")).otherwise(F.col("high"))
        # Newton on the logarithm of the words taken, which is nearly a straight line.
        newton = F.col("multiplier") - F.log((F.col("taken") + 1) / (F.col("target") * UNIT + 1)) * (F.col("taken") + 1) / (F.col("slope") + 1)
        inside = (newton > low) & (newton < high)
        state = sums.select(
            "key", "mean_size", "target", "source_size", high.alias("high"), low.alias("low"),
            F.when(done, F.col("multiplier")).when(inside, newton).otherwise((low + high) / 2).alias("multiplier"),
            done.alias("done"),
        ).checkpoint()
        if state.filter(~F.col("done")).isEmpty():
            break
    return sources.join(state.select("key", "multiplier"), F.col("source").eqNullSafe(F.col("key")), "left").drop("key")


def _round_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Turn rates into whole copies, longest documents first, carrying the error on to the next document."""
    rows = rows.sort_values(["weight", "size", "doc"], ascending=[False, False, True], kind="stable")
    low = np.floor(rows["rate"].to_numpy() + 1e-9)
    part = np.maximum(rows["rate"].to_numpy() - low, 0)
    weight, up, carry = rows["weight"].to_numpy(), np.zeros(len(rows)), 0.0
    for i in np.flatnonzero(part > 1e-9):
        carry += part[i] * weight[i]
        if carry >= weight[i] / 2:
            up[i] = 1
            carry -= weight[i]
    return rows.assign(copies=(low + up).astype("int64"))[["doc", "source", "size", "copies"]]


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``doc, source, size, source_size, target, copies``.

    Returns one row for each distinct (id, source, size); rows that repeat all three get the same copies. The
    total stays at the words of all sources. Documents without words, and all documents of a source without
    words, get one copy. A null source is a source of its own, sorted last. An empty table gives an empty plan.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = (
        docs.select(F.col(id_col).alias("doc"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
        .groupBy("doc", "source", "size").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    )
    cells = items.groupBy("source", "size").agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("items")).checkpoint()
    sources = cells.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("docs"), F.sum("items").alias("items")
    ).withColumn("mean_size", F.col("source_size") / F.col("docs"))
    sources = capped_targets(cyclic_weights(sources, weights), max_repeat).checkpoint()
    balanced = balance(cells.filter("size > 0"), sources, max_repeat).select(
        F.col("source").alias("_s"), "source_size", "target", "mean_size", "multiplier",
        F.ceil(F.col("items") / BLOCK_DOCS).alias("blocks"),
    ).checkpoint()
    rated = items.join(balanced, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    rate = F.when(F.col("size") == 0, F.lit(1.0)).when(
        F.col("target") >= F.col("source_size") * F.lit(float(max_repeat)), F.lit(float(max_repeat))
    ).otherwise(_rate(max_repeat))
    copies = (
        rated.select("doc", "source", "size", (F.col("size") * F.col("rows")).alias("weight"), rate.alias("rate"),
                     F.pmod(F.xxhash64("doc", "size"), F.col("blocks")).alias("block"))
        .groupBy("source", "block")
        .applyInPandas(_round_block, items.select("doc", "source", "size", F.col("rows").alias("copies")).schema)
    )
    return copies.join(balanced.select("_s", "source_size", "target"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_plan` takes it, with the columns of ``docs``."""
    doc, source, size, copies, copy = (unused(docs, name) for name in ("of_doc", "of_source", "of_size", "copies", "copy"))
    plan = mix_plan(docs, weights, max_repeat, id_col, text_col, source_col).filter("copies > 0").select(
        F.col("doc").alias(doc), F.col("source").alias(source), F.col("size").alias(size), F.col("copies").alias(copies))
    same = (
        F.col(id_col).eqNullSafe(F.col(doc)) & F.col(source_col).eqNullSafe(F.col(source))
        & (word_count(F.col(text_col)) == F.col(size))
    )
    repeated = F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))).alias(copy)
    return docs.join(plan, same).select(*(F.col(f"`{c}`") for c in docs.columns), repeated).drop(copy)

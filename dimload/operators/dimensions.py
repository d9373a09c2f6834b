"""Dimension and fact loading: batch resolution, surrogate keys, slowly changing dimensions of
types 0, 1 and 2, keyed updates, gold tables and fact key lookups.

Two ways to maintain a dimension are offered and give the same table:

* incremental (:func:`scd0`, :func:`scd1`, :func:`scd2`): current dimension + one resolved batch ->
  next dimension, for the daily run;
* replay (:func:`scd0_replay`, :func:`scd1_replay`, :func:`scd2_replay`): all batches at once ->
  the dimension that applying them one by one in date order leaves. It needs one shuffle by business
  key instead of one join per batch, which is how a backfill over years of extracts should run.

Surrogate keys never come from a global ``row_number`` (one task) or from
``monotonically_increasing_id`` (depends on partitioning). Keys are numbered inside fixed hash
buckets of the business key and offset by the sizes of the preceding buckets, so they depend only on
the set of members.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimload.functions import exact_time, fail_if
from dimload.session import ensure_checkpoint_dir

COPY_CHUNK = 100_000


def resolve_rows(df: DataFrame, by: Sequence[str], attrs: Sequence[str], order_col: str = "extracted_at") -> DataFrame:
    """One row per ``by`` group: exact copies count once, the row with the latest ``order_col`` wins,
    and differing rows tied on it fail the job.

    Two partial aggregations (per group and time, then per group) replace a window, so a group
    holding a large share of the rows collapses on the map side instead of landing in one task.
    Returns ``by``, ``attrs`` and ``order_col``.
    """
    by, attrs = list(by), list(attrs)
    per_time = df.groupBy(*by, order_col).agg(
        F.min(F.struct(*attrs)).alias("_lo"), F.max(F.struct(*attrs)).alias("_hi")
    )
    per_group = per_time.groupBy(*by).agg(F.max(F.struct(order_col, "_lo", "_hi")).alias("_top"))
    conflict = ~F.col("_top._lo").eqNullSafe(F.col("_top._hi"))
    msg = F.concat(F.lit("conflicting rows for one key at its latest time: "), F.to_json(F.struct(*by), {"ignoreNullFields": "false"}))
    return per_group.filter(fail_if(conflict, msg)).select(
        *by, *[F.col("_top._lo")[a].alias(a) for a in attrs], F.col("_top")[order_col].alias(order_col)
    )


def number_rows(
    df: DataFrame,
    name: str,
    start: int = 0,
    order_cols: Sequence[str] | None = None,
    group_col: str | None = None,
    copies: bool = False,
) -> DataFrame:
    """Number the rows ``start + 1 .. start + n`` into column ``name`` (bigint).

    Order: ``group_col`` first if given, then ``order_cols`` (default: every column). Rows must be distinct on
    them unless ``copies=True``: copies are then counted once on the map side and re-expanded in chunks spread
    over tasks, so a group of copies holding a third of the table still runs in parallel. A number is the rank
    in that order, so it depends only on the rows, never on partitioning or task count.
    """
    order = [*([group_col] if group_col else []), *(order_cols or [c for c in df.columns if c != group_col])]
    if copies:
        base = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    else:
        base = df.withColumn("_n", F.lit(1).cast("bigint"))
    # Ranges of the order, one for each task. They are written once: their bounds are sampled, and sizes and
    # ranks must see the same ones.
    ensure_checkpoint_dir(df.sparkSession)
    base = base.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = base.groupBy("_range").agg(F.sum("_n").alias("_size"))  # one row for each range
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = base.withColumn("_rank", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    keyed = ranked.join(offsets, "_range").withColumn("_first", F.lit(start + 1).cast("bigint") + F.col("_offset") + F.col("_rank"))
    keyed = keyed.drop("_range", "_offset", "_rank")
    if not copies:
        return keyed.withColumn(name, F.col("_first")).drop("_n", "_first")
    chunks = keyed.withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / COPY_CHUNK).cast("bigint")))
    ).repartition("_first", "_c")
    lo = F.col("_c") * COPY_CHUNK
    hi = F.least(F.col("_n"), lo + COPY_CHUNK) - 1
    expanded = chunks.withColumn("_i", F.explode(F.sequence(lo, hi)))
    return expanded.withColumn(name, F.col("_first") + F.col("_i")).drop("_n", "_first", "_c", "_i")


def max_key(dim: DataFrame, key_col: str) -> int:
    """Largest surrogate key of a dimension, 0 when empty (one scalar reaches the driver)."""
    row = dim.agg(F.max(key_col)).first()
    return int(row[0]) if row and row[0] is not None else 0


def assign_surrogate_keys(
    members: DataFrame, key: Sequence[str], key_col: str, start: int = 0, group_col: str | None = None
) -> DataFrame:
    """Give each member (distinct on ``key``) a key in ``start + 1 .. start + n``; see :func:`number_rows`."""
    return number_rows(members, key_col, start=start, order_cols=list(key), group_col=group_col)


# ---------------------------------------------------------------------------------------------
# Incremental maintenance: current dimension + one resolved batch -> next dimension.


def _batch_side(batch: DataFrame, key: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    return batch.select(*key, *[F.col(c).alias("_new_" + c) for c in tracked], F.lit(True).alias("_in"))


def scd0(dim: DataFrame, batch: DataFrame, key: Sequence[str], tracked: Sequence[str], key_col: str) -> DataFrame:
    """Type 0: insert unseen keys with new surrogate keys; never update known ones."""
    new = batch.join(dim.select(*key), list(key), "left_anti").select(*key, *tracked)
    keyed = assign_surrogate_keys(new, key, key_col, start=max_key(dim, key_col))
    return dim.unionByName(keyed.select(*dim.columns))


def scd1(dim: DataFrame, batch: DataFrame, key: Sequence[str], tracked: Sequence[str], key_col: str) -> DataFrame:
    """Type 1: insert unseen keys; overwrite the tracked values of known ones, keeping their keys.

    ``batch`` holds one row per key (see :func:`resolve_rows`). Members missing from the batch stay.
    """
    nb = _batch_side(batch, key, tracked)
    updated = dim.join(nb, list(key), "left").select(
        key_col, *key, *[F.when(F.col("_in"), F.col("_new_" + c)).otherwise(F.col(c)).alias(c) for c in tracked],
        *[c for c in dim.columns if c not in (key_col, *key, *tracked)],
    )
    new = batch.join(dim.select(*key), list(key), "left_anti").select(*key, *tracked)
    keyed = assign_surrogate_keys(new, key, key_col, start=max_key(dim, key_col))
    return updated.select(*dim.columns).unionByName(keyed, allowMissingColumns=True)


def scd2(
    dim: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    key_col: str,
    as_of: _dt.date,
    compare: str = "current",
) -> DataFrame:
    """Type 2: close the current version of a changed key and insert new versions.

    ``dim`` has ``key_col``, the key, the tracked columns, ``CurrentFlag``, ``StartDate``, ``EndDate``.
    A changed key's current version gets ``CurrentFlag`` 0 and ``EndDate`` = ``as_of`` - 1 day; the new
    version starts at ``as_of``. ``compare="current"`` compares with the current version;
    ``"history"`` counts a row as changed only if it equals none of the key's versions. A second change
    on the day of the current version replaces it in place; ``as_of`` before the latest ``StartDate``
    is refused.
    """
    if compare not in ("current", "history"):
        raise ValueError("compare must be 'current' or 'history'")
    latest = dim.agg(F.max("StartDate")).first()[0]
    if latest is not None and as_of < latest:
        raise ValueError(f"as_of {as_of} is before the latest version start {latest}")
    day = F.lit(as_of).cast("date")
    nb = _batch_side(batch, key, tracked)
    current = dim.filter(F.col("CurrentFlag") == 1)
    closed = dim.filter(F.col("CurrentFlag") != 1)
    cur = current.join(nb, list(key), "left")
    if compare == "current":
        changed = F.col("_in") & ~F.struct(*tracked).eqNullSafe(F.struct(*[F.col("_new_" + c) for c in tracked]))
    else:
        versions = dim.select(*key, *[F.col(c).alias("_v_" + c) for c in tracked])
        same = F.lit(True)
        for c in tracked:
            same = same & nb["_new_" + c].eqNullSafe(versions["_v_" + c])
        cond = same
        for k in key:
            cond = cond & (nb[k] == versions[k])
        hits = nb.join(versions, cond, "left_semi").select(*key).withColumn("_hit", F.lit(True))
        cur = cur.join(hits, list(key), "left")
        changed = F.col("_in") & F.col("_hit").isNull()
    cur = cur.withColumn("_changed", F.coalesce(changed, F.lit(False)))
    in_place = F.col("_changed") & (F.col("StartDate") == day)
    close = F.col("_changed") & (F.col("StartDate") != day)
    kept = cur.select(
        key_col,
        *key,
        *[F.when(in_place, F.col("_new_" + c)).otherwise(F.col(c)).alias(c) for c in tracked],
        F.when(close, F.lit(0)).otherwise(F.col("CurrentFlag")).alias("CurrentFlag"),
        "StartDate",
        F.when(close, F.date_sub(day, 1)).otherwise(F.col("EndDate")).alias("EndDate"),
    )
    reopened = cur.filter(close).select(*key, *[F.col("_new_" + c).alias(c) for c in tracked])
    new = batch.join(dim.select(*key), list(key), "left_anti").select(*key, *tracked)
    fresh = assign_surrogate_keys(reopened.unionByName(new), key, key_col, start=max_key(dim, key_col)).select(
        key_col, *key, *tracked,
        F.lit(1).alias("CurrentFlag"), day.alias("StartDate"), F.lit(None).cast("date").alias("EndDate"),
    )
    return closed.select(*kept.columns).unionByName(kept).unionByName(fresh).select(*dim.columns)


# ---------------------------------------------------------------------------------------------
# Replay: every batch at once -> the dimension left by applying them one by one in date order.


def _resolved(batches: DataFrame, key, tracked, batch_col, order_col) -> DataFrame:
    return resolve_rows(batches, [*key, batch_col], tracked, order_col).drop(order_col)


def scd0_replay(batches, key, tracked, key_col, batch_col="batch_date", order_col="extracted_at") -> DataFrame:
    """Type 0 over all batches: each key with its row from the earliest batch holding it."""
    rows = _resolved(batches, key, tracked, batch_col, order_col)
    first = rows.groupBy(*key).agg(F.min(F.struct(batch_col, *tracked)).alias("_r"))
    members = first.select(*key, F.col("_r")[batch_col].alias("_g"), *[F.col("_r")[c].alias(c) for c in tracked])
    keyed = assign_surrogate_keys(members, key, key_col, group_col="_g")
    return keyed.select(key_col, *key, *tracked)


def scd1_replay(batches, key, tracked, key_col, batch_col="batch_date", order_col="extracted_at") -> DataFrame:
    """Type 1 over all batches: each key with its row from the latest batch holding it; keys are
    numbered in order of first appearance, as the incremental loads give them."""
    rows = _resolved(batches, key, tracked, batch_col, order_col)
    agg = rows.groupBy(*key).agg(
        F.min(batch_col).alias("_g"), F.max(F.struct(batch_col, *tracked)).alias("_r")
    )
    members = agg.select(*key, "_g", *[F.col("_r")[c].alias(c) for c in tracked])
    keyed = assign_surrogate_keys(members, key, key_col, group_col="_g")
    return keyed.select(key_col, *key, *tracked)


def scd2_replay(
    batches, key, tracked, key_col, compare="current", batch_col="batch_date", order_col="extracted_at"
) -> DataFrame:
    """Type 2 over all batches, each applied as of its ``batch_col`` day.

    ``compare="current"``: a version starts wherever a key's row differs from its previous present
    row. ``"history"``: a version starts at the first appearance of each distinct row of a key, since
    a row equal to any earlier version adds nothing. A key has at most one row per batch, so the
    window per key holds at most one row per batch.
    """
    rows = _resolved(batches, key, tracked, batch_col, order_col)
    by_key = Window.partitionBy(*key).orderBy(batch_col)
    if compare == "current":
        prev = F.lag(F.struct(*tracked)).over(by_key)
        starts = rows.withColumn("_prev", prev).filter(
            F.col("_prev").isNull() | ~F.struct(*tracked).eqNullSafe(F.col("_prev"))
        ).drop("_prev")
    elif compare == "history":
        starts = rows.groupBy(*key, *tracked).agg(F.min(batch_col).alias(batch_col))
    else:
        raise ValueError("compare must be 'current' or 'history'")
    nxt = F.lead(batch_col).over(Window.partitionBy(*key).orderBy(batch_col))
    versions = starts.withColumn("_next", nxt).select(
        *key, *tracked,
        F.when(F.col("_next").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("CurrentFlag"),
        F.col(batch_col).cast("date").alias("StartDate"),
        F.date_sub(F.col("_next"), 1).alias("EndDate"),
    )
    keyed = number_rows(versions, key_col, order_cols=list(key), group_col="StartDate")
    return keyed.select(key_col, *key, *tracked, "CurrentFlag", "StartDate", "EndDate")


def as_of_view(versions: DataFrame, key: Sequence[str], day: _dt.date) -> DataFrame:
    """Each key's version valid on ``day``: ``StartDate <= day`` and ``EndDate`` NULL or ``>= day``."""
    d = F.lit(day).cast("date")
    return versions.filter((F.col("StartDate") <= d) & (F.col("EndDate").isNull() | (F.col("EndDate") >= d)))


# ---------------------------------------------------------------------------------------------
# Keyed updates, gold tables and facts.


def update_by_key(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    set_cols: Sequence[str],
    where: Callable[[Callable[[str], Column]], Column] | None = None,
) -> DataFrame:
    """``UPDATE target SET set_cols = change values WHERE key matches [AND where]``, as one join.

    ``changes`` must hold one row per key. ``where`` receives ``new(c)``, the change row's column
    ``c``; target columns are plain ``F.col``. NULL conditions do not update.
    """
    needed = sorted(set(changes.columns) - set(key))
    ch = changes.select(*key, *[F.col(c).alias("_new_" + c) for c in needed], F.lit(True).alias("_hit"))
    cond = F.col("_hit")
    if where is not None:
        cond = cond & where(lambda c: F.col("_new_" + c))
    cond = F.coalesce(cond, F.lit(False))
    joined = target.join(ch, list(key), "left")
    return joined.select(
        *[F.when(cond, F.col("_new_" + c)).otherwise(F.col(c)).alias(c) if c in set_cols else F.col(c) for c in target.columns]
    )


def init_dimension(df: DataFrame, at: _dt.datetime, key_col: str = "surrogate_key") -> DataFrame:
    """Gold dimension: validity from ``at`` with no end, current flag, and a surrogate key per row
    (copies get distinct keys; the numbering depends only on the rows)."""
    stamped = df.withColumns(
        {
            "effective_start_date": exact_time(at).cast("timestamp"),
            "effective_end_date": F.lit(None).cast("timestamp"),
            "is_current": F.lit(True),
        }
    )
    return number_rows(stamped, key_col, order_cols=df.columns, copies=True).select(*stamped.columns, key_col)


def stamp_fact(df: DataFrame, at: _dt.datetime) -> DataFrame:
    """Gold fact: ``load_date`` (the calendar day of ``at``) and ``last_updated`` = ``at``."""
    ts = exact_time(at).cast("timestamp")
    return df.withColumns({"load_date": F.lit(at.date()), "last_updated": ts})


def load_fact(
    facts: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    customer_on: tuple[str, str] = ("CustomerAccountNumber", "CustomerAccountNumber"),
    employee_on: tuple[str, str] = ("EmployeeIdentifier", "EmployeeID"),
    date_col: str = "OrderDate",
    customer_key: str = "CustomerKey",
    employee_key: str = "EmployeeKey",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Swap business keys for surrogate keys; an unknown member is -1.

    Customers (type 1) match on the key alone. Employees (type 2) match the version whose
    ``StartDate <= day(date_col) <= EndDate`` (NULL ``EndDate`` open); ``EmployeeVersionStart`` is
    that version's start. Versions of a key never overlap, so neither lookup multiplies rows. Columns
    in ``carry`` are copied from the matched employee version as ``Employee<col>``.
    """
    c = customers.select(F.col(customer_key).alias("_ck"), F.col(customer_on[1]).alias("_cbk"))
    e = employees.select(
        F.col(employee_key).alias("_ek"), F.col(employee_on[1]).alias("_ebk"),
        F.col("StartDate").alias("_es"), F.col("EndDate").alias("_ee"),
        *[F.col(x).alias("_ec_" + x) for x in carry],
    )
    day = F.to_date(facts[date_col])
    with_c = facts.join(c, facts[customer_on[0]] == c["_cbk"], "left")
    cond = (with_c[employee_on[0]] == e["_ebk"]) & (e["_es"] <= day) & (e["_ee"].isNull() | (day <= e["_ee"]))
    joined = with_c.join(e, cond, "left")
    return joined.select(
        *[facts[x] for x in facts.columns],
        F.coalesce(F.col("_ck"), F.lit(-1)).cast("bigint").alias(customer_key),
        F.coalesce(F.col("_ek"), F.lit(-1)).cast("bigint").alias(employee_key),
        F.col("_es").alias("EmployeeVersionStart"),
        *[F.col("_ec_" + x).alias("Employee" + x) for x in carry],
    )


def merge_by_key(table: DataFrame, changes: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``table`` by ``key`` (NULL keys equal): the change with the greatest
    ``order`` per key inserts it or replaces the whole row; other rows stay. Re-applying the same
    changes gives the same table."""
    cols = table.columns
    best = changes.groupBy(*key).agg(F.max(F.struct(*order, *[c for c in cols if c not in key])).alias("_r"))
    latest = best.select(*key, *[F.col("_r")[c].alias(c) for c in cols if c not in key]).select(*cols)
    keys = latest.select([F.col(k).alias("_mk_" + k) for k in key])
    cond = None
    for k in key:
        e = table[k].eqNullSafe(keys["_mk_" + k])
        cond = e if cond is None else cond & e
    return table.join(keys, cond, "left_anti").unionByName(latest)

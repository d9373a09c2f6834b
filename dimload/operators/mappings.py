"""Operators on source-to-target column mapping catalogues: audit findings, audit summary and
column lineage.

A catalogue is a DataFrame with one row per column mapping (``mapping_id``, ``source_table``,
``source_file``, ``source_column``, ``target_table``, ``target_column``, ``data_type``,
``transformation_rule``, ``validation_name``, ``transformation_name``, ``is_derived``). Findings are
column expressions over each row, so auditing a whole catalogue is one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimload.functions import is_empty
from dimload.session import ensure_checkpoint_dir

# Name fragments (lower case) that suggest a column's kind.
TEMPORAL_HINTS = ["date", "time", "created", "modified", "updated"]
ID_HINTS = ["id", "_key", "key_"]
AMOUNT_HINTS = ["amount", "price", "cost", "value", "total"]
# Types (lower case) that fit each kind.
TEMPORAL_TYPES = ["timestamp", "date"]
ID_TYPES = ["integer", "long", "string"]
AMOUNT_TYPES = ["double", "decimal", "float"]

# Rule fragments that make a transformation complex: CASE WHEN or one of these function calls.
COMPLEX_RULE_PATTERN = r"case\s+when|(substring|datepart|cast|convert|isnull|coalesce)\s*\("
# Database-only functions, each with its own warning.
DATABASE_FUNCTIONS = [
    ("fn_newid", "newid()"),
    ("fn_getdate", "getdate()"),
    ("fn_sysdatetime", "sysdatetime()"),
    ("fn_user_name", "user_name()"),
    ("fn_suser_name", "suser_name()"),
]
# SQL reserved words that should not name a target column.
RESERVED_WORDS = [
    "select", "from", "where", "group", "order", "having", "union", "join", "inner", "outer", "left", "right", "on",
    "as", "distinct", "all", "and", "or", "not", "in", "exists", "between", "like", "is", "null", "true", "false",
    "case", "when", "then", "else", "end",
]
MAX_NAME_LENGTH = 100


def _contains_any(c: Column, fragments: list[str]) -> Column:
    out = None
    for f in fragments:
        e = c.contains(f)
        out = e if out is None else out | e
    return out


def _findings(pairs: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in pairs]))


def issues() -> Column:
    """Blocking issues of a mapping row, in order; empty when none. NULL and '' are empty; name and
    type tests ignore case; containment is a substring test."""
    source = F.lower(F.col("source_column"))
    dtype = F.lower(F.col("data_type"))
    typed = ~is_empty("data_type")
    return _findings(
        [
            ("no_source", is_empty("source_table") & is_empty("source_file")),
            ("no_source_column", is_empty("source_column")),
            ("no_target_table", is_empty("target_table")),
            ("no_target_column", is_empty("target_column")),
            ("no_data_type", is_empty("data_type")),
            ("temporal_type", typed & _contains_any(source, TEMPORAL_HINTS) & ~dtype.isin(*TEMPORAL_TYPES)),
            ("id_type", typed & _contains_any(source, ID_HINTS) & ~dtype.isin(*ID_TYPES)),
            ("amount_type", typed & _contains_any(source, AMOUNT_HINTS) & ~dtype.isin(*AMOUNT_TYPES)),
        ]
    )


def warnings() -> Column:
    """Review warnings of a mapping row, in order; empty when none."""
    rule = F.lower(F.col("transformation_rule"))
    target = F.col("target_column")
    pairs = [("complex_rule", rule.rlike(COMPLEX_RULE_PATTERN))]
    pairs += [(name, rule.contains(call)) for name, call in DATABASE_FUNCTIONS]
    pairs += [
        ("reserved_name", F.lower(target).isin(*RESERVED_WORDS)),
        ("special_chars", target.rlike("[^A-Za-z0-9_]")),
        ("long_name", F.length(target) > MAX_NAME_LENGTH),
        ("derived_without_rule", F.col("is_derived") & is_empty("transformation_rule")),
    ]
    return _findings(pairs)


def audit_mappings(mappings: DataFrame, issues_only: bool = False) -> DataFrame:
    """Every mapping row with ``issues``, ``warnings`` and ``requires_review`` (an issue, or more than
    two warnings). No row is dropped unless ``issues_only``, which keeps the rows with an issue, as a
    validation report lists them."""
    out = mappings.withColumns({"issues": issues(), "warnings": warnings()})
    out = out.withColumn("requires_review", (F.size("issues") > 0) | (F.size("warnings") > 2))
    return out.filter(F.size("issues") > 0) if issues_only else out


def audit_summary(audited: DataFrame) -> DataFrame:
    """One row of audit counts: all mappings, with findings, with issues, issue and warning totals,
    and mappings needing review."""
    n_issues, n_warnings = F.size("issues"), F.size("warnings")
    return audited.agg(
        F.count(F.lit(1)).alias("total_mappings"),
        F.count_if((n_issues > 0) | (n_warnings > 0)).alias("with_findings"),
        F.count_if(n_issues > 0).alias("with_issues"),
        F.coalesce(F.sum(n_issues), F.lit(0)).cast("bigint").alias("issue_count"),
        F.coalesce(F.sum(n_warnings), F.lit(0)).cast("bigint").alias("warning_count"),
        F.count_if(F.col("requires_review")).alias("review_count"),
    )


def trace_lineage(mappings: DataFrame, max_depth: int = 10) -> DataFrame:
    """Follow every mapping row upstream, along every branch, to the origin of its column.

    Row U is upstream of row R when ``U.target_table = R.source_table`` and
    ``U.target_column = R.source_column`` (exact, all four non-empty). A path ends at a row with no
    upstream row, before a row already on it (``cyclic``), or after ``max_depth`` rows. One row per
    path: start ``mapping_id``, ``path``, the end row's ``origin_table``/``origin_file``/``origin_column``,
    the non-empty rules from end to start joined by ``' | '`` (NULL if none), and ``is_derived`` (any).

    Each step is one join of the open paths with the upstream edges; the open paths are checkpointed
    between steps so the plan stays one step deep, and the walk stops as soon as no path is open.
    """
    spark = mappings.sparkSession
    ensure_checkpoint_dir(spark)
    m = mappings.select(
        "mapping_id", "source_table", "source_file", "source_column", "target_table", "target_column",
        F.when(~is_empty("transformation_rule"), F.col("transformation_rule")).alias("rule"),
        F.coalesce(F.col("is_derived"), F.lit(False)).alias("derived"),
    )
    linkable = ~is_empty("source_table") & ~is_empty("source_column")
    feeds = ~is_empty("target_table") & ~is_empty("target_column")
    down = m.filter(linkable).select(F.col("mapping_id").alias("_down"), "source_table", "source_column")
    up = m.filter(feeds).select(
        F.col("mapping_id").alias("_up"), F.col("target_table").alias("source_table"),
        F.col("target_column").alias("source_column"),
    )
    edges = down.join(up, ["source_table", "source_column"]).select("_down", "_up").checkpoint()
    rows = m.select(
        F.col("mapping_id").alias("_id"), F.col("source_table").alias("_ot"), F.col("source_file").alias("_of"),
        F.col("source_column").alias("_oc"), F.col("rule").alias("_rule"), F.col("derived").alias("_der"),
    )
    frontier = m.select(
        F.col("mapping_id").alias("start"), F.array(F.col("mapping_id")).alias("path"),
        F.array(F.col("rule")).alias("rules"), F.col("derived").alias("any_derived"),
        F.col("mapping_id").alias("_end"),
    )
    done = []
    for depth in range(1, max_depth + 1):
        if depth == max_depth:
            done.append(frontier.withColumn("cyclic", F.lit(False)))
            break
        stepped = frontier.join(edges, frontier["_end"] == edges["_down"], "left")
        ended = stepped.filter(F.col("_up").isNull()).select(*frontier.columns, F.lit(False).alias("cyclic"))
        looped = stepped.filter(F.array_contains("path", F.col("_up"))).select(*frontier.columns, F.lit(True).alias("cyclic"))
        onward = stepped.filter(F.col("_up").isNotNull() & ~F.array_contains("path", F.col("_up")))
        nxt = onward.join(rows, onward["_up"] == rows["_id"]).select(
            "start",
            F.concat("path", F.array("_up")).alias("path"),
            F.concat("rules", F.array("_rule")).alias("rules"),
            (F.col("any_derived") | F.col("_der")).alias("any_derived"),
            F.col("_up").alias("_end"),
        )
        done += [ended, looped]
        frontier = nxt.checkpoint()
        if frontier.isEmpty():
            break
    paths = done[0]
    for d in done[1:]:
        paths = paths.unionByName(d)
    paths = paths.dropDuplicates(["path"])
    final = paths.join(rows, paths["_end"] == rows["_id"])
    joined_rules = F.array_join(F.reverse(F.filter("rules", lambda r: r.isNotNull())), " | ")
    return final.select(
        F.col("start").alias("mapping_id"),
        "path",
        F.col("_ot").alias("origin_table"),
        F.col("_of").alias("origin_file"),
        F.col("_oc").alias("origin_column"),
        F.when(joined_rules != "", joined_rules).alias("rules"),
        F.col("any_derived").alias("is_derived"),
        "cyclic",
    )

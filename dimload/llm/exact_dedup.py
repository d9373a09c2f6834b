"""Exact deduplication of documents by content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimload.llm.columns import unused

#: The six ASCII white-space characters.
WHITE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space turned into one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE, " ")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document the group of equal texts it belongs to.

    Texts are grouped by a 128-bit content hash. Inside a hash group the normalised texts themselves are
    compared, so a collision never joins two different texts; copies meet in a partial aggregation before
    the shuffle, so a text with very many copies costs one row per input partition. Only hashes travel back
    to the documents.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``, one row per input row. ``keep_id`` is the
    smallest id of the group. A null text equals an empty one. A null id is never the smallest unless the
    group has no other, and then its rows are all kept. Rows that repeat an id count separately in
    ``group_size`` and are all kept if that id is the smallest. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_text"))
    groups = (
        rows.select("_id", "_text", F.unhex(F.md5("_text")).alias("_hash"))
        .groupBy("_hash", "_text")
        .agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("_text", 256).alias("_group"), "keep_id", "group_size")
    )
    return (
        rows.select("_id", F.sha2("_text", 256).alias("_group"))
        .join(groups, "_group")
        .select(
            F.col("_id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("_group").alias("text_sha256"),
        )
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text equals that of a row with a smaller id; all columns stay."""
    gone = unused(docs, "gone")
    dropped = exact_groups(docs, id_col, text_col).filter(~F.col("kept")).select(F.col(id_col).alias(gone)).distinct()
    return docs.join(dropped, F.col(id_col).eqNullSafe(F.col(gone)), "left_anti")

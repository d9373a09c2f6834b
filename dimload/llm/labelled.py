"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text_col, label`` of at most ``limit`` labelled documents, chosen by a hash of the id.

    Labels must be 0 or 1; null ones are left out, and an id with several labels counts as 1 only if all are.
    The chosen ids, ``limit`` short rows, are sent to every task.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(id_col).agg(F.min(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64(id_col), id_col).limit(limit)
        .withColumnRenamed(id_col, "_id")
    )
    return docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select(id_col, text_col, F.col("_label").alias("label"))

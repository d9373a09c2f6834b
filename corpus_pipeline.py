"""From raw documents to the token ids of a training corpus, in stages that each write a table.

A stage is a function of (spark, docs, folder): ``docs`` is what the stage before kept, ``folder`` holds the
input tables. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimload.llm import bpe, exact_dedup, mixing, ngram_join, quality_rules
from dimload.llm.queries import table, word_bpe_vocabulary
from dimload.session import new_folder, short_lived_shuffles


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that fail the base rules or that the trained classifier rejects."""
    model = quality_rules.train_ngram_model(docs, table(spark, folder, "labels"))
    return quality_rules.keep_good_documents(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly equal runs of five words."""
    return ngram_join.keep_one_of_each_group(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until every source has its share of words."""
    return mixing.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents of the mix."""
    return bpe.encode_documents(docs, word_bpe_vocabulary())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents of ``folder``; each result is written to the shared folder and read
    again, so a lost executor costs one stage at most. Shuffle files go when the query that wrote them ends."""
    docs = table(spark, folder, "documents")
    with short_lived_shuffles(spark):
        for name, stage in STAGES:
            path = new_folder(spark, "corpus", name.replace(" ", "_"))
            stage(spark, docs, folder).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs

"""Jobs that run the operators over whole tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimload.llm import (
    bpe,
    exact_dedup,
    html_text,
    line_dedup,
    mixing,
    ngram_join,
    prefix_tree,
    quality_gam,
    quality_rules,
    spans,
    token_counts,
    vector_codes,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_bpe_vocabulary() -> str:
    """The vocabulary file with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, sources weighing 1, 2, 3 in turn."""
    documents = table(spark, folder, "documents")
    plan = mixing.mix_plan(documents, weights=(1, 2, 3), max_repeat=3)
    return plan.select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest document of equal text, white space aside."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"))


def encode_word_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of the token ids of each document, and of the text they decode to."""
    tokens = bpe.encode_documents(table(spark, folder, "documents"), word_bpe_vocabulary(), decoded=True)
    return tokens.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the trained verdict for each document."""
    documents = table(spark, folder, "documents")
    model = quality_rules.train_ngram_model(documents, table(spark, folder, "labels"))
    return quality_rules.judge_documents(documents, model)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document from a model that never saw the labels of the held-out third."""
    documents = table(spark, folder, "documents")
    held_out = quality_gam.hashed_fold("doc_id") == 1
    model = quality_gam.train_additive(documents, table(spark, folder, "labels").filter(~held_out))
    return quality_gam.score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def count_piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    pieces = token_counts.piece_list(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(table(spark, folder, "documents"), pieces)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page."""
    return html_text.extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def drop_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that an earlier document, or an earlier place, has."""
    return spans.drop_repeats(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest document it is linked with by nearly equal sets of three-word runs."""
    return ngram_join.similar_groups(table(spark, folder, "documents"), width=3, percent=90)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that repeat a line of an earlier one, exactly or within two edits (one below 40 characters, none below 15)."""
    return line_dedup.repeated_lines(table(spark, folder, "documents"))


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every common beginning of conversations, with what processing it once saves."""
    paths = prefix_tree.conversation_paths(table(spark, folder, "conversations"), family=20, longest=4)
    return prefix_tree.prefix_tree(paths)


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for each vector, its error, and a digest of the codebooks."""
    coded, books = vector_codes.encode_vectors(table(spark, folder, "embeddings"), parts=4, entries=256, rounds=4, scale=1024)
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.select("vec_id", code.alias("code"), "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))

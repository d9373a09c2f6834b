"""Operators that return the columns of their input leave all of them alone, whatever they are called. Texts are made up."""

from __future__ import annotations

import pytest

from dimload.llm.exact_dedup import drop_exact_copies
from dimload.llm.line_dedup import drop_repeated_lines
from dimload.llm.mixing import mix_documents
from dimload.llm.ngram_join import keep_one_of_each_group
from dimload.llm.quality_gam import train_additive
from dimload.llm.quality_rules import train_ngram_model

NAMES = ["_dropped", "_doc", "_copies", "_copy", "_id", "_label", "gone", "dropped", "of_doc", "copies", "copy", "bit_row", "bit_set", "id", "node", "label"]


@pytest.fixture
def docs(spark):
    texts = ["one two three four five six", "one two three four five six", "seven eight nine ten eleven twelve " * 9, None, ""]
    rows = [(i, t, "s", *range(len(NAMES))) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` int" for n in NAMES))


@pytest.mark.parametrize("operator,rows", [(drop_exact_copies, 3), (keep_one_of_each_group, 4), (mix_documents, 5), (drop_repeated_lines, 5)])
def test_columns_stay(docs, operator, rows):
    got = operator(docs)
    assert got.columns == docs.columns
    found = got.collect()
    assert len(found) >= rows - 2 if operator is mix_documents else len(found) == rows
    assert all(tuple(r)[3:] == tuple(range(len(NAMES))) for r in found)
    assert operator(docs.limit(0)).count() == 0


def test_training_takes_extra_columns(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, 7) for i in range(5)], "doc_id long, quality int, _id int")
    train_additive(docs, labels)
    train_ngram_model(docs, labels)

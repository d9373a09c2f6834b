"""Removal of lines that nearly equal a line of an earlier document.

Two lines are linked if few edits turn one into the other. A line is cut into one segment more than edits are
allowed, so one segment of either line occurs unchanged in the other, at a place that the edits can shift only
so far. An index of segments by line length is probed with the substrings at those places; the pairs found are
checked with an edit distance that gives up beyond the allowed number. Short lines, whose segments would be common
words, may differ by one edit; they meet by what is left without one character. Everything is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimload.llm.columns import unused
from dimload.session import ensure_checkpoint_dir

#: Letters that are counted to leave out pairs early: an edit changes the counts by two at most.
LETTERS = "etanirsohldcumpg"
#: Characters of the shortest lines that may differ; in shorter ones an edit makes another word or number.
SHORT_LENGTH = 15
#: Bits of the table that tells most lines without a partner apart; 64 of them make a row, sent to every task.
FILTER_BITS = 1 << 22


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line with a character other than white space: ``doc, line_no`` (from 0), ``line, id``."""
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("id", F.xxhash64("line", F.length("line")))


def _keys(line: Column, edits: int) -> Column:
    """Hashes of the ``edits + 1`` segments of a line, and after them of its other substrings that may be a segment
    of a line as long or up to ``edits`` characters shorter."""
    length, own, others = F.length(line), [], []
    for shorter in range(edits + 1):
        cut = lambda i, total=length - shorter: F.floor(total * i / (edits + 1)).cast("int")
        for i in range(edits + 1):
            size = cut(i + 1) - cut(i)
            # Edits before the segment shift it from the left, edits after it from the right.
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                key = F.xxhash64(length - shorter, F.lit(i), F.substring(line, cut(i) + shift + 1, size))
                (own if shorter == shift == 0 else others).append(key)
    return F.array(*own, *others)


def _only_known(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The lines whose ``id`` is in ``ids``, a column without repeats. A bit table of fixed size, made from the ids, leaves out most others
    before the shuffle of the exact join."""
    slot = F.pmod("id", F.lit(FILTER_BITS))
    bit = (slot % 64).cast("int")
    table = ids.select((slot / 64).cast("int").alias("_row"), F.lit(1).cast("long").alias("_one"), bit.alias("_bit"))
    table = table.groupBy("_row").agg(F.bit_or(F.expr("shiftleft(_one, _bit)")).alias("_bits"))
    near = lines.join(F.broadcast(table), (slot / 64).cast("int") == F.col("_row")).filter(F.getbit("_bits", bit) == 1)
    # An inner join, as Spark would move a semi-join below the bit table.
    return near.drop("_row", "_bits").join(ids, "id")


def _far_apart(edits: int) -> Column:
    """Whether the letter counts, kept modulo 16 in ``letters`` and ``other_letters``, rule a link out."""
    count = lambda c, i: F.shiftright(F.col(c), 4 * i).bitwiseAND(F.lit(15))
    gaps = [F.pmod(count("letters", i) - count("other_letters", i), F.lit(16)) for i in range(len(LETTERS))]
    return reduce(Column.__add__, [F.least(gap, 16 - gap) for gap in gaps]) > 2 * edits


def similar_lines(docs: DataFrame, edits: int = 2, min_length: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of different lines within ``edits`` edits of each other: ``id, other`` (hashes) and ``line, other_line``.

    Only lines of at least ``min_length`` characters are compared; for shorter ones see :func:`similar_short_lines`.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    long = _lines(docs, id_col, text_col).filter(F.length("line") >= min_length)
    count = lambda c: (F.octet_length("line") - F.octet_length(F.replace("line", F.lit(c), F.lit("")))).cast("long").bitwiseAND(F.lit(15))
    letters = reduce(Column.bitwiseOR, [F.shiftleft(count(c), 4 * i) for i, c in enumerate(LETTERS)])
    # Copies of a line meet here, with their keys instead of their text.
    lines = long.select("id", letters.alias("letters"), _keys(F.col("line"), edits).alias("keys")).groupBy("id").agg(
        F.first("letters").alias("letters"), F.first("keys").alias("keys")
    )
    asked = lines.select("id", "letters", F.explode("keys").alias("key"))
    stored = lines.select(F.col("id").alias("other"), F.col("letters").alias("other_letters"), F.explode(F.slice("keys", 1, edits + 1)).alias("key"))
    pairs = (
        asked.join(stored, "key").filter((F.col("id") != F.col("other")) & ~_far_apart(edits))
        .select(F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")).distinct().checkpoint()
    )
    wanted = pairs.select("id").union(pairs.select("other")).distinct()
    texts = _only_known(long.select("id", "line"), wanted).groupBy("id").agg(F.first("line").alias("line")).checkpoint()
    return (
        pairs.join(texts, "id").join(texts.select(F.col("id").alias("other"), F.col("line").alias("other_line")), "other")
        .filter(F.levenshtein("line", "other_line", edits) >= 0).select("id", "other", "line", "other_line")
    )


def similar_short_lines(docs: DataFrame, max_length: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs ``id, other`` (hashes) of different lines of ``SHORT_LENGTH`` to ``max_length`` characters, one edit apart."""
    short = _lines(docs, id_col, text_col).filter(F.length("line").between(SHORT_LENGTH, max_length)).groupBy("id").agg(F.first("line").alias("line"))
    # The whole line at 0, then the line without its first, second, ... character.
    rest = lambda i: F.xxhash64(F.when(i == 0, F.col("line")).otherwise(F.concat(F.substring("line", F.lit(1), i - 1), F.substring("line", i + 1, F.length("line")))))
    keys = short.select("id", F.posexplode(F.transform(F.sequence(F.lit(0), F.length("line")), rest)).alias("at", "key"))
    others = keys.select(F.col("id").alias("other"), F.col("at").alias("other_at"), "key")
    # Equal rests are one edit apart if the same place was left out, or nothing in one of the lines.
    one_edit = (F.col("at") == F.col("other_at")) | (F.col("at") == 0) | (F.col("other_at") == 0)
    return keys.join(others, "key").filter((F.col("id") != F.col("other")) & one_edit).select(F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")).distinct()


def repeated_lines(docs: DataFrame, edits: int = 2, min_length: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document ``n_lines`` (with a character other than white space) and ``dropped``, the numbers of
    the lines, counted from 0, that repeat an earlier line exactly or nearly: within ``edits`` edits from ``min_length``
    characters on, within one edit from ``SHORT_LENGTH`` on.

    Different lines come in the order of the smallest document that has them, then of their hashes; of linked
    lines only the first is no repeat. An equal line stays once, in the smallest document that has it and at its
    first place there. Blank lines are never dropped. A null or empty text has no lines. A null id comes last;
    rows that share an id are one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    places = _lines(docs, id_col, text_col).groupBy("doc", "id").agg(F.sort_array(F.collect_list("line_no")).alias("places")).checkpoint()
    owners = places.groupBy("id").agg(F.min("doc").alias("owner")).checkpoint()
    pairs = similar_lines(docs, edits, min_length, id_col, text_col).select("id", "other")
    if edits:
        pairs = pairs.union(similar_short_lines(docs, min_length, id_col, text_col))
    order = lambda doc, line: F.struct(F.col(doc).isNull(), F.col(doc), F.col(line))
    later = (
        pairs.join(owners, "id").join(owners.select(F.col("id").alias("other"), F.col("owner").alias("other_owner")), "other")
        .select(F.when(order("owner", "id") > order("other_owner", "other"), F.col("id")).otherwise(F.col("other")).alias("id")).distinct()
        .withColumn("near", F.lit(True))
    )
    state = owners.join(later, "id", "left").checkpoint()
    first = F.col("near").isNull() & F.col("doc").eqNullSafe(F.col("owner"))
    found = (
        places.join(state, "id")
        .select("doc", F.size("places").alias("n"), F.when(first, F.slice("places", 2, F.size("places"))).otherwise(F.col("places")).alias("dropped"))
        .groupBy("doc").agg(F.sum("n").alias("n_lines"), F.sort_array(F.flatten(F.collect_list("dropped"))).alias("dropped"))
    )
    ids = docs.select(F.col(id_col).alias("_id"))
    return ids.join(found, F.col("_id").eqNullSafe(F.col("doc")), "left").select(
        F.col("_id").alias(id_col),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_length: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines left out that :func:`repeated_lines` names. A null text stays null."""
    doc, dropped = unused(docs, "of_doc"), unused(docs, "dropped")
    found = repeated_lines(docs, edits, min_length, id_col, text_col).select(F.col(id_col).alias(doc), F.col("dropped").alias(dropped))
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n"), lambda line, i: ~F.array_contains(F.col(dropped), i)), "\n")
    joined = docs.join(found.dropDuplicates([doc]), F.col(id_col).eqNullSafe(F.col(doc)))
    return joined.withColumn(text_col, kept).select(*(f"`{c}`" for c in docs.columns))

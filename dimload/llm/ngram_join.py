"""Groups of documents whose sets of word n-grams overlap almost entirely.

Two documents are linked if the Jaccard similarity of their sets reaches a threshold. All links count, and none
between different sets is missed:

1. Documents with equal sets are one class, of which only the smallest document goes on.
2. Every set is cut by hash range into more parts than linked sets can have differences, so linked sets have
   a part in common. Where few documents share a part, each two of them are compared by short sketches of their sets,
   which rule out most chance meetings. Documents that remain tied fall into one cluster; most have no tie.
3. Passages that many documents quote can tie them into a large cluster. There, n-grams are put in one global order,
   the rarest first. Linked sets have one in common among the first few of each, which gives finer clusters.
4. The sets of a cluster form a prefix tree. Each set walks down the tree, sharing the overlap with a common
   beginning, and leaves a subtree when what is left of its sets can't reach the threshold. Clusters that are still
   large are dealt out as pairs of blocks.
5. Links and classes give the connected groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimload.llm import flat
from dimload.llm.columns import split_by_ids, without_ids
from dimload.llm.components import connected_components
from dimload.session import ensure_checkpoint_dir

#: Sets and n-grams of a cluster that one block holds, about.
BLOCK_SETS, BLOCK_GRAMS = 512, 400_000
#: Parts of a set beyond those that differences can spoil, in percent of the differences.
SPARE_PERCENT = 6
#: Keys that a task collects to merge equal ones.
TASK_KEYS = 1_000_000
#: Documents that share a key are compared two by two up to this number; more are tied to one of them.
PAIRED_DOCUMENTS = 32
#: Bytes of the table of which set holds which n-gram.
TABLE_BYTES = 1 << 26


def gram_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text the ordered hashes of its distinct runs of ``width`` words, A-Z lower-cased. A shorter
    text has all its words as one run, and a text without words has none."""
    data = flat.LOWER[data]
    starts, ends, first = flat.find_words(data, bounds)
    words = flat.hash_spans(data, starts, ends)
    codes, _ = flat.window_hashes(words, first, width)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(codes[a : b - width + 1]))
        elif b > a:
            out.append(flat.window_hashes(words[a:b], np.array([0, b - a]), b - a)[0] + np.uint64(b - a))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def set_sums(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Two 64-bit sums for each set, which together with its size tell different sets apart."""
    return [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (flat.mix, lambda s: flat.mix(~s))]


def sketch(grams: np.ndarray) -> bytes:
    """A row of bits, at least as many as n-grams, in which every n-gram flips the bit that its hash names."""
    size = max(64, 1 << (len(grams) - 1).bit_length()) if len(grams) else 64
    return np.packbits((np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).astype(bool)).tobytes()


def least_differences(a: bytes, b: bytes) -> int:
    """Two sets differ in at least so many n-grams, by their sketches."""
    if len(a) < len(b):
        a, b = b, a
    longer, shorter, size = int.from_bytes(a), int.from_bytes(b), 8 * len(a)
    while size > 8 * len(b):  # the halves of a sketch, laid over each other, are the sketch of half the size
        size //= 2
        longer = (longer >> size) ^ (longer & ((1 << size) - 1))
    return (longer ^ shorter).bit_count()


def possible_links(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (``a, b``) that may be linked by their ``sketches`` (``id, n, bits``)."""
    ends = [sketches.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("bits").alias(f"bits_{end}")) for end in "ab"]
    sizes = F.col("n_a") + F.col("n_b")
    alike = pairs.join(ends[0], "a").join(ends[1], "b").filter((100 + percent) * F.abs(F.col("n_a") - F.col("n_b")) <= (100 - percent) * sizes)
    differences = F.udf(least_differences, "long", useArrow=False)("bits_a", "bits_b")
    return alike.filter((100 + percent) * differences <= (100 - percent) * sizes).select("a", "b")


def tied_documents(keys: DataFrame) -> DataFrame:
    """``a, b, sure`` from ``id, key, merged``: each two documents of a key that few share. With more, or where ``merged`` says that a
    document stands for others, each is tied to the smallest, and ``sure`` says that the tie must stay."""
    group = Window.partitionBy("key")
    shared = keys.withColumns({"low": F.min("id").over(group), "rows": F.count(F.lit(1)).over(group), "merged": F.max("merged").over(group)}).filter("rows > 1")
    many = F.col("merged") | (F.col("rows") > PAIRED_DOCUMENTS)
    listed = shared.groupBy("key", F.when(many, F.col("id")).alias("own")).agg(F.collect_set("id").alias("ids"), F.min("low").alias("low"))
    sure = F.col("own").isNotNull()
    listed = listed.select(F.sort_array(F.when(sure, F.array("low", "own")).otherwise(F.col("ids"))).alias("ids"), sure.alias("sure")).distinct()
    pairs = listed.select("sure", "ids", F.posexplode("ids").alias("place", "a")).select("a", F.explode(F.expr("slice(ids, place + 2, size(ids))")).alias("b"), "sure")
    return pairs.filter("a != b").groupBy("a", "b").agg(F.max("sure").alias("sure"))


class PartKeys:
    """Keys of the parts of a set, such that linked sets have a key in common.

    Sizes are divided into classes so narrow that linked sets are in the same class or in neighbouring ones. A
    set is cut for its own class and for the next larger one. ``percent`` is the threshold.
    """

    def __init__(self, percent: int):
        self.percent, self.tops = percent, [0, 1]

    def _class(self, size: int) -> int:
        while self.tops[-2] < size:
            top = self.tops[-1]
            self.tops.append(max(top + 1, -(-top * 100 // self.percent)))
        return int(np.searchsorted(self.tops, size))

    def of(self, grams: np.ndarray) -> np.ndarray:
        own = self._class(len(grams))
        return np.concatenate([self._cut(grams, own), self._cut(grams, own + 1)])

    def _cut(self, grams: np.ndarray, size_class: int) -> np.ndarray:
        differences = 2 * self.tops[size_class] * (100 - self.percent) // (100 + self.percent)
        if not differences:  # only equal sets are linked
            return np.zeros(0, np.uint64)
        spare = -(-differences * SPARE_PERCENT // 100)
        parts = differences + 1 + spare  # linked sets agree in more parts than are spare
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(flat.mix(grams))])
        # Halves of parts as well: a part that is empty in both sets needs them below.
        limits = (np.arange(2 * parts + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(2 * parts)
        edges = np.searchsorted(grams >> np.uint64(32), limits)
        halves = flat.mix(sums[edges[1:]] - sums[edges[:-1]])
        whole = flat.mix(sums[edges[2::2]] - sums[edges[:-1:2]])
        salt = flat.mix(np.arange(parts, dtype=np.uint64) + np.uint64(size_class << 32))
        empty = edges[2::2] == edges[:-1:2]
        keys = [flat.mix(whole[~empty] + salt[~empty])]
        # Sets may have only empty parts in common, k of them and more than are spare. The differences then leave fewer
        # than k - spare of the other parts with more than one, so one of the first k - spare groups of parts has none such:
        # each of its parts has a half in common. A set with n empty parts has keys for the halves of n - spare groups.
        width = 4 if parts >= 8 else max(1, parts // 2)
        lacking = max(int(empty.sum()) - spare, 0)
        groups = min(lacking, parts // width)
        for group in range(groups):
            chosen = salt[group : group + 1] + np.uint64(1)
            for at in range(group * width, (group + 1) * width):
                chosen = np.concatenate([flat.mix(chosen + halves[2 * at]), flat.mix(chosen * np.uint64(3) + halves[2 * at + 1])])
            keys.append(chosen)
        if lacking > groups:
            keys.append(flat.mix(np.array([size_class], np.uint64)))
        return np.concatenate(keys)


def rare_grams(sets: DataFrame, percent: int) -> DataFrame:
    """``node, gram``: the rarest n-grams of each set, so many that linked sets have one of them in common.

    N-grams of one set alone come first in the order, and are left out as they join nothing. Others are ordered by
    the power of two below their number of holders, then by hash; both together are one number.
    """
    own = F.xxhash64("node", "sum1").alias("own")  # stands for a set while its n-grams travel
    grams = sets.select(own, F.explode("grams").alias("gram"))
    rarity = F.shiftleft(F.floor(F.log2(F.count(F.lit(1)))).cast("long"), 57)
    shared = grams.groupBy("gram").agg(rarity.alias("rarity")).filter("rarity > 0")
    place = F.col("rarity").bitwiseOR(F.shiftrightunsigned("gram", 7))
    ordered = grams.join(shared, "gram").groupBy("own").agg(F.sort_array(F.collect_set(place)).alias("grams"))
    ordered = ordered.join(sets.select(own, "node", "n").distinct(), "own")
    first = F.expr(f"cast(size(grams) - (n * {percent} + 99) div 100 + 1 as int)")
    return ordered.withColumn("first", first).filter("first > 0").select("node", F.explode(F.slice("grams", F.lit(1), F.col("first"))).alias("gram"))


def deal_blocks(members: DataFrame) -> DataFrame:
    """``node, component, blocks, block`` from ``node, component, n``: cut each cluster into blocks of bounded size.
    Clusters of one set are left out."""
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("grams")).filter("sets > 1")
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("grams") / BLOCK_GRAMS)).cast("int")
    return members.join(sizes.select("component", blocks.alias("blocks")), "component").select(
        "node", "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
    ).distinct()


class PrefixTree:
    """Sets of numbered n-grams in lexicographic order; a node is a range of sets with a common beginning."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.common = np.zeros(len(sets), np.int64)  # with the set before
        for i in range(1, len(sets)):
            a, b = self.sets[i - 1], self.sets[i]
            n = min(len(a), len(b))
            differ = a[:n] != b[:n]
            self.common[i] = int(differ.argmax()) if differ.any() else n

    def search(self, holds: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each stored set the query sets it is linked with. ``holds[q, g]``: query q has n-gram g."""
        todo = [(0, len(self.sets), 0, np.arange(len(sizes)), np.zeros(len(sizes), np.int64))]
        while todo:
            low, high, depth, queries, overlap = todo.pop()
            end = int(self.common[low + 1 : high].min()) if high - low > 1 else len(self.sets[low])
            if end > depth:
                overlap = overlap + np.count_nonzero(holds[np.ix_(queries, self.sets[low][depth:end])], axis=1)
            longest = int(self.sizes[low:high].max())
            alive = (100 + percent) * (overlap + longest - end) >= percent * (sizes[queries] + longest)
            queries, overlap = queries[alive], overlap[alive]
            if not len(queries):
                continue
            if len(self.sets[low]) == end:
                linked = (100 + percent) * overlap >= percent * (sizes[queries] + end)
                if linked.any():
                    yield self.order[low], queries[linked]
                low += 1
            if low < high:
                cuts = [low, *(low + 1 + np.flatnonzero(self.common[low + 1 : high] == end)).tolist(), high]
                todo += [(a, b, end, queries, overlap) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def link_sets(grams: list[np.ndarray], stored: np.ndarray, asked: np.ndarray, percent: int) -> np.ndarray:
    """Join the ``asked`` sets with the ``stored`` ones; the result numbers each set by the first one of those
    it is connected with by links."""
    numbers = np.unique(np.concatenate(grams), return_inverse=True)[1]
    sets = np.split(numbers, np.cumsum([len(g) for g in grams])[:-1])
    tree, group = PrefixTree([sets[i] for i in stored]), np.arange(len(grams))
    size = int(numbers.max()) + 1
    step = max(1, TABLE_BYTES // size)
    for at in range(0, len(asked), step):
        part = asked[at : at + step]
        holds = np.zeros((len(part), size), bool)
        for row, i in enumerate(part):
            holds[row, sets[i]] = True
        for leaf, queries in tree.search(holds, np.array([len(sets[i]) for i in part]), percent):
            joined = np.unique(group[np.append(part[queries], stored[leaf])])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return group


def similar_groups(docs: DataFrame, width: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest id that can be reached by links, the document's own included. Sets are
    compared by 64-bit hashes of n-grams. Documents without words are linked with nothing. Rows with a null id
    get a null component and link nothing; rows that share an id count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = dict(rows.dtypes)["id"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, bounds in flat.text_slices(batch.column(1)):
                sets = gram_sets(data, bounds, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, set_sums(sets)), pa.array(map(sketch, sets), pa.binary())],
                    ["id", "n", "sum1", "sum2", "bits"],
                )

    measured = rows.mapInArrow(measure, f"id {id_type}, n long, sum1 long, sum2 long, bits binary").checkpoint()
    classes = measured.filter("n > 0").groupBy("n", "sum1", "sum2").agg(F.min("id").alias("first")).checkpoint()

    def merge_keys(ids: pa.Array, keys: np.ndarray) -> pa.RecordBatch:
        """All rows of keys that few documents of the task share. Other keys get one row, which is marked as merged; further
        documents are tied to the first one by a key of their own."""
        order = np.argsort(keys, kind="stable")
        new = np.r_[True, keys[order][1:] != keys[order][:-1]]
        run = np.cumsum(new) - 1
        many = np.bincount(run)[run] > PAIRED_DOCUMENTS
        again = many & ~new
        lead = order[np.flatnonzero(new)[run]]
        pairs = np.unique(np.column_stack([lead[again], order[again]]), axis=0)
        tied = flat.mix(keys[pairs[:, 1]] + flat.mix(pairs[:, 1].astype(np.uint64)))
        places = np.concatenate([order[~again], pairs[:, 0], pairs[:, 1]])
        merged = np.concatenate([many[~again], np.ones(2 * len(pairs), bool)])
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(places)), pa.array(np.concatenate([keys[order[~again]], tied, tied]).view(np.int64)), pa.array(merged)], ["id", "key", "merged"]
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, ids, keys, count = PartKeys(percent), [], [], 0
        for batch in batches:
            for begin, end, data, bounds in flat.text_slices(batch.column(1)):
                own = [parts.of(s) if len(s) else s for s in gram_sets(data, bounds, width)]
                ids.append(batch.column(0).take(pa.array(np.repeat(np.arange(begin, end), [len(k) for k in own]))))
                keys += own
                count += sum(map(len, own))
                if count >= TASK_KEYS:
                    yield merge_keys(pa.concat_arrays(ids), np.concatenate(keys))
                    ids, keys, count = [], [], 0
        if count:
            yield merge_keys(pa.concat_arrays(ids), np.concatenate(keys))

    ties = tied_documents(rows.filter("id is not null").mapInArrow(cut, f"id {id_type}, key long, merged boolean")).checkpoint()
    clusters = connected_components(ties.filter("sure").select("a", "b").union(possible_links(ties.filter("not sure"), measured, percent)))

    members = deal_blocks(clusters.join(classes.select(F.col("first").alias("node"), "n"), "node")).checkpoint()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, bounds in flat.text_slices(batch.column(4)):
                found = gram_sets(data, bounds, width)
                grams = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), pa.array(np.concatenate(found).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(begin, end - begin) for i in range(4)), pa.array([len(s) for s in found], pa.int64()), pa.array(set_sums(found)[0]), grams],
                    ["node", "component", "blocks", "block", "n", "sum1", "grams"],
                )

    sets = (
        split_by_ids(rows, "id", members.select("node").distinct())[0].join(members, F.col("id") == F.col("node")).select("node", "component", "blocks", "block", "text")
        .mapInArrow(collect, f"node {id_type}, component {id_type}, blocks int, block int, n long, sum1 long, grams array<long>").filter("n > 0").checkpoint()
    )
    large = sets.filter("blocks > 1")
    keys = rare_grams(large, percent).checkpoint()
    lowest = keys.groupBy("gram").agg(F.min("node").alias("low"))
    finer = connected_components(keys.join(lowest, "gram").select(F.col("node").alias("a"), F.col("low").alias("b")))
    finer = deal_blocks(finer.join(large.select("node", "n"), "node"))
    columns = ["node", "sum1", "grams", "component", "blocks", "block"]
    dealt = (
        sets.filter("blocks = 1").select(columns).union(large.select("node", "sum1", "grams").join(finer, "node").select(columns))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "sum1", "grams", "component", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["node", "sum1"]).sort_values("node", ignore_index=True)
        block, left, right = group["block"].to_numpy(), group["left"].iloc[0], group["right"].iloc[0]
        stored, asked = np.flatnonzero(block == left), np.flatnonzero(block == right)
        if not len(stored) or not len(asked):
            return pd.DataFrame({"a": group["node"][:0], "b": group["node"][:0]})
        found = link_sets([g.view(np.uint64) for g in group["grams"]], stored, asked, percent)
        tied = np.flatnonzero(found != np.arange(len(found)))
        return pd.DataFrame({"a": group["node"].to_numpy()[tied], "b": group["node"].to_numpy()[found[tied]]})

    links = dealt.groupBy("component", "left", "right").applyInPandas(link, f"a {id_type}, b {id_type}")
    groups = connected_components(links)
    named = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        F.struct("n", "sum1", "sum2").alias("class"), F.coalesce("component", "first").alias("component_id")
    )
    return (
        measured.select("id", "n", F.struct("n", "sum1", "sum2").alias("own")).join(named, F.col("own") == F.col("class"), "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
    )


def keep_one_of_each_group(docs: DataFrame, width: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that are linked, directly or through others, with a document of a smaller id; all columns
    stay. Rows with a null id or without words stay; rows that share an id stay or go together."""
    groups = similar_groups(docs, width, percent, id_col, text_col)
    return without_ids(docs, id_col, groups.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct().checkpoint())

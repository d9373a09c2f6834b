"""The tree of common beginnings of conversations, without any task holding a whole subtree.

1. Every turn becomes a fixed-length code; equal conversations are merged into one path with their number and smallest id.
2. Paths are range-partitioned and sorted, so that each node of the tree is an interval of neighbours.
3. Each task keeps the lengths of the beginnings that neighbours share in a sparse table of range minima. From any path
   of a node, two binary searches over the table find the ends of its interval, each node by itself.
4. All figures of a node are sums or minima over its interval. A node that reaches over the edge of a task has a share in
   each; only such nodes are put together by key. Tasks learn one number about each neighbour: the turns shared with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimload.session import ensure_checkpoint_dir

#: Letters of a turn's code in a path.
CODE = 32
#: Ids whose text one row may hold.
ID_RANGE = 65_536
WORD = "[^\\x20\\x09-\\x0D]+"
NO_IDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, family: int = 20, longest: int = 4, conv_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id, path, words`` for each conversation: the codes of its turns in a row, and the words of each turn.

    The first turns of a conversation, as many as the CRC-32 of its id modulo ``longest`` says, are replaced by those
    of the first conversation of its family of ``family`` neighbouring ids. Turns are ordered by number, null first;
    turns of one number have a fixed order. Null roles and texts count as empty. Rows without an id are left out.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("id"),
        F.struct(
            F.col(turn_col).alias("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("code"),
            F.regexp_count(text, F.lit(WORD)).cast("int").alias("words"),
        ).alias("said"),
    )
    own = rows.groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("own")).withColumn("head", F.col("id") - F.col("id") % family)
    heads = own.filter(F.col("id") == F.col("head")).select(F.col("head").alias("of"), F.slice("own", 1, longest - 1).alias("first"))
    taken = F.crc32(F.col("id").cast("string")) % longest
    rest = F.slice("own", taken.cast("int") + 1, F.size("own"))
    said = F.concat(F.slice(F.coalesce("first", F.array().cast(own.schema["own"].dataType)), F.lit(1), taken.cast("int")), rest)
    joined = own.join(heads, F.col("head") == F.col("of"), "left").select("id", said.alias("said"))
    return joined.select("id", F.array_join("said.code", "").alias("path"), F.col("said.words").alias("words"))


def merge_equal(paths: DataFrame) -> DataFrame:
    """``path, words, n, low, ends``: each path once, with the digest of its ids in ascending order.

    Ids are put into text by ranges, in parallel; one task then only runs the digest over those pieces, one by one.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("id")), lambda i: i.cast("string")), ",")
    pieces = paths.groupBy("path", F.floor(F.col("id") / ID_RANGE).alias("piece")).agg(
        F.first("words").alias("words"), F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), ids.alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, words, n, low, state = None, None, 0, None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    if state:
                        done.append((path, words, n, low, state.hexdigest()))
                    path, words, n, low, state = row["path"], row["words"], 0, row["low"], hashlib.sha256()
                state.update(("," if n else "").encode() + row["ids"].encode())
                n += row["n"]
            yield _merged(done)
        if state:
            yield _merged([(path, words, n, low, state.hexdigest())])

    ordered = pieces.repartition("path").sortWithinPartitions("path", "piece")
    return ordered.mapInArrow(digest, "path string, words array<int>, n long, low long, ends string")


def _merged(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("path", pa.string()), ("words", pa.list_(pa.int32())), ("n", pa.int64()), ("low", pa.int64()), ("ends", pa.string())]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])


class RangeMinima:
    """Minima of all ranges whose length is a power of two; two of them cover any range."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            half, last = 1 << (len(self.rows) - 1), self.rows[-1]
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Minimum of each range from ``low`` to ``high``, both included."""
        level = np.log2(high - low + 1).astype(int)
        out = np.empty(len(low), self.rows[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.rows[k][low[at]], self.rows[k][high[at] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, floor: np.ndarray, step: int) -> np.ndarray:
        """How many values in a row from ``start`` on, in direction ``step``, are at least ``floor``: a binary search
        for each start."""
        found = np.zeros(len(start), np.int64)
        for k in range(len(self.rows) - 1, -1, -1):
            low = start + found if step > 0 else start - found - (1 << k) + 1
            inside = (low >= 0) & (low < len(self.rows[k]))
            found += (inside & (self.rows[k][np.where(inside, low, 0)] >= floor)) << k
        return found


def shared_turns(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each path after the first one the number of turns it shares with the path before it."""
    length = np.diff(first)
    n = np.minimum(length[1:], length[:-1])
    pair = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
    differ = np.flatnonzero(codes[first[pair] + place] != codes[first[pair + 1] + place])
    out = n.copy()
    pairs, at = np.unique(pair[differ], return_index=True)
    out[pairs] = place[differ[at]]
    return out


def measure_nodes(path: list[str], words: np.ndarray, n: np.ndarray, low: np.ndarray, ends: np.ndarray, before: int, after: int) -> dict[str, list]:
    """Figures of all nodes over the sorted paths of one task.

    ``before`` and ``after`` are the turns that the first and the last path share with the neighbouring tasks, -1
    without a neighbour. Nodes that such a neighbour shares have a ``key``, and their children a ``parent_key``.
    """
    first = np.concatenate([[0], np.cumsum([len(p) // CODE for p in path])])
    length, rows = np.diff(first), len(path)
    common = np.concatenate([[before], shared_turns(np.frombuffer("".join(path).encode(), f"S{CODE}"), first)])
    said = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])

    def words_until(i: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return said[first[i] + depth] - said[first[i]]

    # A path brings the nodes below what it shares with the path before it. The first one stands for all it lies under.
    top = np.where(np.arange(rows) == 0, 0, common + 1)
    count = length - top + 1
    owner = np.repeat(np.arange(rows), count)
    depth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + top[owner]
    offset = np.cumsum(count) - count - top  # node of path i at depth d: offset[i] + d
    minima = RangeMinima(np.concatenate([common[1:], [-1]]))  # value i: shared by paths i and i + 1
    right = owner + minima.reach(owner, depth, 1)

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[right + 1] - sums[owner]

    everyone = np.arange(rows)
    fresh = depth > common[owner]  # not yet met in an earlier task
    convs, above = total(n), np.maximum(depth - 1, 0)
    members_words = total(n * words_until(everyone, length)) - words_until(owner, above) * convs
    known = np.maximum(common, 0)
    node_words = total(words_until(everyone, length) - words_until(everyone, known))
    node_words += np.where(fresh, words_until(owner, known[owner]) - words_until(owner, above), 0)
    leaf = np.concatenate([common[1:], [after]]) < length

    child = np.flatnonzero(depth > 0)
    leftmost = owner[child] - minima.reach(owner[child] - 1, depth[child] - 1, -1)
    parent = offset[leftmost] + depth[child] - 1
    children = np.bincount(parent[fresh[child]], minlength=len(owner))
    open_node = ((owner == 0) & (depth <= before)) | ((right == rows - 1) & (depth <= after))
    least = RangeMinima(low).least(owner, right)

    keys = np.full(len(owner), None, object)
    for i in np.flatnonzero(open_node):
        keys[i] = hashlib.md5(path[owner[i]][: depth[i] * CODE].encode()).hexdigest()
    parent_key, parent_id = np.full(len(owner), None, object), np.full(len(owner), None, object)
    parent_key[child] = keys[parent]
    parent_id[child] = np.where(open_node[parent], None, least[parent])
    return {
        "key": keys.tolist(), "parent_key": parent_key.tolist(), "conv_id": least.tolist(), "depth": depth.tolist(), "parent_conv_id": parent_id.tolist(),
        "n_convs": convs.tolist(), "n_children": children.tolist(), "n_leaves": total(leaf).tolist(), "saved_tokens": (members_words - node_words).tolist(),
        "ends_sha256": np.where(length[owner] == depth, ends[owner], NO_IDS).tolist(),
    }


def task_edges(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each task of the sorted paths the turns it shares with its neighbours: two numbers a task."""
    edges = paths.groupBy(F.spark_partition_id().alias("task")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    pair = edges.select("task", "first", F.lag("last").over(Window.orderBy("task")).alias("before"))  # a row for each task

    def piece(c: str, i: Column) -> Column:
        return F.substring(c, i * CODE + 1, F.lit(CODE))

    turns = F.least(F.length("first"), F.length("before")) / CODE
    same = F.transform(F.sequence(F.lit(0), turns.cast("int")), lambda i: (i < turns) & (piece("first", i) == piece("before", i)))
    found = F.when(F.col("before").isNull(), -1).otherwise(F.array_position(same, False) - 1)  # the first task has none before it
    shared = {r[0]: r[1] for r in pair.select("task", found).collect()}
    following = dict(pairwise(sorted(shared)))
    return {t: (shared[t], shared[following[t]] if t in following else -1) for t in shared}


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row for each node of the tree over ``id, path, words`` (see :func:`conversation_paths`).

    ``conv_id`` is the smallest id below the node, ``parent_conv_id`` that of its parent (null for the root, the node
    without turns); ``n_convs``, ``n_children`` and ``n_leaves`` count conversations, children and childless nodes at or below it.
    ``saved_tokens`` are the words that need not be processed again when equal beginnings are processed once, summed over the
    subtree. ``ends_sha256`` is the digest of the ascending, comma-joined ids that end at the node. An empty table has no
    nodes. The codes of one conversation, 36 bytes a turn, must fit in a task.
    """
    ensure_checkpoint_dir(paths.sparkSession)
    merged = merge_equal(paths).checkpoint()
    ordered = merged.repartitionByRange("path").sortWithinPartitions("path").checkpoint()
    edges = task_edges(ordered)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if len(b)]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        column = {name: table.column(name).combine_chunks() for name in table.column_names}
        numbers = {c: column[c].to_numpy() for c in ("n", "low")}
        nodes = measure_nodes(
            column["path"].to_pylist(), column["words"].flatten().to_numpy(), numbers["n"], numbers["low"],
            np.array(column["ends"].to_pylist(), object), *edges[TaskContext.get().partitionId()],
        )
        yield from pa.table(nodes, schema=NODES).to_batches(max_chunksize=50_000)

    columns = "key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
    nodes = ordered.mapInArrow(measure, columns).checkpoint()
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    # Shares of one node: only its first share can hold conversations that end there.
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_IDS, F.col("ends_sha256"))), F.lit(NO_IDS))
    split = nodes.filter("key is not null").groupBy("key", "depth").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in figures), ends.alias("ends_sha256"),
    )
    whole = nodes.filter("key is null").select(split.columns)
    names = split.select(F.col("key").alias("above"), F.col("conv_id").alias("above_id"))
    found = whole.union(split).join(names, F.col("parent_key") == F.col("above"), "left")
    return found.select("conv_id", "depth", F.coalesce("above_id", "parent_conv_id").alias("parent_conv_id"), *figures, "ends_sha256")


NODES = pa.schema([
    ("key", pa.string()), ("parent_key", pa.string()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
])

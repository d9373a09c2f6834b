"""Short codes for vectors: one codebook entry for each of a few equal parts, all in whole numbers.

Every component is scaled and rounded down once, so distances, means and ties are exact and do not depend on how the
rows are divided among tasks. Codebooks are improved in rounds: tasks assign the parts of their rows and add up
what each entry receives; only those sums, bounded by the size of the codebooks, leave a task.

Parts are assigned through a trie. The distinct parts of a batch are put in lexicographic order, and the distances
from a common beginning to all entries are added up once for all parts that share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimload.session import ensure_checkpoint_dir

#: Scaled components beyond this size count as this size, so that sums of squares stay exact.
LARGEST = 1 << 27
#: Leaves of a subtree that are finished together.
SUBTREE = 512


def scale_vectors(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows to keep, and their components times ``scale``, rounded down.

    Rows that are null or hold a null or non-finite component are left out.
    """
    kept = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
    lists = vectors.take(pa.array(kept))
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    if not len(kept):
        return kept, np.zeros((0, 0), np.int64)
    if (lengths != lengths[0]).any():
        raise ValueError("vectors differ in length")
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(kept), lengths[0])
    good = np.isfinite(values).all(axis=1)  # nulls have become NaN
    return kept[good], np.clip(np.floor(values[good] * scale), -LARGEST, LARGEST).astype(np.int64)


def finish_subtree(parts: np.ndarray, common: np.ndarray, depth: int, distance: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Distances from every part to every entry. The parts are in order and share their first ``depth`` components,
    whose ``distance`` to the entries is known; ``common[i]`` components of part i equal those of the part before."""
    distances, owner = distance[None, :], np.zeros(len(parts), np.int64)
    for d in range(depth, parts.shape[1]):
        if len(distances) == len(parts) and parts.dtype == np.int32:  # nothing more to share: the rest is one product
            rest, entries = parts[:, d:].astype(float), book[:, d:].astype(float)
            far = rest @ (-2 * entries.T)  # sums stay below 2**31, so they are exact
            far += (rest * rest).sum(axis=1)[:, None]
            far += (entries * entries).sum(axis=1)
            far += distances
            return far
        first = common <= d
        first[0] = True
        step = parts[first, d][:, None] - book[:, d][None, :]
        step *= step
        step += distances[owner[first]]
        distances, owner = step, np.cumsum(first) - 1
    return distances[owner]


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry of ``book`` (of equally near ones the first) and the squared distance."""
    width = parts.shape[1]
    reach = int(max(parts.max(), book.max())) - int(min(parts.min(), book.min()))
    kind = np.int32 if width * reach**2 < 1 << 31 else np.int64
    keys = np.ascontiguousarray((parts + LARGEST).astype(">u4")).view(f"V{4 * width}").ravel()
    _, first, place = np.unique(keys, return_index=True, return_inverse=True)
    leaves, book = parts[first].astype(kind), book.astype(kind)
    differ = leaves[1:] != leaves[:-1]
    common = np.concatenate([[0], differ.argmax(axis=1)])
    entry, error = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)
    todo = [(0, len(leaves), 0, np.zeros(len(book), kind))]
    while todo:  # depth first
        low, high, depth, distance = todo.pop()
        if high - low <= SUBTREE or depth == width:
            distances = finish_subtree(leaves[low:high], common[low:high], depth, distance, book)
            entry[low:high] = distances.argmin(axis=1)
            error[low:high] = distances.min(axis=1)
            continue
        cuts = [low, *(low + 1 + np.flatnonzero(common[low + 1 : high] <= depth)).tolist(), high]
        if len(cuts) - 1 > SUBTREE:  # many short branches: several of them at once
            cuts = [*cuts[:-1:SUBTREE], high]
            todo += [(a, b, depth, distance) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            continue
        todo += [(a, b, depth + 1, distance + (leaves[a, depth] - book[:, depth]) ** 2) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return entry[place.ravel()], error[place.ravel()]


def _unpack(column: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), length).astype(np.int64)


def learn_codebooks(vectors: DataFrame, start: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` rounds over ``vectors`` (packed in column ``vector``)."""
    books = start
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            n_parts, n_entries, width = books.shape
            sums, counts = np.zeros((n_parts * n_entries, width), np.int64), np.zeros(n_parts * n_entries, np.int64)
            for batch in batches:
                rows = _unpack(batch.column(0), n_parts * width)
                for p in range(n_parts if len(rows) else 0):
                    part = rows[:, p * width : (p + 1) * width]
                    entry = nearest_entries(part, books[p])[0]
                    order = np.argsort(entry, kind="stable")
                    used, first = np.unique(entry[order], return_index=True)
                    sums[p * n_entries + used] += np.add.reduceat(part[order], first, axis=0)
                    counts += np.bincount(p * n_entries + entry, minlength=len(counts))
            filled = np.flatnonzero(counts)
            slots = np.concatenate([(filled[:, None] * width + np.arange(width)).ravel(), sums.size + filled])
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.concatenate([sums[filled].ravel(), counts[filled]]))], ["slot", "total"])

        found = vectors.select("vector").mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toPandas()
        totals = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
        totals[found["slot"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
        counts = totals[books.size :].reshape(*books.shape[:2], 1)
        books = np.where(counts > 0, totals[: books.size].reshape(books.shape) // np.maximum(counts, 1), books)
    return books


def encode_vectors(docs: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``id_col, label, codes, error, label_error`` for every usable vector, and the codebooks.

    ``codes`` holds an entry number for each part; ``error`` is the squared distance of the scaled vector to its
    entries, ``label_error`` its sum over all rows of that label (null labels together). Codebooks start as the parts of the
    vectors with the smallest ids (null ids last, equal ids in order of their vectors) and take ``rounds`` rounds; an
    entry that receives nothing stays as it is.

    Vectors that are null or hold null or non-finite components are left out. All others must have one length that
    is a multiple of ``parts``, or the job fails. Repeated rows count each time. Without vectors the result is empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    id_type, label_type = rows.schema["id"].dataType.simpleString(), rows.schema["label"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = scale_vectors(batch.column(2), scale)
            packed = [v.tobytes() for v in values.astype("<i4")]
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(pa.array(kept)) for i in (0, 1)), pa.array(packed, pa.binary())], ["id", "label", "vector"])

    vectors = rows.mapInArrow(pack, f"id {id_type}, label {label_type}, vector binary").checkpoint()
    first = [bytes(r[0]) for r in vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()]
    length = len(first[0]) // 4 if first else parts
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = np.frombuffer(b"".join(first), "<i4").reshape(len(first), parts, length // parts).astype(np.int64).transpose(1, 0, 2)
    books = learn_codebooks(vectors, start, rounds if first else 0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _unpack(batch.column(2), length).reshape(len(batch), parts, -1)
            found = [nearest_entries(values[:, p], books[p]) for p in range(parts)] if len(batch) else []
            codes = np.column_stack([f[0] for f in found]) if found else np.zeros((0, parts), np.int64)
            error = sum((f[1] for f in found), np.zeros(len(batch), np.int64))
            codes = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), pa.array(codes.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), codes, pa.array(error)], ["id", "label", "codes", "error"])

    coded = vectors.mapInArrow(encode, f"id {id_type}, label {label_type}, codes array<int>, error long").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    result = coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
    return result.select(F.col("id").alias(id_col), F.col("label").alias("label"), "codes", "error", "label_error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

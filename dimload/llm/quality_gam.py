"""Quality scores from a generalised additive model with pairwise interactions.

A text is described by shares and means that don't depend on its language. Each of them has a lookup table of
log odds over its bins, and so have a few pairs of them; a score is the sum of the entries that a text falls
into. The tables are learned by cyclic boosting: shallow trees on one feature, or on one pair, in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimload.llm import flat
from dimload.llm.labelled import labelled_sample
from dimload.llm.text_stats import base_counts

FEATURES = [
    "log_words", "word_length", "symbols", "upper_case", "digits", "punctuation", "marks_in_text",
    "repeated_lines", "repeated_words", "line_length", "white_space", "single_characters",
]
BINS = 32
PAIR_BINS = 8


def _class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


UPPER, DIGIT = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _class("0123456789")
STOPS, MARKS = _class(".,;:"), _class("!?|/\\_=+~^\"'()[]{}@`")


def describe_texts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of :data:`FEATURES` for each text; shares of an empty text are 0."""
    counts = base_counts(data, bounds)
    starts, ends, first = flat.find_words(data, bounds)
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    share = lambda known: flat.sum_by_text(known[data], bounds) / chars
    lines = flat.sum_by_text(data == 10, bounds) + 1
    return np.column_stack([
        np.log1p(counts["n_words"]), counts["word_chars"] / words, counts["n_symbols"] / chars, share(UPPER), share(DIGIT),
        share(STOPS), share(MARKS), counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words, counts["n_words"] / lines,
        flat.sum_by_text(flat.SPACE[data], bounds) / words, flat.sum_by_text(ends - starts == 1, first) / words,
    ])


@dataclass
class AdditiveModel:
    """Bin edges of the features, and a table of log odds for each feature and for each chosen pair."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def probability(self, features: np.ndarray) -> np.ndarray:
        score = np.full(len(features), self.base)
        for table, edges, column in zip(self.tables, self.edges, features.T, strict=True):
            score += table[np.searchsorted(edges, column, "right")]
        for (a, b), table in self.pairs.items():
            score += table[np.searchsorted(self.pair_edges[a], features[:, a], "right"), np.searchsorted(self.pair_edges[b], features[:, b], "right")]
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _gain(slope: np.ndarray, curve: np.ndarray, penalty: float) -> np.ndarray:
    return slope**2 / (curve + penalty)


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int, penalty: float) -> np.ndarray:
    """Leaf value for each bin of a tree of ``depth`` that cuts one feature's bins where it gains most."""
    if depth and len(slope) > 1:
        left_s, left_c = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
        gain = _gain(left_s, left_c, penalty) + _gain(slope.sum() - left_s, curve.sum() - left_c, penalty)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > _gain(slope.sum(), curve.sum(), penalty) + 1e-9:
            return np.concatenate([_tree(slope[:cut], curve[:cut], depth - 1, penalty), _tree(slope[cut:], curve[cut:], depth - 1, penalty)])
    return np.full(len(slope), -slope.sum() / (curve.sum() + penalty))


def _cross(slope: np.ndarray, curve: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """The best tree that cuts a pair's bins once along each axis: its gain, and its value in each cell."""
    s, c = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, curve))
    corner = lambda x: (x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1], x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1])
    parts = list(zip(corner(s), corner(c), strict=True))
    gain = sum(_gain(a, b, penalty) for a, b in parts)
    if not gain.size:
        return 0.0, np.zeros_like(slope)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    leaf = [-a[i, j] / (b[i, j] + penalty) for a, b in parts]
    out = np.empty_like(slope)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = leaf
    return float(gain[i, j]), out


def fit_additive(features: np.ndarray, label: np.ndarray, rounds: int = 150, pair_rounds: int = 50, n_pairs: int = 6,
                 rate: float = 0.1, penalty: float = 2.0) -> AdditiveModel:
    """Boost one tree for each feature in turn, ``rounds`` times; then the same for the ``n_pairs`` pairs that
    explain most of what is left."""
    cut = lambda n: [np.unique(np.quantile(x, np.linspace(0, 1, n + 1)[1:-1])) for x in features.T]
    model = AdditiveModel(cut(BINS), cut(PAIR_BINS), float(np.log((label.sum() + 1) / ((1 - label).sum() + 1))))
    fine = [np.searchsorted(e, x, "right") for e, x in zip(model.edges, features.T, strict=True)]
    coarse = [np.searchsorted(e, x, "right") for e, x in zip(model.pair_edges, features.T, strict=True)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    score = np.full(len(label), model.base)

    def state() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        return p - label, p * (1 - p)

    for _ in range(rounds):
        for table, at in zip(model.tables, fine, strict=True):
            slope, curve = state()
            step = rate * _tree(np.bincount(at, slope, len(table)), np.bincount(at, curve, len(table)), 2, penalty)
            table += step
            score += step[at]

    def cells(pair: tuple[int, int]) -> tuple[float, np.ndarray, np.ndarray]:
        a, b = pair
        shape = len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1
        at = coarse[a] * shape[1] + coarse[b]
        slope, curve = (np.bincount(at, x, shape[0] * shape[1]).reshape(shape) for x in state())
        return *_cross(slope, curve, penalty), at

    chosen = sorted(combinations(range(features.shape[1]), 2), key=lambda p: -cells(p)[0])[:n_pairs]
    for _ in range(pair_rounds):
        for pair in chosen:
            _, step, at = cells(pair)
            model.pairs[pair] = model.pairs.get(pair, 0) + rate * step
            score += rate * step.ravel()[at]
    return model


def train_additive(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text") -> AdditiveModel | None:
    """Fit the model on the features of at most ``sample_rows`` labelled documents; None if the sample lacks
    good or bad ones. Only the features leave the tasks."""
    sample = labelled_sample(docs, labels, label, sample_rows, id_col, text_col)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, bounds in flat.text_slices(batch.column(0)):
                columns = [batch.column(1).slice(begin, end - begin), *map(pa.array, np.ascontiguousarray(describe_texts(data, bounds).T))]
                yield pa.RecordBatch.from_arrays(columns, ["label", *FEATURES])

    rows = sample.select(text_col, "label").mapInArrow(describe, ", ".join(["label int", *(f"{f} double" for f in FEATURES)])).toPandas()
    rows = rows.sort_values([*FEATURES, "label"])
    if rows["label"].nunique() < 2:
        return None
    return fit_additive(rows[FEATURES].to_numpy(), rows["label"].to_numpy(float))


def score_documents(docs: DataFrame, model: AdditiveModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability of a good text, for every row.

    A null text counts as empty; an empty text is scored by its features like any other. Without a model every
    score is 0.5.
    """
    rows = docs.select(id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, bounds in flat.text_slices(batch.column(1)):
                chance = model.probability(describe_texts(data, bounds)) if model else np.full(end - begin, 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), pa.array(chance)], [id_col, "score"])

    return rows.mapInArrow(score, f"`{id_col}` {dict(rows.dtypes)[id_col]}, score double")


def hashed_fold(id_col: str, folds: int = 3):
    """The fold of a row by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds

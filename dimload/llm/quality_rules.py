"""Quality rules: simple counts and a trained classifier decide which documents stay.

The classifier is a logistic regression on hashed n-grams of words and characters, so that a document's score
is the mean weight of its n-grams. A held-back part of the labelled sample turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimload.llm import flat
from dimload.llm.labelled import labelled_sample
from dimload.llm.text_stats import base_counts

#: Each family of n-grams has 2**BITS weights of its own.
BITS = 15
FAMILIES = 3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def ngram_slots(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weight numbers of the n-grams of all texts, with the bounds of each text in them: lower-cased words,
    pairs of words, and runs of three bytes."""
    shift = np.uint64(64 - BITS)
    starts, ends, first = flat.find_words(data, bounds)
    words = flat.hash_spans(flat.LOWER[data], starts, ends)
    out = [((words >> shift).astype(np.int64), first)]

    pairs, inside = flat.window_hashes(words, first, 2)
    kept = np.concatenate([[0], np.cumsum(inside)])
    out.append(((pairs[inside] >> shift).astype(np.int64) + (1 << BITS), kept[np.minimum(first, len(pairs))]))

    codes = data.astype(np.uint32)
    runs = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    inside = np.ones(len(data), bool)
    for back in (1, 2):
        at = bounds[1:] - back
        inside[at[at >= bounds[:-1]]] = False
    inside = inside[: len(runs)]
    kept = np.concatenate([[0], np.cumsum(inside)])
    out.append((runs[inside].astype(np.int64) + (2 << BITS), kept[np.minimum(bounds, len(runs))]))
    return out


@dataclass
class NgramModel:
    """Weights of the n-grams, and the line that turns their mean into the log odds of a good text."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        score = np.full(len(bounds) - 1, self.bias)
        for slots, first in ngram_slots(data, bounds):
            score += flat.sum_by_text(self.weights[slots], first) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -30, 30)))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shares of the n-grams of each text, at most one value for each weight."""
    for batch in batches:
        for begin, end, data, bounds in flat.text_slices(batch.column(1)):
            families = ngram_slots(data, bounds)
            slots, shares = [], []
            for i in range(end - begin):
                own = [np.unique(s[f[i] : f[i + 1]], return_counts=True) for s, f in families]
                slots.append(np.concatenate([s for s, _ in own]).astype("<i4").tobytes())
                shares.append(np.concatenate([n / max(n.sum(), 1) for _, n in own]).astype("<f4").tobytes())
            part = batch.slice(begin, end - begin)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(slots, pa.binary()), pa.array(shares, pa.binary())],
                ["id", "label", "slots", "shares"],
            )


def fit_logistic(row: np.ndarray, slot: np.ndarray, share: np.ndarray, label: np.ndarray, steps: int = 80,
                 rate: float = 0.5, decay: float = 1e-6) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient steps whose length adapts to each weight. Both classes weigh alike."""
    weights, bias = np.zeros(FAMILIES << BITS), 0.0
    seen, seen_bias = np.full(len(weights), 1e-8), 1e-8
    importance = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    for _ in range(steps):
        score = np.bincount(row, weights[slot] * share, len(label)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) * importance
        slope = np.bincount(slot, error[row] * share, len(weights)) + decay * weights
        seen += slope**2
        seen_bias += error.sum() ** 2
        weights -= rate * slope / np.sqrt(seen)
        bias -= rate * error.sum() / np.sqrt(seen_bias)
    return weights, bias


def calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds by Newton steps, with labels drawn in slightly from 0 and 1."""
    good = label.sum()
    goal = np.where(label == 1, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    x = np.column_stack([score, np.ones(len(score))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - goal) + 1e-3 * (line - [1.0, 0.0]))
        line -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(line[0]), float(line[1])


def train_ngram_model(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 3000,
                      id_col: str = "doc_id", text_col: str = "text") -> NgramModel | None:
    """Fit the classifier on whole texts of at most ``sample_rows`` labelled documents.

    Tasks count the n-grams; only the counts, bounded for each document, come back. A fifth of the sample
    calibrates. Returns None if the sample lacks good or bad documents.
    """
    sample = labelled_sample(docs, labels, label, sample_rows, id_col, text_col)
    id_type = dict(sample.dtypes)[id_col]
    rows = sample.mapInArrow(_count_ngrams, f"id {id_type}, label int, slots binary, shares binary").toPandas()
    rows = rows.sort_values(["id", "slots"], kind="stable")
    marks = rows["label"].to_numpy(float)
    held = np.arange(len(rows)) % 5 == 4
    if min((marks[~held] == 1).sum(), (marks[~held] == 0).sum()) == 0:
        return None
    slot = np.frombuffer(b"".join(rows["slots"]), "<i4")
    share = np.frombuffer(b"".join(rows["shares"]), "<f4").astype(float)
    row = np.repeat(np.arange(len(rows)), [len(x) // 4 for x in rows["slots"]])
    fit = ~held[row]
    place = np.cumsum(~held) - 1
    weights, bias = fit_logistic(place[row[fit]], slot[fit], share[fit], marks[~held])
    score = (np.bincount(row, weights[slot] * share, len(rows)) + bias)[held]
    return NgramModel(weights.astype("f4"), float(bias), *calibrate(score, marks[held]))


def judge_documents(docs: DataFrame, model: NgramModel | None, min_words: int = 50, max_repeat_percent: int = 50,
                    min_probability: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts and the verdict for every document: ``id_col``, the base counts, ``base_failed``,
    ``probability`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or more than ``max_repeat_percent`` of
    them in repeated runs. Others stay if the model's probability of a good text reaches ``min_probability``;
    without a model they all stay. A null or empty text has no words and fails. Rows are judged one by one.
    """
    rows = docs.select(id_col, text_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, bounds in flat.text_slices(batch.column(1)):
                counts = base_counts(data, bounds)
                chance = model.probability(data, bounds) if model else np.ones(end - begin)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), *(pa.array(counts[c].astype("int64")) for c in COUNTS), pa.array(chance)],
                    [id_col, *COUNTS, "probability"],
                )

    counted = rows.mapInArrow(judge, f"`{id_col}` {dict(rows.dtypes)[id_col]}, {', '.join(f'{c} long' for c in COUNTS)}, probability double")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("probability") >= min_probability))


def keep_good_documents(docs: DataFrame, model: NgramModel | None, min_words: int = 50, max_repeat_percent: int = 50,
                        min_probability: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns. Nothing is shuffled."""
    text = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, bounds in flat.text_slices(batch.column(text)):
                counts = base_counts(data, bounds)
                good = (counts["n_words"] >= min_words) & (100 * counts["n_repeat_words"] <= max_repeat_percent * counts["n_words"])
                if model:
                    good &= model.probability(data, bounds) >= min_probability
                yield batch.slice(begin, end - begin).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)

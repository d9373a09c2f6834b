"""Removal of passages that occur elsewhere: repeated runs of consecutive sentences, and repeated runs of words.

A sentence ends after a word with ``.``, ``!`` or ``?`` and at a line break. From each sentence the shortest run
of at least two sentences and ``MIN_WORDS`` words is hashed, forwards and backwards, and so is each long sentence
alone; so the runs inside a passage cover it to its ends. Only hashes of runs are compared between documents.

A passage that begins and ends within sentences is found by its windows of ``WINDOW`` words. The short run with the
lowest hash in a window, its anchor, is the same wherever the window occurs. So windows are only compared where
their anchor occurs in several documents, and anchors are few, as neighbouring windows share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimload.llm import flat
from dimload.session import ensure_checkpoint_dir

MIN_WORDS = 25
#: A single sentence of so many words counts as a run.
LONG_SENTENCE = 25
#: So many words in a row that occur elsewhere are a passage, wherever sentences end.
WINDOW = 50
#: Words of an anchor.
ANCHOR = 16

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def hash_runs(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run ``words[begin:end]``, from running sums over all words."""
    forth = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(words), _STEP, np.uint64)]))
    back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(words), _BACK, np.uint64)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * forth[:-1])])
    return flat.mix((sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64))


class SentenceRuns:
    """The sentences and hashed runs of several texts.

    ``sizes`` has the words of each sentence, ``text`` the numbers of their texts. Run ``i`` covers the sentences
    ``first[i]`` to ``last[i]``, both included. The hashes of runs are even, those of anchors odd.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        starts, ends, word_bounds = flat.find_words(data, bounds)
        words = flat.hash_spans(data, starts, ends)
        self.words, self.word_bounds, self.word_starts = words, word_bounds, starts
        breaks = np.concatenate([[0], np.cumsum(data == 10)])
        stop = np.isin(data[ends - 1], np.frombuffer(b".!?", np.uint8)) if len(ends) else np.zeros(0, bool)
        if len(words):
            stop[:-1] |= breaks[starts[1:]] > breaks[ends[:-1]]
            stop[word_bounds[1:][np.diff(word_bounds) > 0] - 1] = True
        end_word = np.flatnonzero(stop) + 1
        begin_word = np.concatenate([[0], end_word[:-1]]).astype(np.int64) if len(end_word) else end_word
        self.text = np.searchsorted(word_bounds, begin_word, "right") - 1
        self.sizes = end_word - begin_word

        n = np.arange(len(end_word))
        forward = np.maximum(np.searchsorted(end_word, begin_word + MIN_WORDS), n + 1)
        backward = np.minimum(np.searchsorted(begin_word, end_word - MIN_WORDS, "right") - 1, n - 1)
        long = n[end_word - begin_word >= LONG_SENTENCE]
        first, last = np.concatenate([n, backward, long]), np.concatenate([forward, n, long])
        real = (first >= 0) & (last < len(n))
        first, last = first[real], last[real]
        same = self.text[first] == self.text[last]
        runs = np.unique(np.column_stack([first[same], last[same]]), axis=0)
        self.first, self.last = runs[:, 0], runs[:, 1]
        self.hashes = hash_runs(words, begin_word[self.first], end_word[self.last]).view(np.int64) & ~1


class Windows:
    """All windows of ``WINDOW`` words within one text: first word, number of the text, hash and anchor."""

    def __init__(self, runs: SentenceRuns):
        words, bounds = runs.words, runs.word_bounds
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        self.begin = np.flatnonzero(np.arange(len(words)) + WINDOW <= bounds[text + 1])
        self.text = text[self.begin]
        self.hashes = hash_runs(words, self.begin, self.begin + WINDOW).view(np.int64)
        self.anchors = np.zeros(0, np.int64)
        if len(self.begin):
            at = np.arange(len(words) - ANCHOR + 1)
            lowest, width = hash_runs(words, at, at + ANCHOR), 1
            while width < WINDOW - ANCHOR + 1:
                step = min(width, WINDOW - ANCHOR + 1 - width)
                lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
            self.anchors = lowest[self.begin].view(np.int64) | 1


def _in_lists(values: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which values are in the list of their text."""
    counts = np.asarray(lists.value_lengths().fill_null(0))
    code = lambda x, i: flat.mix(x.view(np.uint64) ^ flat.mix(i.astype(np.uint64) + np.uint64(1)))
    return np.isin(code(values, text), code(np.asarray(lists.flatten(), np.int64), np.repeat(np.arange(len(counts)), counts)))


def _repeats_before(values: np.ndarray, text: np.ndarray, begin: np.ndarray, gap: int) -> np.ndarray:
    """Which values came in the same text before, ``gap`` or more places earlier."""
    out = np.zeros(len(values), bool)
    twice = np.flatnonzero(flat.repeated(values))
    if len(twice):
        order = twice[np.lexsort((begin[twice], values[twice], text[twice]))]
        new = np.ones(len(order), bool)
        new[1:] = (values[order][1:] != values[order][:-1]) | (text[order][1:] != text[order][:-1])
        first = begin[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        out[order] = begin[order] - first >= gap
    return out


def _cover(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a range ``first[i]:end[i]``."""
    return np.cumsum(np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:-1] > 0


def _words_in_runs(runs: SentenceRuns, elsewhere: pa.Array) -> np.ndarray:
    """Which words lie in sentences of runs in ``elsewhere`` or of runs that came before in the same text."""
    text = runs.text[runs.first]
    again = _in_lists(runs.hashes, text, elsewhere) | _repeats_before(runs.hashes, text, runs.first, 1)
    return np.repeat(_cover(runs.first[again], runs.last[again] + 1, len(runs.text)), runs.sizes)


def _drop(data: np.ndarray, bounds: np.ndarray, elsewhere: pa.Array, passages: pa.Array) -> tuple[list[str], list[int], list[int]]:
    """Texts without the words of repeated runs and windows, and the numbers of sentences and of those wholly removed."""
    runs = SentenceRuns(data, bounds)
    windows = Windows(runs)
    again = _in_lists(windows.hashes, windows.text, passages) | _repeats_before(windows.hashes, windows.text, windows.begin, WINDOW)
    gone = _words_in_runs(runs, elsewhere) | _cover(windows.begin[again], windows.begin[again] + WINDOW, len(runs.words))
    # A word goes with the white space up to the next one.
    ends = np.append(runs.word_starts[1:], len(data))[: len(gone)]
    ends = np.minimum(ends, np.repeat(bounds[1:], np.diff(runs.word_bounds)))
    left = ~_cover(runs.word_starts[gone], ends[gone], len(data))
    kept = np.concatenate([[0], np.cumsum(left)])[bounds]
    whole = data[left].tobytes()
    texts = [whole[a:b].decode() for a, b in zip(kept[:-1], kept[1:], strict=True)]
    count = lambda x: np.bincount(x, minlength=len(bounds) - 1).tolist()
    sums = np.concatenate([[0], np.cumsum(gone)])[np.concatenate([[0], np.cumsum(runs.sizes)]).astype(np.int64)]
    return texts, count(runs.text), count(runs.text[np.diff(sums) == runs.sizes])


def _shared(found: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that several documents have, with the smallest ``id`` as ``owner``."""
    ids = found.groupBy(key).agg(F.min("id").alias("owner"), F.max("id").alias("other"), F.count_if(F.col("id").isNull()).alias("nulls"))
    return ids.filter((F.col("owner") < F.col("other")) | (F.col("nulls") > 0) & F.col("owner").isNotNull()).select(key, "owner")


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text`` without repeated passages, ``n_sentences`` and ``n_removed``, one row for each row.

    A run of sentences, or of ``WINDOW`` or more words, that several documents have stays in the one with the smallest
    id, at its first place there. ``n_removed`` counts the sentences removed to the last word. Runs are told apart by
    hashes of their words, of 63 bits or more. A null text counts as empty. A null id comes after all others;
    rows that share an id, or a null id, don't remove passages from each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = dict(rows.dtypes)["id"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, bounds in flat.text_slices(batch.column(1)):
                runs = SentenceRuns(data, bounds)
                windows = Windows(runs)
                new = np.ones(len(windows.text), bool)
                new[1:] = (np.diff(windows.anchors) != 0) | (np.diff(windows.text) != 0)
                owner = pa.array(np.concatenate([runs.text[runs.first], windows.text[new]]) + begin)
                hashes = pa.array(np.concatenate([runs.hashes, windows.anchors[new]]))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), hashes], ["id", "run"])

    found = rows.mapInArrow(find, f"id {id_type}, run long")
    repeated = _shared(found, "run").checkpoint()
    # The owner needs its anchors too, to show its windows to the others.
    elsewhere = (
        found.join(repeated, "run").filter(~F.col("id").eqNullSafe(F.col("owner")) | (F.col("run") % 2 != 0))
        .groupBy(F.col("id").alias("_id")).agg(F.collect_set("run").alias("runs"))
    )
    marked = rows.join(elsewhere, F.col("id").eqNullSafe(F.col("_id")), "left").select("id", "text", "runs")

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            for begin, end, data, bounds in flat.text_slices(batch.column(1)):
                runs, known = SentenceRuns(data, bounds), batch.column(2).slice(begin, end - begin)
                windows = Windows(runs)
                near = _in_lists(windows.anchors, windows.text, known)
                gone = np.concatenate([[0], np.cumsum(_words_in_runs(runs, known))])
                left = gone[windows.begin + WINDOW] - gone[windows.begin] < WINDOW
                ids = batch.column(0).take(pa.array(windows.text[near] + begin))
                yield pa.RecordBatch.from_arrays([ids, pa.array(windows.hashes[near]), pa.array(left[near])], ["id", "passage", "open"])

    # Windows that go with their sentences anyway are only shown, not looked up.
    windows = marked.mapInArrow(find_windows, f"id {id_type}, passage long, open boolean")
    passages = (
        windows.filter("open").select("id", "passage").join(_shared(windows, "passage"), "passage").filter(~F.col("id").eqNullSafe(F.col("owner")))
        .groupBy(F.col("id").alias("_id")).agg(F.collect_set("passage").alias("passages"))
    )
    marked = marked.join(passages, F.col("id").eqNullSafe(F.col("_id")), "left").select("id", "text", "runs", "passages")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, bounds in flat.text_slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                texts, total, removed = _drop(data, bounds, part.column(2), part.column(3))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                    [id_col, "text", "n_sentences", "n_removed"],
                )

    return marked.mapInArrow(drop, f"`{id_col}` {id_type}, text string, n_sentences long, n_removed long")

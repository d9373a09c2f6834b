"""Counts over whole texts that tell prose from junk, taken for many texts at once."""

from __future__ import annotations

import numpy as np

from dimload.llm import flat

#: Characters that fill junk texts.
SYMBOLS = "#*$%&|<>"
IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))
WINDOW = 3


def base_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """For each text its words, their code points, symbols, repeated lines and repeated words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text. ``n_repeat_words`` counts
    the words that lie in a run of three words found at least twice in the text, the first time included.
    """
    texts = np.arange(len(bounds) - 1)
    own = flat.mix(texts.astype(np.uint64) + np.uint64(1))  # makes equal runs of different texts differ
    starts, ends, first = flat.find_words(data, bounds)
    words = flat.hash_spans(data, starts, ends)
    text_of = np.repeat(texts, np.diff(first))

    line_starts, line_ends, line_text = flat.find_lines(data, bounds)
    used = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[used], line_ends[used], line_text[used]
    lines = flat.hash_spans(data, line_starts, line_ends) ^ own[line_text]
    again = flat.repeated(lines)
    n_dup = np.bincount(line_text[again], minlength=len(texts))
    _, place = np.unique(lines[again], return_index=True)
    n_dup -= np.bincount(line_text[again][place], minlength=len(texts))

    codes, inside = flat.window_hashes(words, first, WINDOW)
    places = np.flatnonzero(inside)
    places = places[flat.repeated(codes[places] ^ own[text_of[places]])]
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[places + i] = True

    return {
        "n_words": np.diff(first),
        "word_chars": flat.sum_by_text((data & 0xC0 != 0x80) & ~flat.SPACE[data], bounds),
        "n_symbols": flat.sum_by_text(IS_SYMBOL[data], bounds),
        "n_dup_lines": n_dup,
        "n_repeat_words": np.bincount(text_of[covered], minlength=len(texts)),
    }

"""Token counts of texts under a unigram vocabulary, without encoding them.

The distinct words of many texts form a trie. Going through it depth first, the best score and the number of
tokens of each prefix are worked out once and shared by all words that begin with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from dimload.llm.flat import text_slices

#: Stands for the space before a word in the pieces of a vocabulary.
SPACE_MARK = "▁"
#: Words whose counts a task keeps; beyond that it starts afresh, which bounds its memory.
CACHE_WORDS = 500_000


class UnigramCounter:
    """Counts tokens of the most likely split of each word.

    ``pieces`` runs from the most to the least frequent. Their probabilities follow from the ranks by Zipf's
    law. A character that no piece covers costs one token for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: Iterable[str]):
        self.scores = {p: -math.log(rank + 2.7) for rank, p in enumerate(pieces)}
        self.longest = max(map(len, self.scores), default=1)
        self.unknown = min(self.scores.values(), default=0.0) - 10
        self.endings = {p[-1] for p in self.scores}
        self.known: dict[bytes, int] = {}

    def count_words(self, words: Iterable[str]) -> dict[str, int]:
        """Tokens of each distinct word, by a walk through their trie in alphabetical order."""
        scores, longest, out = self.scores, self.longest, {}
        best, tokens, before = [0.0], [0], ""
        for word in sorted(set(words)):
            marked = SPACE_MARK + word
            shared, most = 0, min(len(marked), len(before))
            while shared < most and marked[shared] == before[shared]:
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                top, count = best[end - 1] + self.unknown, tokens[end - 1] + len(marked[end - 1].encode("utf-8", "replace"))
                for start in range(max(0, end - longest), end):
                    score = scores.get(marked[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            out[word] = tokens[len(marked)]
            before = marked
        return out

    def count_texts(self, texts: list[str]) -> list[int]:
        split = [t.encode().split() for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHE_WORDS:
            self.known, new = {}, set().union(*split)
        if new:
            counts = self.count_words(w.decode() for w in new)
            self.known.update((w, counts[w.decode()]) for w in new)
        return [sum(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def load_counter(pieces: str) -> UnigramCounter:
    return UnigramCounter(pieces.split("\n"))


def piece_list(model: str) -> list[str]:
    """The pieces of a ``sentencepiece`` model file in order of rank, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model)
    used = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [model.id_to_piece(i) for i in sorted(used, key=lambda i: (-model.get_score(i), i))]


def count_tokens(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_tokens`` for every row, whole texts. A null or empty text has no tokens."""
    rows = docs.select(id_col, text_col)
    joined = "\n".join(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(joined)
        for batch in batches:
            for begin, end, _, _ in text_slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                texts = [t or "" for t in part.column(1).to_pylist()]
                words = pa.array([len(t.encode().split()) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), words, pa.array(counter.count_texts(texts), pa.int64())], [id_col, "n_words", "n_tokens"])

    return rows.mapInArrow(count, f"`{id_col}` {dict(rows.dtypes)[id_col]}, n_words long, n_tokens long")

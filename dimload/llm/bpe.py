"""Byte-pair encoding with word-end symbols: texts to token ids and back.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases texts, drops white space and marks
the end of a word with a suffix. Words are encoded together: the symbols of many words lie in one flat array,
and each round merges the pair of lowest rank in every word, found by binary search over the sorted pair keys.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from dimload.llm.flat import text_slices

#: Unicode white space, as the tokenizer's patterns define it.
WHITE = r"\t-\r \x85\xa0  -     　"
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")
NO_RANK = np.int64(1 << 40)
#: Runs of text whose ids a task keeps; beyond that it forgets all but those of the texts at hand, which bounds its memory.
CACHE_WORDS = 100_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is printable Latin-1, and else the
    next free character from U+0100 on."""
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in kept else next(spare)) for b in range(256)]


def cut_words(text: str) -> list[str]:
    """Normalise a piece of text and cut it into words, digits and runs of other characters."""
    if not text.isascii():
        # The tokenizer lower-cases character by character, so a final sigma is no special case.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    text = text.lower()
    return [text] if text.isalpha() else PIECE.findall(text)


class WordBpe:
    """Encoder and decoder for one vocabulary. ``spec`` is the text of the JSON file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters])
        self.last = np.array([vocab[c + suffix] for c in characters])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.chunks: dict[bytes, bytes] = {}

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        lengths = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), lengths)
        symbols = self.inner[data]
        symbols[np.cumsum(lengths) - 1] = self.last[data[np.cumsum(lengths) - 1]]
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where((self.keys[at] == pair) & (word[:-1] == word[1:]), self.ranks[at], NO_RANK)
            rank = np.append(rank, NO_RANK)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            count = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), count)
            over = best == NO_RANK
            if over.any():
                finished.append((word[over], symbols[over]))
            hit = (rank == best) & ~over
            # Of a run of overlapping pairs, as in "aaa", every second one merges.
            places = np.flatnonzero(hit)
            run = np.flatnonzero(np.r_[True, np.diff(places) != 1]) if len(places) else places
            offset = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
            places = places[offset % 2 == 0]
            symbols[places] = self.merged[rank[places]]
            keep = ~over
            keep[places + 1] = False
            symbols, word = symbols[keep], word[keep]
        words_of = np.concatenate([w for w, _ in finished])
        ids = np.concatenate([s for _, s in finished])[np.argsort(words_of, kind="stable")].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(words_of, minlength=len(words)))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _learn(self, chunks: set[bytes]) -> None:
        """Keep the ids of runs of text without ASCII white space."""
        pieces: dict[bytes, list[str | int]] = {}
        for chunk in chunks:
            text = chunk.decode()
            if self.split_special and "<|" in text:
                parts = [p for p in self.split_special.split(text) if p]
                pieces[chunk] = [x for p in parts for x in ([self.special[p]] if p in self.special else cut_words(p))]
            else:
                pieces[chunk] = cut_words(text)
        new = list({p for found in pieces.values() for p in found if isinstance(p, str)})
        words = dict(zip(new, self.merge_words([w.encode() for w in new]), strict=True)) if new else {}
        for chunk, found in pieces.items():
            self.chunks[chunk] = b"".join([words[p] if isinstance(p, str) else p.to_bytes(4, "little") for p in found])

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers, without special tokens around it."""
        split = [t.encode().split() for t in texts]
        used = set().union(*split)
        new = used.difference(self.chunks)
        if len(self.chunks) + len(new) > CACHE_WORDS:
            self.chunks = {c: self.chunks[c] for c in used - new}
        if new:
            self._learn(new)
        return (b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, special ones included, with a space between each two."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load_bpe(spec: str) -> WordBpe:
    return WordBpe(spec)


def encode_documents(docs: DataFrame, vocabulary: str, decoded: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col, token_ids`` and, with ``decoded``, the text of those tokens.

    ``vocabulary`` is the path of the JSON file, read once by the caller. ``token_ids`` is binary: unsigned
    32-bit little-endian integers, the layout that training jobs map into memory. A null or empty text has no
    tokens. Rows are encoded where they are, one for each input row, repeated or not.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = f.read()
    rows = docs.select(id_col, text_col)
    schema = f"`{id_col}` {dict(rows.dtypes)[id_col]}, token_ids binary" + ", decoded string" * decoded

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(spec)
        for batch in batches:
            for first, end, _, _ in text_slices(batch.column(1)):
                part = batch.slice(first, end - first)
                ids = list(bpe.encode_all([t or "" for t in part.column(1).to_pylist()]))
                columns = [part.column(0), pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array([bpe.decode(np.frombuffer(x, "<u4")) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [id_col, "token_ids", "decoded"][: len(columns)])

    return rows.mapInArrow(encode, schema)

"""Token ids of whole texts with a public vocabulary file, encoding each distinct word once.

Tokenizers of this kind never merge across the start of white space, so a text's
ids are the ids of its words in a row.  A worker keeps the ids of the words it has
met (up to ``MOST_WORDS``, then starts afresh) and looks up whole slices of text
at once; only new words reach the ``tokenizers`` library.  Texts that spell a token
added to the vocabulary, such as an end mark, go to the library whole and get its id.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from marquee.llm.wordhash import slices, words_of

MOST_WORDS = 2_000_000
# White space that split patterns know beyond the ASCII kinds; slices of text that
# hold any of it are encoded as they are.
_WIDE_SPACES = [
    chr(c).encode()
    for c in (*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


_BYTE_LETTERS = _byte_letters()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes Arrow string columns slice by slice to ids and each text's range of ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            layout = json.load(f)
        split = layout.get("pre_tokenizer") or {}
        steps = split.get("pretokenizers", [split])
        drops_space = any(s["type"] == "Split" and s.get("behavior") == "Removed" and s.get("invert") for s in steps)
        byte_level = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
        self.unit = "word" if drops_space else "spaced" if byte_level and not layout.get("normalizer") else "text"
        added = layout.get("added_tokens") or []
        if layout.get("normalizer") and any(t["normalized"] for t in added):
            self.unit = "text"
        self.added = re.compile(b"|".join(re.escape(t["content"].encode()) for t in added)) if added else None
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.filled = 0

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first text, end text, ids, offsets into them) for runs of texts; null counts as empty."""
        for i, j, data, offsets in slices(texts):
            if self.unit == "text" or self.unit == "spaced" and self._has_wide_space(data):
                yield i, j, *self._whole(data, offsets)
                continue
            whole = self._has_added(data, offsets)
            edges = [0, *(np.flatnonzero(whole[1:] != whole[:-1]) + 1).tolist(), j - i]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                encode = self._whole if whole[a] else self._by_words
                yield i + a, i + b, *encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])

    @staticmethod
    def _has_wide_space(data: np.ndarray) -> bool:
        raw = data.tobytes()
        return any(s in raw for s in _WIDE_SPACES)

    def _has_added(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which texts may hold an added token; one that only arises across two texts counts for the first."""
        found = np.zeros(len(offsets) - 1, dtype=bool)
        if self.added:
            at = [m.start() for m in self.added.finditer(data.tobytes())]
            found[np.searchsorted(offsets, at, side="right") - 1] = True
        return found

    def _whole(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = [bytes(data[a:b]).decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        found = [e.ids for e in self.library.encode_batch(texts, add_special_tokens=False)]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
        return np.array([x for ids in found for x in ids], dtype=np.uint32), offsets

    def _by_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(data, offsets, marks_apart=True, with_space=self.unit == "spaced")
        codes, distinct = pd.factorize(words.hashes)
        at = np.searchsorted(self.keys, distinct)
        known = self.keys[np.minimum(at, len(self.keys) - 1)] == distinct if len(self.keys) else np.zeros(len(distinct), bool)
        if not known.all():
            if len(self.keys) + len(distinct) > MOST_WORDS:
                self._clear()
                known = np.zeros(len(distinct), bool)
            new = np.flatnonzero(~known)
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            self._learn(distinct[new], [raw[words.start[k] : words.end[k]].decode() for k in first[new]])
            at = np.searchsorted(self.keys, distinct)
        sizes = self.sizes[at][codes]
        ends = np.cumsum(sizes)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.places[at][codes] - (ends - sizes), sizes)
        return self.ids[take], np.concatenate([[0], ends])[words.bounds]

    def _ids_of(self, words: list[str]) -> list[list[int]]:
        """Ids of single words; plain letters need no normalising or splitting and go straight to the merges."""
        found: list = [None] * len(words)
        merge, spaced, other = self.library.model.tokenize, self.unit == "spaced", []
        for k, word in enumerate(words):
            bare = word[1:] if spaced and word[:1] == " " else word
            if bare.isalpha() and (spaced or max(bare) < "\u0100"):
                word = word if spaced else bare.lower()
                found[k] = [t.id for t in merge(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]
            else:
                other.append(k)
        rest = self.library.encode_batch([words[k] for k in other], add_special_tokens=False)
        for k, encoding in zip(other, rest, strict=True):
            found[k] = encoding.ids
        return found

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = self._ids_of(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((x for ids in found for x in ids), np.uint32, int(sizes.sum()))
        while self.filled + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.filled : self.filled + len(ids)] = ids
        places = self.filled + np.cumsum(sizes) - sizes
        self.filled += len(ids)
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.places = np.insert(self.places, at, places[order])
        self.sizes = np.insert(self.sizes, at, sizes[order])


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a vocabulary file, kept from one task to the next."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]

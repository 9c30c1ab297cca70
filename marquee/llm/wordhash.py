"""Vectorised word and word-sequence hashes of whole texts, computed over Arrow buffers.

A word is a maximal run of bytes other than ASCII white space (0x09-0x0D, 0x20),
which is the same as splitting the decoded text there, since UTF-8 never uses
those bytes inside a longer character.  Texts are handled in slices of half a
megabyte so that temporary arrays stay small whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SLICE_TEXTS = 256

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER_OR_MARK = np.zeros(256, dtype=np.uint8)
_LETTER_OR_MARK[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = 2
_LETTER_OR_MARK[[c for c in range(128) if chr(c).isalpha()]] = 1
_BYTE_CODES = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(_U)
_powers = [np.ones(1, dtype=_U), np.ones(1, dtype=_U)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser; close inputs get unrelated outputs."""
    x = x ^ (x >> _U(32))
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the byte base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, dtype=_U)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


class ByteHashes:
    """Hashes of any spans of some bytes, from prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=_U)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(_U))


@dataclass
class Words:
    """The words of consecutive texts: byte spans, hashes, and each text's range of words."""

    data: np.ndarray  # bytes of the slice
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # text i has words bounds[i] up to bounds[i + 1]

    def starts(self, width: int) -> np.ndarray:
        """For each word, whether a sequence of ``width`` words starts there in its own text."""
        ok = np.zeros(len(self.start), dtype=bool)
        if len(ok) >= width:
            ok[: len(ok) - width + 1] = True
            for back in range(1, width):
                at = self.bounds[1:-1] - back
                ok[at[at >= 0]] = False
        return ok


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes and the offsets of an Arrow string column; a null text has no bytes."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.null_count:
        texts = texts.fill_null("")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), ends


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end text, bytes, offsets from 0) of runs of texts of about ``size`` bytes."""
    data, ends = text_buffers(texts)
    i, n = 0, len(texts)
    while i < n:
        j = min(i + SLICE_TEXTS, max(i + 1, int(np.searchsorted(ends, ends[i] + size, side="right")) - 1))
        yield i, j, data[ends[i] : ends[j]], ends[i : j + 1] - ends[i]
        i = j


def words_of(data: np.ndarray, offsets: np.ndarray, marks_apart: bool = False, with_space: bool = False) -> Words:
    """Split texts into words and hash each word.

    ``marks_apart`` also splits between an ASCII letter and an ASCII punctuation
    mark other than the apostrophe.  ``with_space`` keeps the white space before
    each word as part of it; white space that ends a text is then a word of its own.
    """
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=inside[:n])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = offsets[:-1]
    cut = cut[cut < n]
    begins[cut] |= inside[cut]
    if marks_apart:
        kinds = _LETTER_OR_MARK[data]
        begins[1:n] |= kinds[1:] + kinds[:-1] == 3
        begins[1:n] &= inside[1:n]
    if with_space:
        begins[1:] = begins[1:] & inside[:-1] | inside[:-1] & ~inside[1:]
        begins[cut] = True
        begins[n] = True
        edges = np.flatnonzero(begins)
        start, end = edges[:-1], edges[1:]
    else:
        start = np.flatnonzero(begins)
        end = np.flatnonzero(inside[:-1] & (begins[1:] | ~inside[1:])) + 1
    hashes = ByteHashes(data).of(start, end)
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, built by doubling; the last ``width - 1`` entries mean nothing."""
    spans, have = hashes, 1
    while have * 2 <= width:
        spans = _joined(spans, spans, have)
        have *= 2
    return _joined(spans, spans, width - have) if have < width else spans


def _joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    out = left * _U(0xA24BAED4963EE407)
    if shift < len(right):
        out[: len(right) - shift] += right[shift:]
    return mix(out)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``width`` entries from each position on; short at the end."""
    out, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        if step < len(out):
            pick(out[:-step], out[step:], out=out[:-step])
        have += step
    return out

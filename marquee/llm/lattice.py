"""All ways to cut words into the pieces of a public SentencePiece vocabulary.

A unit of text is a run of spaces and the characters after it, since no piece goes
on past a space.  The distinct units of a slice of text share one lattice: a node
for each byte boundary, an edge for each piece that fits between two of them.
Characters that are no piece of their own get an edge for each byte, so every text
has a path and every path spells its text.  Units longer than ``LONGEST`` bytes are
cut between characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marquee.llm.wordhash import ByteHashes, mix

LONGEST = 32
_U = np.uint64


@dataclass
class Units:
    """Units of consecutive texts: byte spans, a number for each distinct one, and each text's range."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    code: np.ndarray
    first: np.ndarray  # for each distinct unit, one that is it
    hashes: np.ndarray  # of the distinct units, ascending


def units_of(data: np.ndarray, offsets: np.ndarray) -> Units:
    """Put a space before each text, as the vocabulary expects, and cut it into units; an empty text has none."""
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 32)
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    n = len(data)
    begins = np.zeros(n + 1, dtype=bool)
    space = data == 32
    begins[1:n] = space[1:] & ~space[:-1]
    begins[offsets] = True
    edges = np.flatnonzero(begins)
    while len(long := np.flatnonzero(np.diff(edges) > LONGEST)):
        at = edges[long] + LONGEST
        for _ in range(3):
            at -= (data[at] & 0xC0) == 0x80
        edges = np.sort(np.concatenate([edges, at]))
    start, end = edges[:-1], edges[1:]
    hashes = ByteHashes(data).of(start, end)
    distinct, first, code = np.unique(hashes, return_index=True, return_inverse=True)
    return Units(data, start, end, np.searchsorted(edges, offsets), code, first, distinct)


class Pieces:
    """The pieces of a vocabulary as bytes, with a space for the word mark."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.count = model.get_piece_size()
        self.spelled: list[bytes] = []
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for k in range(self.count):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self.byte_ids[int(piece[3:5], 16)] = k
                self.spelled.append(bytes([int(piece[3:5], 16)]))
            else:
                self.spelled.append(b"" if model.is_control(k) or model.is_unknown(k) else piece.replace("▁", " ").encode())
        words = np.array([k for k in range(self.count) if self.spelled[k] and not model.is_byte(k)])
        joined = np.frombuffer(b"".join(self.spelled[k] for k in words), np.uint8)
        ends = np.cumsum([len(self.spelled[k]) for k in words])
        sizes = np.diff(ends, prepend=0)
        keys = ByteHashes(joined).of(ends - sizes, ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], words[order].astype(np.int32)
        self.sizes = np.unique(sizes[sizes <= LONGEST])
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.keys >> _U(42)] = True
        #: By the order in which the vocabulary was built, falling off as word frequencies do.
        self.weights = 1.0 / (np.array([max(0.0, -model.get_score(k)) for k in range(self.count)]) + 10)
        self.weights[self.byte_ids] = self.weights.min() / 100

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are those of pieces, and their ids."""
        some = np.flatnonzero(self.maybe[hashes >> _U(42)])
        at = np.minimum(np.searchsorted(self.keys, hashes[some]), len(self.keys) - 1)
        right = self.keys[at] == hashes[some]
        return some[right], self.ids[at[right]]


class Lattice:
    """Edges between the byte boundaries of distinct units, ordered by the node they lead to."""

    def __init__(self, units: Units, pieces: Pieces):
        start, size = units.start[units.first], (units.end - units.start)[units.first]
        self.last = np.cumsum(size + 1) - 1  # the final node of each unit
        self.begin = self.last - size
        unit = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(unit)) - np.repeat(np.cumsum(size) - size, size)
        at, left, node = start[unit] + place, size[unit] - place, self.begin[unit] + place
        hashes = ByteHashes(units.data)
        tail = (units.data[at] & 0xC0) == 0x80
        lead = np.flatnonzero(~tail)
        wide = np.diff(np.append(lead, len(at)))
        sources, targets, names = [], [], []
        known = np.zeros(len(at), dtype=bool)
        for n in pieces.sizes[::-1]:
            fits = lead[left[lead] >= n]
            which, ids = pieces.find(hashes.of(at[fits], at[fits] + n))
            fits = fits[which]
            sources.append(node[fits])
            targets.append(node[fits] + n)
            names.append(ids)
            known[fits[n == _widths(units.data[at[fits]])]] = True
        spelled = np.flatnonzero(~np.repeat(known[lead], wide)) if len(lead) else lead
        sources.append(node[spelled])
        targets.append(node[spelled] + 1)
        names.append(pieces.byte_ids[units.data[at[spelled]]])
        source, target, name = (np.concatenate(x) for x in (sources, targets, names))
        order = np.argsort(target, kind="stable")
        self.source, self.target, self.piece = source[order], target[order], name[order]
        self.nodes = int(self.last[-1]) + 1 if len(self.last) else 0
        depth = np.zeros(self.nodes, dtype=np.int8)
        depth[node] = place
        depth[self.last] = size
        self.depth = depth

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Summed weight of all paths from a unit's start to each node; one column for each column of ``weights``."""
        total = np.zeros((self.nodes, weights.shape[1]))
        total[self.begin] = 1
        for edges in self._by_depth(self.depth[self.target]):
            goals = self.target[edges]
            groups = np.flatnonzero(np.diff(goals, prepend=-1))
            total[goals[groups]] = np.add.reduceat(total[self.source[edges]] * weights[self.piece[edges]], groups)
        return total

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Summed weight of all paths from each node to its unit's end."""
        total = np.zeros((self.nodes, weights.shape[1]))
        total[self.last] = 1
        for edges in reversed(self._by_depth(self.depth[self.source])):
            edges = edges[np.argsort(self.source[edges], kind="stable")]
            goals = self.source[edges]
            groups = np.flatnonzero(np.diff(goals, prepend=-1))
            total[goals[groups]] = np.add.reduceat(total[self.target[edges]] * weights[self.piece[edges]], groups)
        return total

    @staticmethod
    def _by_depth(depth: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(depth, kind="stable")
        cuts = np.flatnonzero(np.diff(depth[order])) + 1
        return np.split(order, cuts) if len(order) else []


def _widths(lead: np.ndarray) -> np.ndarray:
    """Bytes of the character that each lead byte begins."""
    return 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)


_vocabularies: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """This worker's copy of a vocabulary, kept from one task to the next."""
    if path not in _vocabularies:
        _vocabularies[path] = Pieces(path)
    return _vocabularies[path]


def draws(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 up to 1 that depend on seed and step only."""
    return (mix(seeds + _U(0x9E3779B97F4A7C15 * (step + 1) % (1 << 64))) >> _U(11)).astype(np.float64) * 2.0**-53

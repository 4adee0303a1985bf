"""Segment words into vocabulary pieces using suffix-array matching and edge relaxation.

The words of a batch are concatenated and indexed by a suffix array, in which every piece is looked up by binary
search. Its occurrences are the edges of a lattice, which are sorted by position and relaxed from left to right.

Byte-pair encoding (BPE) uses merge ranks instead of probabilities, so the encoding is not the highest-scoring path.
It is the unique path on which all adjacent pieces are compatible: encoding their concatenation yields the same pair
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Relaxation therefore accepts an edge if it is
compatible with the preceding accepted edge, which holds for exactly one edge into each position.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wirefold.llm.texts import code_points, sizes_to_offsets, concat_ranges

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Edges at least this far from the previous boundary are rare, so they are relaxed one at a time.
_MAX_DEPTH = 255


class BpeMerges:
    """The BPE merge sequence of each piece, used to check which pieces can be adjacent."""

    def __init__(self, ids: Mapping[str, int], ranks: np.ndarray):
        self._size = len(ranks)
        pair_ranks = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: ranks[piece_id]
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs, self._pair_ranks = np.array(
            [*sorted(pair_ranks.items()), (self._size**2, _NO_MERGE_RANK)]
        ).T.copy()

        self.reachable = np.zeros(self._size, bool)
        self._first_step = np.zeros(self._size, np.int64)
        steps = []
        piece_ranks = {piece: int(ranks[piece_id]) for piece, piece_id in ids.items()}
        for piece, piece_id in ids.items():
            self._first_step[piece_id], parts = len(steps), list(piece)
            while True:
                candidates = (
                    (piece_ranks.get(a + b, _NO_MERGE_RANK), pos)
                    for pos, (a, b) in enumerate(pairwise(parts))
                )
                rank, pos = min(candidates, default=(_NO_MERGE_RANK, 0))
                steps.append((rank, ids[parts[0]], ids[parts[-1]]))
                if rank == _NO_MERGE_RANK:
                    break
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self.reachable[piece_id] = len(parts) == 1
        self._next_rank, self._head, self._tail = np.array(steps, np.int32).T.copy()

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is compatible, i.e. encoding its concatenation yields the same pair.

        The merges of both pieces are replayed in rank order, leftmost first on ties. A pair is incompatible if the
        parts on either side of the boundary could merge earlier.
        """
        encoded_pairs = pa.array(
            left.astype(np.int64) * self._size + right
        ).dictionary_encode()
        left_step, right_step = (
            self._first_step[side]
            for side in np.divmod(encoded_pairs.dictionary.to_numpy(), self._size)
        )
        compatible = np.ones(len(left_step), bool)
        pending = np.arange(len(left_step))
        while len(pending):
            boundary_pair = (
                self._tail[left_step].astype(np.int64) * self._size
                + self._head[right_step]
            )
            slot = np.searchsorted(self._pairs, boundary_pair)
            boundary_rank = np.where(
                self._pairs[slot] == boundary_pair,
                self._pair_ranks[slot],
                _NO_MERGE_RANK,
            )
            left_rank = self._next_rank[left_step]
            right_rank = self._next_rank[right_step]
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            compatible[pending[merged]] = False
            active = ~merged & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            left_first = left_rank <= right_rank
            left_step = (left_step + left_first)[active]
            right_step = (right_step + ~left_first)[active]
            pending = pending[active]
        return compatible[encoded_pairs.indices.to_numpy()]


def find_suffix_ranges(
    symbols: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix array of ``symbols`` and, for each pattern, the range of suffixes that start with it.

    Symbols are small positive integers, with 0 separating words, and patterns are zero-padded rows. Suffixes are sorted
    only up to the pattern length. Each pass packs the current rank and as many symbols as fit into the sort key.
    """
    size, depth = len(symbols), patterns.shape[1]
    bits = max(int(symbols.max()).bit_length(), 1)
    stride = (62 - size.bit_length()) // bits
    padded = np.concatenate([symbols, np.zeros(depth, symbols.dtype)])
    suffixes = np.arange(size)
    keys = np.zeros(size, np.int64)
    low = np.zeros(len(patterns), np.int64)
    high = np.full(len(patterns), size)
    for sorted_depth in range(0, depth, stride):
        pending = np.flatnonzero((patterns[:, sorted_depth] > 0) & (low < high))
        min_keys, max_keys = low[pending], low[pending]
        for offset in range(sorted_depth, min(sorted_depth + stride, depth)):
            keys = keys << bits | padded[offset:][suffixes]
            pattern_symbols = patterns[pending, offset]
            min_keys = min_keys << bits | pattern_symbols
            max_keys = max_keys << bits | np.where(
                pattern_symbols, pattern_symbols, (1 << bits) - 1
            )
        # After the first pass the keys are nearly sorted, which merge sort exploits.
        order = np.argsort(keys, stable=sorted_depth > 0)
        suffixes, keys = suffixes[order], keys[order]
        low[pending], high[pending] = np.searchsorted(keys, min_keys), np.searchsorted(
            keys, max_keys, "right"
        )
        keys = np.maximum.accumulate(
            np.where(np.diff(keys, prepend=-1), np.arange(size), 0)
        )
    return suffixes, low, high


class Lattice:
    """A word segmenter for a BPE vocabulary, defined by its piece ``ids`` and their merge ``ranks``."""

    def __init__(self, ids: Mapping[str, int], ranks: np.ndarray, unknown_id: int):
        self._merges = BpeMerges(ids, ranks)
        self._unknown_id = unknown_id
        pieces = sorted(
            piece for piece, piece_id in ids.items() if self._merges.reachable[piece_id]
        )
        self._ids = np.array([ids[piece] for piece in pieces], np.int32)
        self._lengths = np.ones(len(ranks), np.int32)
        self._lengths[self._ids] = lengths = [len(piece) for piece in pieces]
        # Offset code points by 1 to reserve 0 for padding.
        self._patterns = np.zeros((len(pieces), max(lengths)), np.int32)
        self._patterns[np.arange(max(lengths)) < np.array(lengths)[:, None]] = (
            code_points(pieces) + 1
        )

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and id of every piece occurrence and out-of-vocabulary character."""
        present = np.bincount(text, minlength=self._patterns.max() + 1) > 0
        symbol_lookup = (np.cumsum(present) - 1).astype(
            np.min_scalar_type(present.sum())
        )
        is_candidate = present[self._patterns].all(axis=1)
        suffixes, low, high = find_suffix_ranges(
            symbol_lookup[text], symbol_lookup[self._patterns[is_candidate]]
        )
        starts = suffixes.astype(np.int32)[concat_ranges(low, high - low)]
        pieces = np.repeat(self._ids[is_candidate], high - low)
        is_unknown = text > 0
        is_unknown[starts] = False
        unknown_starts = np.flatnonzero(is_unknown).astype(np.int32)
        return np.concatenate([starts, unknown_starts]), np.concatenate(
            [pieces, np.full_like(unknown_starts, self._unknown_id)]
        )

    def _relax(
        self, size: int, starts: np.ndarray, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last piece of the encoding up to each position, and a mask of boundaries that no edge spans."""
        ends = starts + self._lengths[pieces]
        is_boundary = (
            np.cumsum(
                np.bincount(starts + 1, minlength=size)
                - np.bincount(ends, minlength=size)
            )
            == 0
        )
        last_boundary = np.maximum.accumulate(
            np.where(is_boundary, np.arange(size, dtype=np.int32), 0)
        )
        depths = np.minimum(ends - last_boundary[starts], _MAX_DEPTH).astype(np.uint8)
        *levels, deep_edges = np.split(
            np.argsort(depths, stable=True),
            np.bincount(depths, minlength=_MAX_DEPTH)[:_MAX_DEPTH].cumsum(),
        )

        last_piece = np.zeros(size, np.int32)
        for level in filter(len, levels):
            start, piece = starts[level], pieces[level]
            accepted = is_boundary[start]
            interior = np.flatnonzero(~accepted)
            accepted[interior] = self._merges.stay_apart(
                last_piece[start[interior]], piece[interior]
            )
            last_piece[ends[level[accepted]]] = piece[accepted]

        is_compatible = lru_cache(1 << 16)(
            lambda *pair: self._merges.stay_apart(*np.array(pair)[:, None])[0]
        )
        deep_edges = deep_edges[np.argsort(ends[deep_edges])]
        for start, end, piece in zip(
            starts[deep_edges], ends[deep_edges], pieces[deep_edges]
        ):
            if is_compatible(last_piece[start], piece):
                last_piece[end] = piece
        return last_piece, is_boundary

    def segment(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece ids of all words in order, each piece's last code point, and the piece count per word."""
        lengths = np.array([len(word) for word in words])
        offsets = sizes_to_offsets(lengths + 1)
        text = np.zeros(offsets[-1], np.int32)
        text[concat_ranges(offsets[:-1], lengths)] = code_points(words) + 1
        last_piece, is_boundary = self._relax(len(text), *self._edges(text))

        on_path = np.zeros(len(text), bool)
        ends = np.flatnonzero(is_boundary[1:] & (text[:-1] > 0)) + 1
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            ends = ends[~is_boundary[ends]]
        ends = np.flatnonzero(on_path)
        return (
            last_piece[ends],
            text[ends - 1] - 1,
            np.diff(np.searchsorted(ends, offsets)),
        )

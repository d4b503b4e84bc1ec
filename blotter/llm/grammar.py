"""Re-Pair compression of a token shard (Larsson and Moffat, "Off-line dictionary-based compression", 2000)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from blotter.llm.tokenizing import ID_TYPE
from blotter.llm.workers import lengths_to_offsets

# An odd multiplier permutes the ranks of equally frequent pairs, so each pass shrinks a long repeat throughout.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence. Symbols below ``alphabet`` are token ids, and ``alphabet + r`` refers to rule ``r``.

    Rule ``r`` expands to its left symbol followed by its right symbol, for a total of ``lengths[r]`` token ids.
    """

    alphabet: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(self.alphabet, np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._sizes[self.sequence])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, using expansion lengths to skip rules outside that range."""
        first = np.searchsorted(self._offsets, start, side="right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        ids = np.empty(stop - start, ID_TYPE)
        while len(symbols):
            if positions.min() < 0 or positions.max() >= len(ids):
                in_range = (positions < len(ids)) & (
                    positions + self._sizes[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            terminals = np.flatnonzero(symbols < self.alphabet)
            nonterminals = np.flatnonzero(symbols >= self.alphabet)
            ids[positions[terminals]] = symbols[terminals]
            rules = symbols[nonterminals] - self.alphabet
            positions = positions[nonterminals]
            lefts = self.lefts[rules]
            symbols = np.concatenate([lefts, self.rights[rules]])
            positions = np.concatenate([positions, positions + self._sizes[lefts]])
        return ids


def _find_overlapping_pairs(
    pair_ids: np.ndarray, is_adjacent: np.ndarray
) -> np.ndarray:
    """Return the indices of every second pair in runs like ``aaaaa``, where it overlaps an identical preceding pair."""
    repeats = np.flatnonzero(is_adjacent & (pair_ids[1:] == pair_ids[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    return repeats[(repeats - run_starts) % 2 == 0]


def compress(ids: np.ndarray, min_count: int = 4, window: int = 2**19) -> Grammar:
    """Replace frequent pairs with new symbols until no pair occurs ``min_count`` times.

    Rather than one pair per pass, this replaces every pair that is more frequent than both overlapping neighbours.
    A position holding a rare pair can never hold a frequent one later, so each pass has fewer candidates to scan.
    Ties are broken by a deterministic hash of the order of first occurrence.

    Long sequences are compressed ``window`` ids at a time to bound memory usage.
    """
    alphabet_size = int(ids.max(initial=0)) + 1
    parts, next_symbol = [], alphabet_size
    for start in range(0, max(len(ids), 1), window):
        part = _compress_window(ids[start : start + window], alphabet_size, min_count)
        for symbols in (part.lefts, part.rights, part.sequence):
            symbols[symbols >= alphabet_size] += next_symbol - alphabet_size
        parts.append((part.lefts, part.rights, part.lengths, part.sequence))
        next_symbol += len(part.lefts)
    return Grammar(alphabet_size, *map(np.concatenate, zip(*parts)))


def _compress_window(ids: np.ndarray, alphabet_size: int, min_count: int) -> Grammar:
    symbols = ids.astype(np.int64)
    keep_mask = np.ones(len(ids), bool)
    sizes = np.ones(alphabet_size, np.int64)
    lefts = [symbols[:0]]
    rights = [symbols[:0]]
    left_pos = np.arange(max(len(ids) - 1, 0))
    right_pos = left_pos + 1
    while len(left_pos):
        pairs = pa.array(
            symbols[left_pos] * len(sizes) + symbols[right_pos]
        ).dictionary_encode()
        unique_pairs = pairs.dictionary.to_numpy()
        pair_ids = pairs.indices.to_numpy().astype(np.int64)
        is_adjacent = right_pos[:-1] == left_pos[1:]
        overlapping = _find_overlapping_pairs(pair_ids, is_adjacent)
        counts = np.bincount(pair_ids) - np.bincount(
            pair_ids[overlapping], minlength=len(unique_pairs)
        )
        ranks = (
            counts << 32
            | np.arange(len(unique_pairs), dtype=np.uint32) * _HASH_MULTIPLIER
        )[pair_ids]
        is_frequent = ranks >= min_count << 32
        ranks[overlapping] = 0

        is_local_max = is_frequent.copy()
        is_increasing = ranks[1:] > ranks[:-1]
        is_local_max[:-1] &= ~(is_adjacent & is_increasing)
        is_local_max[1:] &= ~is_adjacent | is_increasing
        local_maxima = np.flatnonzero(is_local_max)
        is_rule = (
            np.bincount(pair_ids[local_maxima], minlength=len(unique_pairs))
            >= min_count
        )
        replaced = local_maxima[is_rule[pair_ids[local_maxima]]]

        symbols[left_pos[replaced]] = (len(sizes) - 1 + np.cumsum(is_rule))[
            pair_ids[replaced]
        ]
        keep_mask[right_pos[replaced]] = False
        left, right = np.divmod(unique_pairs[is_rule], len(sizes))
        lefts.append(left)
        rights.append(right)
        sizes = np.concatenate([sizes, sizes[left] + sizes[right]])

        with_successor = replaced[np.append(is_adjacent, False)[replaced]]
        left_pos[with_successor + 1] = left_pos[with_successor]
        is_frequent[replaced] = False
        candidates = np.flatnonzero(is_frequent)
        left_pos = left_pos[candidates]
        right_pos = right_pos[candidates]
    return Grammar(
        alphabet_size,
        np.concatenate(lefts),
        np.concatenate(rights),
        sizes[alphabet_size:],
        symbols[keep_mask],
    )

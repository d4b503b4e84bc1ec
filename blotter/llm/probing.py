"""Multiprobe p-stable hashing (Datar et al., 2004; Lv et al., "Multi-probe LSH", 2007)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.workers import lengths_to_offsets

# The low bits of a bucket key depend only on its table and leading hashes. They identify its cell, the unit of
# partitioning across tasks, so the many buckets that a query probes fall into only a few cells.
CELL_MASK = 2**32 - 1

_BISECTIONS = 6
_VECTORS_PER_BATCH = 256


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(
        vectors, range(_VECTORS_PER_BATCH, len(vectors), _VECTORS_PER_BATCH)
    )


def _has_collision(keys: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Return whether each row of bucket keys contains a probed key."""
    is_probed = pc.is_in(keys.ravel(), pa.array(probes.ravel())).to_numpy(
        zero_copy_only=False
    )
    return is_probed.reshape(keys.shape).any(axis=1)


def perturbation_sets(hashes: int, count: int) -> np.ndarray:
    """Return the top ``count`` perturbation sets, best first, as binary masks over slot boundaries.

    Column ``j`` is the ``j``-th nearest boundary to a query. Sets are scored by the sum of their boundaries' expected
    squared distances: the higher the score, the less likely the perturbed bucket is to contain a neighbour.
    """
    rank = np.arange(1, hashes + 1)
    near_scores = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    scores = np.concatenate(
        [near_scores, (1 - rank / (hashes + 1) + near_scores)[::-1]]
    )
    sets, heap = [()], [(scores[0], (0,))]
    while heap and len(sets) < count:
        _, boundaries = heapq.heappop(heap)
        if not any(len(scores) - 1 - boundary in boundaries for boundary in boundaries):
            sets.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < len(scores):
            for successor in (
                boundaries[:-1] + (next_boundary,),
                boundaries + (next_boundary,),
            ):
                heapq.heappush(heap, (scores[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in boundaries for boundary in range(len(scores))]
            for boundaries in sets
        ],
        np.int64,
    )


@dataclass(frozen=True)
class HashTables:
    """LSH tables, each of which quantises a few Gaussian projections into slots of equal ``width``.

    A bucket's key is its table's salt plus the sum of each slot index times a random multiplier.
    """

    projections: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    salts: np.ndarray
    perturbations: np.ndarray
    width: float = 1.0

    @classmethod
    def draw(
        cls,
        dimension: int,
        tables: int,
        hashes: int,
        cell_hashes: int,
        probes: int,
        seed: int,
    ) -> HashTables:
        rng = np.random.default_rng(seed)
        multipliers = rng.integers(2**63, size=hashes) | 1
        multipliers[cell_hashes:] <<= CELL_MASK.bit_length()
        return cls(
            rng.standard_normal((dimension, tables * hashes)),
            rng.random((tables, hashes)),
            multipliers,
            rng.integers(2**63, size=tables),
            perturbation_sets(hashes, probes),
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket key per table and its fractional offset within each slot."""
        positions = (vectors @ self.projections / self.width).reshape(
            -1, *self.shifts.shape
        ) + self.shifts
        slots = np.floor(positions)
        return (
            slots.clip(-(2.0**62), 2.0**62).astype(np.int64) @ self.multipliers
            + self.salts,
            positions - slots,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return self._locate(vectors)[0]

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the probe sequence per vector and table: its own bucket, then perturbed buckets, most likely first."""
        keys, offsets = self._locate(vectors)
        boundary_order = np.argsort(
            np.concatenate([offsets, 1 - offsets], axis=2), axis=2, kind="stable"
        )
        key_deltas = np.concatenate([-self.multipliers, self.multipliers])[
            boundary_order
        ]
        is_perturbed = self.perturbations.any(axis=0)
        return (
            keys[:, :, None]
            + key_deltas[:, :, is_perturbed] @ self.perturbations[:, is_perturbed].T
        )

    def candidates(
        self, table: int, queries: np.ndarray, vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, the indices of the vectors its probes match in this table but in no earlier one.

        Assigning each pair to the first table that matches it deduplicates candidates across tables without a shuffle.
        """
        shifts = self.shifts[: table + 1]
        prefix_tables = replace(
            self,
            projections=self.projections[:, : shifts.size],
            shifts=shifts,
            salts=self.salts[: table + 1],
        )
        keys = np.concatenate(
            [prefix_tables.buckets(batch) for batch in _split_into_batches(vectors)]
        )
        sort_order = np.argsort(keys[:, table], kind="stable")
        sorted_keys = keys[sort_order, table]
        for probes in (
            row
            for batch in _split_into_batches(queries)
            for row in prefix_tables.probes(batch)
        ):
            starts = np.searchsorted(sorted_keys, probes[table])
            offsets = lengths_to_offsets(
                np.searchsorted(sorted_keys, probes[table], side="right") - starts
            )
            indices = sort_order[
                np.arange(offsets[-1])
                + np.repeat(starts - offsets[:-1], np.diff(offsets))
            ]
            yield indices[~_has_collision(keys[indices, :table], probes[:table])]

    def work(self, queries: np.ndarray, sample: np.ndarray, num_rows: int) -> float:
        """Estimate the cost per query from a sample: its probe count plus its candidates among ``num_rows`` rows."""
        keys = self.buckets(sample)
        collisions = 1 + sum(
            _has_collision(keys, probes).sum() for probes in self.probes(queries)
        )
        return len(self.salts) * len(self.perturbations) + num_rows * collisions / len(
            queries
        ) / len(sample)

    def tuned(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
    ) -> HashTables:
        """Return a copy with approximately the smallest width that achieves ``recall`` on the known neighbours.

        ``neighbours[i]`` is a true neighbour of ``queries[query_indices[i]]``.
        """

        def meets_recall(width: float) -> bool:
            tables = replace(self, width=width)
            matches = (
                tables.probes(queries)[query_indices]
                == tables.buckets(neighbours)[:, :, None]
            )
            return matches.any(axis=(1, 2)).mean() >= recall

        distances = np.linalg.norm(queries[query_indices] - neighbours, axis=1)
        high = float(
            np.median(distances[distances > 0])
            if distances.any()
            else np.abs(queries).mean()
        )
        while np.isfinite(high) and not meets_recall(high):
            high *= 2
        low = high / 2
        for _ in range(_BISECTIONS):
            mid = (low + high) / 2
            low, high = (low, mid) if meets_recall(mid) else (mid, high)
        return replace(self, width=high)

"""Allocate word quotas to sources and decide which groups of documents fill them.

A *pattern* is the set of sources that a document belongs to. This module works only on per-pattern totals.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping

Source = Hashable
Pattern = tuple[Source, ...]


def allocate_quotas(
    total: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Split ``total`` across sources by weight, redistributing any excess over a source's limit to the others."""
    quotas = dict.fromkeys(weights, 0.0)
    active_sources = [source for source, weight in weights.items() if weight > 0]
    remaining_weight = math.fsum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: limits[source] / weights[source]
    ):
        quotas[source] = float(
            min(
                limits[source],
                total * weights[source] / max(remaining_weight, weights[source]),
            )
        )
        total = total - quotas[source]
        remaining_weight = remaining_weight - weights[source]
    return quotas


def min_cost_max_flow(
    sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: float,
    steps_per_epoch: int = 8,
) -> dict[Source, Counter[Pattern]]:
    """Compute the minimum-cost maximum flow of words from patterns to their sources' quotas.

    Each pattern's capacity grows in steps of a fraction of an epoch. Each step costs more than the last, which
    increasingly penalises repetition. There are no other costs, so the shortest augmenting path starts at the
    cheapest step with residual capacity, and the flow is optimal for any increasing step costs.
    """
    flow: dict[Source, Counter[Pattern]] = defaultdict(Counter)
    demand = dict(quotas)
    used = Counter()
    saturated = set()

    def find_augmenting_path(pattern: Pattern) -> list[tuple[Pattern, Source]]:
        """Search breadth-first for an unmet quota. Each edge after the first reroutes flow from the previous source."""
        paths = {
            source: [(pattern, source)] for source in pattern if source not in saturated
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if demand[source] > 0:
                return paths[source]
            for supplier in +flow[source]:
                for neighbour in supplier:
                    if neighbour not in paths and neighbour not in saturated:
                        paths[neighbour] = [*paths[source], (supplier, neighbour)]
                        queue.append(neighbour)
        saturated.update(paths)
        return []

    for step in range(1, math.ceil(max_epochs * steps_per_epoch) + 1):
        for pattern, size in sizes.items():
            capacity = math.floor(size * min(step / steps_per_epoch, max_epochs))
            while used[pattern] < capacity and (path := find_augmenting_path(pattern)):
                reverse_edges = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                target = path[-1][1]
                bottleneck = min(
                    capacity - used[pattern],
                    demand[target],
                    *(flow[v][u] for u, v in reverse_edges),
                )
                for supplier, source in path:
                    flow[source][supplier] += bottleneck
                for supplier, source in reverse_edges:
                    flow[source][supplier] -= bottleneck
                used[pattern] += bottleneck
                demand[target] -= bottleneck
    return flow

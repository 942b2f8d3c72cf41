"""Allocate tokens from overlapping pools to source quotas while minimising repetition.

The flow network has one node per source and one per pool, where a pool is a distinct set of sources
that documents belong to. Its size does not depend on the number of documents.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pool = tuple[Source, ...]

# Each epoch over a pool is split into this many steps of increasing cost.
STEPS_PER_EPOCH = 16


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Split the budget by weight, cap each source at `max_epochs` and redistribute the excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        share = remaining_budget * positive_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_epochs * sizes[source]))
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def solve_min_cost_flow(
    pool_sizes: Mapping[Pool, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[tuple[Pool, Source], int]:
    """Return the tokens allocated from each pool to each of its sources by a min-cost max-flow.

    A pool is supplied through parallel arcs, one per step of its `max_epochs` epochs, and a token
    on the k-th arc costs k. The cost is convex, so a token is repeated only if no less-used token
    is available. All other arcs have zero cost, so a path's cost equals that of its supply arc.
    The successive shortest paths are therefore found by enabling the steps in order and augmenting
    along any residual path. Some quotas stay unmet if shared pools cannot fill them all.
    """
    pools_by_source = defaultdict(list)
    for pool in pool_sizes:
        for source in pool:
            pools_by_source[source].append(pool)
    flow = defaultdict(int)
    used = defaultdict(int)
    unmet = dict(quotas)

    def augment(source: Source, step: int) -> int:
        """Push flow from the nearest pool with capacity, rerouting other sources along the path."""
        queue = deque([(source, [], [])])
        visited = {source}
        while queue:
            current, forward_arcs, reverse_arcs = queue.popleft()
            for pool in pools_by_source[current]:
                if residual := pool_sizes[pool] * step // STEPS_PER_EPOCH - used[pool]:
                    amount = min(
                        residual, unmet[source], *(flow[arc] for arc in reverse_arcs)
                    )
                    used[pool] += amount
                    for arc in (*forward_arcs, (pool, current)):
                        flow[arc] += amount
                    for arc in reverse_arcs:
                        flow[arc] -= amount
                    return amount
                for other in pool:
                    if other not in visited and flow[pool, other]:
                        visited.add(other)
                        queue.append(
                            (
                                other,
                                [*forward_arcs, (pool, current)],
                                [*reverse_arcs, (pool, other)],
                            )
                        )
        return 0

    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for source in quotas:
            while unmet[source] and (amount := augment(source, step)):
                unmet[source] -= amount
    return {arc: amount for arc, amount in flow.items() if amount}

"""Min-cost flow that allocates tokens from membership patterns to source quotas while minimising repetition.

The network has one node per pattern and per source, so its size does not depend on the corpus size. A
pattern with S tokens that supplies x costs x * x / S, approximated as piecewise linear: each additional epoch
over the same documents costs more than the last. Arcs from a pattern to its sources have zero cost.
"""

import itertools
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping

Source = str | None
Pattern = tuple[Source, ...]
Arc = tuple[Pattern, Source]

PIECES_PER_EPOCH = 8


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate a total by weight, redistributing any excess over a source's cap among the remaining sources."""
    shares = dict.fromkeys(weights, 0.0)
    remaining_weight = sum(weights.values())
    for source in sorted(
        (name for name in weights if weights[name]),
        key=lambda name: caps[name] / weights[name],
    ):
        shares[source] = float(
            min(
                total * weights[source] / max(remaining_weight, weights[source]),
                caps[source],
            )
        )
        total = total - shares[source]
        remaining_weight = remaining_weight - weights[source]
    return shares


class _FlowNetwork:
    """The current flow, indexed so that the augmenting path search visits sources without scanning their patterns."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.supplies: dict[Source, dict[Pattern, int]] = {
            source: {} for source in quotas
        }
        self._lacking = dict(quotas)
        # Maps source -> target -> patterns that have supplied the source and could be rerouted to the target.
        self._movable = {source: defaultdict(list) for source in quotas}
        # Sources with no path to an unmet quota. They can never regain one, so searches skip them.
        self._closed = set()

    def push(self, pattern: Pattern, n_tokens: int) -> bool:
        """Route up to ``n_tokens`` more tokens from a pattern, and return whether all were routed."""
        while n_tokens and (path := self._path(pattern)):
            reverse_arcs = [
                (rerouted, source)
                for (_, source), (rerouted, _) in itertools.pairwise(path)
            ]
            _, target = path[-1]
            bottleneck = min(
                n_tokens,
                self._lacking[target],
                *(self.supplies[source][rerouted] for rerouted, source in reverse_arcs),
            )
            for supplier, source in path:
                self._supply(supplier, source, bottleneck)
            for rerouted, source in reverse_arcs:
                self.supplies[source][rerouted] -= bottleneck
            self._lacking[target] -= bottleneck
            n_tokens -= bottleneck
        return not n_tokens

    def _supply(self, pattern: Pattern, source: Source, n_tokens: int) -> None:
        previous_flow = self.supplies[source].get(pattern, 0)
        self.supplies[source][pattern] = previous_flow + n_tokens
        if not previous_flow:
            for target in pattern:
                self._movable[source][target].append(pattern)

    def _detours(self, source: Source) -> Iterator[Arc]:
        """Yield one (pattern, target) arc for each target that flow into ``source`` can be rerouted to."""
        for target, patterns in self._movable[source].items():
            while patterns and not self.supplies[source][patterns[-1]]:
                patterns.pop()
            if patterns:
                yield patterns[-1], target

    def _path(self, start: Pattern) -> list[Arc]:
        """Find the shortest augmenting path to an unmet quota by BFS. Later arcs reroute flow from the prior source."""
        queue = deque([([], zip(itertools.repeat(start), start))])
        visited = set()
        while queue:
            path, arcs = queue.popleft()
            for pattern, source in arcs:
                if self._lacking[source]:
                    return [*path, (pattern, source)]
                if source not in visited and source not in self._closed:
                    visited.add(source)
                    queue.append(([*path, (pattern, source)], self._detours(source)))
        self._closed |= visited
        return []


def min_cost_flow(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[Pattern, int]]:
    """Return the number of tokens each source receives from each pattern in a minimum-cost maximum flow.

    Uses successive shortest paths. Only the first arc of a path has a cost, so it is enough to process the
    linear cost segments in increasing order and push as much flow as possible through each.
    """

    def segment_capacity(pattern: Pattern, segment: int) -> int:
        return (
            pattern_sizes[pattern] * (segment + 1) // PIECES_PER_EPOCH
            - pattern_sizes[pattern] * segment // PIECES_PER_EPOCH
        )

    network, active_patterns = _FlowNetwork(quotas), list(pattern_sizes)
    for segment in range(max_epochs * PIECES_PER_EPOCH):
        # Drop patterns with no augmenting path, since they cannot gain one later.
        active_patterns = [
            pattern
            for pattern in active_patterns
            if network.push(pattern, segment_capacity(pattern, segment))
        ]
    return network.supplies

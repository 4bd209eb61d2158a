"""Pure Python reference implementations of the library's distributed computations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from math import asin, cos, radians, sin, sqrt


def distance_km(point_a: Sequence[float], point_b: Sequence[float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(radians, point_a), map(radians, point_b)
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * asin(sqrt(min(haversine, 1)))


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = {}
    for start in neighbours:
        if start not in components:
            visited, frontier = set(), {start}
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - visited
                )
            components.update(dict.fromkeys(visited, frozenset(visited)))
    return components

"""Minimum cut of a small graph, using Dinic's maximum flow algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum s-t cut.

    A positive terminal capacity represents an edge from the source, and a negative one an edge to
    the sink. ``edges`` are undirected ``(u, v, capacity)`` tuples. Ties are broken in favour of the
    cut with the fewest nodes on the source side.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        depths = _depths(supply, residual)
        if all(supply[node] >= 0 for node in depths):
            return [node in depths for node in range(len(supply))]
        level_graph = {
            node: [v for v in residual[node] if depths.get(v) == depth + 1]
            for node, depth in depths.items()
        }
        for node in depths:
            _push_flow(node, supply, residual, level_graph)


def _depths(supply: list[int], residual: list[dict[int, int]]) -> dict[int, int]:
    """Return the BFS depth of each node reachable from the source in the residual graph."""
    queue = [node for node, amount in enumerate(supply) if amount > 0]
    depths = dict.fromkeys(queue, 0)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in depths:
                depths[neighbour] = depths[node] + 1
                queue.append(neighbour)
    return depths


def _push_flow(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push the supply of ``start`` along augmenting paths in ``level_graph``, pruning dead ends and saturated edges."""
    path = [start]
    while path and supply[start] > 0:
        node = path[-1]
        if supply[node] < 0:
            path_edges = list(zip(path, path[1:]))
            bottleneck = min(
                supply[start], -supply[node], *(residual[u][v] for u, v in path_edges)
            )
            for u, v in path_edges:
                residual[u][v] -= bottleneck
                residual[v][u] += bottleneck
            supply[start] -= bottleneck
            supply[node] += bottleneck
            path = [start]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()

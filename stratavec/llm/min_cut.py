"""Exact minimization of a binary labeling energy with smoothness terms, using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the sink side.

    A positive terminal capacity is an edge from the source, and a negative one is an edge to the sink.
    `edges` are undirected (node, node, capacity) tuples.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for left, right, capacity in edges:
        residual[left][right] = residual[right][left] = (
            residual[left].get(right, 0) + capacity
        )

    while True:
        # Run one BFS from all unsaturated source edges, pushing flow along every augmenting path it finds.
        queue = [node for node, amount in enumerate(excess) if amount > 0]
        parents: dict[int, int | None] = dict.fromkeys(queue)
        sink_unreachable = True
        for node in queue:
            if excess[node] < 0:
                sink_unreachable = False
                _augment_path(node, parents, excess, residual)
                if excess[node] < 0:
                    continue
            for neighbor, capacity in residual[node].items():
                if capacity and neighbor not in parents:
                    parents[neighbor] = node
                    queue.append(neighbor)
        if sink_unreachable:
            return [node in parents for node in range(len(excess))]


def _augment_path(
    end: int,
    parents: dict[int, int | None],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    """Push the bottleneck flow from source to sink along the BFS path to `end`."""
    path, node, flow = [], end, -excess[end]
    while flow and (parent := parents[node]) is not None:
        path.append((parent, node))
        node, flow = parent, min(flow, residual[parent][node])
    flow = min(flow, excess[node])
    excess[node] -= flow
    excess[end] += flow
    for parent, child in path:
        residual[parent][child] -= flow
        residual[child][parent] += flow

"""Binary labelling of a sparse graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence

from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties resolve to the smallest source side.

    ``terminal_capacities`` holds each node's capacity from the source minus its capacity to the sink. ``edges`` are
    undirected ``(node, node, capacity)`` tuples. The maximum flow is computed with shortest augmenting paths from one
    node at a time. When a search cannot reach the sink, the nodes it visited are excluded from all later searches,
    which keeps the running time near linear on long pages.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        predecessors = {start: start}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    if excess[neighbour] < 0:
                        return neighbour, predecessors
                    queue.append(neighbour)
        return None, predecessors

    def augment(start: int, end: int, predecessors: dict[int, int]) -> None:
        path, node = [], end
        while node != start:
            path.append((predecessors[node], node))
            node = predecessors[node]
        flow = min(
            excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
        )
        excess[start] -= flow
        excess[end] += flow
        for tail, head in path:
            residual[tail][head] -= flow
            residual[head][tail] += flow

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            end, predecessors = find_augmenting_path(start)
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
            else:
                augment(start, end, predecessors)
    return on_source_side

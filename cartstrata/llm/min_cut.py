"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections.abc import Iterable


def find_source_side(
    terminal_capacities: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the min cut with the smallest source side.

    A positive terminal capacity is the capacity from the source to a node, and a negative one is
    from the node to the sink. Each edge (a, b, capacity) gives the cost of separating two nodes.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    while True:
        predecessors, deficit_nodes = _find_augmenting_paths(excess, residual)
        if not deficit_nodes:
            return [node in predecessors for node in range(len(excess))]
        for deficit_node in deficit_nodes:
            _augment_flow(deficit_node, predecessors, excess, residual)


def _find_augmenting_paths(
    excess: list[int], residual: list[dict[int, int]]
) -> tuple[dict[int, int | None], list[int]]:
    """Run a breadth-first search from the source to nodes with residual capacity to the sink."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    predecessors = dict.fromkeys(queue)
    deficit_nodes = []
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in predecessors:
                predecessors[neighbour] = node
                (deficit_nodes if excess[neighbour] < 0 else queue).append(neighbour)
    return predecessors, deficit_nodes


def _augment_flow(
    deficit_node: int,
    predecessors: dict[int, int | None],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path = []
    node = deficit_node
    flow = -excess[deficit_node]
    while flow and (predecessor := predecessors[node]) is not None:
        path.append((predecessor, node))
        node, flow = predecessor, min(flow, residual[predecessor][node])
    if flow := flow and min(flow, excess[node]):
        excess[node] -= flow
        excess[deficit_node] += flow
        for a, b in path:
            residual[a][b] -= flow
            residual[b][a] += flow

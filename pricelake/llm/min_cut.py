"""Minimum s-t cut using Dinic's maximum flow algorithm."""

from collections.abc import Iterable, Sequence


class _FlowNetwork:
    """Residual graph, with each arc's residual capacity in `room`.

    Arcs are stored in pairs, so `arc ^ 1` is the reverse arc.
    """

    def __init__(self, num_nodes: int):
        self.arcs_from: list[list[int]] = [[] for _ in range(num_nodes)]
        self.head: list[int] = []
        self.room: list[int] = []

    def connect(
        self, tail: int, head: int, capacity: int, reverse_capacity: int
    ) -> None:
        self.arcs_from[tail].append(len(self.head))
        self.arcs_from[head].append(len(self.head) + 1)
        self.head += head, tail
        self.room += capacity, reverse_capacity

    def levels(self, source: int) -> list[int]:
        """Return each node's BFS level in the residual graph, or -1 if it is unreachable."""
        level = [-1] * len(self.arcs_from)
        queue = [source]
        level[source] = 0
        for node in queue:
            for arc in self.arcs_from[node]:
                if self.room[arc] and level[self.head[arc]] < 0:
                    level[self.head[arc]] = level[node] + 1
                    queue.append(self.head[arc])
        return level

    def saturate(self, source: int, sink: int, level: list[int]) -> None:
        """Push a blocking flow along augmenting paths in the level graph.

        The sink may be entered from any level, which avoids a separate phase per path length.
        """
        head, residual = self.head, self.room
        pending_arcs, path, node = [list(arcs) for arcs in self.arcs_from], [], source
        while pending_arcs[source]:
            if node == sink:
                flow = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= flow
                    residual[arc ^ 1] += flow
                path, node = [], source
            elif not pending_arcs[node]:
                node = head[path.pop() ^ 1]
                pending_arcs[node].pop()
            elif residual[arc := pending_arcs[node][-1]] and (
                head[arc] == sink or level[head[arc]] == level[node] + 1
            ):
                path.append(arc)
                node = head[arc]
            else:
                pending_arcs[node].pop()


def solve_min_cut(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, with True for nodes on the source side of the cut.

    A positive score is the cost of putting a node on the sink side; the magnitude of a negative
    score is the cost of putting it on the source side. An edge (u, v, weight) costs its weight if
    it is cut. Ties are broken in favour of the labelling with the fewest source-side nodes.
    """
    source, sink = len(scores), len(scores) + 1
    network = _FlowNetwork(len(scores) + 2)
    for u, v, weight in edges:
        network.connect(u, v, weight, weight)
    for node, score in enumerate(scores):
        if score > 0:
            network.connect(source, node, score, 0)
        elif score < 0:
            network.connect(node, sink, -score, 0)
    while (level := network.levels(source))[sink] >= 0:
        network.saturate(source, sink, level)
    return [distance >= 0 for distance in level[:source]]

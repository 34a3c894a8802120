"""Plan data transfers between shards as a minimum-cost flow problem."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

SOURCE, SINK = "source", "sink"


class Arc(NamedTuple):
    """A directed edge from ``tail`` to ``head`` with a ``capacity`` and a per-unit ``cost``."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int


class Transfer(NamedTuple):
    """A move of ``size`` units from old shard ``source`` to ``target``; a no-op if they are equal."""

    source: int
    target: int
    size: int


def _outgoing_arcs(
    arcs: Sequence[Arc], arc_ids: Iterable[int]
) -> dict[Hashable, list[int]]:
    outgoing = defaultdict(list)
    for arc_id in arc_ids:
        outgoing[arcs[arc_id].tail].append(arc_id)
    return outgoing


def _augmenting_paths(
    arcs: Sequence[Arc], dag_arc_ids: Sequence[int], residual: list[int]
) -> Iterator[tuple[list[int], int]]:
    """Yield ``(path, bottleneck)`` from source to sink until blocked, updating ``residual`` in place."""
    outgoing, path = _outgoing_arcs(arcs, reversed(dag_arc_ids)), []
    while outgoing[SOURCE]:
        node = arcs[path[-1]].head if path else SOURCE
        if node == SINK:
            bottleneck = min(residual[arc_id] for arc_id in path)
            for arc_id in path:
                residual[arc_id] -= bottleneck
            yield path, bottleneck
            path = []
        elif not outgoing[node]:
            outgoing[arcs[path.pop()].tail].pop()
        elif residual[outgoing[node][-1]]:
            path.append(outgoing[node][-1])
        else:
            outgoing[node].pop()


def _shortest_path_arcs(arcs: Sequence[Arc], residual: Sequence[int]) -> list[int]:
    """Return the indices of arcs on minimum-cost paths from the source, breaking ties by hop count."""
    usable_ids = [arc_id for arc_id, capacity in enumerate(residual) if capacity]
    outgoing = _outgoing_arcs(arcs, usable_ids)
    distances = {SOURCE: (0, 0)}
    queue = deque([SOURCE])

    def distance_via(arc: Arc) -> tuple[int, int]:
        return distances[arc.tail][0] + arc.cost, distances[arc.tail][1] + 1

    while queue:
        for arc in map(arcs.__getitem__, outgoing[queue.popleft()]):
            if arc.head not in distances or distance_via(arc) < distances[arc.head]:
                distances[arc.head] = distance_via(arc)
                queue.append(arc.head)
    if SINK not in distances:
        return []
    return [
        i
        for i in usable_ids
        if arcs[i].tail in distances
        and distance_via(arcs[i]) == distances[arcs[i].head]
    ]


def min_cost_flow(arcs: Sequence[Arc]) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow from source to sink.

    Each phase saturates all shortest paths, so networks with few distinct costs need few phases.
    """
    residual_arcs = [
        edge for arc in arcs for edge in (arc, Arc(arc.head, arc.tail, 0, -arc.cost))
    ]
    residual = [arc.capacity for arc in residual_arcs]
    while admissible_ids := _shortest_path_arcs(residual_arcs, residual):
        for path, bottleneck in _augmenting_paths(
            residual_arcs, admissible_ids, residual
        ):
            for arc_id in path:
                residual[arc_id ^ 1] += bottleneck
    return residual[1::2]


def plan_transfers(
    sizes: Sequence[int], capacities: Sequence[int], zones: Sequence[Hashable] = ()
) -> list[Transfer]:
    """Rebalance shards of ``sizes`` into ``capacities``, minimising total and cross-zone movement.

    Old and new shards with the same index share a location, in zone ``zones[index]`` if provided.
    Transfers are routed through one hub per zone, so the network size is linear in the shard count.
    """
    total_size = sum(sizes)
    if sum(capacities) < total_size:
        raise ValueError("the new shards cannot hold the old ones")

    def get_zone_hub(shard: int) -> tuple:
        return "zone", zones[shard] if shard < len(zones) else None

    arcs = []
    for shard, size in enumerate(sizes):
        old_node = ("old", shard)
        arcs += [Arc(SOURCE, old_node, size, 0), Arc(old_node, ("new", shard), size, 0)]
        arcs.append(Arc(old_node, get_zone_hub(shard), size, 1))
    for shard, capacity in enumerate(capacities):
        arcs += [
            Arc(get_zone_hub(shard), ("new", shard), capacity, 0),
            Arc(("new", shard), SINK, capacity, 0),
        ]
    for zone in dict.fromkeys(
        map(get_zone_hub, range(max(len(sizes), len(capacities))))
    ):
        arcs += [
            Arc(zone, "between zones", total_size, 1),
            Arc("between zones", zone, total_size, 0),
        ]

    flows = min_cost_flow(arcs)
    paths = _augmenting_paths(
        arcs, [arc_id for arc_id, flow in enumerate(flows) if flow], flows
    )
    return [
        Transfer(arcs[path[0]].head[1], arcs[path[-1]].tail[1], size)
        for path, size in paths
    ]

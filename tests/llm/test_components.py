import random
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

from airmerge.llm import components
from airmerge.llm.tiles import all_meetings, assign_tiles


def test_long_paths_and_star_graph_converge_in_few_iterations(table):
    shuffled = random.Random(0).sample(range(500), 500)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((n, n + 1) for n in range(1000, 1500)),
        (7, 7),
    ]
    edges += [(9000, leaf) for leaf in range(2000, 2300)] * 2
    with patch.object(
        components, "_pointing_down", wraps=components._pointing_down
    ) as iteration_spy:
        roots = components.connected_components(
            table("node BIGINT, other BIGINT", edges)
        ).collect()
    assert dict(roots) == {
        **dict.fromkeys(range(1, 500), 0),
        **dict.fromkeys(range(1001, 1501), 1000),
        **dict.fromkeys([*range(2001, 2300), 9000], 2000),
    }
    assert iteration_spy.call_count <= 16


def test_skewed_cell_is_split_without_losing_candidate_pairs(table):
    members = [(node, 1, node >= 40, 0.1) for node in range(70)] + [(99, 2, False, 0.1)]
    tiled = assign_tiles(
        table("node BIGINT, cell INT, guest BOOLEAN, load DOUBLE", members)
    )
    nodes_by_group = defaultdict(list)
    for row in all_meetings(tiled).collect():
        nodes_by_group[row.meeting].append(row.node)
    candidate_pairs = {
        pair
        for nodes in nodes_by_group.values()
        for pair in combinations(sorted(nodes), 2)
    }
    assert candidate_pairs >= {
        pair for pair in combinations(range(70), 2) if pair[0] < 40
    }
    assert max(map(len, nodes_by_group.values())) <= 35
    assert {group.cell for group in nodes_by_group} == {1}

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from unittest import mock

from martwright.operators import graphs
from tests.support import collect_multiset


def test_find_ancestors_handles_deep_chains_cycles_and_missing_parents(frame):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 20)},
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        40: 40,
        50: 99,
        51: 50,
    }
    expected = Counter()
    for node in parents:
        chain, current = [], node
        while current in parents and current not in chain:
            chain.append(current)
            current = parents[current]
        expected.update(
            (node, ancestor, parents[ancestor] is None, distance)
            for distance, ancestor in enumerate(chain)
        )
    assert (
        collect_multiset(
            graphs.find_ancestors(
                frame("id int, parent int", parents.items()), "id", "parent"
            )
        )
        == expected
    )


def test_connected_components_match_brute_force_in_bounded_iterations(frame):
    rng = random.Random(3)
    chain = rng.sample(range(1000), 300)
    links = [
        (node, f"chain{index}")
        for index, pair in enumerate(pairwise(chain))
        for node in pair
    ]
    links += [(node, "shared by many") for node in range(2000, 2400)]
    links += [
        (rng.randrange(3000, 3200), f"random{rng.randrange(150)}") for _ in range(220)
    ]
    links += [(5000, None), (5001, None), (2000, None), (2000, "shared by many")]

    components = {node: {node} for node, _ in links}
    first_node_by_link = {}
    for node, link in links:
        if link:
            merged = (
                components[node] | components[first_node_by_link.setdefault(link, node)]
            )
            components.update(dict.fromkeys(merged, merged))

    with mock.patch.object(
        graphs, "materialized", wraps=graphs.materialized
    ) as materialized_spy:
        actual = collect_multiset(
            graphs.find_connected_groups(
                frame("id bigint, link string", links), "id", "link"
            )
        )
    assert actual == Counter(
        (node, min(component), len(component)) for node, component in components.items()
    )
    assert materialized_spy.call_count <= 12

"""Connected components against a brute-force search (edges made up for the tests)."""

from __future__ import annotations

import random

from hearth.operators.components import connected_components


def brute_force(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    root = {}
    for start in sorted(near):
        if start not in root:
            todo = [start]
            while todo:
                node = todo.pop()
                if node not in root:
                    root[node] = start
                    todo += near[node]
    return root


def found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.root for r in rows}


def test_long_chain_hub_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    rng.shuffle(chain)
    hub = [(999, -i) for i in range(1, 200)]
    loose = [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    edges = chain + hub + hub[:20] + [e for e in loose if e[0] != e[1]]
    assert found(spark, edges) == brute_force(edges)


def test_no_edges(spark):
    assert found(spark, []) == {}

"""Connected components against a union-find version over small graphs."""

import random

from logfan.operators.components import connected_components


def brute(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_graphs(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(900, 900), (5, 5)]
    assert found(spark, [*links, links[0], (None, 3)]) == brute(links)


def test_long_chain_and_hub(spark):
    order = list(range(200))
    random.Random(2).shuffle(order)
    links = list(zip(order, order[1:])) + [(1000, 1001 + k) for k in range(300)]
    assert found(spark, links) == brute(links)


def test_no_links(spark):
    assert found(spark, []) == {}

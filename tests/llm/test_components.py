import random

import pytest

from cerrado.llm.components import connected_components
from cerrado.llm.copies_join import join_values


def by_search(links):
    """Smallest node that each node's links lead to."""
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        open_nodes = [] if start in found else [start]
        while open_nodes:
            node = open_nodes.pop()
            if node not in found:
                found[node] = start
                open_nodes += near[node]
    return found


def _random_links():
    rng = random.Random(5)
    return [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]


@pytest.mark.parametrize("links", [
    [],
    [(3, 3), (None, 1), (2, None)],
    [(1, 2), (2, 1), (1, 2), (5, 4)],
    [(k, k + 1) for k in range(40)],                                                        # a chain
    [(-9, k) for k in range(3000)] + [(5000, 5001)],                                        # a hub below its neighbours
    [(9000, k) for k in range(3000)] + [(9000 + k, 9001 + k) for k in range(5)],            # a hub above them
    _random_links(),
], ids=["none", "odd", "repeated", "chain", "low-hub", "high-hub", "random"])
def test_components_equal_a_search(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == by_search(links)


def test_links_of_a_hub_stay_apart(spark):
    """What is known of a frequent node goes to its links, so no task gets all of them."""
    rows = spark.createDataFrame([(1, k) for k in range(5000)] + [(k, k) for k in range(2, 5000)], "a long, b long").repartition(4)
    values = rows.groupBy(rows.a.alias("of_a")).count().withColumnRenamed("count", "copies")
    joined = join_values(rows, values, "a").where("a = 1")
    held = [n for n in joined.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]
    assert sum(held) == 5000 and max(held) < 2000

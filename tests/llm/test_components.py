"""Connected components of near-duplicate links against a plain union-find."""

import random

import pytest

from bazaar.llm.near_dedup import components


def roots(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent if find(x) != x}


def shuffled_path(n):
    order = random.Random(5).sample(range(n), n)
    return list(zip(order, order[1:]))


@pytest.mark.parametrize("pairs", [
    [],
    [(4, 4)],
    [(1, 2), (2, 1), (1, 2), (9, 9)],
    [(i, i + 1) for i in range(40)],
    [(0, i) for i in range(1, 30)] + [(50, i) for i in range(20, 60)],
    shuffled_path(60),
], ids=["none", "itself", "repeated", "chain", "two stars", "shuffled path"])
def test_components_equal_union_find(spark, pairs):
    got = components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.root for r in got} == roots(pairs)

"""Connected components against a walk over the links."""

import random

import pytest

from clipstat.llm.components import connected_components


def walk(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = start
                stack += near[node]
    return found


@pytest.mark.parametrize("links", [
    [(9, 1), (9, 2), (9, 2), (5, 6)], [(i, i + 1) for i in range(60)], [(i, 0) for i in range(1, 50)], [(99, i) for i in range(50)],
    [(random.Random(i).randrange(300), random.Random(-i).randrange(300)) for i in range(1, 200)]])
def test_components(spark, links):
    links = [(a, b) for a, b in links if a != b]
    out = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(out) == len({r["node"] for r in out}) and {r["node"]: r["root"] for r in out} == walk(links)

"""Connected components of made-up links, with stars whose centre is dealt to several tasks."""

from __future__ import annotations

import numpy as np
import pytest

from weekcast.llm.common import connected_components, with_first


@pytest.mark.parametrize("members_per_task", [1_000_000, 7])
def test_components_and_their_first_rows(spark, members_per_task):
    rng = np.random.default_rng(4)
    star = [(500, 501 + i) for i in range(90)] + [(999, 501 + i) for i in range(30)]
    chain = [(i, i + 1) for i in range(100, 140)]
    some = [tuple(map(int, x)) for x in rng.integers(-40, 40, (40, 2))]
    links = star + chain + some + [(3, 3), (500, 501), (501, 500)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    roots = connected_components(spark.createDataFrame(links, "a long, b long"), members_per_task)
    found = {r.node: r.root for r in roots.collect()}
    assert all(found.get(x, x) == r for x, r in root.items())
    rows = [(x, r, -x) for x, r in root.items()]
    named = with_first(spark.createDataFrame(rows, "node long, root long, smallest long"), roots, members_per_task)
    assert {r.node: r["first"] for r in named.collect()} == {x: -max(y for y in root if root[y] == r) for x, r in root.items()}
    assert named.count() == len(rows)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

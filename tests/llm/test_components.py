"""Connected components against a plain search, on random links."""

import numpy as np
import pytest

from velotags.llm import components


@pytest.mark.parametrize("task_links", [components.TASK_LINKS, 10])
def test_components_match_a_plain_search(spark, monkeypatch, task_links):
    """The same whether one task can hold all links or not; a chain of 60 nodes has the longest way."""
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    rng = np.random.default_rng(4)
    links = [(i * 7 % 60, (i + 1) * 7 % 60) for i in range(59)] + (100 + rng.integers(0, 80, (45, 2))).tolist()
    least = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    rows = spark.createDataFrame([*map(tuple, links), (5, None), (None, None)], "a LONG, b LONG")
    found = components.connected_components(rows).collect()
    assert len(found) == len(least) and {r.node: r.component for r in found} == least


def test_few_links_take_one_round(spark, monkeypatch):
    """A chain needs several rounds of shuffles, but none if a task can follow it."""
    stages = []
    monkeypatch.setattr(components, "stage", lambda df, name: stages.append(name) or df)
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "a LONG, b LONG")
    assert {r.component for r in components.connected_components(chain).collect()} == {0}
    assert components.connected_components(chain.limit(0)).count() == 0
    assert len(stages) == 2

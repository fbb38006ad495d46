import random

import pytest

from lapsewatch.llm.components import connected_components
from lapsewatch.runtime import create_local_dataframe
from tests.llm import plain

rng = random.Random(1)
GRAPHS = {
    "chain": [(node, node + 1) for node in range(150)],
    "stars and loops": [(50, leaf) for leaf in range(100)]
    + [(200, 200), (300, 301), (301, 300)],
    "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(170)],
    "none": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_union_find(spark, name, monkeypatch):
    monkeypatch.setattr("lapsewatch.llm.components.LINKS_FOR_ONE_TASK", 40)
    edges = [(a, b) for a, b in GRAPHS[name] if a != b]
    expected = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_dataframe(spark, GRAPHS[name], "a bigint, b bigint")
    ).collect()
    assert sorted(node for node, _ in actual) == sorted(expected)
    assert all(expected[node] == expected[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(set(expected.values()))

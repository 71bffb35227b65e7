"""Connected components over long chains, loops and nulls."""

from fraglens.operators.components import components


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(500)] + [(1000, 1001), (1001, 1000), (7, 7), (2000, 2000), (None, 5)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == 504
    assert {r.node: r.component for r in found} == {
        **{i: 0 for i in range(501)}, 1000: 1000, 1001: 1000, 2000: 2000}


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a string, b string")).collect() == []

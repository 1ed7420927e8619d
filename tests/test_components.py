"""Connected components of numbers and of strings."""

from __future__ import annotations

from revscope.operators.components import connected_components


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 101), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 103: 100}
    assert len(got) == 64


def test_components_of_strings(spark):
    got = connected_components(spark.createDataFrame([("b", "c"), ("c", "a"), ("x", "y")], "a string, b string")).collect()
    assert {r.id: r.component for r in got} == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}

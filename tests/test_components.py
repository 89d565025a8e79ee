"""Connected components of pairs of ids, against hand-made graphs."""

from __future__ import annotations

from rollcall.operators.components import components


def _found(spark, pairs):
    return {r.node: r.component
            for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}


def test_chain_of_thousands_of_links(spark):
    n = 3000
    order = [(i * 1009) % n for i in range(n)]
    found = _found(spark, list(zip(order, order[1:])))
    assert found == {i: 0 for i in range(n)}


def test_separate_groups_hub_repeats_nulls_and_self_links(spark):
    pairs = [(5, k) for k in range(100, 200)] + [(7, 8), (8, 7), (7, 8), (9, 9), (None, 3), (4, None)]
    found = _found(spark, pairs)
    assert found == {5: 5, **{k: 5 for k in range(100, 200)}, 7: 7, 8: 7}


def test_no_links(spark):
    assert _found(spark, []) == {}

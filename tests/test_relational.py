"""Relational helpers against brute force, including SQL NULL rules of NOT IN."""

from __future__ import annotations

import itertools

import pytest

from ordermill.operators.relational import anti_join_not_in, not_in

LEFT = [(1,), (2,), (None,), (4,)]
SUBQUERIES = {"plain": [(2,), (3,)], "with_null": [(2,), (None,)], "empty": [], "only_null": [(None,)]}


def brute_not_in(left, sub):
    out = []
    for (k,) in left:
        values = [v for (v,) in sub]
        if not values:
            out.append(k)
        elif k is None or None in values:
            continue
        elif k not in values:
            out.append(k)
    return sorted(out, key=lambda v: (v is None, v))


@pytest.mark.parametrize("case", sorted(SUBQUERIES))
def test_not_in_forms_agree_with_brute_force(spark, case):
    left = spark.createDataFrame(LEFT, "k long")
    sub = spark.createDataFrame(SUBQUERIES[case], "s long")
    want = brute_not_in(LEFT, SUBQUERIES[case])
    got_join = sorted((r.k for r in anti_join_not_in(left, "k", sub, "s").collect()), key=lambda v: (v is None, v))
    got_in = sorted((r.k for r in left.where(not_in("k", sub)).collect()), key=lambda v: (v is None, v))
    assert got_join == want
    assert got_in == want


def test_not_in_join_plan_is_an_equi_anti_join(spark):
    left = spark.range(1000).withColumnRenamed("id", "k")
    sub = spark.range(0, 1000, 7).withColumnRenamed("id", "s")
    df = anti_join_not_in(left, "k", sub, "s")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan
    assert df.count() == len([k for k in range(1000) if k % 7])


def test_brute_force_cases_cover_each_rule():
    results = {case: brute_not_in(LEFT, sub) for case, sub in SUBQUERIES.items()}
    assert results["with_null"] == [] and results["only_null"] == []
    assert results["empty"] == [1, 2, 4, None]
    assert list(itertools.chain(results["plain"])) == [1, 4]

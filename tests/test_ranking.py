"""Distributed running totals, row numbers and exact quantiles against
brute-force versions, at several partition counts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.functions.quantiles import bounded_quantiles, exact_quantiles
from tillroll.functions import selection


@settings(max_examples=8, deadline=None)
@given(
    rows=st.lists(st.tuples(st.integers(0, 2), st.one_of(st.integers(-3, 3), st.integers(-(2**62), 2**62))), min_size=1, max_size=90),
    cells=st.sampled_from([2, 5, 2000]),
)
def test_rows_at_ranks_match_sorting(spark, rows, cells):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(selection, "CELLS", cells)
        table = [(k, v, 7 * i % 91) for i, (k, v) in enumerate(rows)]
        df = spark.createDataFrame(table, "k long, v long, id long").cache()
        found = selection.rows_at(df, ["v", "id"], lambda n: [0, n // 2, n - 1, n], ["k"])
    for key in {k for k, _, _ in table}:
        want = sorted((v, i) for k, v, i in table if k == key)
        n = len(want)
        assert found[key,] == (n, {r: want[r] for r in {0, n // 2, n - 1}})


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=80),
)
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v), "a" if i % 2 else "b") for i, v in enumerate(values)], "v double, k string")
    probs = {"p10": 0.1, "p50": 0.5, "p99": 0.99}
    got = exact_quantiles(df, "v", probs).first()
    for name, p in probs.items():
        assert got[name] == pytest.approx(np.quantile(values, p), rel=1e-9, abs=1e-9)
    grouped = {r["k"]: r for r in exact_quantiles(df, "v", probs, keys=["k"]).collect()}
    for k, row in grouped.items():
        part = [v for i, v in enumerate(values) if ("a" if i % 2 else "b") == k]
        assert row["n"] == len(part)
        assert row["p50"] == pytest.approx(np.quantile(part, 0.5), rel=1e-9, abs=1e-9)


def test_bounded_and_exact_quantiles_agree(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 40, 500).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    probs = {"q1": 0.25, "q3": 0.75}
    a = bounded_quantiles(df, "v", probs).first()
    b = exact_quantiles(df, "v", probs).first()
    assert a["q1"] == pytest.approx(b["q1"]) and a["q3"] == pytest.approx(b["q3"])


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from tillroll.plans import customers

    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = sorted(tuple(r) for r in customers.rfm_scores(spark, sf0001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    seven = sorted(tuple(r) for r in customers.rfm_scores(spark, sf0001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == seven

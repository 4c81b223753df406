"""Exact and approximate quantiles against NumPy, including the bracketed path large groups take.

Groups larger than the buffer limit are bracketed with a sketch, counted and
ranked inside the bracket; the limit is set to 0 here so that path runs on
small data.  A coarse sketch makes brackets miss, which exercises the
fallback.  Values are random numbers made up for the test, with ties, nulls,
a one-value group, a constant group and one group holding most rows.
"""

import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bagspark.operators.quantiles import approx_quantiles, exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.9, 0.999, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randrange(200))) for _ in range(3000)]          # many ties
    rows += [("spread", rng.gauss(0, 1e6)) for _ in range(500)]
    rows += [("one", 4.5), ("flat", 2.0), ("flat", 2.0), ("flat", 2.0)]
    rows += [("gaps", v) for v in (None, 1.0, None, -3.0, 8.0, None)]
    rows += [("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    return df, by_group


def _check(result, by_group):
    got = {(r["g"], round(r["prob"], 6)): (r["q"], r["n"]) for r in result.collect()}
    assert {g for g, _ in got} == set(by_group)
    for g, vals in by_group.items():
        want = np.percentile(np.array(vals), [p * 100 for p in PROBS], method="linear")
        for p, w in zip(PROBS, want):
            q, n = got[(g, round(p, 6))]
            assert n == len(vals)
            assert math.isclose(q, w, rel_tol=1e-12, abs_tol=1e-9), (g, p, q, w)


@pytest.mark.parametrize("buffer_limit,accuracy", [(1_000_000, 10_000), (0, 10_000), (0, 10)])
def test_exact_quantiles_equal_linear_interpolation(values, buffer_limit, accuracy):
    df, by_group = values
    _check(exact_quantiles(df, ["g"], "v", PROBS, accuracy=accuracy, buffer_limit=buffer_limit), by_group)


def test_approx_quantiles_stay_within_rank_error(values):
    df, by_group = values
    got = approx_quantiles(df, ["g"], "v", PROBS, rank_error=0.01).collect()
    for r in got:
        vals = np.sort(np.array(by_group[r["g"]]))
        n = len(vals)
        assert r["n"] == n and r["q"] in vals
        lo = np.searchsorted(vals, r["q"], "left")
        hi = np.searchsorted(vals, r["q"], "right")
        assert lo - 0.01 * n - 1 <= r["prob"] * n <= hi + 0.01 * n + 1, (r["g"], r["prob"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(st.tuples(st.sampled_from("abc"), st.integers(-5, 5) | st.floats(-1e3, 1e3)), min_size=1,
                     max_size=200),
       probs=st.lists(st.floats(0.0, 1.0), min_size=1, max_size=4, unique=True),
       accuracy=st.sampled_from([4, 50, 10_000]))
def test_bracketed_quantiles_equal_numpy_on_generated_groups(spark, data, probs, accuracy):
    df = spark.createDataFrame([(g, float(v)) for g, v in data], "g string, v double")
    got = exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy, buffer_limit=0).collect()
    groups = {}
    for g, v in data:
        groups.setdefault(g, []).append(float(v))
    assert {r["g"] for r in got} == set(groups)
    for r in got:
        want = np.percentile(np.array(groups[r["g"]]), r["prob"] * 100, method="linear")
        assert r["n"] == len(groups[r["g"]])
        assert math.isclose(r["q"], want, rel_tol=1e-9, abs_tol=1e-9), (r["g"], r["prob"], r["q"], want)

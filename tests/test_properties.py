"""Properties over generated inputs: bag profiles, splits, two-level ranking and mask helpers.

Spark-backed properties run a few generated cases each (every case is a
Spark job); the NumPy mask helpers run many.
"""

import math
from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from bagspark.operators import bags as B
from bagspark.operators import segmentation as SG
from bagspark.operators import splits as SP
from bagspark.operators.ranking import rank_by_hash

SPARK_CASES = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

assignments = st.integers(2, 6).flatmap(lambda k: st.tuples(
    st.just(k), st.lists(st.tuples(st.integers(0, 5), st.integers(0, k - 1)), min_size=1, max_size=60)))


@SPARK_CASES
@given(case=assignments)
def test_profile_laws_hold_and_survive_repartition(spark, case):
    k, rows = case
    df = spark.createDataFrame([("trainset", f"P{b}", c) for b, c in rows], "cohort string, bag_id string, class_id int")
    cols = [*B.proportions(k), B.entropy(k).alias("entropy"), B.variety(k).alias("variety"),
            B.dominance_ratio(k).alias("ratio")]
    got = {r["bag_id"]: r for r in B.class_counts(df, k).select("bag_id", *cols).collect()}
    again = {r["bag_id"]: r for r in B.class_counts(df.repartition(3), k).select("bag_id", *cols).collect()}
    assert got == again
    for bag, r in got.items():
        counts = Counter(c for b, c in rows if f"P{b}" == bag)
        n = sum(counts.values())
        p = [counts.get(c, 0) / n for c in range(k)]
        assert math.isclose(sum(r[f"p_{c}"] for c in range(k)), 1.0, abs_tol=1e-12)
        assert r["variety"] == len(counts)
        assert math.isclose(r["entropy"], -sum(x * math.log(x + 1e-3) for x in p), rel_tol=1e-12, abs_tol=1e-15)
        top = max(counts.values())
        smaller = [v for v in counts.values() if v < top]
        assert r["ratio"] == (top / max(smaller) if smaller else None)


labels = st.lists(st.integers(0, 1), min_size=1, max_size=80)


@SPARK_CASES
@given(labels=labels, seed=st.integers(0, 10_000))
def test_folds_and_splits_partition_the_bags(spark, labels, seed):
    bags = spark.createDataFrame([(f"B{i}", y) for i, y in enumerate(labels)], "bag_id string, label int")
    folds = SP.stratified_folds(bags, 5, seed).collect()
    assert sorted(r["bag_id"] for r in folds) == sorted(f"B{i}" for i in range(len(labels)))
    sizes = Counter(r["fold"] for r in folds)
    assert max(sizes.values()) - (min(sizes.values()) if len(sizes) == 5 else 0) <= 1
    for y in (0, 1):
        per = Counter(r["fold"] for r in folds if r["label"] == y)
        if per:
            assert max(per.values()) - (min(per.values()) if len(per) == 5 else 0) <= 1
    split = SP.stratified_split(bags, 0.2, seed).collect()
    assert len(split) == len(labels) and len({r["bag_id"] for r in split}) == len(labels)
    assert sum(r["split"] == "validation" for r in split) == math.ceil(0.2 * len(labels) - 1e-12)


@SPARK_CASES
@given(n=st.integers(1, 300), bits=st.integers(1, 6), groups=st.integers(1, 3))
def test_two_level_rank_equals_one_window(spark, n, bits, groups):
    df = spark.range(n).select(F.col("id"), (F.col("id") % groups).alias("g"),
                               F.xxhash64("id").bitwiseAND(F.lit((1 << 60) - 1)).alias("h"))
    got = {r["id"]: r["rank"] for r in rank_by_hash(df, "h", by=["g"], ties=["id"], bits=bits).collect()}
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("h", "id")) - 1)
    assert got == {r["id"]: r["rank"] for r in plain.collect()}


masks = st.integers(1, 12).flatmap(lambda h: st.integers(1, 12).flatmap(lambda w: st.lists(
    st.booleans(), min_size=h * w, max_size=h * w).map(lambda v: np.array(v, dtype=bool).reshape(h, w))))


def _bfs_labels(mask):
    h, w = mask.shape
    out = np.zeros((h, w), dtype=np.int64)
    for y in range(h):
        for x in range(w):
            if mask[y, x] and out[y, x] == 0:
                stack, comp = [(y, x)], []
                out[y, x] = -1
                while stack:
                    cy, cx = stack.pop()
                    comp.append((cy, cx))
                    for ny, nx in ((cy + 1, cx), (cy - 1, cx), (cy, cx + 1), (cy, cx - 1)):
                        if 0 <= ny < h and 0 <= nx < w and mask[ny, nx] and out[ny, nx] == 0:
                            out[ny, nx] = -1
                            stack.append((ny, nx))
                label = 1 + min(cy * w + cx for cy, cx in comp)
                for cy, cx in comp:
                    out[cy, cx] = label
    return out


@settings(max_examples=300, deadline=None)
@given(mask=masks)
def test_component_labels_equal_breadth_first_search(mask):
    assert np.array_equal(SG.label_components(mask), _bfs_labels(mask))


@settings(max_examples=300, deadline=None)
@given(mask=masks, size=st.integers(1, 30))
def test_dilation_equals_placing_the_square(mask, size):
    h, w = mask.shape
    lo, hi = -(size // 2), size - 1 - size // 2
    want = np.zeros_like(mask)
    for y, x in zip(*np.nonzero(mask)):
        want[max(0, y + lo):max(0, y + hi + 1), max(0, x + lo):max(0, x + hi + 1)] = True
    assert np.array_equal(SG.dilate(mask, size), want)


@settings(max_examples=200, deadline=None)
@given(mask=masks)
def test_hull_contains_the_mask_and_is_convex_along_rows_and_columns(mask):
    hull = SG.convex_hull_mask(mask)
    assert np.all(hull[mask])
    if np.count_nonzero(mask) >= 3:
        for line in list(hull) + list(hull.T):
            idx = np.nonzero(line)[0]
            if len(idx):
                assert np.all(line[idx[0]:idx[-1] + 1])


small_masks = st.integers(1, 7).flatmap(lambda h: st.integers(1, 7).flatmap(lambda w: st.lists(
    st.booleans(), min_size=h * w, max_size=h * w).map(lambda v: np.array(v, dtype=bool).reshape(h, w))))


def _brute_hull(mask):
    """Centres inside every supporting line through two edge midpoints of mask pixels (in half pixels)."""
    cells = {(2 * int(y), 2 * int(x)) for y, x in zip(*np.nonzero(mask))}
    pts = np.array([(y + dy, x + dx) for y, x in cells for dy, dx in ((1, 0), (-1, 0), (0, 1), (0, -1))
                    if (y + 2 * dy, x + 2 * dx) not in cells])
    out = np.zeros_like(mask)
    if not cells:
        return out
    gy, gx = np.mgrid[0:mask.shape[0], 0:mask.shape[1]] * 2
    out[:] = True
    for a in pts:
        for b in pts:
            def side(y, x):
                return (b[1] - a[1]) * (y - a[0]) - (b[0] - a[0]) * (x - a[1])
            if (a != b).any() and (side(pts[:, 0], pts[:, 1]) >= 0).all():
                out &= side(gy, gx) >= 0
    return out


@settings(max_examples=80, deadline=None)
@given(mask=small_masks)
def test_hull_equals_the_half_plane_definition(mask):
    assert np.array_equal(SG.convex_hull_mask(mask), _brute_hull(mask))


def test_long_and_wide_pooling_agree(spark):
    from tests.helpers import scale_dir
    emb = spark.read.parquet(f"{scale_dir('odd')}/instance_embeddings.parquet")
    for skip_nan in (False, True):
        wide = {r["bag_id"]: r for r in B.mean_pool(emb, skip_nan=skip_nan).collect()}
        long = {r["bag_id"]: r for r in B.mean_pool(emb, skip_nan=skip_nan, wide_limit=0).collect()}
        assert set(wide) == set(long)
        for bag, r in wide.items():
            assert r["n_pooled"] == long[bag]["n_pooled"]
            for a, b in zip(r["pooled"], long[bag]["pooled"], strict=True):
                assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or \
                    math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)

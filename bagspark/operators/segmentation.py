"""Per-image mask arithmetic used inside image tasks (NumPy, no Spark).

These run on one decoded image at a time inside an Arrow batch stage; the
distribution over images is Spark's.  Connectivity is 4-neighbour.
"""

from __future__ import annotations

import numpy as np

MAX_ROUNDS = 10


def saturation(rgb: np.ndarray) -> np.ndarray:
    """(max - min) / max over the channels of a (3, h, w) array; 0 where max is 0."""
    hi = rgb.max(axis=0).astype(np.float64)
    lo = rgb.min(axis=0).astype(np.float64)
    out = np.zeros_like(hi)
    nz = hi > 0
    out[nz] = (hi[nz] - lo[nz]) / hi[nz]
    return out


def two_means_mask(values: np.ndarray, rounds: int = MAX_ROUNDS) -> np.ndarray:
    """Pixels of the higher of two 1-D k-means centres started at the extremes.

    Ties go to the lower centre; a centre left without pixels stays put; the
    loop stops when no assignment changes or after ``rounds`` rounds.  A
    constant image gives an all-false mask.
    """
    lo, hi = float(values.min()), float(values.max())
    if lo == hi:
        return np.zeros(values.shape, dtype=bool)
    prev = None
    assign = None
    for _ in range(rounds):
        assign = np.abs(values - hi) < np.abs(values - lo)
        if prev is not None and np.array_equal(assign, prev):
            break
        if assign.any():
            hi = float(values[assign].mean())
        if (~assign).any():
            lo = float(values[~assign].mean())
        prev = assign
    return assign


def label_components(mask: np.ndarray) -> np.ndarray:
    """Component labels (0 = background) over 4-neighbours: 1 + the smallest flat index in each component.

    Hook and compress: every round links the root of each neighbouring pair
    to the smaller root, then jumps pointers until every pixel points at a
    root, so the number of rounds grows with the log of the component size
    rather than with its diameter.
    """
    h, w = mask.shape
    idx = np.arange(h * w).reshape(h, w)
    across = idx[:, :-1][mask[:, :-1] & mask[:, 1:]]
    down = idx[:-1, :][mask[:-1, :] & mask[1:, :]]
    a = np.concatenate([across, down])
    b = np.concatenate([across + 1, down + w])
    parent = idx.ravel().copy()
    while len(a):
        pa, pb = parent[a], parent[b]
        differ = pa != pb
        if not differ.any():
            break
        np.minimum.at(parent, np.maximum(pa, pb)[differ], np.minimum(pa, pb)[differ])
        while True:
            jumped = parent[parent]
            if np.array_equal(jumped, parent):
                break
            parent = jumped
    return np.where(mask, parent.reshape(h, w) + 1, 0)


def remove_small(mask: np.ndarray, min_area: int) -> np.ndarray:
    """Drop 4-connected objects smaller than ``min_area`` pixels."""
    if not mask.any():
        return mask
    labels = label_components(mask)
    ids, counts = np.unique(labels[labels > 0], return_counts=True)
    keep = ids[counts >= min_area]
    return np.isin(labels, keep) & mask


def fill_small_holes(mask: np.ndarray, max_area: int) -> np.ndarray:
    """Add 4-connected background regions under ``max_area`` pixels, those at the border included."""
    return ~remove_small(~mask, max_area)


def _shifted(n: int, d: int) -> tuple[slice, slice]:
    """Source and target slices that move index i to i + d along an axis of length n."""
    lo, hi = max(0, -d), min(n, n - d)
    if lo >= hi:
        return slice(0, 0), slice(0, 0)
    return slice(lo, hi), slice(lo + d, hi + d)


def dilate(mask: np.ndarray, size: int) -> np.ndarray:
    """Dilation by a size x size square; for even sizes the anchor sits at offset size // 2."""
    if size <= 1:
        return mask
    lo, hi = -(size // 2), size - 1 - size // 2
    out = np.zeros_like(mask)
    h, w = mask.shape
    rows = np.zeros_like(mask)
    for d in range(lo, hi + 1):
        src, dst = _shifted(h, d)
        rows[dst, :] |= mask[src, :]
    for d in range(lo, hi + 1):
        src, dst = _shifted(w, d)
        out[:, dst] |= rows[:, src]
    return out


def convex_hull_mask(mask: np.ndarray) -> np.ndarray:
    """Pixels whose centres lie inside or on the convex hull of the edge midpoints of the mask's pixels."""
    ys, xs = np.nonzero(mask)
    if len(ys) == 0:
        return mask.copy()
    # Only the leftmost and rightmost pixel of each row can touch the hull.
    rows = np.unique(ys)
    left = np.full(mask.shape[0], mask.shape[1], dtype=np.int64)
    right = np.full(mask.shape[0], -1, dtype=np.int64)
    np.minimum.at(left, ys, xs)
    np.maximum.at(right, ys, xs)
    # Coordinates are doubled, so that edge midpoints are whole numbers.
    pts = sorted({(2 * x + dx, 2 * y + dy) for ends in (left, right) for x, y in zip(ends[rows].tolist(), rows.tolist())
                  for dx, dy in ((-1, 0), (1, 0), (0, -1), (0, 1))})

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for chain, points in ((lower, pts), (upper, reversed(pts))):
        for p in points:
            while len(chain) >= 2 and cross(chain[-2], chain[-1], p) <= 0:
                chain.pop()
            chain.append(p)
    hull = lower[:-1] + upper[:-1]
    gy, gx = 2 * np.arange(mask.shape[0])[:, None], 2 * np.arange(mask.shape[1])[None, :]
    inside = np.ones(mask.shape, dtype=bool)
    for (x0, y0), (x1, y1) in zip(hull, hull[1:] + hull[:1]):
        inside &= (x1 - x0) * (gy - y0) - (y1 - y0) * (gx - x0) >= 0
    return inside


def segment(rgb: np.ndarray, hole_area: int, dilation: int, min_area: int) -> np.ndarray:
    """Foreground mask, holes filled, dilated, small objects dropped, one convex hull."""
    mask = two_means_mask(saturation(rgb))
    mask = fill_small_holes(mask, hole_area)
    mask = dilate(mask, dilation)
    mask = remove_small(mask, min_area)
    return convex_hull_mask(mask) if mask.any() else mask

"""A searchable graph over a few thousand unit vectors, held as numpy arrays.

Each vector is joined with its nearest ones, less those that a nearer neighbour leads to
(robust pruning; Subramanya and others, "DiskANN", 2019), and with a few random ones, so that
dense groups don't become islands. All steps take many vectors at once.
"""

from __future__ import annotations

import numpy as np

from salesmart.llm.words import gathered

#: Nearest vectors considered as neighbours, how many of them stay, and random ones beside them.
CONSIDERED, NEIGHBOURS, RANDOM = 32, 12, 4
#: A vector is dropped as neighbour if another one is so many times (squared) as near to it.
SLACK = 1.2**2
#: Vectors handled together, and pairs of them.
BLOCK = 128
PAIRS = 1 << 16


def neighbour_lists(units: np.ndarray) -> np.ndarray:
    """The positions of each vector's neighbours, -1 where it has fewer."""
    n = len(units)
    wide = min(CONSIDERED, n - 1)
    rng = np.random.default_rng(n)
    lists = np.full((n, NEIGHBOURS + RANDOM), -1)
    if not wide:
        return lists
    lists[:, NEIGHBOURS:] = rng.integers(0, n, (n, RANDOM))
    for start in range(0, n, BLOCK):
        own = np.arange(start, min(n, start + BLOCK))
        near = units[own] @ units.T
        near[own - start, own] = -2
        order = np.argpartition(-near, wide - 1, axis=1)[:, :wide]
        near = np.take_along_axis(near, order, axis=1)
        sort = np.argsort(-near, axis=1)
        order, near = np.take_along_axis(order, sort, axis=1), np.take_along_axis(near, sort, axis=1)
        between = np.einsum("bid,bjd->bij", units[order], units[order], optimize=True)
        left = np.ones(order.shape, bool)
        kept = np.zeros(len(own), np.int64)
        for i in range(wide):
            chosen = np.flatnonzero(left[:, i] & (kept < NEIGHBOURS))
            lists[own[chosen], kept[chosen]] = order[chosen, i]
            kept[chosen] += 1
            left[chosen] &= SLACK * (1 - between[chosen, i]) > 1 - near[chosen]
    return lists


def medoids(units: np.ndarray, count: int) -> np.ndarray:
    """The vectors nearest to the means of ``count`` groups around evenly spread ones."""
    centres = units[np.linspace(0, len(units) - 1, min(count, len(units))).astype(int)]
    group = (units @ centres.T).argmax(axis=1)
    means = np.zeros_like(centres)
    np.add.at(means, group, units)
    return np.unique((means @ units.T).argmax(axis=1))


def in_range(queries: np.ndarray, units: np.ndarray, edges: tuple[np.ndarray, np.ndarray], starts: np.ndarray, least: float, width: int) -> np.ndarray:
    """The cosines of ``units`` found within ``least`` of each of a few ``queries``; all others are -2.

    The search goes from the nearest of ``starts`` to ever nearer vectors, ``width`` of them for
    each query. Its range then expands: the neighbours of every vector found within it are
    looked at too. ``edges`` has the place of each vector's first neighbour, then the place after
    the last one's, and all neighbours.
    """
    bounds, neighbours = edges
    n = len(units)
    near = np.full((len(queries), n), -2, np.float32)
    near[:, starts] = queries @ units[starts].T
    waiting = near.copy()
    of, at = np.nonzero(near >= least)
    for step in range(n + width):
        waiting[of, at] = -2
        if step < width:
            best = waiting.argmax(axis=1)
            going = np.flatnonzero(waiting[np.arange(len(queries)), best] > -2)
            of, at = np.concatenate([of, going]), np.concatenate([at, best[going]])
            waiting[going, best[going]] = -2
        if not len(of):
            break
        sizes = bounds[at + 1] - bounds[at]
        seen = np.repeat(of * n, sizes) + neighbours[gathered(bounds[at], sizes)]
        of, at = np.divmod(np.unique(seen[near.ravel()[seen] == -2]), n)
        for part in range(0, len(of), PAIRS):
            o, a = of[part : part + PAIRS], at[part : part + PAIRS]
            near[o, a] = waiting[o, a] = np.einsum("id,id->i", queries[o], units[a])
        close = near[of, at] >= least
        of, at = of[close], at[close]
    near[near < least] = -2
    return near

"""Range-based numbering and running maxima agree with a brute force for any number of key ranges."""

from __future__ import annotations

import random

import pytest

from salesmart.operators.keys import assign_dense_ids, with_prior_max


@pytest.mark.parametrize("ranges", [1, 3, 16, 250])
def test_prior_max_matches_brute_force(spark, ranges):
    rnd = random.Random(ranges)
    rows = [(rnd.randint(1, 60), rnd.choice([None, rnd.randint(0, 1000)])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k long, v long")
    def key(r):
        return tuple(-1 if x is None else x for x in r)

    got = sorted((tuple(r) for r in with_prior_max(df, "k", "v", "m", ranges=ranges).collect()), key=key)
    want = []
    for k, v in rows:
        earlier = [x for kk, x in rows if kk < k and x is not None]
        want.append((k, v, max(earlier) if earlier else None))
    assert got == sorted(want, key=key)


@pytest.mark.parametrize("ranges", [1, 4, 32, 400])
def test_dense_ids_are_gap_free_in_key_order(spark, ranges):
    rnd = random.Random(ranges)
    keys = [rnd.randint(1, 500) for _ in range(400)]
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    got = [(r["new_id"], r["id"]) for r in assign_dense_ids(df, "id", 1000, ranges=ranges).collect()]
    assert sorted(n for n, _ in got) == list(range(1001, 1001 + len(keys)))
    by_new = [k for _, k in sorted(got)]
    assert by_new == sorted(keys)


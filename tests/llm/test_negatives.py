"""Hard-negative mining on small made-up vectors, against plain integer arithmetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenaloom.llm.negatives import exact_scores, mine, moduli, residues

SCHEMA = "vec_id bigint, embedding array<double>, label string, id int, anchor string, rank string"


@pytest.mark.parametrize(("size", "largest"), [(1, 3), (64, 300), (64, 9_000), (1000, 5_000)])
def test_scores_are_exact(size, largest):
    rng = np.random.default_rng(size)
    left, right = (rng.integers(-largest, largest + 1, (n, size)) for n in (7, 11))
    left[0] = right[0] = largest
    right[1] = -largest
    primes = moduli(size, size * largest**2)
    found = exact_scores(residues(left, primes), residues(right, primes), primes)
    assert (found == left @ right.T).all()


def test_components_that_are_too_large():
    with pytest.raises(ValueError, match="too large"):
        moduli(64, 1 << 60)


def plain(rows, asks, positives, negatives):
    """All scores of each anchor in order, and what ``mine`` takes from them."""
    found = set()
    for a, (label, vector) in rows.items():
        scored = sorted((-int(vector @ v), i, own == label) for i, (own, v) in rows.items() if i != a) if asks(a) else []
        for s, p, _ in [x for x in scored if x[2]][:positives]:
            near = [(-n, i) for n, i, same in scored if not same and 50 * -s <= 100 * -n <= 95 * -s]
            found |= {(a, p, k + 1, i, -s, n) for k, (n, i) in enumerate(near[:negatives])}
    return found


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(8)
    centre = rng.normal(size=6)
    rows = [(i, (centre + rng.normal(scale=0.6, size=6)).round(2).tolist(), f"l{i % 3}") for i in range(80)]
    rows += [(100 + i, rows[3][1], f"l{i % 2}") for i in range(12)]  # ties
    rows += [(200, rows[5][1][:4], "l0"), (201, [], "l1")]  # filled with zeros
    odd = [(300, None, "l0"), (301, [1.0, None], "l0"), (302, [float("nan")], "l1"), (303, [float("inf")], "l1"), (304, [1.0], None), (None, [1.0], "l0")]
    repeated = [rows[7], rows[7]]
    df = spark.createDataFrame([(*r, 1, "x", "y") for r in [*rows, *odd, *repeated]], SCHEMA).repartition(3).checkpoint()
    filled = {i: (label, np.floor(256 * np.array([*v, *[0.0] * (6 - len(v))])).astype(int)) for i, v, label in rows}
    return df, filled


@pytest.mark.parametrize("block", [16_384, 5])
def test_equals_sorting_all_scores(vectors, block):
    df, rows = vectors
    found = mine(df, F.col("vec_id") % 3 == 0, positives=4, negatives=2, shares=3, anchor_block=block).collect()
    expected = plain(rows, lambda i: i % 3 == 0, 4, 2)
    assert len(found) == len(expected) > 50
    assert {tuple(r) for r in found} == expected


def test_no_vectors_and_no_anchors(vectors):
    df, _ = vectors
    assert mine(df.limit(0), F.col("vec_id") == 0, shares=2).count() == 0
    assert mine(df, F.lit(False), shares=2).count() == 0

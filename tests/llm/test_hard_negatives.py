"""Hard negatives against a plain search. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletshare.llm import hard_negatives

ROWS = "vec_id long, label int, embedding array<float>, anchor_id string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 19), (40, 64, 100), (65, 17, 130)])
def test_product_is_exact(shape):
    m, k, n = shape
    rng = np.random.default_rng(m)
    a, b = rng.integers(-(2**28), 2**28, (m, k)), rng.integers(-(2**28), 2**28, (k, n))
    assert (hard_negatives.strassen(a, b) == (a.astype(object) @ b.astype(object))).all()


def plain(rows, percent=80):
    """Every anchor, positive and negative by comparing all rows."""
    rows = sorted({i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in reversed(rows)
                   if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}.items())
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a, (label, v) in rows:
        if a % 10:
            continue
        ranked = sorted((-score(v, w), i, other) for i, (other, w) in rows if i != a)
        for p, i, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and percent * -p <= 100 * -r[0] <= 100 * -p]
            out |= {(a, i, rank + 1, r[1], -p, -r[0]) for rank, r in enumerate(fits[:5])}
    return out


def test_equals_a_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    vector = lambda: [rng.choice([-0.25, 0.0, 0.125, 0.5, 0.3125]) for _ in range(5)]
    rows = [(i, rng.randrange(3), vector(), "x") for i in range(200)]
    rows += [(200 + i, i % 2, [0.5] * 5, None) for i in range(60)]  # one vector many times: ties
    rows += [(300, None, vector(), "x"), (301, 1, None, "x"), (None, 1, vector(), "x"), (302, 1, [0.5, None], "x"),
             (303, 1, [float("nan")], "x"), (304, 1, [float("inf")], "x"), (310, 2, [], "x"), (320, 1, [0.5, 0.5], "x"), rows[20], rows[7]]
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 60)  # several blocks of anchors
    monkeypatch.setattr(hard_negatives, "TASK_ROWS", 50)
    vectors = hard_negatives.whole_vectors(spark.createDataFrame(rows, ROWS))
    got = [tuple(r) for r in hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)


def test_tables_without_rows_or_anchors(spark):
    none = hard_negatives.whole_vectors(spark.createDataFrame([], ROWS))
    assert hard_negatives.mine(none, F.lit(True)).count() == 0
    one = hard_negatives.whole_vectors(spark.createDataFrame([(1, 1, [0.5], None)], ROWS))
    assert hard_negatives.mine(one, F.lit(False)).count() == hard_negatives.mine(one, F.lit(True)).count() == 0


def test_scores_beyond_64_bits_are_refused(spark):
    huge = hard_negatives.whole_vectors(spark.createDataFrame([(1, 1, [1e15], None), (2, 1, [1e15], None)], ROWS))
    with pytest.raises(Exception, match="64 bits"):
        hard_negatives.mine(huge, F.lit(True))

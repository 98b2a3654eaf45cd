"""Hard negatives against scores of all pairs in plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.hard_negatives import mine_hard_negatives, products

SCHEMA = "vec_id long, label int, embedding array<double>, score string, slice string"


@pytest.mark.parametrize("top", [1, 150, 5000, 1 << 20, 1 << 27])
def test_packed_products_are_exact(top):
    rng = np.random.default_rng(top)
    a, c = rng.integers(-top, top + 1, (7, 9)), rng.integers(-top, top // 2 + 1, (50, 9))
    assert products(a, c).tolist() == (a.astype(object) @ c.T.astype(object)).tolist()


def expected(rows, step, positives=5, negatives=10):
    known = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v, *_ in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    for i, label, v in known:
        if i % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other == label) for j, other, w in known if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2]][:positives]:
            fitting = [(n, q) for n, q, alike in scored if not alike and 30 * -p <= 100 * -n <= 90 * -p]
            for rank, (n, q) in enumerate(fitting[:negatives], 1):
                yield i, j, rank, q, -p, -n


def test_all_pairs(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.randrange(4), [x + rng.gauss(0, 0.7) for x in rng.choice(centres)]) for i in range(900)]
    for i in range(300, 420):  # many copies of one vector tie
        rows[i] = (i, i % 3, rows[300][2])
    rows[10] = (10, 1, [30000.5, -70000.0, 3.0, 4.0, 1e6, 1.0])
    odd = [[], [0.0] * 6, [0.25] * 3, [0.5] * 3, [float("nan")] * 6, [float("inf")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], None]
    rows += [(1000 + 50 * i, i % 2, v) for i, v in enumerate(odd)] + [(2000, None, [1.0] * 6), (None, 1, [1.0] * 6)]
    frame = spark.createDataFrame([(*r, "s", "t") for r in rows], SCHEMA).repartition(5)
    got = sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 50 == 0).collect()))
    assert got == sorted(expected(rows, 50)) and len(got) > 500


def test_repeated_and_missing_rows(spark):
    rows = [(i, i % 2, [1.0 + i / 8, 1.0], "s", "t") for i in range(8)]
    frame = spark.createDataFrame(rows, SCHEMA)
    once = mine_hard_negatives(frame, F.col("vec_id") == 4)
    assert once.count()
    # A repeated anchor stays one anchor.
    twice = mine_hard_negatives(frame.union(frame.where("vec_id = 4")), F.col("vec_id") == 4)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert mine_hard_negatives(frame, F.lit(False)).count() == 0
    assert mine_hard_negatives(frame.where("false"), F.lit(True)).count() == 0

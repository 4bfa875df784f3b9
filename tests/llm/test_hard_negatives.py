import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from visitlens.llm import hard_negatives


def brute_negatives(rows, is_anchor):
    rows = [(i, label, v) for i, label, v in rows if i is not None and label is not None and v is not None]
    out = []
    for a, label, va in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, other) for i, other, v in rows)
        for p, i, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out += [(a, i, rank, s[1], -p, -s[0]) for rank, s in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize(("dims", "spread", "block"), [(3, 40, 65_536), (24, 5, 100), (2, 10**8, 65_536)])
def test_equals_comparing_all_pairs(spark, monkeypatch, dims, spread, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rng = random.Random(dims)
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.randint(-spread, spread) for _ in range(dims)]) for i in range(600)]
    rows += [(1000 + i, 1, [spread] * dims) for i in range(60)]  # many equal vectors
    rows += [(2000, None, [1] * dims), (2001, 1, None), (None, 1, [1] * dims), (2010, 2, [0] * dims), (2020, 7, [spread] * dims), (2030, 2, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, label int, vector array<bigint>, id int")
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, "vec_id", "label", "vector").collect()
    padded = [(i, label, v if v is None else v + [0] * (dims - len(v))) for i, label, v in rows]
    assert sorted(map(tuple, got)) == brute_negatives(padded, lambda i: i % 10 == 0)
    assert hard_negatives.mine(table.limit(0), F.lit(True), "vec_id", "label", "vector").count() == 0


def test_sorted_access_bounds_every_unseen_row():
    rng = np.random.default_rng(1)
    rows = rng.integers(-1000, 1000, (20_000, 2))
    steps = list(hard_negatives.sorted_access(rows))
    assert sorted(np.concatenate([s[0] for s in steps])) == list(range(len(rows)))
    seen = 0
    for new, lowest, highest in steps[:-1]:
        seen += len(new)
        rest = np.setdiff1d(np.arange(len(rows)), np.concatenate([s[0] for s in steps])[:seen])
        assert (rows[rest] >= lowest).all() and (rows[rest] <= highest).all()


def test_quantised_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([([0.5, -0.001],), ([nan],), ([inf],), ([None],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in rows.select(hard_negatives.quantised(F.col("v"))).collect()] == [[128, -1], None, None, None, None, []]

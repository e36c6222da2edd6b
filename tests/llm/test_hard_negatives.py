import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanframe.llm import hard_negatives as module
from loanframe.llm.hard_negatives import Cluster, hard_negatives, walk


def by_comparing_all(rows, is_anchor, positives=5, negatives=10, steps=256):
    whole = {i: (label, [math.floor(steps * v) for v in vec]) for i, label, vec in rows}
    out = set()
    for a, (label, vec) in whole.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vec, other)), i, own == label) for i, (own, other) in whole.items() if i != a)
        for s, p, same in [s for s in scores if s[2]][:positives]:
            fit = [(n, -t) for t, n, alike in scores if not alike and 30 * -s <= 100 * -t <= 90 * -s]
            out |= {(a, p, rank, n, -s, t) for rank, (n, t) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_results_equal_those_of_comparing_all(spark, spread, monkeypatch):
    monkeypatch.setattr(module, "ROUND_ANCHORS", 20)
    rnd = random.Random(7)
    centres = [[rnd.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, rnd.randrange(3), [round(c + rnd.gauss(0, spread), 1) for c in rnd.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, i % 2, rows[5][2]) for i in range(30)] + [(2000, 1, [0.0] * 6), (2005, 0, [-9.0] * 6)]
    odd = [(3000, None, [1.0] * 6), (3005, 1, None), (3010, 1, [1.0, None] * 3), (3015, 1, [math.nan] * 6), (3020, 1, [math.inf] * 6), (3025, 1, [1.0]), (None, 1, [1.0] * 6), rows[0]]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, label int, embedding array<double>, score int")
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == by_comparing_all(rows, lambda i: i % 5 == 0)


def test_members_stop_before_the_end_of_the_list():
    rng = np.random.default_rng(0)
    x = np.rint(np.concatenate([rng.normal(0, 3, (3000, 16)) + 100, rng.normal(0, 3, (27_000, 16)) - 100]))
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                read.append(len(key))
            return super().__getitem__(key)

    near = x[:8]
    cluster = Cluster(near, np.arange(8), np.zeros(8), np.full((8, 1), module.NONE), np.full((8, 1), -module.NONE), True)
    anchor, _, other, score = walk(cluster, x, np.arange(len(x)), np.zeros(len(x)).view(Counted), 5)
    want = near @ x.T
    want[np.arange(8), np.arange(8)] = -np.inf
    assert sorted(zip(anchor, score)) == sorted((a, s) for a in range(8) for s in np.sort(want[a])[-5:])
    assert 0 < sum(read) < len(x) / 10


def test_no_rows(spark):
    df = spark.createDataFrame([(5, 1, [1.0, 2.0])], "vec_id long, label int, embedding array<double>")
    assert hard_negatives(df, F.col("vec_id") == 5).count() == 0
    assert hard_negatives(df.limit(0), F.col("vec_id") == 5).count() == 0

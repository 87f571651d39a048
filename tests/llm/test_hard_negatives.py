"""Mined negatives against a plain version that scores all pairs."""

import numpy as np
import pytest

from stockyard.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_negatives(rows, anchors, positives=5, negatives=3, percent=(50, 95)):
    usable = [(i, np.floor(256 * np.array(v, np.float32).astype(float)), label) for i, v, label, *_ in rows
              if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, vector, own in usable:
        if anchor not in anchors:
            continue
        scored = sorted((-int(sum(a * b for a, b in zip(vector, other))), i, label) for i, other, label in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == own][:positives]:
            near = [s for s in scored if s[2] != own and percent[0] * -score <= 100 * -s[0] <= percent[1] * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] + 0.9 * rng.normal(size=12)).tolist(), int(i % 4 if i % 7 else 0), "taken") for i in range(900)]
    same = [(1000 + i, rows[8][1], i % 2, "taken") for i in range(300)]  # one very common vector under two labels
    odd = [(2000, None, 1, None), (2001, [1.0] * 12, None, None), (2002, [float("nan")] * 12, 1, None), (2003, [None] * 12, 1, None),
           (2004, [0.0] * 12, 1, None), (2005, [float("inf")] * 12, 2, None), (2006, [0.5, 1.5], 2, None), (2007, [], 2, None)]
    return rows + same + odd


def test_equals_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(mining, "_FIRST_STEP", 8)
    vectors = spark.createDataFrame(rows, SCHEMA)
    anchors = [r[0] for r in rows if r[0] % 50 == 0 or r[0] > 2000]
    got = mining.hard_negatives(vectors, vectors.filter("vec_id % 50 = 0 or vec_id > 2000")).collect()
    assert len(got) > 100
    assert sorted(tuple(r) for r in got) == plain_negatives(rows, anchors)


def test_few_rows(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.1], 1, ""), (2, [0.8, 0.0], 2, ""), (3, [0.1, 0.0], 2, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = mining.hard_negatives(vectors, vectors).collect()
    assert sorted(tuple(r) for r in got) == plain_negatives(rows, {0, 1, 2, 3})
    assert mining.hard_negatives(vectors.limit(0), vectors).collect() == []
    assert mining.hard_negatives(vectors, vectors.limit(0)).collect() == []


def test_scores_beyond_exact_arithmetic_fail(spark):
    vectors = spark.createDataFrame([(i, [1e20], 1, "") for i in range(3)], SCHEMA)
    with pytest.raises(Exception, match="too long"):
        mining.hard_negatives(vectors, vectors).collect()

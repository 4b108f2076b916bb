"""Hard negatives against all scores, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sprintlens.llm import hard_negatives


def made_up_vectors():
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((6, 12))
    rows = [(i, (centres[i % 6] + 0.5 * rng.standard_normal(12)).tolist(), int(rng.integers(0, 4)) if i % 5 else i % 6) for i in range(500)]
    rows += [(500 + i, rows[i][1], rows[i][2]) for i in range(40)]  # copies: ties in score
    odd = [(900, None, 1), (910, [float("nan")] * 12, 1), (920, [None] * 12, 1), (930, [1.0] * 12, None), (None, [1.0] * 12, 1), (940, [], 1)]
    return rows + odd + [(1000, [1.0, 2.0], 1), (1010, [1.0, 3.0], 2), (1001, [1.5, 2.5], 1), (1020, [1e200, 1.0, 0.0], 1)]


def expected(rows):
    fit = {k: (tuple(int(np.floor(256 * x)) for x in v), lab) for k, v, lab in rows
           if k is not None and lab is not None and v and all(x is not None and np.isfinite(x) and abs(x) < 1e100 for x in v)}
    out = set()
    for a in (k for k in fit if k % 10 == 0):
        score = lambda k: sum(x * y for x, y in zip(fit[a][0], fit[k][0]))
        near = sorted((-score(k), k) for k in fit if k != a and len(fit[k][0]) == len(fit[a][0]))
        for p, positive in [x for x in near if fit[x[1]][1] == fit[a][1]][:5]:
            hard = [x for x in near if fit[x[1]][1] != fit[a][1] and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
            out |= {(a, positive, i, k, -p, -s) for i, (s, k) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize(("block", "anchors", "places"), [(8192, 2048, 16), (64, 16, 1)])
def test_hard_negatives_match_all_scores(spark, monkeypatch, block, anchors, places):
    for name, value in (("BLOCK", block), ("ANCHORS", anchors), ("FIRST_PLACES", places)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up_vectors()
    types = "vec_id long, embedding array<double>, label int, rank string"
    table = spark.createDataFrame([(*x, "clashing name") for x in rows + rows[:30]], types).repartition(3)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    want = expected(rows)
    assert len(want) > 300 and len(got) == len(want) and set(got) == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_lists_are_left_early():
    rng = np.random.default_rng(1)
    points = rng.integers(-50, 50, (3000, 4))
    points[17] = 400
    lists = hard_negatives.SortedLists(np.arange(3000), points)
    (ids, scores), = lists.search(np.array([1, 1, 1, 1]), np.array([-(2**63)]), np.array([2**63 - 1]), 1, np.zeros(3000, bool))
    assert ids.tolist() == [17] and scores.tolist() == [1600]

"""Hard negatives against a plain search of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from privlytics.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, part string"


def expected(rows):
    out = []
    kept = [r for r in rows if r[1] is not None and r[2] is not None and len(r[1]) == 6 and all(x is not None and np.isfinite(x) for x in r[1])]
    for a in kept:
        if a[0] % 10:
            continue
        scored = sorted((-int(np.dot(a[1], r[1])), r[0], r[2]) for r in kept if r[0] != a[0])
        for s, positive, _ in [x for x in scored if x[2] == a[2]][:5]:
            fits = [(n, i) for n, i, label in scored if label != a[2] and 30 * -s <= 100 * -n <= 90 * -s][:10]
            out += [(a[0], positive, k + 1, i, -s, -n) for k, (n, i) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("part", [8_000_000, 600])
def test_equal_to_a_search_of_all_pairs(spark, part):
    rng = np.random.default_rng(1)
    centres = rng.integers(-40, 40, (5, 6))
    rows = [(i, [float(x) for x in centres[i % 5] + rng.integers(-9, 9, 6)], int(rng.integers(0, 3)), "s", "p") for i in range(600)]
    same = [(1000 + i, rows[0][1], i % 3, "s", "p") for i in range(300)]  # one vector in a third of the table
    odd = [(2000, None, 1, "s", "p"), (2010, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "s", "p"), (2020, [float("nan")] * 6, 1, "s", "p"),
           (2030, [0.0] * 6, 1, "s", "p"), (2040, rows[1][1], None, "s", "p"), (2050, [1.0], 2, "s", "p"), (2060, [float("inf")] * 6, 1, "s", "p")]
    rows = rows + same + odd
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, part=part)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_few_rows(spark):
    anchors = F.col("vec_id") % 10 == 0
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), anchors).count() == 0
    lone = [(0, [1.0, 2.0], 1, "s", "p"), (1, [1.0, 1.0], 2, "s", "p")]
    assert mine_hard_negatives(spark.createDataFrame(lone, SCHEMA), anchors).count() == 0
    three = lone + [(2, [2.0, 2.0], 1, "s", "p")]
    assert [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(three, SCHEMA), anchors).collect()] == [(0, 2, 1, 1, 6.0, 3.0)]

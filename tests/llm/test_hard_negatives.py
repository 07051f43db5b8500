"""Hard negatives against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm.hard_negatives import hard_negatives, pack_planes, scores, subset_tables

SCHEMA = "vec_id long, embedding array<float>, label int, id string, planes int, rank int"
NAN, INF = float("nan"), float("inf")


def table_of(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


def mined(df, **options):
    rows = hard_negatives(df, anchor=F.col("vec_id") % 10 == 0, label=F.col("label"), **options).collect()
    return sorted(map(tuple, rows))


def brute(rows, count=5):
    sound = [r for r in rows if None not in (r[0], r[1], r[2]) and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max((len(r[1]) for r in sound), default=0)
    value = lambda v: [int(np.floor(256 * float(np.float32(x)))) for x in v] + [0] * (width - len(v))
    sound = [(i, value(v), label) for i, v, label in sound]
    out = []
    for anchor, vector, label in sound:
        if anchor % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, v, l in sound)
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:count]:
            near = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:count]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(near)]
    return sorted(out)


def test_scores_are_exact_inner_products():
    r = np.random.RandomState(3)
    for most, planes in ((1, 2), (200, 9), (2**22, 24)):
        a, b = r.randint(-most, most + 1, (7, 24)), r.randint(-most, most + 1, (2000, 24))
        assert (scores(pack_planes(b, planes), subset_tables(a, planes)) == b @ a.T).all()


def test_negatives_equal_brute_force(spark):
    r = np.random.RandomState(5)
    centres = r.randn(6, 12)
    rows = [(k, (centres[r.randint(6)] + 0.4 * r.randn(12)).tolist(), int(r.randint(3))) for k in range(1500)]
    rows += [(2000 + k, rows[20][1], k % 3) for k in range(90)]  # many equal scores
    rows += [
        (3000, None, 1), (3010, [NAN] * 12, 1), (3020, [1.0, INF], 1), (3030, [1.0, None], 2), (3040, [0.5] * 12, None),
        (None, [0.5] * 12, 1), (3050, [], 1), (3060, [0.25], 2), (3070, [-9.0] * 12, 7),
    ]
    assert mined(table_of(spark, rows).repartition(5)) == brute(rows)


def test_few_rows_and_an_empty_table(spark):
    rows = [(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2)]
    assert mined(table_of(spark, rows)) == [(0, 1, 1, 2, 65536, 256 * 230)]
    assert mined(table_of(spark, [])) == mined(table_of(spark, [(0, None, 1)])) == []


def test_components_too_large_for_exact_scores_are_refused(spark):
    with pytest.raises(ValueError, match="bits"):
        mined(table_of(spark, [(0, [1e9], 1)]))

"""Confusion counts, ratios, AUC and thresholds on small prediction tables."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from textsift.operators import evaluation as E

CASES = [
    ([(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4, (3, 1, 2, 4, 0.7, 0.75, 0.6)),
    ([(1, 0), (0, 0)], (0, 0, 1, 1, 0.5, None, 0.0)),
    ([(1, None), (None, 1), (1, 1)], (1, 0, 1, 0, 0.5, 1.0, 0.5)),
    ([], (0, 0, 0, 0, None, None, None)),
]


@pytest.mark.parametrize("rows,expected", CASES)
def test_confusion(spark, rows, expected):
    df = spark.createDataFrame([("m", l, p) for l, p in rows] or [("m", None, None)], "g string, label long, prediction long")
    if not rows:
        df = df.where(F.lit(False))
    out = E.confusion(df, []).collect()[0]
    got = (out.tp, out.fp, out.fn, out.tn, out.accuracy, out.precision, out.recall)
    assert got[:4] == expected[:4]
    for g, e in zip(got[4:], expected[4:]):
        assert (g is None and e is None) or g == pytest.approx(e)


def test_is_correct(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (1, None), (None, 1)], "label long, prediction long")
    got = [r[0] for r in df.select(E.is_correct(F.col("label"), F.col("prediction"))).collect()]
    assert got == [True, False, False, None]


def _brute_auc(rows):
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_matches_pair_count(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame([("m", l, s) for l, s in rows], "model string, label long, p_spam double")
    out = E.auc(df, partitions=7).collect()[0]
    assert out.auc == pytest.approx(_brute_auc(rows))
    assert out.n_pos == sum(1 for l, _ in rows if l == 1)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([("m", 1, 0.3), ("m", 1, 0.5)], "model string, label long, p_spam double")
    assert E.auc(df).collect()[0].auc is None


def test_recall_never_rises_with_threshold(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame(
        [("m", rnd.randint(0, 1), rnd.random()) for _ in range(200)], "model string, label long, p_spam double"
    )
    rows = sorted(E.by_threshold(df).collect(), key=lambda r: r.threshold)
    assert len(rows) == 9
    recalls = [r.recall for r in rows]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))


def test_calibration_top_bin(spark):
    df = spark.createDataFrame([("m", 1, 1.0), ("m", 0, 0.95), ("m", 0, 0.0)], "model string, label long, p_spam double")
    rows = {r.bin: r for r in E.calibration(df).collect()}
    assert rows[9].n == 2 and rows[9].n_spam == 1
    assert rows[0].n == 1

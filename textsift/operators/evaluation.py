"""Quality of predictions: confusion counts, ratios, ranking quality, calibration.

All metrics are aggregations; none collects predictions on the driver. Spam
(label 1) is the positive class. Rows without a label are skipped, and a NULL
prediction counts as the wrong class. A ratio is NULL when its denominator is 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsift.sources.storage import run_folder


def is_correct(label: Column, prediction: Column) -> Column:
    """NULL without a label; otherwise true exactly when the prediction equals it (NULL prediction: false)."""
    return F.when(label.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(label == prediction, F.lit(False))
    )


def confusion_counts(label: Column, prediction: Column, positive: int = 1) -> list[Column]:
    """tp, fp, fn, tn and n aggregates over rows with a label."""
    pos = label == positive
    neg = label != positive
    hit = F.coalesce(prediction == positive, F.lit(False))
    miss = F.coalesce(prediction != positive, F.lit(False))
    # A NULL prediction is the wrong class for either label.
    null_pred = prediction.isNull()
    tp = F.count_if(pos & hit)
    fp = F.count_if(neg & (hit | null_pred))
    fn = F.count_if(pos & (miss | null_pred))
    tn = F.count_if(neg & miss)
    return [
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        F.count_if(label.isNotNull()).alias("n"),
    ]


def ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(None).cast("double"))


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision and recall to a table with tp, fp, fn, tn."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.withColumn("accuracy", ratio(tp + tn, tp + fp + fn + tn)).withColumn(
        "precision", ratio(tp, tp + fp)
    ).withColumn("recall", ratio(tp, tp + fn))


def confusion(df: DataFrame, group_cols: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Confusion counts and ratios per group: group_cols, tp, fp, fn, tn, n, accuracy, precision, recall."""
    counts = df.groupBy(*group_cols).agg(*confusion_counts(F.col(label), F.col(prediction)))
    return with_ratios(counts)


RESAMPLES = 100_000
RESAMPLING_SEED = 42


def resampled_metrics(outcomes: list[tuple[int, int, int, int]], resamples: int = RESAMPLES) -> list[tuple]:
    """Metrics of two models with 95% bootstrap intervals: (model, metric, value, low, high).

    ``outcomes`` counts documents by (label, first prediction, second prediction, n). A
    Poisson bootstrap counts each document k times, k drawn with mean 1; the sum of n
    such draws is one draw with mean n. So it is enough to draw a number for each of the
    eight outcomes, whatever the number of documents. Models are 'dictionary', 'tfidf' and
    'difference', the first minus the second; both see the same resamples. Resamples in
    which a metric has no value are left out; without a value of its own it has no interval.
    """
    counts = np.array([o[3] for o in outcomes], np.int64).reshape(1, -1)
    drawn = np.random.default_rng(RESAMPLING_SEED).poisson(counts, (resamples, counts.shape[1]))
    counts = np.concatenate([counts, drawn])  # the documents as they are come first
    spam = np.array([o[0] == 1 for o in outcomes], bool)
    flagged = [np.array([o[side] == 1 for o in outcomes], bool) for side in (1, 2)]

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        total = counts[:, whole].sum(axis=1)
        return np.where(total > 0, counts[:, part & whole].sum(axis=1) / np.maximum(total, 1), np.nan)

    rows = []
    for metric in ("accuracy", "precision", "recall"):
        wholes = {"accuracy": [np.ones(len(spam), bool)] * 2, "precision": flagged, "recall": [spam] * 2}[metric]
        parts = [f == spam if metric == "accuracy" else f & spam for f in flagged]
        first, second = (share(p, w) for p, w in zip(parts, wholes, strict=True))
        for model, values in (("dictionary", first), ("tfidf", second), ("difference", first - second)):
            if np.isnan(values[0]):
                rows.append((model, metric, None, None, None))
                continue
            low, high = np.nanquantile(values[1:], [0.025, 0.975])
            rows.append((model, metric, float(values[0]), float(low), float(high)))
    return rows


METRIC_COLUMNS = ["n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall"]


def auc(scored: DataFrame, group_col: str = "model", label: str = "label", score: str = "p_spam",
        partitions: int = 64) -> DataFrame:
    """Area under the ROC curve per group: group, n_pos, n_neg, auc.

    AUC is the share of (positive, negative) pairs in which the positive has the
    higher score, ties counting one half. No pairs are formed: scores are
    counted per distinct value, range-partitioned by score, and each value
    learns how many negatives rank below it from a running sum inside its
    partition plus the totals of the partitions before it (a table with one row
    per partition, so its broadcast is bounded by ``partitions``).
    """
    per_value = scored.where(F.col(label).isNotNull()).groupBy(group_col, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    ranged = per_value.repartitionByRange(partitions, group_col, score).withColumn("_part", F.spark_partition_id())
    # Written once: range bounds come from a sample, and another run could draw others.
    folder = run_folder(scored.sparkSession, "auc")
    ranged.write.parquet(folder)
    ranged = scored.sparkSession.read.schema(ranged.schema).parquet(folder)
    part_totals = ranged.groupBy(group_col, "_part").agg(F.sum("neg").alias("_part_neg"))
    before = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.withColumn("_neg_before_part", F.coalesce(F.sum("_part_neg").over(before), F.lit(0)))
    inside = Window.partitionBy(group_col, "_part").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    with_below = ranged.withColumn("_neg_below_in_part", F.coalesce(F.sum("neg").over(inside), F.lit(0))).join(
        F.broadcast(offsets.select(group_col, "_part", "_neg_before_part")), [group_col, "_part"]
    )
    wins = F.col("pos") * (F.col("_neg_before_part") + F.col("_neg_below_in_part") + F.col("neg") * 0.5)
    totals = with_below.groupBy(group_col).agg(
        F.sum("pos").cast("long").alias("n_pos"), F.sum("neg").cast("long").alias("n_neg"), F.sum(wins).alias("_wins")
    )
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return totals.select(group_col, "n_pos", "n_neg", ratio(F.col("_wins"), pairs).alias("auc"))


THRESHOLDS = [round(0.1 * i, 1) for i in range(1, 10)]


def by_threshold(scored: DataFrame, group_col: str = "model", thresholds: list[float] | None = None) -> DataFrame:
    """Confusion counts, precision and recall per group and spam-probability threshold (flag when p >= t)."""
    thresholds = thresholds or THRESHOLDS
    rows = scored.select(
        group_col, "label", "p_spam", F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("threshold")
    ).withColumn("prediction", F.when(F.col("p_spam") >= F.col("threshold"), 1).otherwise(0))
    counts = rows.groupBy(group_col, "threshold").agg(*confusion_counts(F.col("label"), F.col("prediction")))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        group_col,
        F.col("threshold").cast("double"),
        F.col("tp").cast("long"),
        F.col("fp").cast("long"),
        F.col("fn").cast("long"),
        F.col("tn").cast("long"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
    )


def calibration(scored: DataFrame, group_col: str = "model", bins: int = 10) -> DataFrame:
    """Per group and probability bin floor(bins * p) (1.0 in the top bin): n, n_spam, mean_p_spam."""
    b = F.least(F.floor(F.col("p_spam") * bins), F.lit(bins - 1)).cast("int")
    return scored.withColumn("bin", b).groupBy(group_col, "bin").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("label") == 1).alias("n_spam"),
        F.avg("p_spam").alias("mean_p_spam"),
    )

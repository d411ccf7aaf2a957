"""Quality of the earlier filters' verdicts against the decided labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators import evaluation as E
from textsift.operators import labels as L
from textsift.plans.common import tables


def latest_verdicts(filter_verdicts: DataFrame) -> DataFrame:
    """One verdict per (msg_id, filter_name): the latest check, ties to the greatest verdict_id.

    ``max_by`` is a partial aggregation, so rechecks collapse on the mappers.
    """
    return filter_verdicts.groupBy("msg_id", "filter_name").agg(
        F.max_by("verdict", F.struct("checked_at", "verdict_id")).alias("prediction")
    )


def verdicts_with_labels(spark: SparkSession, root: str) -> DataFrame:
    """msg_id, filter_name, label (NULL when none), prediction."""
    t = tables(spark, root)
    decided = L.decided_labels(t.mail_labels, t.categories).select("msg_id", "label")
    return latest_verdicts(t.filter_verdicts).join(decided, "msg_id", "left")


def mark_correct(spark: SparkSession, root: str) -> DataFrame:
    """Whether each filter's latest verdict equals the message's label: msg_id, filter_name, label, prediction, is_correct."""
    v = verdicts_with_labels(spark, root)
    return v.select(
        "msg_id", "filter_name", "label", "prediction", E.is_correct(F.col("label"), F.col("prediction")).alias("is_correct")
    )


def filter_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and ratios per filter over messages with a label."""
    v = verdicts_with_labels(spark, root)
    counts = v.groupBy("filter_name").agg(*E.confusion_counts(F.col("label"), F.col("prediction")))
    return E.with_ratios(counts)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """tp, fp, fn, tn and n per filter (a NULL verdict is the wrong class)."""
    c = filter_confusion(spark, root)
    return c.select("filter_name", *[F.col(x).cast("long") for x in ("tp", "fp", "fn", "tn", "n")])


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of correct verdicts per filter."""
    return filter_confusion(spark, root).select("filter_name", "accuracy")


def precision(spark: SparkSession, root: str) -> DataFrame:
    """Share of a filter's spam verdicts that are spam."""
    return filter_confusion(spark, root).select("filter_name", "precision")


def recall(spark: SparkSession, root: str) -> DataFrame:
    """Share of spam each filter flags."""
    return filter_confusion(spark, root).select("filter_name", "recall")

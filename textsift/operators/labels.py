"""Resolve raw label records into one numeric label per message.

A record is valid when its category, trimmed of white space and lower-cased,
names a row of the category table. Per message the valid records with the
greatest ``labeled_at`` decide; if they disagree the message gets no label.
Identical repeated records count once.

Everything is one partial aggregation keyed by ``msg_id`` (records of one
message are few), plus a join with the small category table, which Spark
broadcasts because its file statistics put it under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def category_key(col):
    """Category text trimmed of white space and lower-cased, for matching the category table."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def classify_records(mail_labels: DataFrame, categories: DataFrame, repeats: bool = False) -> DataFrame:
    """Distinct label records (all with ``repeats``) with the matched ``label`` and ``category_name`` (NULL when invalid)."""
    cats = categories.select(F.col("category").alias("category_name"), F.col("label"))
    records = mail_labels if repeats else mail_labels.dropDuplicates()
    return records.join(cats, category_key(records["category"]) == cats["category_name"], "left")


def resolve_labels(mail_labels: DataFrame, categories: DataFrame, mail_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decided labels and quarantined records.

    Returns ``(labels, quarantine)``. ``labels``: one row per msg_id present in
    ``mail_files`` with a decided label: msg_id, label, category, labeled_at,
    n_records (distinct valid records). ``quarantine``: records with a NULL,
    blank or unknown category (reason 'invalid_category') or whose msg_id has no
    file (reason 'orphan'), once each.
    """
    records = classify_records(mail_labels, categories)
    known = mail_files.select("msg_id").distinct()
    present = records.join(known.withColumn("_known", F.lit(True)), "msg_id", "left")
    valid = present.where(F.col("label").isNotNull() & F.col("_known").isNotNull())
    labels = decide(valid)
    quarantine = present.where(F.col("label").isNull() | F.col("_known").isNull()).select(
        "msg_id",
        "category",
        "labeled_at",
        "labeler",
        F.when(F.col("label").isNull(), F.lit("invalid_category")).otherwise(F.lit("orphan")).alias("reason"),
    )
    return labels, quarantine


def decide(valid: DataFrame) -> DataFrame:
    """Per msg_id, the label of the latest valid records; no row when they disagree."""
    latest_hi = F.max(F.struct("labeled_at", "label", "category_name"))
    latest_lo = F.max(F.struct(F.col("labeled_at"), (-F.col("label")).alias("neg_label")))
    agg = valid.groupBy("msg_id").agg(
        latest_hi.alias("hi"),
        latest_lo.alias("lo"),
        F.count("*").alias("n_records"),
    )
    return agg.where(F.col("hi.label") == -F.col("lo.neg_label")).select(
        "msg_id",
        F.col("hi.label").alias("label"),
        F.col("hi.category_name").alias("category"),
        F.col("hi.labeled_at").alias("labeled_at"),
        F.col("n_records").cast("long"),
    )


def decided_labels(mail_labels: DataFrame, categories: DataFrame, mail_files: DataFrame | None = None) -> DataFrame:
    """Decided label per msg_id (msg_id, label, category, labeled_at, n_records).

    With ``mail_files`` given, only messages that have a file are kept.
    """
    if mail_files is not None:
        return resolve_labels(mail_labels, categories, mail_files)[0]
    records = classify_records(mail_labels, categories)
    return decide(records.where(F.col("label").isNotNull()))


def label_conflicts(mail_labels: DataFrame, categories: DataFrame, mail_files: DataFrame) -> DataFrame:
    """Messages whose valid records carry both labels: msg_id, n_spam, n_ham, decided_label."""
    records = classify_records(mail_labels, categories).where(F.col("label").isNotNull())
    records = records.join(mail_files.select("msg_id").distinct(), "msg_id", "left_semi")
    latest_hi = F.max(F.struct("labeled_at", "label"))
    latest_lo = F.max(F.struct(F.col("labeled_at"), (-F.col("label")).alias("neg_label")))
    agg = records.groupBy("msg_id").agg(
        F.count_if(F.col("label") == 1).alias("n_spam"),
        F.count_if(F.col("label") == 0).alias("n_ham"),
        latest_hi.alias("hi"),
        latest_lo.alias("lo"),
    )
    return agg.where((F.col("n_spam") > 0) & (F.col("n_ham") > 0)).select(
        "msg_id",
        F.col("n_spam").cast("long"),
        F.col("n_ham").cast("long"),
        F.when(F.col("hi.label") == -F.col("lo.neg_label"), F.col("hi.label")).alias("decided_label"),
    )

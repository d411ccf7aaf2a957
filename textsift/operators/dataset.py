"""Labeled examples: training and test folds of mail, and labeled text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.functions import text as T
from textsift.functions.hashing import fold_bucket
from textsift.operators import labels as L
from textsift.operators import mail as M

SPLIT_SEED = 42
TRAIN_PCT = 70


def with_fold(df: DataFrame, key: str = "msg_id", train_pct: int = TRAIN_PCT, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``bucket`` (stable hash of the key, 0-99) and ``fold`` ('train' below train_pct, else 'test')."""
    return df.withColumn("bucket", fold_bucket(key, seed)).withColumn(
        "fold", F.when(F.col("bucket") < train_pct, F.lit("train")).otherwise(F.lit("test"))
    )


def train_test_split(mail_files: DataFrame, train_pct: int = TRAIN_PCT, seed: int = SPLIT_SEED) -> DataFrame:
    """Fold of every distinct TRAIN-split message: msg_id, bucket, fold."""
    ids = mail_files.where(F.col("split") == "TRAIN").select("msg_id").distinct()
    return with_fold(ids, "msg_id", train_pct, seed).select("msg_id", "bucket", "fold")


def labeled_texts(
    mail_files: DataFrame,
    mail_labels: DataFrame,
    categories: DataFrame,
    view: str = "subject",
) -> DataFrame:
    """Labeled TRAIN messages with their normalized text and fold.

    ``view`` picks the text: 'subject' (the raw Subject value) or 'text'
    (subject, one space, first body part). Columns: msg_id, label, category,
    bucket, fold, text.
    """
    train_files = mail_files.where(F.col("split") == "TRAIN")
    if view == "subject":
        raw = M.subjects(train_files).select("msg_id", F.col("subject").alias("raw"))
    elif view == "text":
        raw = M.combined_text(train_files).select("msg_id", F.col("text").alias("raw"))
    else:
        raise ValueError(f"unknown view {view!r}")
    decided = L.decided_labels(mail_labels, categories).select("msg_id", "label", "category")
    examples = raw.join(decided, "msg_id", "inner")
    return with_fold(examples).select(
        "msg_id", "label", "category", "bucket", "fold", T.normalize(F.col("raw")).alias("text")
    )


def prepare_training_set(mail_files: DataFrame, mail_labels: DataFrame, categories: DataFrame) -> DataFrame:
    """Labeled, normalized subject examples of TRAIN mail with their folds.

    Columns: msg_id, label, category, fold, text. Empty texts stay.
    """
    return labeled_texts(mail_files, mail_labels, categories).select("msg_id", "label", "category", "fold", "text")


def filter_by_class(examples: DataFrame, category: str = "spam") -> DataFrame:
    """Examples of one class: msg_id, fold, text."""
    return examples.where(F.col("category") == category).select("msg_id", "fold", "text")


def parse_labeled_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Split 'category, text' lines once at the first ', ' without CSV rules.

    One trailing CR is dropped first. A line without the separator gives the
    whole line as category and NULL text. Adds ``category`` and ``text``.
    """
    v = F.col(value)
    v = F.when(v.endswith("\r"), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v)
    pos = F.instr(v, ", ")
    return lines.withColumn("_v", v).select(
        "*",
        F.when(pos > 0, F.col("_v").substr(F.lit(1), pos - 1)).otherwise(F.col("_v")).alias("category"),
        F.when(pos > 0, F.substr(F.col("_v"), pos + 2)).otherwise(F.lit(None).cast("string")).alias("text"),
    ).drop("_v")


def read_labeled_lines(class_lines: DataFrame) -> DataFrame:
    """Labeled lines with their fold folder: line_id, fold, category, text."""
    parsed = parse_labeled_lines(class_lines)
    return parsed.select(
        "line_id",
        F.substring_index(F.col("file"), "/", 1).alias("fold"),
        "category",
        "text",
    )


def attach_labels(class_lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Labeled lines joined to the category table: line_id, fold, category, label, positive, text.

    Lines whose trimmed, lower-cased category names no category, or whose text
    is NULL, are dropped.
    """
    cats = categories.select(F.col("category").alias("category_name"), "label", "positive")
    lines = read_labeled_lines(class_lines).where(F.col("text").isNotNull())
    joined = lines.join(cats, L.category_key(lines["category"]) == cats["category_name"], "inner")
    return joined.select(
        "line_id", "fold", F.col("category_name").alias("category"), "label", "positive", "text"
    )

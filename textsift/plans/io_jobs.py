"""Jobs that store examples and views in their file layouts and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsift.operators import dataset as D
from textsift.operators import mail as M
from textsift.plans.common import examples, tables
from textsift.sources import corpus as C
from textsift.sources import lines as LN
from textsift.sources.storage import run_folder


def read_labeled_lines(spark: SparkSession, root: str) -> DataFrame:
    """Labeled text lines split into class name and text: line_id, fold, category, text."""
    return D.read_labeled_lines(tables(spark, root).class_lines)


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labeled lines with the class name and number of the category table."""
    t = tables(spark, root)
    return D.attach_labels(t.class_lines, t.categories)


def write_labeled_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Training examples written as 'category, text' lines per fold and read back: fold, value."""
    folder = folder or run_folder(spark, "write_labeled_lines")
    ex = examples(spark, root)
    LN.write_labeled_lines(ex, f"{folder}/lines", partition_by="fold")
    return spark.read.text(f"{folder}/lines").select("fold", "value")


def write_class_text(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Training examples written as bare text per class and read back: category, text."""
    folder = folder or run_folder(spark, "write_class_text")
    ex = examples(spark, root)
    LN.write_class_text(ex, f"{folder}/classes", partition_by="category")
    return LN.read_class_text(spark, f"{folder}/classes").select("category", "text")


def write_corpus(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Extracted views stored partitioned by split and read back unchanged."""
    folder = folder or run_folder(spark, "write_corpus")
    views = M.mail_views(tables(spark, root).mail_files)
    C.write_corpus(views, f"{folder}/corpus")
    return C.read_corpus(spark, f"{folder}/corpus")

"""Text-file layouts of examples: 'category, text' lines and one folder per class.

Lines are plain text, not CSV: a text may hold commas and quotes and is written
as is. Line breaks inside a text become spaces so each example is one line.
Folders are written with ``partitionBy`` so a reader can prune to one fold or
class by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators.dataset import parse_labeled_lines

SEPARATOR = ", "


def one_line(text) -> F.Column:
    """Text with every CR and LF turned into a space (NULL as '')."""
    return F.translate(F.coalesce(text, F.lit("")), "\r\n", "  ")


def labeled_line(category, text) -> F.Column:
    """'category, text' with line breaks in the text turned into spaces."""
    return F.concat(category, F.lit(SEPARATOR), one_line(text))


def write_labeled_lines(df: DataFrame, path: str, partition_by: str | list[str] = "fold") -> None:
    """Write one 'category, text' line per row, in folders per ``partition_by`` value(s)."""
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    out = df.select(*parts, labeled_line(F.col("category"), F.col("text")).alias("value"))
    out.write.mode("overwrite").partitionBy(*parts).text(path)


def read_labeled_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read labeled-line folders back: the partition columns, value, category and text."""
    return parse_labeled_lines(spark.read.text(path))


def write_class_text(df: DataFrame, path: str, partition_by: str | list[str] = "category") -> None:
    """Write the bare text of each row as one line in a folder per class (and any further partitions)."""
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    out = df.select(*parts, one_line(F.col("text")).alias("value"))
    out.write.mode("overwrite").partitionBy(*parts).text(path)


def read_class_text(spark: SparkSession, path: str) -> DataFrame:
    """Read per-class text folders back: category (from the folder) and text."""
    return spark.read.text(path).withColumnRenamed("value", "text")

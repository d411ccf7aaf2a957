"""Input tables of the spam pipeline, read with declared schemas.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Declaring the
schema avoids inference, fixes the types jobs rely on, and lets Catalyst prune
columns and push filters into the scan (``content`` is only read by jobs that
look inside messages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIL_FILES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("envelope_from", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MAIL_LABELS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
        T.StructField("labeler", T.StringType()),
    ]
)

FILTER_VERDICTS = T.StructType(
    [
        T.StructField("verdict_id", T.LongType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("filter_name", T.StringType()),
        T.StructField("verdict", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("checked_at", T.TimestampType()),
    ]
)

CLASS_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("subject", T.StringType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("label", T.LongType()),
        T.StructField("positive", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]
)

DELIVERY_LOG = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("sender", T.StringType()),
        T.StructField("recipients", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ]
)

FILTER_RELEASES = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("filter_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("released_at", T.TimestampType()),
    ]
)

HAN_SUBJECTS = T.StructType([T.StructField("subject_id", T.LongType()), T.StructField("subject", T.StringType())])

SCHEMAS = {
    "mail_files": MAIL_FILES,
    "mail_labels": MAIL_LABELS,
    "filter_verdicts": FILTER_VERDICTS,
    "class_lines": CLASS_LINES,
    "score_requests": SCORE_REQUESTS,
    "categories": CATEGORIES,
    "delivery_log": DELIVERY_LOG,
    "filter_releases": FILTER_RELEASES,
    "han_subjects": HAN_SUBJECTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

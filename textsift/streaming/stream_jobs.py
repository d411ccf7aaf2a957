"""Streaming jobs over the input tables, each run until the available rows are consumed.

The input folder itself is the stream source (the table's Parquet file matches
the glob), so a run over the tables is one or a few micro-batches; a folder
that keeps receiving files makes it a live stream. Models are trained on the
'train' fold and saved first, then loaded once by the streaming query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsift.plans.common import tables, train_models
from textsift.sources.storage import run_folder
from textsift.streaming import jobs as S


def classify_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score submitted subjects as they arrive with the saved TF-IDF model, each request once."""
    run = train_models(spark, root, "classify_stream")
    return S.run_classify_stream(spark, root, f"{run.folder}/models/tfidf", f"{run.folder}/stream")


def upsert_request_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Merge each scored batch of requests into a verdict table keyed by request_id."""
    run = train_models(spark, root, "upsert_request_verdicts")
    return S.run_request_upsert(spark, root, f"{run.folder}/models/dictionary", f"{run.folder}/stream")


def stream_verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running daily counts of scored requests and spam verdicts per client."""
    run = train_models(spark, root, "stream_verdict_counts")
    return S.run_verdict_counts(spark, root, f"{run.folder}/models/tfidf", f"{run.folder}/stream")


def ingest_mail_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ingest mail files as they land in the spool, each usable message once."""
    return S.run_ingest_stream(spark, root, run_folder(spark, "ingest_mail_stream"))


def classify_mail_stream(spark: SparkSession, root: str) -> DataFrame:
    """Classify new unlabeled mail as it lands, with both saved models, once per message."""
    run = train_models(spark, root, "classify_mail_stream")
    dirs = {m: f"{run.folder}/models/{m}" for m in ("dictionary", "tfidf")}
    return S.run_classify_mail_stream(spark, root, dirs, f"{run.folder}/stream")


def stream_label_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Keep the label table current as label records arrive, merging relabels by time."""
    t = tables(spark, root)
    work = run_folder(spark, "stream_label_upsert")
    return S.run_label_upsert(spark, root, t.categories, t.mail_files, work)


def sender_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Senders that suddenly send many messages, noticed while deliveries are still coming in."""
    return S.run_sender_bursts(spark, root, run_folder(spark, "sender_bursts"))

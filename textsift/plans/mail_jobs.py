"""Jobs over the raw mail: ingest, views, decoding, cleanup, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions import mime
from textsift.functions.calendar import utc_floor
from textsift.functions import text as TX
from textsift.functions.hashing import term_bucket
from textsift.operators import labels as L
from textsift.operators import mail as M
from textsift.plans.common import materialize, tables
from textsift.sources.storage import run_folder

SPAM_TAG = "[spam]"


def write_ingested(messages: DataFrame, quarantine: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the message table (partitioned by split) and the quarantine; overwriting makes reruns idempotent."""
    spark = messages.sparkSession
    messages.write.mode("overwrite").partitionBy("split").parquet(f"{folder}/messages")
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    read_back = spark.read.parquet(f"{folder}/messages").select(*M.MESSAGE_COLUMNS)
    return read_back, spark.read.parquet(f"{folder}/quarantine")


def ingest_mail_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Clean message table: one row per distinct usable msg_id; empty and headerless files quarantined."""
    folder = folder or run_folder(spark, "ingest_mail_files")
    messages, quarantine = M.ingest_mail_files(tables(spark, root).mail_files)
    return write_ingested(messages, quarantine, folder)[0]


def extract_mail_views(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Subject, body and combined text per message, stored partitioned by split."""
    folder = folder or run_folder(spark, "extract_mail_views")
    views = M.mail_views(tables(spark, root).mail_files)
    views.write.mode("overwrite").partitionBy("split").parquet(f"{folder}/views")
    return spark.read.parquet(f"{folder}/views").select("msg_id", "split", "subject", "body", "text")


def extract_subject(spark: SparkSession, root: str) -> DataFrame:
    """Raw Subject value per message, continuation lines kept: msg_id, subject."""
    return M.subjects(tables(spark, root).mail_files).select("msg_id", "subject")


def extract_subject_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Readable subject per message: unfolded, encoded words decoded: msg_id, subject."""
    return M.subjects(tables(spark, root).mail_files, decode=True).select("msg_id", "subject")


def extract_body(spark: SparkSession, root: str) -> DataFrame:
    """Body as written per message (first part of a multipart): msg_id, body."""
    return M.bodies(tables(spark, root).mail_files).select("msg_id", "body")


def extract_body_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Readable body text per message: first text leaf with encodings undone: msg_id, body."""
    return M.bodies(tables(spark, root).mail_files, decode=True).select("msg_id", "body")


def combine_subject_body(spark: SparkSession, root: str, sep: str = " ") -> DataFrame:
    """Subject and body joined by ``sep`` per message: msg_id, text."""
    return M.combined_text(tables(spark, root).mail_files, sep)


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Body text with markup removed, for messages that have a body: msg_id, text."""
    b = M.bodies(tables(spark, root).mail_files).where(F.col("body").isNotNull())
    return b.select("msg_id", TX.html_to_text("body").alias("text"))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Clean one-line lower-case subject per message, none dropped: msg_id, text."""
    s = M.subjects(tables(spark, root).mail_files)
    return s.select("msg_id", TX.normalize("subject").alias("text"))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Ordered subject terms per message: msg_id, tokens."""
    s = M.subjects(tables(spark, root).mail_files)
    return s.select("msg_id", TX.tokenize("subject").alias("tokens"))


def tokenize_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Subject terms joined by single spaces: msg_id, token_text."""
    s = M.subjects(tables(spark, root).mail_files)
    return s.select("msg_id", TX.tokens_to_text(TX.tokenize("subject")).alias("token_text"))


def malformed_mail(spark: SparkSession, root: str) -> DataFrame:
    """Structural defects extraction tolerates, one row per message and defect: msg_id, split, defect."""
    return M.malformed(tables(spark, root).mail_files)


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Groups of distinct messages with byte-identical content."""
    return M.duplicate_groups(tables(spark, root).mail_files)


def hash_collisions(spark: SparkSession, root: str, num_features: int = 500_000) -> DataFrame:
    """Buckets that two or more distinct subject terms share at the model width: bucket, n_terms, terms."""
    s = M.subjects(tables(spark, root).mail_files)
    terms = s.select(F.explode(TX.tokenize(TX.normalize("subject"))).alias("term")).distinct()
    grouped = terms.withColumn("bucket", term_bucket("term", num_features)).groupBy("bucket").agg(
        F.count("*").alias("n_terms"), F.array_sort(F.collect_list("term")).alias("terms")
    )
    return grouped.where(F.col("n_terms") >= 2).select("bucket", F.col("n_terms").cast("long"), "terms")


def vocabulary_size_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms of subjects and bodies per split (HyperLogLog++, ~1% error): split, n_terms_estimate."""
    views = M.mail_views(tables(spark, root).mail_files)
    terms = views.select(
        "split",
        F.explode(F.concat(TX.tokenize("subject"), TX.tokenize("body"))).alias("term"),
    )
    return terms.groupBy("split").agg(F.approx_count_distinct("term", rsd).cast("long").alias("n_terms_estimate"))


def _labeled_messages(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Distinct messages with their decided label (NULL when none)."""
    t = tables(spark, root)
    msgs = t.mail_files.select(*columns).dropDuplicates(["msg_id"])
    decided = L.decided_labels(t.mail_labels, t.categories).select("msg_id", "label")
    return msgs.join(decided, "msg_id", "left")


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per split: files, distinct messages, empty messages, bytes, labeled and spam messages.

    One pass over the listing: repeated listings collapse per msg_id (keeping
    their number for the file count) before the label join.
    """
    t = tables(spark, root)
    msgs = t.mail_files.groupBy("msg_id").agg(
        F.first("split").alias("split"), F.first("length").alias("length"), F.count("*").alias("copies")
    )
    decided = L.decided_labels(t.mail_labels, t.categories).select("msg_id", "label")
    per_split = msgs.join(decided, "msg_id", "left").groupBy("split").agg(
        F.sum("copies").alias("n_files"),
        F.count("*").alias("n_messages"),
        F.count_if(F.col("length") == 0).alias("n_empty"),
        F.sum("length").alias("total_bytes"),
        F.count_if(F.col("label").isNotNull()).alias("n_labeled"),
        F.count_if(F.col("label") == 1).alias("n_spam"),
    )
    return per_split.select(
        "split", *[F.col(c).cast("long") for c in ("n_files", "n_messages", "n_empty", "total_bytes", "n_labeled", "n_spam")]
    )


def sender_spam_rate(spark: SparkSession, root: str) -> DataFrame:
    """Message volume and labeled spam share per envelope sender.

    One bulk sender may hold a large share of all mail; the grouping is a
    partial aggregation, so its messages are pre-counted on every mapper.
    """
    msgs = _labeled_messages(spark, root, ["msg_id", "envelope_from"]).where(F.col("envelope_from").isNotNull())
    agg = msgs.groupBy("envelope_from").agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("label").isNotNull()).alias("n_labeled"),
        F.count_if(F.col("label") == 1).alias("n_spam"),
    )
    return agg.select(
        "envelope_from",
        F.col("n_messages").cast("long"),
        F.col("n_labeled").cast("long"),
        F.col("n_spam").cast("long"),
        F.when(F.col("n_labeled") > 0, F.col("n_spam") / F.col("n_labeled")).alias("spam_share"),
    )


def class_balance_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Labeled spam share per UTC month of receipt: receive_month, n_labeled, n_spam, spam_share."""
    msgs = _labeled_messages(spark, root, ["msg_id", "received_at"]).where(
        F.col("received_at").isNotNull() & F.col("label").isNotNull()
    )
    agg = msgs.groupBy(utc_floor("received_at", "month").alias("receive_month")).agg(
        F.count("*").alias("n_labeled"), F.count_if(F.col("label") == 1).alias("n_spam")
    )
    return agg.select(
        "receive_month",
        F.col("n_labeled").cast("long"),
        F.col("n_spam").cast("long"),
        (F.col("n_spam") / F.col("n_labeled")).alias("spam_share"),
    )


def leak_marker_audit(spark: SparkSession, root: str) -> DataFrame:
    """TRAIN messages carrying an earlier filter's mark, per label (NULL for unlabeled).

    Marks: '[spam]' in the subject (any case) and an ``X-Spam-Flag: YES``
    header line (any case, blanks ignored).
    """
    t = tables(spark, root)
    files = t.mail_files.where(F.col("split") == "TRAIN").select("msg_id", "content")
    parts = mime.with_parts(files)
    marks = parts.select(
        "msg_id",
        F.coalesce(F.instr(F.lower(mime.subject("_headers")), SPAM_TAG) > 0, F.lit(False)).alias("tag"),
        mime.has_header_flag("_headers", "x-spam-flag", "yes").alias("flag"),
    ).dropDuplicates(["msg_id"])
    decided = L.decided_labels(t.mail_labels, t.categories).select("msg_id", "label")
    labeled = marks.join(decided, "msg_id", "left")
    agg = labeled.groupBy("label").agg(
        F.count("*").alias("n_messages"),
        F.count_if("tag").alias("n_subject_tag"),
        F.count_if("flag").alias("n_header_flag"),
        F.count_if(F.col("tag") | F.col("flag")).alias("n_either"),
    )
    return agg.select("label", *[F.col(c).cast("long") for c in ("n_messages", "n_subject_tag", "n_header_flag", "n_either")])


def load_labels(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Decided numeric label per message, with invalid and orphan records quarantined.

    The classified records are written once; the quarantine and the label
    table are both read from them.
    """
    folder = folder or run_folder(spark, "load_labels")
    t = tables(spark, root)
    known = t.mail_files.select("msg_id").distinct().withColumn("_known", F.lit(True))
    records = materialize(
        L.classify_records(t.mail_labels, t.categories).join(known, "msg_id", "left"), f"{folder}/records"
    )
    is_valid = F.col("label").isNotNull() & F.col("_known").isNotNull()
    records.where(~is_valid).select(
        "msg_id", "category", "labeled_at", "labeler",
        F.when(F.col("label").isNull(), F.lit("invalid_category")).otherwise(F.lit("orphan")).alias("reason"),
    ).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return materialize(L.decide(records.where(is_valid)), f"{folder}/labels")


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose valid label records disagree: msg_id, n_spam, n_ham, decided_label."""
    t = tables(spark, root)
    return L.label_conflicts(t.mail_labels, t.categories, t.mail_files)


def discover_han_words(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Multi-character words of Chinese subjects: word, occurrences, cohesion, freedom.

    They are written to ``<folder>/dictionary``, which ``tokenize_with_segmenter`` takes.
    """
    from textsift.operators import segmenter

    words = segmenter.discover_words(tables(spark, root).han_subjects.select(F.col("subject").alias("text")))
    return materialize(words, f"{folder or run_folder(spark, 'discover_han_words')}/dictionary")


def tokenize_with_segmenter(spark: SparkSession, root: str, min_docs: int = 3, dictionary: str | None = None) -> DataFrame:
    """Subject terms with Han runs cut into multi-character words: msg_id, tokens.

    Subjects are decoded first (Han text usually travels inside encoded
    words), then segmented with the words of the folder ``dictionary``, or
    without one with words learned from the same subjects.
    """
    from textsift.operators import segmenter

    s = M.subjects(tables(spark, root).mail_files, decode=True).select("msg_id", F.col("subject").alias("text"))
    words = spark.read.parquet(dictionary) if dictionary else segmenter.learn_words(s, min_docs=min_docs)
    return segmenter.segment(s, words)


def sender_domain_spam_rate(spark: SparkSession, root: str) -> DataFrame:
    """Message volume and labeled spam share per sender domain (lower-cased part after the last '@').

    Bulk senders rotate the local part of their address, so the domain shows
    a campaign that per-address counts split up. Messages without a sender
    or a domain are left out.
    """
    msgs = _labeled_messages(spark, root, ["msg_id", "envelope_from"])
    domain = F.lower(F.substring_index(F.col("envelope_from"), "@", -1))
    with_domain = msgs.where(F.col("envelope_from").contains("@")).withColumn("sender_domain", domain)
    agg = with_domain.where(F.col("sender_domain") != "").groupBy("sender_domain").agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("label").isNotNull()).alias("n_labeled"),
        F.count_if(F.col("label") == 1).alias("n_spam"),
    )
    return agg.select(
        "sender_domain",
        F.col("n_messages").cast("long"),
        F.col("n_labeled").cast("long"),
        F.col("n_spam").cast("long"),
        F.when(F.col("n_labeled") > 0, F.col("n_spam") / F.col("n_labeled")).alias("spam_share"),
    )


def subject_campaigns(spark: SparkSession, root: str, min_messages: int = 2) -> DataFrame:
    """Subject templates shared by several messages: campaigns that vary only their numbers.

    A template is the normalized subject with every run of digits replaced by
    '#', so 'Win 500 now' and 'WIN 750, now!' share 'win # now'. Messages are
    grouped by template in two partial aggregations (template and subject,
    then template), so a campaign holding a third of all mail is pre-counted
    on every mapper. Templates of empty subjects are left out. Columns:
    template, n_messages, n_subjects (distinct normalized subjects),
    n_labeled, n_spam, spam_share, n_test.
    """
    subjects = M.subjects(tables(spark, root).mail_files).select(
        "msg_id", "split", TX.normalize("subject").alias("normalized")
    )
    t = tables(spark, root)
    decided = L.decided_labels(t.mail_labels, t.categories).select("msg_id", "label")
    msgs = subjects.where(F.col("normalized") != "").join(decided, "msg_id", "left").withColumn(
        "template", F.regexp_replace("normalized", r"[0-9]+", "#")
    )
    per_subject = msgs.groupBy("template", "normalized").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("label").isNotNull()).alias("labeled"),
        F.count_if(F.col("label") == 1).alias("spam"),
        F.count_if(F.col("split") == "TEST").alias("test"),
    )
    per_template = per_subject.groupBy("template").agg(
        F.sum("n").cast("long").alias("n_messages"),
        F.count("*").cast("long").alias("n_subjects"),
        F.sum("labeled").cast("long").alias("n_labeled"),
        F.sum("spam").cast("long").alias("n_spam"),
        F.sum("test").cast("long").alias("n_test"),
    )
    return per_template.where(F.col("n_messages") >= min_messages).select(
        "template", "n_messages", "n_subjects", "n_labeled", "n_spam",
        F.when(F.col("n_labeled") > 0, F.col("n_spam") / F.col("n_labeled")).alias("spam_share"),
        "n_test",
    )

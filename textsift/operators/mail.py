"""Message-level jobs over the raw mail listing.

The listing may hold a file more than once (identical rows with one msg_id).
Jobs that only need a view of a message extract it where the bytes are read
and de-duplicate the small view afterwards, so raw content crosses the network
only in jobs that must output it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.functions import mime

MESSAGE_COLUMNS = ["msg_id", "split", "path", "envelope_from", "received_at", "length", "content"]


def quarantine_reason(length: Column, content: Column) -> Column:
    """'empty' for a zero-length file, 'no_body' when no empty line ends the headers, else NULL.

    The search runs on the validated text: on raw bytes an invalid lead byte
    could swallow the line break that follows it.
    """
    return (
        F.when(length == 0, F.lit("empty"))
        .when(~mime.has_body(mime.utf8_text(content)), F.lit("no_body"))
        .otherwise(F.lit(None).cast("string"))
    )


def ingest_mail_files(mail_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the listing into usable messages and quarantined files, one row per msg_id each.

    Returns ``(messages, quarantine)``: messages keep ``MESSAGE_COLUMNS`` exactly
    as stored; quarantine rows are ``msg_id, split, path, reason``.
    """
    classified = mail_files.withColumn("reason", quarantine_reason(F.col("length"), F.col("content")))
    messages = classified.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS).dropDuplicates(["msg_id"])
    quarantine = (
        classified.where(F.col("reason").isNotNull())
        .select("msg_id", "split", "path", "reason")
        .dropDuplicates(["msg_id"])
    )
    return messages, quarantine


def with_views(df: DataFrame, content: str = "content") -> DataFrame:
    """Add ``subject``, ``body`` and ``text`` (subject, one space, body) of raw content."""
    return mime.with_views(df, content).withColumn("text", mime.combine("subject", "body"))


def mail_views(mail_files: DataFrame) -> DataFrame:
    """Subject, body and combined text of every distinct message: msg_id, split, subject, body, text.

    Copies are dropped before the combined text is built, so the shuffle moves
    each body once.
    """
    views = mime.with_views(mail_files.select("msg_id", "split", "content"))
    unique = views.select("msg_id", "split", "subject", "body").dropDuplicates(["msg_id"])
    return unique.withColumn("text", mime.combine("subject", "body"))


def subjects(mail_files: DataFrame, decode: bool = False) -> DataFrame:
    """Subject of every distinct message: msg_id, split, subject.

    As written by default; with ``decode`` unfolded and with encoded words decoded.
    """
    parts = mime.with_parts(mail_files.select("msg_id", "split", "content"))
    out = parts.select("msg_id", "split", mime.subject("_headers").alias("subject")).dropDuplicates(["msg_id"])
    if decode:
        from textsift.functions.decoding import decoded_subject

        out = out.withColumn("subject", decoded_subject("subject"))
    return out


def bodies(mail_files: DataFrame, decode: bool = False) -> DataFrame:
    """Body of every distinct message: msg_id, split, body.

    As written by default (first part of a multipart); with ``decode`` the first
    text leaf with transfer encoding and charset undone.
    """
    if decode:
        from textsift.functions.decoding import decoded_body

        files = mail_files.select("msg_id", "split", "content").dropDuplicates(["msg_id"])
        parts = mime.with_parts(files).withColumn("_plain", mime.is_plain_text("_headers") & F.col("_has_body"))
        # Python gets the messages that need decoding; of the others it sees nothing but a NULL.
        encoded = F.when(~F.col("_plain"), F.col("content"))
        body = F.when(F.col("_plain"), F.col("_body")).otherwise(decoded_body(encoded, "_has_body"))
        return parts.select("msg_id", "split", body.alias("body"))
    views = mime.with_views(mail_files.select("msg_id", "split", "content"))
    return views.select("msg_id", "split", "body").dropDuplicates(["msg_id"])


def combined_text(mail_files: DataFrame, sep: str = " ") -> DataFrame:
    """Subject and body joined by ``sep`` for every distinct message: msg_id, text."""
    views = mime.with_views(mail_files.select("msg_id", "content"))
    return views.select("msg_id", mime.combine("subject", "body", sep).alias("text")).dropDuplicates(["msg_id"])


DEFECTS = ["empty", "no_body", "bad_utf8", "no_subject", "unclosed_multipart"]


def malformed(mail_files: DataFrame) -> DataFrame:
    """One row per distinct message and structural defect it has: msg_id, split, defect.

    Defects: 'empty' (length 0), 'no_body' (no empty line ends the headers),
    'bad_utf8', 'no_subject' (non-empty, no Subject header) and
    'unclosed_multipart' (multipart with a boundary and no closing
    ``--boundary--`` line after the headers).
    """
    parts = mime.with_views(
        mail_files.select("msg_id", "split", "length", "content"), keep_parts=True
    )
    closing = F.concat(
        F.lit(r"(?dm)^\Q--"), F.replace(F.col("_boundary"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"--\E\r?$")
    )
    closed = F.coalesce(F.call_function("regexp_like", F.col("_body"), closing), F.lit(False))
    non_empty = F.col("length") > 0
    flags = F.array(
        F.when(F.col("length") == 0, F.lit("empty")),
        F.when(non_empty & ~F.col("_has_body"), F.lit("no_body")),
        F.when(~mime.is_valid_utf8(F.col("content")), F.lit("bad_utf8")),
        F.when(non_empty & F.col("subject").isNull(), F.lit("no_subject")),
        F.when(F.col("_boundary").isNotNull() & ~closed, F.lit("unclosed_multipart")),
    )
    return (
        parts.select("msg_id", "split", F.explode(F.array_compact(flags)).alias("defect"))
        .dropDuplicates(["msg_id", "defect"])
    )


def duplicate_groups(mail_files: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Sets of two or more distinct messages with byte-identical content.

    Messages are keyed by a SHA-256 of their content plus its length, so the
    grouping shuffles 40 bytes per message instead of the bytes themselves.
    A campaign may copy one message thousands of times, so members are gathered
    per (key, salt) first and only the per-salt partial lists meet in the final
    group.

    Columns: first_msg_id, n_messages, msg_ids (ascending), n_train, n_test.
    """
    msgs = (
        mail_files.where(F.col("length") > 0)
        .select("msg_id", "split", F.sha2(F.col("content"), 256).alias("digest"), "length")
        .dropDuplicates(["msg_id"])
    )
    partial = (
        msgs.withColumn("salt", F.pmod(F.xxhash64("msg_id"), F.lit(salt_buckets)))
        .groupBy("digest", "length", "salt")
        .agg(
            F.count("*").alias("n"),
            F.min("msg_id").alias("first"),
            F.array_sort(F.collect_list("msg_id")).alias("ids"),
            F.count_if(F.col("split") == "TRAIN").alias("n_train"),
            F.count_if(F.col("split") == "TEST").alias("n_test"),
        )
    )
    groups = partial.groupBy("digest", "length").agg(
        F.sum("n").alias("n_messages"),
        F.min("first").alias("first_msg_id"),
        F.array_sort(F.flatten(F.collect_list("ids"))).alias("msg_ids"),
        F.sum("n_train").alias("n_train"),
        F.sum("n_test").alias("n_test"),
    )
    return groups.where("n_messages >= 2").select(
        "first_msg_id",
        F.col("n_messages").cast("long"),
        "msg_ids",
        F.col("n_train").cast("long"),
        F.col("n_test").cast("long"),
    )

"""Structured Streaming jobs: score requests, ingest and classify mail, keep tables current.

Common design:

* Sources are file streams over a folder of Parquet files (new files are new
  data). A micro-batch takes new files up to a number of bytes.
* Repeats are removed with ``dropDuplicates`` on the key and no watermark, so a
  row is never dropped for being late, be it by months. The state holds every key
  seen; ``textsift.session`` keeps it in RocksDB, outside the JVM's heap.
* Sinks are written in ``foreachBatch`` under the batch id with overwrite, so
  a batch replayed after a failure replaces its own output instead of adding
  to it; the query checkpoint records which batches are done.
* Keyed tables are kept as changes: a batch adds its rows and touches no file of
  an earlier one, so it costs the same however large the table is. Reading the
  table picks the row that counts for each key; rewriting it (see
  :mod:`textsift.streaming.keyed_table`) drops the others.
* Models are loaded once per run, before the query starts.

Each ``run_*`` function runs its query until the available input is consumed
(``availableNow``) and returns the sink table. Calling it again with the same
``work`` folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions.calendar import utc_date
from textsift.operators import labels as L
from textsift.operators import mail as M
from textsift.operators.classify import verdicts
from textsift.operators.naive_bayes import DictionaryModel, TfidfModel
from textsift.sources.tables import SCHEMAS
from textsift.streaming.keyed_table import KeyedTable

#: Bytes of new files in a micro-batch; one file at least.
BATCH_BYTES = 10 << 30


def read_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Stream the rows of ``table`` in ``folder``.

    By default these are in ``<table>.parquet``, a single file or a folder of part
    files; ``pattern`` names files in ``folder`` itself instead.
    """
    stream = spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if pattern:
        return stream.option("pathGlobFilter", pattern).parquet(folder)
    # Streams take a single file only by a glob.
    return stream.parquet(f"{folder}/{table}.parque[t]")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _write_batch(df: DataFrame, sink: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch's rows under ``batch_id=<id>``; a replayed batch overwrites its own output."""
    target = f"{sink}/batch_id={batch_id}"
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)


def _read_sink(spark: SparkSession, sink: str, columns: list[str], schema: str) -> DataFrame:
    if not _path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(sink).select(*columns)


# ---------------------------------------------------------------- score requests

REQUEST_COLUMNS = ["request_id", "submitted_at", "client", "ham_score", "spam_score", "p_spam", "prediction"]
REQUEST_SCHEMA = (
    "request_id long, submitted_at timestamp, client string, ham_score double, spam_score double, "
    "p_spam double, prediction long"
)


def unique_requests(requests: DataFrame) -> DataFrame:
    """Drop retried requests (identical rows) from a request stream."""
    return requests.dropDuplicates(["request_id"])


def latest_requests(requests: DataFrame) -> DataFrame:
    """The last row to arrive of each request; of rows that arrived together, the greatest."""
    last = F.max(F.struct("arrived_at", F.struct(*requests.columns).alias("row")))
    return requests.groupBy("request_id").agg(last.alias("last")).select("last.row.*")


def score_requests(batch: DataFrame, model: TfidfModel | DictionaryModel) -> DataFrame:
    """Score a batch of requests on its normalized subject (NULL as '')."""
    docs = batch.select(
        "request_id", "submitted_at", "arrived_at", "client", model.text.normalize("subject").alias("text")
    )
    return model.score(docs, "request_id", keep=["request_id", "submitted_at", "arrived_at", "client", "text"])


def run_classify_stream(spark: SparkSession, source: str, model_dir: str, work: str,
                        pattern: str | None = None) -> DataFrame:
    """Score requests as they arrive with a saved TF-IDF model, each request once."""
    model = TfidfModel.load(spark, model_dir)
    sink = f"{work}/verdicts"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(score_requests(batch, model).select(*REQUEST_COLUMNS), sink, batch_id)

    stream = unique_requests(read_stream(spark, source, "score_requests", pattern))
    _run(stream.writeStream.foreachBatch(each_batch), f"{work}/checkpoint")
    return _read_sink(spark, sink, REQUEST_COLUMNS, REQUEST_SCHEMA)


COUNT_COLUMNS = ["client", "submit_day", "n_requests", "n_blank", "n_spam"]
COUNT_SCHEMA = "client string, submit_day date, n_requests long, n_blank long, n_spam long"


def run_verdict_counts(spark: SparkSession, source: str, model_dir: str, work: str,
                       pattern: str | None = None) -> DataFrame:
    """Running daily counts of scored requests and spam verdicts per client.

    The counts live in a small table (clients x days). Batch N reads the
    version written by the latest earlier batch, adds its own counts and writes
    version N, so replaying a batch recomputes the same version.
    """
    model = TfidfModel.load(spark, model_dir)
    versions = f"{work}/counts"
    # The version this run wrote last; the first batch of a run finds it by listing.
    written = {"last": None}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_requests(batch, model)
        batch_counts = scored.groupBy("client", utc_date("submitted_at").alias("submit_day")).agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("text") == "").alias("n_blank"),
            F.count_if(F.col("prediction") == 1).alias("n_spam"),
        )
        last = written["last"]
        if last is not None and last < batch_id:
            previous = spark.read.schema(COUNT_SCHEMA).parquet(f"{versions}/v={last}")
        else:
            previous = _latest_version(spark, versions, batch_id, COUNT_SCHEMA)
        merged = previous.unionByName(batch_counts).groupBy("client", "submit_day").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("n_requests", "n_blank", "n_spam")]
        )
        merged.write.mode("overwrite").parquet(f"{versions}/v={batch_id}")
        written["last"] = batch_id

    stream = unique_requests(read_stream(spark, source, "score_requests", pattern))
    _run(stream.writeStream.foreachBatch(each_batch), f"{work}/checkpoint")
    return _latest_version(spark, versions, None, COUNT_SCHEMA).select(*COUNT_COLUMNS)


def _latest_version(spark: SparkSession, versions: str, before: int | None, schema: str) -> DataFrame:
    """Latest version folder ``v=<n>`` with n < before (any n when before is None)."""
    if not _path_exists(spark, versions):
        return spark.createDataFrame([], schema)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(versions)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            n = int(name[2:])
            if before is None or n < before:
                found.append(n)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{versions}/v={max(found)}")


# ---------------------------------------------------------------- keyed upserts


VERDICT_COLUMNS = ["request_id", "arrived_at", "client", "p_spam", "verdict"]
VERDICT_SCHEMA = "request_id long, arrived_at timestamp, client string, p_spam double, verdict string"


def verdict_table(spark: SparkSession, work: str) -> KeyedTable:
    """The verdict table of ``run_request_upsert``."""
    return KeyedTable(spark, f"{work}/verdicts", VERDICT_SCHEMA, "request_id", "arrived_at")


def run_request_upsert(spark: SparkSession, source: str, model_dir: str, work: str,
                       pattern: str | None = None, rewrite_every: float | None = None,
                       max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Keep a verdict table keyed by request_id current with each scored batch of requests.

    A new request_id is inserted; an existing one is replaced only by a row
    with a later ``arrived_at``; replaying a batch leaves the table unchanged.
    With ``rewrite_every`` the table is rewritten without its replaced rows after so
    many seconds, while batches go on, and once at the end.
    """
    model = DictionaryModel.load(spark, model_dir)
    table = verdict_table(spark, work)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_requests(latest_requests(batch), model).select(
            "request_id", "arrived_at", "client", "p_spam",
            F.when(F.col("prediction") == 1, "spam").otherwise("ham").alias("verdict"),
        )
        table.write_batch(scored, batch_id)

    stream = read_stream(spark, source, "score_requests", pattern, max_bytes_per_trigger)
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{work}/checkpoint")
    query = writer.trigger(availableNow=True).start()
    if not rewrite_every:
        query.awaitTermination()
        return table.read()
    while not query.awaitTermination(rewrite_every):
        table.rewrite()
    table.rewrite()
    return table.read()


RECORD_COLUMNS = ["msg_id", "category", "labeled_at", "labeler", "label", "category_name"]
RECORD_SCHEMA = (
    "msg_id long, category string, labeled_at timestamp, labeler string, label long, category_name string"
)


def run_label_upsert(spark: SparkSession, source: str, categories: DataFrame, mail_files: DataFrame, work: str,
                     pattern: str | None = None) -> DataFrame:
    """Keep the label table current as label records arrive, in any order.

    Each distinct record is kept once, under the batch that brought it first:
    valid ones in ``records``, invalid and orphan ones in ``quarantine``. The
    latest valid records of a message decide its label; disagreement gives none.
    """
    known = mail_files.select("msg_id").distinct().withColumn("_known", F.lit(True))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # else the stateful step runs again for the quarantine
        classified = L.classify_records(batch, categories).join(known, "msg_id", "left")
        valid = F.col("label").isNotNull() & F.col("_known").isNotNull()
        reason = F.when(F.col("label").isNull(), "invalid_category").otherwise("orphan").alias("reason")
        _write_batch(classified.where(valid).select(*RECORD_COLUMNS), f"{work}/records", batch_id)
        _write_batch(
            classified.where(~valid).select("msg_id", "category", "labeled_at", "labeler", reason),
            f"{work}/quarantine", batch_id,
        )
        batch.unpersist()

    stream = read_stream(spark, source, "mail_labels", pattern).dropDuplicates()
    _run(stream.writeStream.foreachBatch(each_batch), f"{work}/checkpoint")
    return L.decide(_read_sink(spark, f"{work}/records", RECORD_COLUMNS, RECORD_SCHEMA))


# ---------------------------------------------------------------- mail


def unique_files(files: DataFrame) -> DataFrame:
    """Drop repeated listings of a file (identical rows) from a mail stream."""
    return files.dropDuplicates(["msg_id"])


def run_ingest_stream(spark: SparkSession, source: str, work: str, pattern: str | None = None) -> DataFrame:
    """Ingest mail files as they land: usable messages once each, the rest quarantined once each."""
    sink = f"{work}/messages"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # else the stateful step runs again for the quarantine
        messages, quarantine = M.ingest_mail_files(batch)
        _write_batch(messages, sink, batch_id, ["split"])
        _write_batch(quarantine, f"{work}/quarantine", batch_id)
        batch.unpersist()

    stream = unique_files(read_stream(spark, source, "mail_files", pattern))
    _run(stream.writeStream.foreachBatch(each_batch), f"{work}/checkpoint")
    return _read_sink(
        spark, sink, M.MESSAGE_COLUMNS,
        "msg_id long, split string, path string, envelope_from string, received_at timestamp, "
        "length long, content binary",
    )


MAIL_VERDICT_COLUMNS = ["msg_id", "subject", "dictionary_p_spam", "tfidf_p_spam", "dictionary_verdict", "tfidf_verdict"]
MAIL_VERDICT_SCHEMA = (
    "msg_id long, subject string, dictionary_p_spam double, tfidf_p_spam double, "
    "dictionary_verdict string, tfidf_verdict string"
)


def run_classify_mail_stream(spark: SparkSession, source: str, model_dirs: dict, work: str,
                             pattern: str | None = None) -> DataFrame:
    """Classify new TEST-split mail as it lands with both saved models, once per message."""
    dictionary = DictionaryModel.load(spark, model_dirs["dictionary"])
    tfidf = TfidfModel.load(spark, model_dirs["tfidf"])
    sink = f"{work}/verdicts"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        subjects = M.subjects(batch)
        docs = subjects.select("msg_id", "subject", tfidf.text.normalize("subject").alias("text"))
        _write_batch(verdicts(dictionary, tfidf, docs), sink, batch_id)

    stream = unique_files(read_stream(spark, source, "mail_files", pattern)).where(F.col("split") == "TEST")
    _run(stream.writeStream.foreachBatch(each_batch), f"{work}/checkpoint")
    return _read_sink(spark, sink, MAIL_VERDICT_COLUMNS, MAIL_VERDICT_SCHEMA)


QUALITY_SCHEMA = (
    "model string, landed_day date, tp long, fp long, fn long, tn long, n_waiting long, accuracy double"
)
_JUDGED_SCHEMA = "msg_id long, landed_day date, dictionary long, tfidf long, label long, batch long"


def daily_quality(judged: DataFrame) -> DataFrame:
    """Confusion counts per model and day from messages with their label (null: none yet) and both predictions."""
    by_model = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("prediction")) for m in ("dictionary", "tfidf")]))
    rows = judged.select("landed_day", "label", by_model.alias("m")).select("landed_day", "label", "m.*")
    counts = rows.groupBy("model", "landed_day").agg(
        *[
            F.count_if((F.col("label") == label) & (F.col("prediction") == prediction)).alias(name)
            for name, label, prediction in (("tp", 1, 1), ("fp", 0, 1), ("fn", 1, 0), ("tn", 0, 0))
        ],
        F.count_if(F.col("label").isNull()).alias("n_waiting"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.withColumn("accuracy", F.try_divide((tp + tn).cast("double"), tp + fp + fn + tn))


def run_live_quality(spark: SparkSession, source: str, categories: DataFrame, model_dirs: dict, work: str,
                     mail_pattern: str | None = None, label_pattern: str | None = None) -> DataFrame:
    """Keep both saved models' daily quality current while mail lands and its labels follow, however late.

    A first query scores labeled-split mail as it lands. A second one reads these verdicts
    and the label records as one stream and keeps, per message, its verdicts and what
    its latest label records say; messages that a batch changes go to a keyed table, from
    which the counts are summed. Neither side has to come first, and repeated rows change nothing.
    """
    dictionary, tfidf = DictionaryModel.load(spark, model_dirs["dictionary"]), TfidfModel.load(spark, model_dirs["tfidf"])
    scored, counts = f"{work}/scored", f"{work}/quality"

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # else the stateful step runs again for the day
        docs = M.subjects(batch).select("msg_id", "subject", tfidf.text.normalize("subject").alias("text"))
        days = batch.select("msg_id", utc_date("modified_at").alias("landed_day"))
        flags = [(F.col(f"{m}_verdict") == "spam").cast("long").alias(m) for m in ("dictionary", "tfidf")]
        rows = verdicts(dictionary, tfidf, docs).join(days, "msg_id").select("msg_id", "landed_day", *flags)
        _write_batch(rows, scored, batch_id)
        batch.unpersist()

    mail = unique_files(read_stream(spark, source, "mail_files", mail_pattern).where(F.col("split") == "TRAIN"))
    _run(mail.writeStream.foreachBatch(score_batch), f"{work}/checkpoint-mail")

    labels = L.classify_records(read_stream(spark, source, "mail_labels", label_pattern), categories, repeats=True)
    labels = labels.where(F.col("label").isNotNull()).select("msg_id", "labeled_at", "label")
    schema = "msg_id long, landed_day date, dictionary long, tfidf long"
    if not _path_exists(spark, scored):  # labels may come before any mail
        _write_batch(spark.createDataFrame([], schema), scored, -1)
    judged = spark.readStream.schema(schema).parquet(f"{scored}/batch_id=*")
    record = {sign: F.struct("labeled_at", (sign * F.col("label")).alias("label")) for sign in (1, -1)}
    high, low = (F.max(F.when(F.col("label").isNotNull(), r)) for r in record.values())  # they differ if the latest disagree
    state = judged.unionByName(labels, allowMissingColumns=True).groupBy("msg_id").agg(
        *[F.max(c).alias(c) for c in ("landed_day", "dictionary", "tfidf")], high.alias("high"), low.alias("low")
    )
    label = F.when(F.col("high.label") == -F.col("low.label"), F.col("high.label"))
    state = state.select("msg_id", "landed_day", "dictionary", "tfidf", label.alias("label"))
    messages = KeyedTable(spark, f"{work}/messages", _JUDGED_SCHEMA, "msg_id", "batch")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        messages.write_batch(batch.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
        messages.rewrite()
        quality = daily_quality(messages.read().where(F.col("landed_day").isNotNull()))
        quality.write.mode("overwrite").parquet(f"{counts}/v={batch_id}")

    _run(state.writeStream.outputMode("update").foreachBatch(count_batch), f"{work}/checkpoint-quality")
    return _latest_version(spark, counts, None, QUALITY_SCHEMA)


# ---------------------------------------------------------------- deliveries

BURST_GAP_MINUTES = 10
BURST_DELIVERIES = 10
BURST_SCHEMA = (
    "sender string, first_sent_at timestamp, last_sent_at timestamp, n_deliveries long, n_recipients long"
)


def run_sender_bursts(spark: SparkSession, source: str, work: str, pattern: str | None = None) -> DataFrame:
    """Runs of at least ten deliveries of one sender, each at most ten minutes after the one before.

    Deliveries are session windows that grow and merge as rows come in, however late,
    so every batch reports bursts that still last and corrects earlier ones. Repeated
    records are left out by a first query, whose output the second one reads. With the settings of
    :mod:`textsift.session` tasks merge the sessions they see before the shuffle, so a
    sender of a large share of all mail sends few rows on.
    """
    unique = f"{work}/deliveries"
    stream = read_stream(spark, source, "delivery_log", pattern).dropDuplicates(["delivery_id"])
    sender = F.lower(F.regexp_replace("sender", r"^\s+|\s+$", ""))
    deliveries = stream.select(sender.alias("sender"), "sent_at", "recipients").where("sender <> ''")
    _run(deliveries.writeStream.format("parquet").option("path", unique), f"{work}/checkpoint-deliveries")

    # A row at exactly the gap still joins the session.
    gap = f"{BURST_GAP_MINUTES} minutes"
    sessions = spark.readStream.schema(deliveries.schema).parquet(unique).groupBy("sender", F.session_window("sent_at", gap))
    runs = sessions.agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.count("*").alias("n_deliveries"),
        F.coalesce(F.sum("recipients"), F.lit(0)).alias("n_recipients"),
    )
    bursts = f"{work}/bursts"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("n_deliveries") >= BURST_DELIVERIES).drop("session_window").write.mode("overwrite").parquet(f"{bursts}/v={batch_id}")

    _run(runs.writeStream.outputMode("complete").foreachBatch(each_batch), f"{work}/checkpoint-bursts")
    return _latest_version(spark, bursts, None, BURST_SCHEMA)

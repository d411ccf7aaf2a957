"""Jobs that train many variants: cross-validation, doubtful labels, months replayed, tuning, learning curve.

Each job trains all its variants in one pass (see
:mod:`textsift.operators.model_search`), so five folds or four widths cost one
aggregation and one scoring join rather than a loop of jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.functions import text as TX
from textsift.functions.calendar import utc_date
from textsift.operators import evaluation as E
from textsift.operators import labels as L
from textsift.operators import mail as M
from textsift.operators.model_search import dictionary_variants, tfidf_variants
from textsift.plans.common import examples, materialize, tables
from textsift.sources.storage import run_folder, stored

CV_FOLDS = 5
MIN_DFS = [1, 2, 3, 5, 10]
WIDTHS = [4096, 65536, 262144, 500000]
TRAIN_PCTS = [10, 30, 50, 70]
#: Later than any month.
_NO_END = 1 << 30


def _examples(spark: SparkSession, root: str, job: str) -> DataFrame:
    folder = run_folder(spark, job)
    ex = examples(spark, root).select(F.col("msg_id").alias("key"), "label", "bucket", "fold", "text")
    return materialize(ex, f"{folder}/examples")


def _metrics(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    return E.confusion(scored, group_cols).select(
        *group_cols, *[F.col(c).cast("long") for c in ("n", "tp", "fp", "fn", "tn")], "accuracy", "precision", "recall"
    )


def _variant_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _trains_on(spark: SparkSession, rows: list[tuple[int, int]]) -> DataFrame:
    """Which parts of the training documents each variant learns from."""
    return _variant_table(spark, rows, "variant int, part int")


def _out_of_fold(spark: SparkSession, ex: DataFrame, folds: int) -> DataFrame:
    """Every example scored by both models trained on the other folds: model, variant (its fold), key, label and scores.

    Fold k holds the messages whose split bucket modulo ``folds`` is k; variant k
    trains on the other folds and scores fold k.
    """
    ex = ex.withColumn("k", (F.col("bucket") % folds).cast("int"))
    train = ex.select(F.col("k").alias("part"), "label", "text")
    others = _trains_on(spark, [(k, part) for k in range(folds) for part in range(folds) if part != k])
    test = ex.select(F.array("k").alias("variants"), "key", "label", "text")
    settings_d = _variant_table(spark, [(k, 1) for k in range(folds)], "variant int, min_df int")
    settings_t = _variant_table(spark, [(k, 500000) for k in range(folds)], "variant int, num_features long")
    d, _ = dictionary_variants(train, others, test, settings_d)
    t, _ = tfidf_variants(train, others, test, settings_t)
    return d.withColumn("model", F.lit("dictionary")).unionByName(t.withColumn("model", F.lit("tfidf")))


def cross_validate_models(spark: SparkSession, root: str, folds: int = CV_FOLDS) -> DataFrame:
    """Five-fold cross-validation of both models over all labeled training mail."""
    scored = _out_of_fold(spark, _examples(spark, root, "cross_validate_models"), folds)
    return _metrics(scored.withColumnRenamed("variant", "k"), ["model", "k"]).withColumn("k", F.col("k").cast("int"))


def suspect_labels(scored: DataFrame) -> DataFrame:
    """Keys whose label is probably wrong, from out-of-fold scores (model, key, label, p_spam) of both models.

    A class's usual confidence is a model's mean probability of that class over the
    documents labeled with it. A label is suspect when both models give the other class
    more than one half and no less than that class's usual confidence. Columns: key, label,
    suggested_label, dictionary_p_spam, tfidf_p_spam.
    """
    p, spam = F.col("p_spam"), F.col("label") == 1
    usual = scored.groupBy("model").agg(F.avg(F.when(spam, p)).alias("usual_spam"), F.avg(F.when(~spam, 1 - p)).alias("usual_ham"))
    other = F.when(spam, 1 - p).otherwise(p)
    usual_other = F.when(spam, F.col("usual_ham")).otherwise(F.col("usual_spam"))
    judged = scored.join(F.broadcast(usual), "model").withColumn("doubted", (other > 0.5) & (other >= usual_other))
    by_model = [F.max(F.when(F.col("model") == m, p)).alias(f"{m}_p_spam") for m in ("dictionary", "tfidf")]
    both = judged.groupBy("key", "label").agg(F.every("doubted").alias("doubted"), *by_model).where("doubted")
    return both.select("key", "label", (1 - F.col("label")).alias("suggested_label"), "dictionary_p_spam", "tfidf_p_spam")


def find_label_errors(spark: SparkSession, root: str, folds: int = CV_FOLDS) -> DataFrame:
    """Labels that both models doubt, for people to recheck before the next training.

    No message is judged by a model that saw it. Columns: msg_id, label,
    suggested_label, text (normalized subject), dictionary_p_spam, tfidf_p_spam.
    """
    ex = _examples(spark, root, "find_label_errors")
    suspect = suspect_labels(stored(_out_of_fold(spark, ex, folds), "out-of-fold"))
    return suspect.join(ex.select("key", "text"), "key").select(
        F.col("key").alias("msg_id"), "label", "suggested_label", "text", "dictionary_p_spam", "tfidf_p_spam"
    )


def _label_periods(messages: DataFrame, mail_labels: DataFrame, categories: DataFrame) -> DataFrame:
    """For which months' models each message (msg_id, received_at) counts with which label.

    The model of a month knows what was dated before the month's start. A message's
    decided label changes with its label records, so each record time opens a period that
    ends with the next one. Columns: msg_id, label, first_month and last_month (numbers
    of months).
    """
    records = L.classify_records(mail_labels, categories).where(F.col("label").isNotNull())
    decided = records.groupBy("msg_id", "labeled_at").agg(F.min("label").alias("low"), F.max("label").alias("label"))
    following = F.lead("labeled_at").over(Window.partitionBy("msg_id").orderBy("labeled_at"))
    periods = decided.withColumn("until", following).where("low = label").join(messages, "msg_id")
    known = F.greatest(_month("labeled_at"), _month("received_at")) + 1
    periods = periods.select("msg_id", "label", known.alias("first_month"), F.coalesce(_month("until"), F.lit(_NO_END)).alias("last_month"))
    return periods.where("first_month <= last_month")


def _month(ts: str) -> Column:
    """Number of the UTC calendar month that holds ``ts``."""
    day = utc_date(ts)
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def backtest_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Both models as they would have been at the start of each month, tested on that month's mail.

    Each message is counted once for every period in which its known label stays the
    same; a month's model is the sum of the periods that hold its start, so no month is
    trained from scratch. Months whose training mail lacks a class have no row.
    """
    t = tables(spark, root)
    received = t.mail_files.where((F.col("split") == "TRAIN") & F.col("received_at").isNotNull()).dropDuplicates(["msg_id"])
    subjects = M.subjects(received).select("msg_id", TX.normalize("subject").alias("text"))
    messages = stored(subjects.join(received.select("msg_id", "received_at"), "msg_id"), "backtest-messages")
    periods = _label_periods(messages.select("msg_id", "received_at"), t.mail_labels, t.categories)
    part = F.struct("first_month", "last_month")
    train = stored(periods.join(messages.select("msg_id", "text"), "msg_id").select(part.alias("part"), "label", "text"), "backtest-train")
    decided = L.decided_labels(t.mail_labels, t.categories).select("msg_id", "label")
    test = messages.join(decided, "msg_id").select(_month("received_at").alias("variant"), F.col("msg_id").alias("key"), "label", "text")
    test = stored(test, "backtest-test")

    # As many rows as months, or couples of months.
    months = test.select("variant").distinct()
    holds = F.col("variant").between(F.col("part.first_month"), F.col("part.last_month"))
    per_part = train.groupBy("part").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_spam"))
    uses = stored(F.broadcast(months).join(per_part, holds), "backtest-months")
    sizes = uses.groupBy("variant").agg(F.sum("n").alias("n_train"), F.sum("n_spam").alias("n_spam")).where("n_spam between 1 and n_train - 1")
    sizes = stored(sizes.drop("n_spam"), "backtest-sizes")
    trains_on = uses.join(F.broadcast(sizes), "variant").select("variant", "part")
    test = test.join(F.broadcast(sizes.select("variant")), "variant").select(F.array("variant").alias("variants"), "key", "label", "text")
    d, _ = dictionary_variants(train, trains_on, test, sizes.select("variant", F.lit(1).alias("min_df")))
    h, _ = tfidf_variants(train, trains_on, test, sizes.select("variant", F.lit(500000).cast("long").alias("num_features")))
    scored = d.withColumn("model", F.lit("dictionary")).unionByName(h.withColumn("model", F.lit("tfidf")))
    start = F.make_timestamp(F.floor(F.col("variant") / 12), F.col("variant") % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return _metrics(scored, ["model", "variant"]).join(F.broadcast(sizes), "variant").select(
        "model", start.alias("test_month"), "n_train", "n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall"
    )


def tune_min_df(spark: SparkSession, root: str, min_dfs: list[int] | None = None) -> DataFrame:
    """Dictionary model quality on the test fold for several minimum document frequencies."""
    min_dfs = min_dfs or MIN_DFS
    ex = _examples(spark, root, "tune_min_df")
    variants = F.array(*[F.lit(m) for m in min_dfs])
    train = ex.where(F.col("fold") == "train").select(F.lit(0).alias("part"), "label", "text")
    test = ex.where(F.col("fold") == "test").select(variants.alias("variants"), "key", "label", "text")
    settings = _variant_table(spark, [(m, m) for m in min_dfs], "variant int, min_df int")
    scored, sizes = dictionary_variants(train, _trains_on(spark, [(m, 0) for m in min_dfs]), test, settings)
    m = _metrics(scored, ["variant"]).join(sizes, "variant")
    return m.select(
        F.col("variant").cast("int").alias("min_df"), "vocabulary_size", "n", "tp", "fp", "fn", "tn",
        "accuracy", "precision", "recall",
    )


def tune_num_features(spark: SparkSession, root: str, widths: list[int] | None = None) -> DataFrame:
    """TF-IDF model quality on the test fold for several hash widths."""
    widths = widths or WIDTHS
    ex = _examples(spark, root, "tune_num_features")
    variants = F.array(*[F.lit(w) for w in widths])
    train = ex.where(F.col("fold") == "train").select(F.lit(0).alias("part"), "label", "text")
    test = ex.where(F.col("fold") == "test").select(variants.alias("variants"), "key", "label", "text")
    settings = _variant_table(spark, [(w, w) for w in widths], "variant int, num_features long")
    scored, sizes = tfidf_variants(train, _trains_on(spark, [(w, 0) for w in widths]), test, settings)
    m = _metrics(scored, ["variant"]).join(sizes, "variant")
    return m.select(
        F.col("variant").cast("long").alias("num_features"), "n_buckets", "n", "tp", "fp", "fn", "tn",
        "accuracy", "precision", "recall",
    )


def learning_curve(spark: SparkSession, root: str, train_pcts: list[int] | None = None) -> DataFrame:
    """Both models trained on the rows with split bucket below p, scored on the test fold (bucket >= 70)."""
    train_pcts = train_pcts or TRAIN_PCTS
    ex = _examples(spark, root, "learning_curve")
    variants = F.array(*[F.lit(p) for p in train_pcts])
    # A row's part is the smallest training share that takes it.
    part = F.array_min(F.filter(variants, lambda p: F.col("bucket") < p))
    train = ex.select(part.alias("part"), "label", "text").where(F.col("part").isNotNull())
    up_to = _trains_on(spark, [(p, part) for p in train_pcts for part in train_pcts if part <= p])
    test = ex.where(F.col("bucket") >= 70).select(variants.alias("variants"), "key", "label", "text")
    n_train = train.groupBy("part").count().join(F.broadcast(up_to), "part").groupBy("variant").agg(
        F.sum("count").alias("n_train")
    )
    sd = _variant_table(spark, [(p, 1) for p in train_pcts], "variant int, min_df int")
    st = _variant_table(spark, [(p, 500000) for p in train_pcts], "variant int, num_features long")
    d, _ = dictionary_variants(train, up_to, test, sd)
    t, _ = tfidf_variants(train, up_to, test, st)
    scored = d.withColumn("model", F.lit("dictionary")).unionByName(t.withColumn("model", F.lit("tfidf")))
    m = _metrics(scored, ["model", "variant"]).join(n_train, "variant")
    return m.select(
        "model", F.col("variant").cast("int").alias("train_pct"), "n_train", "n", "tp", "fp", "fn", "tn",
        "accuracy", "precision", "recall",
    )

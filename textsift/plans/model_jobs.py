"""Jobs that build training sets, train, save, load and score the two models."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.functions import text as TX
from textsift.functions.calendar import utc_floor
from textsift.operators import dataset as D
from textsift.operators import evaluation as E
from textsift.operators import labels as L
from textsift.operators import mail as M
from textsift.operators.classify import score_both, verdicts
from textsift.operators.logistic import LogisticModel, train_logistic
from textsift.operators.model_versions import put_into_use, version_in_use
from textsift.operators.semi_supervised import train_semi_supervised
from textsift.operators.util import top_k
from textsift.operators.naive_bayes import (
    DEFAULT_WIDTH,
    DictionaryModel,
    TfidfModel,
    bucket_counts,
    term_counts,
    train_dictionary,
    train_tfidf,
)
from textsift.plans.common import MODELS, examples, materialize, tables, train_models
from textsift.plans.filter_jobs import latest_verdicts
from textsift.sources import lines as LN
from textsift.sources.storage import run_folder

MODEL_KINDS = {"dictionary": DictionaryModel, "tfidf": TfidfModel}


def prepare_training_set(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Labeled, normalized subject examples with folds, stored as 'category, text' lines and per-class text.

    Writes ``lines/fold=<fold>`` and ``classes/fold=<fold>/category=<category>``
    under the run folder and returns the examples.
    """
    folder = folder or run_folder(spark, "prepare_training_set")
    ex = materialize(examples(spark, root), f"{folder}/examples").select("msg_id", "label", "category", "fold", "text")
    LN.write_labeled_lines(ex, f"{folder}/lines", partition_by="fold")
    LN.write_class_text(ex, f"{folder}/classes", partition_by=["fold", "category"])
    return ex


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Fold of every TRAIN message by a stable hash of its key: msg_id, bucket, fold."""
    return D.train_test_split(tables(spark, root).mail_files)


def filter_by_class(spark: SparkSession, root: str, category: str = "spam") -> DataFrame:
    """Training examples of one class: msg_id, fold, text."""
    return D.filter_by_class(examples(spark, root), category)


def _train_docs(spark: SparkSession, root: str) -> DataFrame:
    return examples(spark, root).where(F.col("fold") == "train")


def build_dictionary(spark: SparkSession, root: str, min_df: int = 1) -> DataFrame:
    """Term occurrences and documents per class over the training fold: term, label, term_count, doc_count."""
    counts = term_counts(_train_docs(spark, root))
    kept = counts.where(F.col("doc_count_0") + F.col("doc_count_1") >= min_df)
    per_label = [
        F.struct(
            F.lit(c).cast("long").alias("label"),
            F.col(f"term_count_{c}").alias("term_count"),
            F.col(f"doc_count_{c}").alias("doc_count"),
        )
        for c in (0, 1)
    ]
    rows = kept.select("term", F.explode(F.array(*per_label)).alias("r")).select("term", "r.*")
    return rows.where(F.col("term_count") > 0)


def class_priors(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Training documents per class and their smoothed log prior: label, n_docs, log_prior.

    One global aggregate row holds both class sizes; it is expanded into one
    row per label, so a class without documents still gets its row.
    """
    sizes = _train_docs(spark, root).agg(
        F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")
    )
    total = F.col("n0") + F.col("n1")
    per_label = [
        F.struct(
            F.lit(c).cast("long").alias("label"),
            F.col(f"n{c}").cast("long").alias("n_docs"),
            F.log((F.col(f"n{c}") + alpha) / (total + 2 * alpha)).alias("log_prior"),
        )
        for c in (0, 1)
    ]
    return sizes.select(F.explode(F.array(*per_label)).alias("r")).select("r.*")


def train_dictionary_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Train and save the dictionary model; one row per vocabulary term and label."""
    folder = folder or run_folder(spark, "train_dictionary_model")
    model = train_dictionary(_train_docs(spark, root), f"{folder}/dictionary")
    return model.rows()


def train_tfidf_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Train and save the hashed TF-IDF model; one row per filled bucket and label."""
    folder = folder or run_folder(spark, "train_tfidf_model")
    model = train_tfidf(_train_docs(spark, root), f"{folder}/tfidf")
    return model.rows()


def hashing_tf(spark: SparkSession, root: str, num_features: int = DEFAULT_WIDTH) -> DataFrame:
    """Term counts per hash bucket of every message's normalized subject: msg_id, bucket, tf."""
    s = M.subjects(tables(spark, root).mail_files).select("msg_id", TX.normalize("subject").alias("text"))
    return bucket_counts(s, "msg_id", num_features)


def fit_idf(spark: SparkSession, root: str, num_features: int = DEFAULT_WIDTH) -> DataFrame:
    """Inverse document frequency of each bucket filled in the training fold: bucket, df, idf."""
    folder = run_folder(spark, "fit_idf")
    model = train_tfidf(_train_docs(spark, root), f"{folder}/tfidf", num_features=num_features)
    return model.buckets.select("bucket", "df", "idf")


def apply_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weights of the test fold with the training IDF: msg_id, bucket, weight."""
    run = train_models(spark, root, "apply_tfidf")
    return run.tfidf.weights(run.test, "msg_id")


def _scored(spark: SparkSession, root: str, model: str, job: str) -> DataFrame:
    run = train_models(spark, root, job)
    return run.score(model, run.test, keep=["msg_id", "label"])


def score_dictionary_nb(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary model scores of the test fold: msg_id, label, ham_score, spam_score, p_spam, prediction."""
    return _scored(spark, root, "dictionary", "score_dictionary_nb")


def score_tfidf_nb(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF model scores of the test fold: msg_id, label, ham_score, spam_score, p_spam, prediction."""
    return _scored(spark, root, "tfidf", "score_tfidf_nb")


def save_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Train and save both models with their text settings: model, n_train, n_classes, num_features, smoothing.

    Later jobs load them from ``<folder>/models``.
    """
    run = train_models(spark, root, "save_model", folder=folder)
    d, t = run.dictionary, run.tfidf
    rows = [
        ("dictionary", d.n_docs[0] + d.n_docs[1], 2, d.vocabulary_size, float(d.alpha)),
        ("tfidf", t.n_docs[0] + t.n_docs[1], 2, t.num_features, float(t.alpha)),
    ]
    return spark.createDataFrame(rows, "model string, n_train long, n_classes long, num_features long, smoothing double")


def load_model(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the test fold by models loaded from their saved folders, in a new session.

    Training runs first and saves both models; a separate session (same
    cluster, nothing shared but the files) then loads them and scores the
    stored test fold, as a later scoring job would.
    """
    run = train_models(spark, root, "load_model")
    later = spark.newSession()
    model_dir = f"{run.folder}/models"
    loaded = {"dictionary": DictionaryModel.load(later, f"{model_dir}/dictionary"),
              "tfidf": TfidfModel.load(later, f"{model_dir}/tfidf")}
    test = later.read.parquet(f"{run.folder}/examples").where(F.col("fold") == "test").select("msg_id", "text")
    parts = [loaded[m].score(test, "msg_id", keep=["msg_id"]).withColumn("model", F.lit(m)) for m in MODELS]
    out = parts[0].unionByName(parts[1])
    return out.select("msg_id", "model", "ham_score", "spam_score", "p_spam", "prediction")


def _comparison(run) -> DataFrame:
    """Score the test fold with each loaded model, timing each, and compare the stored scores.

    The scores and a timing table (model, n_train, n_test, train_seconds,
    test_seconds) are written to the run folder.
    """
    spark = run.examples.sparkSession
    timings = []
    for name in MODELS:
        started = time.perf_counter()
        path = f"{run.folder}/scores/model={name}"
        run.score(name, run.test, keep=["msg_id", "label"]).write.mode("overwrite").parquet(path)
        test_seconds = time.perf_counter() - started
        model = run.model(name)
        timings.append((name, model.n_docs[0] + model.n_docs[1], model.train_seconds, test_seconds))
    spark.createDataFrame(
        timings, "model string, n_train long, train_seconds double, test_seconds double"
    ).write.mode("overwrite").parquet(f"{run.folder}/timings")
    scored = spark.read.parquet(f"{run.folder}/scores")
    return E.confusion(scored, ["model"]).select(
        "model", *[F.col(c).cast("long") for c in ("n", "tp", "fp", "fn", "tn")], "accuracy", "precision", "recall"
    )


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Both saved models on the test fold side by side: model, n, tp, fp, fn, tn, accuracy, precision, recall."""
    return _comparison(train_models(spark, root, "compare_models"))


def compare_models_on_text(spark: SparkSession, root: str) -> DataFrame:
    """As compare_models, with subject plus first body part as the text."""
    return _comparison(train_models(spark, root, "compare_models_on_text", view="text"))


def timing_report(spark: SparkSession, root: str) -> DataFrame:
    """Training and test wall-clock seconds of both models beside the numbers of messages."""
    folder = run_folder(spark, "timing_report")
    ex = materialize(examples(spark, root), f"{folder}/examples")
    train = ex.where(F.col("fold") == "train")
    test = ex.where(F.col("fold") == "test")
    n_test = test.count()
    rows = []
    for name, trainer in (("dictionary", train_dictionary), ("tfidf", train_tfidf)):
        started = time.perf_counter()
        model = trainer(train, f"{folder}/models/{name}")
        train_seconds = time.perf_counter() - started
        started = time.perf_counter()
        model.score(test, "msg_id", keep=["msg_id", "label"]).write.mode("overwrite").parquet(f"{folder}/scores/{name}")
        test_seconds = time.perf_counter() - started
        rows.append((name, model.n_docs[0] + model.n_docs[1], n_test, train_seconds, test_seconds))
    return spark.createDataFrame(rows, "model string, n_train long, n_test long, train_seconds double, test_seconds double")


def classify_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Both models' verdicts for every unlabeled TEST-split message."""
    run = train_models(spark, root, "classify_subjects")
    return classify_messages(run, tables(spark, root).mail_files)


def classify_messages(run, mail_files: DataFrame) -> DataFrame:
    """Verdicts of both models for the TEST-split messages of a listing, one row per msg_id."""
    subjects = M.subjects(mail_files.where(F.col("split") == "TEST"))
    docs = subjects.select("msg_id", "subject", TX.normalize("subject").alias("text"))
    return verdicts(run.dictionary, run.tfidf, docs)


def train_on_stored_lines(spark: SparkSession, lines: str, categories: DataFrame, models: str) -> None:
    """Train both models on a folder of 'category, text' lines and save them under ``models``."""
    stored = LN.read_labeled_line_files(spark, lines).where(F.col("text").isNotNull())
    names = categories.select(F.col("category").alias("name"), "label")
    labeled = stored.join(names, L.category_key(stored["category"]) == names["name"])
    docs = labeled.select("label", TX.normalize("text").alias("text"))
    train_dictionary(docs, f"{models}/dictionary")
    train_tfidf(docs, f"{models}/tfidf")


def saved_model_rows(spark: SparkSession, models: str) -> DataFrame:
    """What both models saved under ``models`` have learned: model, feature, label, doc_count, log_theta, log_prior.

    A feature is a term of the dictionary model or a bucket number of the TF-IDF model.
    """
    dictionary, tfidf = DictionaryModel.load(spark, f"{models}/dictionary"), TfidfModel.load(spark, f"{models}/tfidf")
    terms = dictionary.rows().select(F.lit("dictionary").alias("model"), F.col("term").alias("feature"), "label", "doc_count", "log_theta", "log_prior")
    stats = spark.read.parquet(f"{models}/tfidf/stats").where(F.col("bucket").isNotNull())
    per_label = F.array(*[F.struct(F.lit(c).cast("long").alias("label"), F.col(f"df_{c}").alias("doc_count")) for c in (0, 1)])
    docs = stats.select("bucket", F.explode(per_label).alias("r")).select("bucket", "r.*")
    buckets = tfidf.rows().select("bucket", "label", "log_theta", "log_prior").join(docs, ["bucket", "label"])
    return terms.unionByName(
        buckets.select(F.lit("tfidf").alias("model"), F.col("bucket").cast("string").alias("feature"), "label", "doc_count", "log_theta", "log_prior")
    )


def classify_requests(spark: SparkSession, requests: DataFrame, models: str) -> DataFrame:
    """Verdicts of both models saved under ``models`` for submitted subjects, one row per request_id.

    Nothing is trained: only the versions in use of the saved models and ``requests`` are read.
    """
    unique = requests.dropDuplicates(["request_id"])
    docs = unique.select(F.col("request_id").alias("msg_id"), "subject", TX.normalize("subject").alias("text"))
    saved = [kind.load(spark, version_in_use(spark, models, name)) for name, kind in MODEL_KINDS.items()]
    return verdicts(*saved, docs).withColumnRenamed("msg_id", "request_id")


def refresh_models(spark: SparkSession, root: str, models: str) -> DataFrame:
    """Train new versions of the models saved under ``models`` and put those into use that are better.

    Both versions score the test fold; the new one replaces the old one only if it gets more
    messages right. One row per model and version ('old', 'candidate'): model, version, n, tp,
    fp, fn, tn, accuracy, precision, recall, and in_use after the job. If training fails, the
    old versions stay in use.
    """
    candidates = f"versions/{uuid.uuid4().hex[:12]}"
    run = train_models(spark, root, "refresh_models", folder=f"{models}/{candidates}")
    scored = []
    for name, kind in MODEL_KINDS.items():
        old = kind.load(spark, version_in_use(spark, models, name))
        for version, model in (("old", old), ("candidate", run.model(name))):
            found = model.score(run.test, "msg_id", keep=["msg_id", "label"])
            scored.append(found.select(F.lit(name).alias("model"), F.lit(version).alias("version"), "label", "prediction"))
    # Four rows at most; none for an empty test fold.
    quality = E.confusion(reduce(DataFrame.unionByName, scored), ["model", "version"]).collect()
    quality = {(r.model, r.version): r.asDict() for r in quality}
    counts, ratios = ("n", "tp", "fp", "fn", "tn"), ("accuracy", "precision", "recall")
    rows = []
    for name in MODEL_KINDS:
        old, new = (quality.get((name, v), dict.fromkeys(counts, 0)) for v in ("old", "candidate"))
        better = new["tp"] + new["tn"] > old["tp"] + old["tn"]
        if better:
            put_into_use(spark, models, name, f"{candidates}/models/{name}")
        for version, q, in_use in (("old", old, not better), ("candidate", new, better)):
            rows.append((name, version, *map(q.get, counts + ratios), in_use))
    types = [f"{c} long" for c in counts] + [f"{c} double" for c in ratios]
    return spark.createDataFrame(rows, ", ".join(["model string", "version string", *types, "in_use boolean"]))


def train_semi_supervised_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Dictionary model that also learns from unlabeled mail, saved and applied to the test fold.

    Columns: msg_id, label, ham_score, spam_score, p_spam, prediction. Unlabeled are all
    messages of either split without a decided label, so test messages never change the model.
    """
    folder = folder or run_folder(spark, "train_semi_supervised_model")
    ex = materialize(examples(spark, root), f"{folder}/examples")
    t = tables(spark, root)
    labeled = L.decided_labels(t.mail_labels, t.categories, t.mail_files).select("msg_id")
    unlabeled = M.subjects(t.mail_files).join(labeled, "msg_id", "left_anti").select(TX.normalize("subject").alias("text"))
    model = train_semi_supervised(ex.where(F.col("fold") == "train"), unlabeled, f"{folder}/dictionary")
    return model.score(ex.where(F.col("fold") == "test"), "msg_id", keep=["msg_id", "label"])


def train_logistic_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Train and save a logistic regression, and score the test fold: msg_id, label, p_spam, prediction."""
    folder = folder or run_folder(spark, "train_logistic_model")
    ex = materialize(examples(spark, root), f"{folder}/examples")
    train_logistic(ex.where(F.col("fold") == "train"), f"{folder}/logistic")
    model = LogisticModel.load(spark, f"{folder}/logistic")
    return model.score(ex.where(F.col("fold") == "test"), ["msg_id", "label"])


def explain_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """How much each known term of a TEST-split subject speaks for spam under the dictionary model.

    Columns: msg_id, term, occurrences, contribution and verdict. A positive contribution
    speaks for spam. With the difference of the class priors the contributions of a
    message add up to its spam score minus its ham score, which decides the verdict.
    """
    model = train_dictionary(_train_docs(spark, root), f"{run_folder(spark, 'explain_verdicts')}/dictionary")
    subjects = M.subjects(tables(spark, root).mail_files.where(F.col("split") == "TEST"))
    terms = subjects.select("msg_id", F.explode(TX.tokenize(TX.normalize("subject"))).alias("term"))
    found = terms.groupBy("msg_id", "term").agg(F.count("*").alias("occurrences"))
    weights = model.terms.select("term", (F.col("log_theta_1") - F.col("log_theta_0")).alias("weight"))
    found = found.join(weights, "term").withColumn("contribution", F.col("occurrences") * F.col("weight"))
    total = F.sum("contribution").over(Window.partitionBy("msg_id")) + (model.log_prior[1] - model.log_prior[0])
    return found.select("msg_id", "term", "occurrences", "contribution", F.when(total > 0, "spam").otherwise("ham").alias("verdict"))


def metric_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision and recall of both models on the test fold, and their difference, with 95% intervals.

    Columns: model, metric, value, low, high. Where the interval of the difference holds
    0, the test fold doesn't tell which model is better.
    """
    run = train_models(spark, root, "metric_confidence_intervals")
    predictions = "label", "dictionary_prediction", "tfidf_prediction"
    outcomes = _paired(run, run.test, ["msg_id", "label"]).groupBy(*predictions).count().orderBy(*predictions)
    rows = E.resampled_metrics([tuple(r) for r in outcomes.collect()])  # eight rows at most
    return spark.createDataFrame(rows, "model string, metric string, value double, low double, high double")


def evaluate_on_labeled_lines(spark: SparkSession, root: str) -> DataFrame:
    """Both models trained on the 'training' folder of labeled lines and evaluated on its 'test' folder."""
    t = tables(spark, root)
    folder = run_folder(spark, "evaluate_on_labeled_lines")
    lines = D.attach_labels(t.class_lines, t.categories).select(
        "line_id", "fold", "label", TX.normalize("text").alias("text")
    )
    lines = materialize(lines, f"{folder}/lines")
    train = lines.where(F.col("fold") == "training")
    test = lines.where(F.col("fold") == "test")
    dm = train_dictionary(train, f"{folder}/models/dictionary")
    tm = train_tfidf(train, f"{folder}/models/tfidf")
    parts = [
        m.score(test, "line_id", keep=["line_id", "label"]).withColumn("model", F.lit(name))
        for name, m in (("dictionary", dm), ("tfidf", tm))
    ]
    scored = parts[0].unionByName(parts[1])
    return E.confusion(scored, ["model"]).select(
        "model", *[F.col(c).cast("long") for c in ("n", "tp", "fp", "fn", "tn")], "accuracy", "precision", "recall"
    )


def _prediction(ham: str, spam: str):
    return F.when(F.col(spam) > F.col(ham), F.lit(1)).otherwise(F.lit(0)).cast("long")


def _paired(run, docs: DataFrame, keep: list[str]) -> DataFrame:
    """Both models' predictions and spam probabilities for documents, from one scoring pass."""
    both = score_both(run.dictionary, run.tfidf, docs, "msg_id", keep=keep)
    return both.select(
        *keep,
        _prediction("d_ham", "d_spam").alias("dictionary_prediction"),
        _prediction("t_ham", "t_spam").alias("tfidf_prediction"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("d_ham") - F.col("d_spam")))).alias("dictionary_p_spam"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("t_ham") - F.col("t_spam")))).alias("tfidf_p_spam"),
    )


def misclassified_messages(spark: SparkSession, root: str) -> DataFrame:
    """Test messages that at least one model gets wrong, with both predictions."""
    run = train_models(spark, root, "misclassified_messages")
    paired = _paired(run, run.test, ["msg_id", "label", "text"])
    wrong = (F.col("dictionary_prediction") != F.col("label")) | (F.col("tfidf_prediction") != F.col("label"))
    return paired.where(wrong).select(
        "msg_id", "label", "text", "dictionary_prediction", "tfidf_prediction", "dictionary_p_spam", "tfidf_p_spam"
    )


def model_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Test-fold and TEST-split messages on which the two models' predictions differ."""
    run = train_models(spark, root, "model_disagreements")
    test_fold = run.test.select("msg_id", F.lit("TRAIN").alias("split"), "label", "text")
    unlabeled = M.subjects(tables(spark, root).mail_files.where(F.col("split") == "TEST")).select(
        "msg_id", "split", F.lit(None).cast("long").alias("label"), TX.normalize("subject").alias("text")
    )
    paired = _paired(run, test_fold.unionByName(unlabeled), ["msg_id", "split", "label"])
    return paired.where(F.col("dictionary_prediction") != F.col("tfidf_prediction")).select(
        "msg_id", "split", "label", "dictionary_p_spam", "tfidf_p_spam"
    )


def precision_recall_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of each model at spam-probability thresholds 0.1 to 0.9."""
    run = train_models(spark, root, "precision_recall_by_threshold")
    return E.by_threshold(run.scored_test())


def auc_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of each model's spam probability on the test fold."""
    run = train_models(spark, root, "auc_by_model")
    return E.auc(run.scored_test())


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Observed spam rate against mean spam probability per probability bin and model."""
    run = train_models(spark, root, "score_calibration")
    c = E.calibration(run.scored_test())
    return c.select("model", "bin", F.col("n").cast("long"), F.col("n_spam").cast("long"), "mean_p_spam")


def filter_vs_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Each earlier filter's latest non-NULL verdicts against the TF-IDF model on the test fold."""
    run = train_models(spark, root, "filter_vs_model_agreement")
    scored = run.score("tfidf", run.test, keep=["msg_id", "label"])
    v = latest_verdicts(tables(spark, root).filter_verdicts).where(F.col("prediction").isNotNull())
    joined = v.join(scored.select("msg_id", "label", F.col("prediction").alias("model_prediction")), "msg_id")
    agg = joined.groupBy("filter_name").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("prediction") == F.col("model_prediction")).alias("n_agree"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_filter_right"),
        F.count_if(F.col("model_prediction") == F.col("label")).alias("n_model_right"),
    )
    return agg.select("filter_name", *[F.col(c).cast("long") for c in ("n", "n_agree", "n_filter_right", "n_model_right")])


def train_test_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty normalized subjects found in both folds: text, n_train, n_test, n_spam."""
    ex = examples(spark, root).where(F.col("text") != "")
    agg = ex.groupBy("text").agg(
        F.count_if(F.col("fold") == "train").alias("n_train"),
        F.count_if(F.col("fold") == "test").alias("n_test"),
        F.count_if(F.col("label") == 1).alias("n_spam"),
    )
    return agg.where((F.col("n_train") > 0) & (F.col("n_test") > 0)).select(
        "text", *[F.col(c).cast("long") for c in ("n_train", "n_test", "n_spam")]
    )


def top_terms_per_class(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most frequent training terms of each class: label, term_rank, term, term_count, doc_count.

    Ranking happens per label over the per-term counts, in two stages so no
    task ever holds a whole class's vocabulary.
    """
    rows = build_dictionary(spark, root)
    ranked = top_k(rows, "label", [F.col("term_count").desc(), F.col("term").asc()], k, "term_rank")
    return ranked.select("label", F.col("term_rank").cast("int"), "term", "term_count", "doc_count")


def term_log_odds(spark: SparkSession, root: str, min_docs: int = 5) -> DataFrame:
    """Spam log-odds of each training term found in at least ``min_docs`` documents."""
    folder = run_folder(spark, "term_log_odds")
    model = train_dictionary(_train_docs(spark, root), f"{folder}/dictionary")
    t = model.terms.where(F.col("doc_count_0") + F.col("doc_count_1") >= min_docs)
    return t.select(
        "term",
        F.col("doc_count_1").cast("long").alias("spam_docs"),
        F.col("doc_count_0").cast("long").alias("ham_docs"),
        (F.col("log_theta_1") - F.col("log_theta_0")).alias("log_odds"),
    )


def score_drift_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly spam probability of unlabeled TEST mail per model, to see when retraining is due.

    Both models are trained on the 'train' fold; every TEST-split message with
    a receive time is scored and grouped by the UTC week (Monday) it was
    received: model, week, n, mean_p_spam, n_flagged (prediction spam).
    """
    run = train_models(spark, root, "score_drift_by_week")
    files = tables(spark, root).mail_files.where(F.col("split") == "TEST")
    received = files.select("msg_id", "received_at").dropDuplicates(["msg_id"])
    verdict_rows = classify_messages(run, files).join(received, "msg_id").where(F.col("received_at").isNotNull())
    per_model = verdict_rows.select(
        utc_floor("received_at", "week").alias("week"),
        F.explode(
            F.array(
                F.struct(F.lit("dictionary").alias("model"), F.col("dictionary_p_spam").alias("p_spam"),
                         (F.col("dictionary_verdict") == "spam").alias("flagged")),
                F.struct(F.lit("tfidf").alias("model"), F.col("tfidf_p_spam").alias("p_spam"),
                         (F.col("tfidf_verdict") == "spam").alias("flagged")),
            )
        ).alias("s"),
    ).select("week", "s.*")
    agg = per_model.groupBy("model", "week").agg(
        F.count("*").cast("long").alias("n"),
        F.avg("p_spam").alias("mean_p_spam"),
        F.count_if("flagged").cast("long").alias("n_flagged"),
    )
    return agg.select("model", "week", "n", "mean_p_spam", "n_flagged")


def incremental_model_update(spark: SparkSession, root: str, first_pct: int = 50) -> DataFrame:
    """Fold newly labeled mail into saved models without retraining, then compare them on the test fold.

    Both models are trained and saved on the training rows whose split bucket
    is below ``first_pct`` (the labels at hand first), then updated with the
    remaining training rows (labels that arrive later). The saved statistics
    are sums, so the updated models equal models trained on the whole 'train'
    fold. Columns: model, n_train, n, tp, fp, fn, tn, accuracy, precision, recall.
    """
    from textsift.operators.naive_bayes import update_dictionary, update_tfidf

    folder = run_folder(spark, "incremental_model_update")
    ex = materialize(examples(spark, root), f"{folder}/examples")
    train = ex.where(F.col("fold") == "train")
    first, later = train.where(F.col("bucket") < first_pct), train.where(F.col("bucket") >= first_pct)
    d = update_dictionary(train_dictionary(first, f"{folder}/v1/dictionary"), later, f"{folder}/v2/dictionary")
    t = update_tfidf(train_tfidf(first, f"{folder}/v1/tfidf"), later, f"{folder}/v2/tfidf")
    test = ex.where(F.col("fold") == "test")
    parts = [m.score(test, "msg_id", keep=["msg_id", "label"]).withColumn("model", F.lit(name)) for name, m in
             (("dictionary", d), ("tfidf", t))]
    sizes = spark.createDataFrame(
        [("dictionary", d.n_docs[0] + d.n_docs[1]), ("tfidf", t.n_docs[0] + t.n_docs[1])], "model string, n_train long"
    )
    metrics = E.confusion(parts[0].unionByName(parts[1]), ["model"]).join(sizes, "model")
    return metrics.select(
        "model", "n_train", *[F.col(c).cast("long") for c in ("n", "tp", "fp", "fn", "tn")], "accuracy", "precision", "recall"
    )

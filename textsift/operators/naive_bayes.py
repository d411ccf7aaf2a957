"""Two multinomial Naive Bayes models trained and applied as Spark jobs.

* The **dictionary model** counts terms per class; its vocabulary grows with
  the corpus, so it lives in a table keyed by term and scoring joins it.
* The **TF-IDF model** hashes terms into ``num_features`` buckets (the hash of
  MLlib's ``HashingTF``), weights bucket counts by inverse document frequency
  (``IDF``: ln((N + 1) / (df + 1))) and fits multinomial Naive Bayes on the
  weights, with the smoothing and prior of MLlib's ``NaiveBayes``. Its table has
  at most ``num_features`` rows, a bound that does not grow with the data, so
  scoring broadcasts it and needs no shuffle for the lookup.

Training is one partial aggregation per model: term occurrences and per-document
presence are exploded side by side and summed by key, so a term that occurs in
a third of all documents is pre-summed on every mapper before the shuffle.

Formulas (alpha = 1 by default, c in {0 ham, 1 spam}):

    log_prior(c) = ln((N_c + alpha) / (N + 2 alpha))
    log_theta(c, j) = ln((S_cj + alpha) / (sum_j S_cj + alpha D))
    score(c) = log_prior(c) + sum over the document's features x_j log_theta(c, j)
    p_spam = 1 / (1 + exp(score(0) - score(1))), prediction 1 iff score(1) > score(0)

D is the vocabulary size (dictionary) or the width (TF-IDF). Models are saved
with the text settings (normalization, token pattern, labels) that scoring
must reuse.
"""

from __future__ import annotations

import json
import math
import time
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions import text as TX
from textsift.functions.hashing import murmur3_terms
from textsift.operators.util import occurrences_and_presence, scalar_row

DEFAULT_WIDTH = 500_000
# Largest bucket table broadcast to every task; a table of width W has at most W rows.
BROADCAST_MAX_BUCKETS = 4_000_000


@dataclass
class TextSettings:
    """How text is prepared before counting; saved with every model."""

    normalization: str = "lower; runs of non-letters/non-numbers to one space; trim; NULL as ''"
    non_word_pattern: str = TX.NON_WORD_RUN
    token_pattern: str = TX.TOKEN_PATTERN
    labels: dict = field(default_factory=lambda: {"0": "ham", "1": "spam"})
    positive_label: int = 1

    def normalize(self, text: Column | str) -> Column:
        """Raw text prepared as the model's training text was (NULL as '', lower case, one-space runs)."""
        c = F.col(text) if isinstance(text, str) else text
        lowered = F.lower(F.coalesce(c, F.lit("")))
        return F.trim(F.regexp_replace(lowered, self.non_word_pattern, " "))


def _tokens(text: Column, settings: TextSettings) -> Column:
    return TX.tokenize(text, settings.token_pattern)


def _check_two_classes(n0: int, n1: int) -> None:
    if n0 == 0 or n1 == 0:
        raise ValueError(
            f"training needs documents of both classes, got {n0} ham and {n1} spam"
        )


def _score_columns(ham: Column, spam: Column) -> list[Column]:
    return [
        ham.alias("ham_score"),
        spam.alias("spam_score"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(ham - spam))).alias("p_spam"),
        F.when(spam > ham, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("prediction"),
    ]


def _keep(docs: DataFrame, key: str, text_col: str, keep: list[str] | None) -> list[str]:
    cols = keep if keep is not None else [c for c in docs.columns if c != text_col]
    return cols if key in cols else [key, *cols]


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_settings(spark: SparkSession, path: str, settings: dict) -> None:
    """Write the model settings as one small JSON file through the Hadoop file system (no Spark job)."""
    p, fs = fs_path(spark, f"{path}/settings.json")
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(settings, sort_keys=True).encode("utf-8")))
    finally:
        out.close()


def read_settings(spark: SparkSession, path: str) -> dict:
    p, fs = fs_path(spark, f"{path}/settings.json")
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(data)


# ---------------------------------------------------------------- dictionary model


@dataclass
class DictionaryModel:
    """A saved dictionary Naive Bayes model: a term table plus class priors."""

    spark: SparkSession
    path: str
    alpha: float
    min_df: int
    n_docs: dict
    log_prior: dict
    token_total: dict
    vocabulary_size: int
    text: TextSettings
    train_seconds: float = 0.0

    @property
    def terms(self) -> DataFrame:
        """term, term_count_0/1, doc_count_0/1, log_theta_0/1 — one row per vocabulary term.

        The saved table holds the counts (sufficient statistics); log_theta is
        derived from them with the class token totals of the settings.
        """
        v = self.vocabulary_size
        denom = {c: math.log(self.token_total[c] + self.alpha * v) for c in (0, 1)}
        stats = self.spark.read.parquet(f"{self.path}/stats")
        counts = stats.where(
            F.col("term").isNotNull() & (F.col("doc_count_0") + F.col("doc_count_1") >= self.min_df)
        )
        return counts.select(
            "*",
            *[
                (F.log(F.col(f"term_count_{c}") + F.lit(self.alpha)) - F.lit(denom[c])).alias(f"log_theta_{c}")
                for c in (0, 1)
            ],
        )

    def rows(self) -> DataFrame:
        """One row per vocabulary term and label: term, label, term_count, doc_count, log_theta, log_prior."""
        t = self.terms
        per_label = [
            F.struct(
                F.lit(c).cast("long").alias("label"),
                F.col(f"term_count_{c}").alias("term_count"),
                F.col(f"doc_count_{c}").alias("doc_count"),
                F.col(f"log_theta_{c}").alias("log_theta"),
                F.lit(self.log_prior[c]).alias("log_prior"),
            )
            for c in (0, 1)
        ]
        return t.select("term", F.explode(F.array(*per_label)).alias("r")).select("term", "r.*")

    def score(self, docs: DataFrame, key: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
        """Score documents, one output row per distinct ``key``; no document is lost.

        Known terms add their log_theta per occurrence, unknown terms are
        ignored, a document with none scores the priors alone. Output: the
        ``keep`` columns (default all input columns but the text), ham_score,
        spam_score, p_spam, prediction.
        """
        keep = _keep(docs, key, text_col, keep)
        toks = docs.select(*keep, _tokens(F.col(text_col), self.text).alias("_tokens"))
        # A document without tokens keeps one row whose join key is unique to
        # it, so empty documents spread over the join instead of sharing NULL.
        occ = toks.select(*keep, F.explode_outer("_tokens").alias("_term")).withColumn(
            "_term", F.coalesce(F.col("_term"), F.concat(F.lit("\u0000"), F.col(key).cast("string")))
        )
        theta = self.terms.select(
            F.col("term").alias("_term"), F.col("log_theta_0").alias("_t0"), F.col("log_theta_1").alias("_t1")
        )
        joined = occ.join(theta, "_term", "left")
        sums = joined.groupBy(*keep).agg(
            F.sum(F.coalesce("_t0", F.lit(0.0))).alias("_s0"),
            F.sum(F.coalesce("_t1", F.lit(0.0))).alias("_s1"),
        )
        ham = F.lit(self.log_prior[0]) + F.col("_s0")
        spam = F.lit(self.log_prior[1]) + F.col("_s1")
        return sums.select(*keep, *_score_columns(ham, spam))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DictionaryModel":
        s = read_settings(spark, path)
        if s.get("model") != "dictionary":
            raise ValueError(f"{path} does not hold a dictionary model")
        return cls(
            spark=spark,
            path=path,
            alpha=s["alpha"],
            min_df=s["min_df"],
            n_docs={int(k): v for k, v in s["n_docs"].items()},
            log_prior={int(k): v for k, v in s["log_prior"].items()},
            token_total={int(k): v for k, v in s["token_total"].items()},
            vocabulary_size=s["vocabulary_size"],
            text=TextSettings(**s["text"]),
            train_seconds=s.get("train_seconds", 0.0),
        )


def term_counts(docs: DataFrame, text_col: str = "text", label_col: str = "label",
                settings: TextSettings | None = None) -> DataFrame:
    """Per term: term_count_0/1 (occurrences per class) and doc_count_0/1 (documents per class).

    Occurrences and per-document presence are exploded side by side and summed
    in one partial aggregation keyed by term.
    """
    return _term_stats(docs, text_col, label_col, settings).where(F.col("term").isNotNull())


def _term_stats(docs: DataFrame, text_col: str, label_col: str, settings: TextSettings | None) -> DataFrame:
    """term_counts plus one row with a NULL term whose doc counts are the class sizes."""
    settings = settings or TextSettings()
    # Class sizes come out of the same aggregation, pre-summed on every mapper.
    labeled = docs.withColumnRenamed(label_col, "_label")
    rows = occurrences_and_presence(labeled, _tokens(F.col(text_col), settings), "string", "term", ["_label"])

    def class_sum(value: str, c: int) -> Column:
        return F.sum(F.when(F.col("_label") == c, F.col(value)).otherwise(0)).cast("long")

    return rows.groupBy("term").agg(
        class_sum("_occ", 0).alias("term_count_0"),
        class_sum("_occ", 1).alias("term_count_1"),
        class_sum("_doc", 0).alias("doc_count_0"),
        class_sum("_doc", 1).alias("doc_count_1"),
    )


def log_priors(n_docs: dict, alpha: float) -> dict:
    n = n_docs[0] + n_docs[1]
    return {c: math.log((n_docs[c] + alpha) / (n + 2 * alpha)) for c in (0, 1)}


def train_dictionary(
    docs: DataFrame,
    path: str,
    alpha: float = 1.0,
    min_df: int = 1,
    text_col: str = "text",
    label_col: str = "label",
    settings: TextSettings | None = None,
) -> DictionaryModel:
    """Train the dictionary model on labeled documents and save it at ``path``.

    The vocabulary is the terms found in at least ``min_df`` documents of both
    classes together; other terms count for nothing in training or scoring.
    Both classes must be present. Two Spark jobs: the aggregation (written as
    the model's statistics table, every term kept so the model can be updated
    exactly) and the totals read back from it.
    """
    settings = settings or TextSettings()
    started = time.perf_counter()
    _term_stats(docs, text_col, label_col, settings).write.mode("overwrite").parquet(f"{path}/stats")
    return finish_dictionary(docs.sparkSession, path, alpha, min_df, settings, started)


def update_dictionary(model: DictionaryModel, docs: DataFrame, path: str, text_col: str = "text",
                      label_col: str = "label") -> DictionaryModel:
    """Fold newly labeled documents into a saved dictionary model, saving the result at ``path``.

    Counts are sums, so the saved statistics plus those of the new documents
    are exactly the statistics of training on all documents together; the
    update reads the old table and the new documents, never the old documents.
    """
    started = time.perf_counter()
    spark = docs.sparkSession
    old = spark.read.parquet(f"{model.path}/stats")
    new = _term_stats(docs, text_col, label_col, model.text)
    summed = old.unionByName(new).groupBy("term").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("term_count_0", "term_count_1", "doc_count_0", "doc_count_1")]
    )
    summed.write.mode("overwrite").parquet(f"{path}/stats")
    return finish_dictionary(spark, path, model.alpha, model.min_df, model.text, started)


def finish_dictionary(spark: SparkSession, path: str, alpha: float, min_df: int, settings: TextSettings,
                       started: float) -> DictionaryModel:
    """Read the totals of a saved statistics table and write the model settings."""
    saved = spark.read.parquet(f"{path}/stats")
    in_vocab = F.col("term").isNotNull() & (F.col("doc_count_0") + F.col("doc_count_1") >= min_df)
    totals = scalar_row(
        saved.agg(
            F.coalesce(F.sum(F.when(in_vocab, F.col("term_count_0"))), F.lit(0)).alias("t0"),
            F.coalesce(F.sum(F.when(in_vocab, F.col("term_count_1"))), F.lit(0)).alias("t1"),
            F.count_if(in_vocab).alias("v"),
            F.coalesce(F.sum(F.when(F.col("term").isNull(), F.col("doc_count_0"))), F.lit(0)).alias("n0"),
            F.coalesce(F.sum(F.when(F.col("term").isNull(), F.col("doc_count_1"))), F.lit(0)).alias("n1"),
        )
    )
    n_docs = {0: totals["n0"], 1: totals["n1"]}
    _check_two_classes(n_docs[0], n_docs[1])
    t0, t1, v = totals["t0"], totals["t1"], totals["v"]
    priors = log_priors(n_docs, alpha)
    elapsed = time.perf_counter() - started
    write_settings(
        spark,
        path,
        {
            "model": "dictionary",
            "alpha": alpha,
            "min_df": min_df,
            "n_docs": n_docs,
            "log_prior": priors,
            "token_total": {0: t0, 1: t1},
            "vocabulary_size": v,
            "text": asdict(settings),
            "train_seconds": elapsed,
        },
    )
    return DictionaryModel(spark, path, alpha, min_df, n_docs, priors, {0: t0, 1: t1}, v, settings, elapsed)


# ---------------------------------------------------------------- TF-IDF model


def bucket_array(tokens: Column, num_features: int) -> Column:
    """Feature bucket of every token, in order (the buckets ``HashingTF`` fills)."""
    return F.transform(murmur3_terms(tokens), lambda h: F.pmod(h, F.lit(num_features)))


def bucket_counts(docs: DataFrame, id_col: str, num_features: int = DEFAULT_WIDTH, text_col: str = "text",
                  settings: TextSettings | None = None, binary: bool = False) -> DataFrame:
    """Token counts per document and hash bucket: id, bucket, tf (as ``HashingTF`` counts them).

    With ``binary`` every filled bucket counts 1.0, as ``HashingTF(binary=True)``.
    """
    settings = settings or TextSettings()
    toks = docs.select(F.col(id_col), bucket_array(_tokens(F.col(text_col), settings), num_features).alias("_b"))
    counted = (
        toks.select(id_col, F.explode("_b").alias("bucket"))
        .groupBy(id_col, "bucket")
        .agg(F.count("*").cast("double").alias("tf"))
    )
    return counted.withColumn("tf", F.lit(1.0)) if binary else counted


@dataclass
class TfidfModel:
    """A saved hashed TF-IDF Naive Bayes model: a bucket table plus class priors."""

    spark: SparkSession
    path: str
    alpha: float
    num_features: int
    n_docs: dict
    log_prior: dict
    weight_total: dict
    text: TextSettings
    train_seconds: float = 0.0
    min_doc_freq: int = 0

    @property
    def n_train(self) -> int:
        return self.n_docs[0] + self.n_docs[1]

    @property
    def default_idf(self) -> float:
        """IDF of a bucket no training document fills: ln(N + 1) (0 when min_doc_freq > 0)."""
        return math.log(self.n_train + 1) if self.min_doc_freq <= 0 else 0.0

    def default_log_theta(self, c: int) -> float:
        """log_theta of an empty bucket for class c."""
        return math.log(self.alpha) - math.log(self.weight_total[c] + self.alpha * self.num_features)

    @property
    def buckets(self) -> DataFrame:
        """bucket, df, idf, weight_sum_0/1, log_theta_0/1 — one row per bucket with df > 0.

        The saved table holds per-bucket document frequencies and class token
        counts; IDF, weight sums and log_theta follow from them and the totals
        of the settings.
        """
        stats = self.spark.read.parquet(f"{self.path}/stats").where(F.col("bucket").isNotNull())
        idf = F.when(
            F.col("df") >= self.min_doc_freq, F.log(F.lit(float(self.n_train + 1)) / (F.col("df") + F.lit(1.0)))
        ).otherwise(F.lit(0.0))
        denom = {c: math.log(self.weight_total[c] + self.alpha * self.num_features) for c in (0, 1)}
        with_idf = stats.select("bucket", "df", idf.alias("idf"), "count_0", "count_1")
        weighted = with_idf.select(
            "bucket", "df", "idf", *[(F.col("idf") * F.col(f"count_{c}")).alias(f"weight_sum_{c}") for c in (0, 1)]
        )
        return weighted.select(
            "*",
            *[
                (F.log(F.col(f"weight_sum_{c}") + F.lit(self.alpha)) - F.lit(denom[c])).alias(f"log_theta_{c}")
                for c in (0, 1)
            ],
        )

    def rows(self) -> DataFrame:
        """One row per filled bucket and label: bucket, label, df, idf, weight_sum, log_theta, log_prior."""
        b = self.buckets
        per_label = [
            F.struct(
                F.lit(c).cast("long").alias("label"),
                F.col(f"weight_sum_{c}").alias("weight_sum"),
                F.col(f"log_theta_{c}").alias("log_theta"),
                F.lit(self.log_prior[c]).alias("log_prior"),
            )
            for c in (0, 1)
        ]
        return b.select("bucket", "df", "idf", F.explode(F.array(*per_label)).alias("r")).select(
            "bucket", "r.label", "df", "idf", "r.weight_sum", "r.log_theta", "r.log_prior"
        )

    def lookup(self) -> DataFrame:
        """_bucket, _w0, _w1 (idf times log_theta per class), broadcast: at most ``num_features`` rows."""
        table = self.buckets.select(
            F.col("bucket").alias("_bucket"),
            (F.col("idf") * F.col("log_theta_0")).alias("_w0"),
            (F.col("idf") * F.col("log_theta_1")).alias("_w1"),
        )
        return F.broadcast(table) if self.num_features <= BROADCAST_MAX_BUCKETS else table

    def bucket_rows(self, docs: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
        """Bucket counts per document: id, bucket, tf (documents without tokens give no rows)."""
        return bucket_counts(docs, id_col, self.num_features, text_col, self.text)

    def weights(self, docs: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
        """TF-IDF weights per document and filled bucket: id, bucket, weight (unseen buckets use ln(N + 1))."""
        tf = self.bucket_rows(docs, id_col, text_col)
        idf = self.buckets.select("bucket", "idf")
        idf = F.broadcast(idf) if self.num_features <= BROADCAST_MAX_BUCKETS else idf
        return tf.join(idf, "bucket", "left").select(
            id_col, "bucket", (F.col("tf") * F.coalesce(F.col("idf"), F.lit(self.default_idf))).alias("weight")
        )

    def score(self, docs: DataFrame, key: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
        """Score documents, one output row per distinct ``key``; no document is lost.

        Each token adds idf_j * log_theta(c, j) of its bucket j; buckets unseen
        in training use ln(N + 1) and the empty-bucket log_theta, so unknown
        terms still count. The bucket table is broadcast (at most
        ``num_features`` rows), so the only shuffle is the per-document sum.
        """
        keep = _keep(docs, key, text_col, keep)
        toks = docs.select(*keep, bucket_array(_tokens(F.col(text_col), self.text), self.num_features).alias("_b"))
        occ = toks.select(*keep, F.explode_outer("_b").alias("_bucket"))
        joined = occ.join(self.lookup(), "_bucket", "left")
        unseen0 = self.default_idf * self.default_log_theta(0)
        unseen1 = self.default_idf * self.default_log_theta(1)
        present = F.col("_bucket").isNotNull()
        c0 = F.when(present, F.coalesce(F.col("_w0"), F.lit(unseen0))).otherwise(F.lit(0.0))
        c1 = F.when(present, F.coalesce(F.col("_w1"), F.lit(unseen1))).otherwise(F.lit(0.0))
        sums = joined.groupBy(*keep).agg(F.sum(c0).alias("_s0"), F.sum(c1).alias("_s1"))
        ham = F.lit(self.log_prior[0]) + F.col("_s0")
        spam = F.lit(self.log_prior[1]) + F.col("_s1")
        return sums.select(*keep, *_score_columns(ham, spam))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TfidfModel":
        s = read_settings(spark, path)
        if s.get("model") != "tfidf":
            raise ValueError(f"{path} does not hold a TF-IDF model")
        return cls(
            spark=spark,
            path=path,
            alpha=s["alpha"],
            num_features=s["num_features"],
            n_docs={int(k): v for k, v in s["n_docs"].items()},
            log_prior={int(k): v for k, v in s["log_prior"].items()},
            weight_total={int(k): v for k, v in s["weight_total"].items()},
            text=TextSettings(**s["text"]),
            train_seconds=s.get("train_seconds", 0.0),
            min_doc_freq=s.get("min_doc_freq", 0),
        )


def bucket_stats(docs: DataFrame, num_features: int, text_col: str = "text", label_col: str = "label",
                 settings: TextSettings | None = None) -> DataFrame:
    """Per filled bucket: df (documents) and count_0/1 (token occurrences per class).

    One partial aggregation; the result has at most ``num_features`` rows plus
    one row with a NULL bucket whose ``df_0``/``df_1`` are the class sizes.
    """
    settings = settings or TextSettings()
    labeled = docs.withColumnRenamed(label_col, "_label")
    buckets = bucket_array(_tokens(F.col(text_col), settings), num_features)
    rows = occurrences_and_presence(labeled, buckets, "int", "bucket", ["_label"])

    def class_sum(value: str, c: int) -> Column:
        return F.sum(F.when(F.col("_label") == c, F.col(value)).otherwise(0)).cast("long")

    return rows.groupBy("bucket").agg(
        F.sum("_doc").cast("long").alias("df"),
        class_sum("_occ", 0).alias("count_0"),
        class_sum("_occ", 1).alias("count_1"),
        class_sum("_doc", 0).alias("df_0"),
        class_sum("_doc", 1).alias("df_1"),
    )


def train_tfidf(
    docs: DataFrame,
    path: str,
    alpha: float = 1.0,
    num_features: int = DEFAULT_WIDTH,
    text_col: str = "text",
    label_col: str = "label",
    settings: TextSettings | None = None,
    min_doc_freq: int = 0,
) -> TfidfModel:
    """Train the hashed TF-IDF model on labeled documents and save it at ``path``.

    A bucket's IDF is the same in every document, so its class weight sum is
    idf_j times its class token count, and the class weight total is
    ln(N + 1) * A_c - B_c with A_c the class token total and
    B_c = sum_j ln(df_j + 1) * count_cj. Two Spark jobs: the aggregation
    (written as the model table) and the totals read back from it. As in
    MLlib's ``IDF``, a bucket found in fewer than ``min_doc_freq`` documents
    gets IDF 0.
    """
    settings = settings or TextSettings()
    started = time.perf_counter()
    bucket_stats(docs, num_features, text_col, label_col, settings).write.mode("overwrite").parquet(f"{path}/stats")
    return _finish_tfidf(docs.sparkSession, path, alpha, num_features, min_doc_freq, settings, started)


def update_tfidf(model: TfidfModel, docs: DataFrame, path: str, text_col: str = "text",
                 label_col: str = "label") -> TfidfModel:
    """Fold newly labeled documents into a saved TF-IDF model, saving the result at ``path``.

    Document frequencies, class token counts and class sizes are sums, and
    IDF and weights follow from them, so the result equals training on all
    documents together.
    """
    started = time.perf_counter()
    spark = docs.sparkSession
    old = spark.read.parquet(f"{model.path}/stats")
    new = bucket_stats(docs, model.num_features, text_col, label_col, model.text)
    summed = old.unionByName(new).groupBy("bucket").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("df", "count_0", "count_1", "df_0", "df_1")]
    )
    summed.write.mode("overwrite").parquet(f"{path}/stats")
    return _finish_tfidf(spark, path, model.alpha, model.num_features, model.min_doc_freq, model.text, started)


def _finish_tfidf(spark: SparkSession, path: str, alpha: float, num_features: int, min_doc_freq: int,
                  settings: TextSettings, started: float) -> TfidfModel:
    """Read the totals of a saved bucket statistics table and write the model settings."""
    saved = spark.read.parquet(f"{path}/stats")
    filled = F.col("bucket").isNotNull() & (F.col("df") >= min_doc_freq)
    totals = scalar_row(
        saved.agg(
            *[F.coalesce(F.sum(F.when(filled, F.col(f"count_{c}"))), F.lit(0)).alias(f"a{c}") for c in (0, 1)],
            *[
                F.coalesce(F.sum(F.when(filled, F.log(F.col("df") + 1.0) * F.col(f"count_{c}"))), F.lit(0.0)).alias(f"b{c}")
                for c in (0, 1)
            ],
            *[F.coalesce(F.sum(F.when(F.col("bucket").isNull(), F.col(f"df_{c}"))), F.lit(0)).alias(f"n{c}") for c in (0, 1)],
        )
    )
    n_docs = {c: int(totals[f"n{c}"]) for c in (0, 1)}
    _check_two_classes(n_docs[0], n_docs[1])
    n = n_docs[0] + n_docs[1]
    weight_total = {c: math.log(n + 1) * float(totals[f"a{c}"]) - float(totals[f"b{c}"]) for c in (0, 1)}
    priors = log_priors(n_docs, alpha)
    elapsed = time.perf_counter() - started
    write_settings(
        spark,
        path,
        {
            "model": "tfidf",
            "alpha": alpha,
            "num_features": num_features,
            "min_doc_freq": min_doc_freq,
            "binary": False,
            "n_docs": n_docs,
            "log_prior": priors,
            "weight_total": weight_total,
            "text": asdict(settings),
            "train_seconds": elapsed,
        },
    )
    return TfidfModel(spark, path, alpha, num_features, n_docs, priors, weight_total, settings, elapsed, min_doc_freq)

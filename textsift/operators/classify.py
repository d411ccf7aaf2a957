"""Verdicts of both models side by side for unlabeled messages.

Both models read the same terms, so one pass scores them together: the
documents are tokenized and exploded once, each term meets the dictionary by
a join on the term and the TF-IDF bucket table by a broadcast lookup on its
bucket, and a single aggregation per document sums both models' scores. The
two models' outputs never need to be joined back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.functions import text as TX
from textsift.functions.hashing import term_bucket
from textsift.operators.naive_bayes import DictionaryModel, TfidfModel


def _p_spam(ham: Column, spam: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(ham - spam))


def _verdict(ham: Column, spam: Column) -> Column:
    return F.when(spam > ham, F.lit("spam")).otherwise(F.lit("ham"))


def score_both(dictionary: DictionaryModel, tfidf: TfidfModel, docs: DataFrame, key: str,
               text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Both models' class scores in one pass: keep columns, d_ham, d_spam, t_ham, t_spam.

    The models must prepare text alike (the same token pattern); every
    document keeps a row.
    """
    if dictionary.text.token_pattern != tfidf.text.token_pattern:
        raise ValueError("the two models tokenize differently; score them separately")
    keep = keep if keep is not None else [c for c in docs.columns if c != text_col]
    keep = keep if key in keep else [key, *keep]
    occ = docs.select(*keep, F.explode_outer(TX.tokenize(F.col(text_col), dictionary.text.token_pattern)).alias("_t"))
    # A document without terms keeps one row whose join key is unique to it.
    occ = occ.withColumn(
        "_term", F.coalesce(F.col("_t"), F.concat(F.lit("\u0000"), F.col(key).cast("string")))
    ).withColumn("_bucket", term_bucket(F.col("_t"), tfidf.num_features))
    theta = dictionary.terms.select(
        F.col("term").alias("_term"), F.col("log_theta_0").alias("_d0"), F.col("log_theta_1").alias("_d1")
    )
    joined = occ.join(theta, "_term", "left").join(tfidf.lookup(), "_bucket", "left")
    has_term = F.col("_t").isNotNull()
    unseen = {c: tfidf.default_idf * tfidf.default_log_theta(c) for c in (0, 1)}
    sums = joined.groupBy(*keep).agg(
        F.sum(F.coalesce("_d0", F.lit(0.0))).alias("_sd0"),
        F.sum(F.coalesce("_d1", F.lit(0.0))).alias("_sd1"),
        F.sum(F.when(has_term, F.coalesce(F.col("_w0"), F.lit(unseen[0]))).otherwise(F.lit(0.0))).alias("_st0"),
        F.sum(F.when(has_term, F.coalesce(F.col("_w1"), F.lit(unseen[1]))).otherwise(F.lit(0.0))).alias("_st1"),
    )
    return sums.select(
        *keep,
        (F.lit(dictionary.log_prior[0]) + F.col("_sd0")).alias("d_ham"),
        (F.lit(dictionary.log_prior[1]) + F.col("_sd1")).alias("d_spam"),
        (F.lit(tfidf.log_prior[0]) + F.col("_st0")).alias("t_ham"),
        (F.lit(tfidf.log_prior[1]) + F.col("_st1")).alias("t_spam"),
    )


def verdicts(dictionary: DictionaryModel, tfidf: TfidfModel, docs: DataFrame) -> DataFrame:
    """msg_id, subject, dictionary/tfidf p_spam and verdicts of documents with msg_id, subject, text."""
    both = score_both(dictionary, tfidf, docs, "msg_id", keep=["msg_id", "subject"])
    d_ham, d_spam, t_ham, t_spam = (F.col(c) for c in ("d_ham", "d_spam", "t_ham", "t_spam"))
    return both.select(
        "msg_id",
        "subject",
        _p_spam(d_ham, d_spam).alias("dictionary_p_spam"),
        _p_spam(t_ham, t_spam).alias("tfidf_p_spam"),
        _verdict(d_ham, d_spam).alias("dictionary_verdict"),
        _verdict(t_ham, t_spam).alias("tfidf_verdict"),
    )

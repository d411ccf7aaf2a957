"""Train and score many Naive Bayes variants in one pass.

Cross-validation folds, learning-curve sizes, minimum document frequencies and
hash widths are all *variants* of the same model. Training documents fall into
*parts*, and each variant trains on some of them. Every document is counted once,
for its part; the counts of a variant are the sums over its parts. A test document
names the ``variants`` that score it; its terms are taken once for all of them. Scoring joins
on ``(variant, term)`` or ``(variant, bucket)``. Tables with one row per variant
or per variant and part are broadcast: their size is what the caller lists.

The formulas are those of :mod:`textsift.operators.naive_bayes`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.functions import text as TX
from textsift.functions.hashing import murmur3_terms
from textsift.operators.util import occurrences_and_presence


def _score_cols(ham: Column, spam: Column) -> list[Column]:
    return [
        ham.alias("ham_score"),
        spam.alias("spam_score"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(ham - spam))).alias("p_spam"),
        F.when(spam > ham, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("prediction"),
    ]


def _class_sum(value: str, c: int) -> Column:
    return F.sum(F.when(F.col("label") == c, F.col(value)).otherwise(0)).cast("long")


def _check_variants_have_both_classes(doc_stats: DataFrame) -> None:
    bad = doc_stats.where((F.col("n0") == 0) | (F.col("n1") == 0)).select("variant").limit(5).collect()
    if bad:
        raise ValueError(f"variants without documents of both classes: {[r[0] for r in bad]}")


def _doc_stats(train: DataFrame, trains_on: DataFrame, alpha: float) -> DataFrame:
    by_part = train.groupBy("part").agg(
        F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")
    )
    stats = by_part.join(F.broadcast(trains_on), "part").groupBy("variant").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")
    )
    n = F.col("n0") + F.col("n1")
    return stats.withColumn("log_prior_0", F.log((F.col("n0") + alpha) / (n + 2 * alpha))).withColumn(
        "log_prior_1", F.log((F.col("n1") + alpha) / (n + 2 * alpha))
    )


def dictionary_variants(
    train: DataFrame, trains_on: DataFrame, test: DataFrame, settings: DataFrame, alpha: float = 1.0
) -> tuple[DataFrame, DataFrame]:
    """Train and score dictionary models per variant.

    ``train``: part, label, text. ``trains_on``: variant, part.
    ``test``: variants, key, label, text. ``settings``: variant, min_df.
    Returns ``(scored, sizes)``: scored rows (variant, key, label, ham_score,
    spam_score, p_spam, prediction) and vocabulary sizes (variant,
    vocabulary_size).
    """
    doc_stats = _doc_stats(train, trains_on, alpha)
    _check_variants_have_both_classes(doc_stats)
    rows = occurrences_and_presence(train, TX.tokenize("text"), "string", "term", ["part", "label"])
    by_part = rows.where(F.col("term").isNotNull()).groupBy("part", "term").agg(
        _class_sum("_occ", 0).alias("tc0"),
        _class_sum("_occ", 1).alias("tc1"),
        F.sum("_doc").alias("df"),
    )
    counts = by_part.join(F.broadcast(trains_on), "part").groupBy("variant", "term").agg(
        *[F.sum(c).alias(c) for c in ("tc0", "tc1", "df")]
    )
    vocab = counts.join(F.broadcast(settings.select("variant", "min_df")), "variant").where(
        F.col("df") >= F.col("min_df")
    )
    totals = vocab.groupBy("variant").agg(
        F.sum("tc0").alias("t0"), F.sum("tc1").alias("t1"), F.count("*").alias("vocabulary_size")
    )
    # A variant whose vocabulary is empty scores by the priors alone.
    totals = settings.select("variant").join(totals, "variant", "left").fillna(0)
    per_variant = F.broadcast(totals.join(doc_stats, "variant"))
    model = vocab.join(per_variant.select("variant", "t0", "t1", "vocabulary_size"), "variant").select(
        "variant",
        "term",
        (F.log(F.col("tc0") + alpha) - F.log(F.col("t0") + alpha * F.col("vocabulary_size"))).alias("_t0"),
        (F.log(F.col("tc1") + alpha) - F.log(F.col("t1") + alpha * F.col("vocabulary_size"))).alias("_t1"),
    )
    tokens = test.select("variants", "key", "label", TX.tokenize("text").alias("terms"))
    tokens = tokens.select(F.explode("variants").alias("variant"), "key", "label", "terms")
    test_toks = tokens.select("variant", "key", "label", F.explode_outer("terms").alias("term")).withColumn(
        "term", F.coalesce(F.col("term"), F.concat(F.lit("\u0000"), F.col("key").cast("string")))
    )
    sums = test_toks.join(model, ["variant", "term"], "left").groupBy("variant", "key", "label").agg(
        F.sum(F.coalesce("_t0", F.lit(0.0))).alias("_s0"), F.sum(F.coalesce("_t1", F.lit(0.0))).alias("_s1")
    )
    scored = sums.join(per_variant.select("variant", "log_prior_0", "log_prior_1"), "variant").select(
        "variant", "key", "label", *_score_cols(F.col("log_prior_0") + F.col("_s0"), F.col("log_prior_1") + F.col("_s1"))
    )
    sizes = per_variant.select("variant", F.col("vocabulary_size").cast("long"))
    return scored, sizes


def tfidf_variants(
    train: DataFrame, trains_on: DataFrame, test: DataFrame, settings: DataFrame, alpha: float = 1.0
) -> tuple[DataFrame, DataFrame]:
    """Train and score hashed TF-IDF models per variant.

    ``train``: part, label, text. ``trains_on``: variant, part.
    ``test``: variants, key, label, text.
    ``settings``: variant, num_features. Returns ``(scored, sizes)`` with
    sizes = (variant, n_buckets) — the buckets with df > 0.
    """
    widths = F.broadcast(settings.select("variant", F.col("num_features").cast("long")))
    doc_stats = _doc_stats(train, trains_on, alpha)
    _check_variants_have_both_classes(doc_stats)
    # Terms of a document may share a bucket, so document counts are taken per width.
    uses = trains_on.join(widths, "variant")
    hashed = train.select("part", "label", murmur3_terms(TX.tokenize("text")).alias("_h")).join(
        F.broadcast(uses.select("part", "num_features").distinct()), "part"
    )
    buckets = F.transform("_h", lambda h: F.pmod(h, F.col("num_features")))
    rows = occurrences_and_presence(hashed, buckets, "bigint", "bucket", ["part", "num_features", "label"])
    by_part = rows.where(F.col("bucket").isNotNull()).groupBy("part", "num_features", "bucket").agg(
        _class_sum("_occ", 0).alias("c0"), _class_sum("_occ", 1).alias("c1"), F.sum("_doc").alias("df")
    )
    stats = by_part.join(F.broadcast(uses), ["part", "num_features"]).groupBy("variant", "bucket").agg(
        *[F.sum(c).alias(c) for c in ("c0", "c1", "df")]
    )
    n_train = F.col("n0") + F.col("n1")
    weighted = stats.join(F.broadcast(doc_stats.select("variant", "n0", "n1")), "variant").select(
        "variant",
        "bucket",
        F.log((n_train + 1.0) / (F.col("df") + 1.0)).alias("idf"),
        "c0",
        "c1",
    ).select("*", (F.col("idf") * F.col("c0")).alias("s0"), (F.col("idf") * F.col("c1")).alias("s1"))
    totals = weighted.groupBy("variant").agg(
        F.sum("s0").alias("w0"), F.sum("s1").alias("w1"), F.count("*").alias("n_buckets")
    )
    per_variant = (
        totals.join(doc_stats, "variant")
        .join(widths, "variant")
        .withColumn("default_idf", F.log(F.col("n0") + F.col("n1") + 1.0))
        .withColumn("d0", F.log(F.col("w0") + alpha * F.col("num_features")))
        .withColumn("d1", F.log(F.col("w1") + alpha * F.col("num_features")))
    )
    per_variant = F.broadcast(per_variant)
    model = weighted.join(per_variant.select("variant", "d0", "d1"), "variant").select(
        "variant",
        "bucket",
        (F.col("idf") * (F.log(F.col("s0") + alpha) - F.col("d0"))).alias("_w0"),
        (F.col("idf") * (F.log(F.col("s1") + alpha) - F.col("d1"))).alias("_w1"),
    )
    hashes = test.select("variants", "key", "label", murmur3_terms(TX.tokenize("text")).alias("_h"))
    test_h = hashes.select(F.explode("variants").alias("variant"), "key", "label", "_h").join(widths, "variant")
    test_b = test_h.select(
        "variant",
        "key",
        "label",
        F.explode_outer(F.transform("_h", lambda h: F.pmod(h, F.col("num_features")))).alias("bucket"),
    )
    joined = test_b.join(model, ["variant", "bucket"], "left").join(
        per_variant.select("variant", "default_idf", "d0", "d1", "log_prior_0", "log_prior_1"), "variant"
    )
    present = F.col("bucket").isNotNull()
    u0 = F.col("default_idf") * (F.lit(float(np.log(alpha))) - F.col("d0"))
    u1 = F.col("default_idf") * (F.lit(float(np.log(alpha))) - F.col("d1"))
    c0 = F.when(present, F.coalesce(F.col("_w0"), u0)).otherwise(F.lit(0.0))
    c1 = F.when(present, F.coalesce(F.col("_w1"), u1)).otherwise(F.lit(0.0))
    sums = joined.groupBy("variant", "key", "label", "log_prior_0", "log_prior_1").agg(
        F.sum(c0).alias("_s0"), F.sum(c1).alias("_s1")
    )
    scored = sums.select(
        "variant", "key", "label", *_score_cols(F.col("log_prior_0") + F.col("_s0"), F.col("log_prior_1") + F.col("_s1"))
    )
    sizes = per_variant.select("variant", F.col("n_buckets").cast("long"))
    return scored, sizes

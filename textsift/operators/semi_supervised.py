"""A dictionary Naive Bayes model that also learns from texts nobody has labeled.

The model labels the unlabeled texts with its own probabilities and is trained again on
all texts, an unlabeled one counting in part as spam and in part as ham. Equal texts get
equal probabilities, so they are handled once, with their number.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.functions import text as TX
from textsift.operators.naive_bayes import DictionaryModel, finish_dictionary, train_dictionary
from textsift.operators.util import occurrences_and_presence
from textsift.sources.storage import run_folder, stored

ROUNDS = 10


def _shared_counts(scored: DataFrame) -> DataFrame:
    """The dictionary model's statistics of texts (text, n, p_spam) that are spam only in part."""
    rows = occurrences_and_presence(scored, TX.tokenize("text"), "string", "term", ["n", "p_spam"])
    part = {0: F.col("n") * (1 - F.col("p_spam")), 1: F.col("n") * F.col("p_spam")}
    sums = [F.sum(F.col(f"_{kind}") * part[c]).alias(f"{name}_{c}") for kind, name in (("occ", "term_count"), ("doc", "doc_count")) for c in (0, 1)]
    return rows.groupBy("term").agg(*sums)


def train_semi_supervised(labeled: DataFrame, unlabeled: DataFrame, path: str, rounds: int = ROUNDS) -> DictionaryModel:
    """Train on ``labeled`` (label, text) and ``unlabeled`` (text) normalized texts and save the last model at ``path``.

    Its vocabulary is all terms of both. The labeled texts must hold both classes. Each
    round's model is written before the next one starts.
    """
    spark, started = labeled.sparkSession, time.perf_counter()
    steps = run_folder(spark, "semi-supervised-rounds")
    model = train_dictionary(labeled, f"{steps}/0")
    known = spark.read.parquet(f"{steps}/0/stats")
    texts = stored(unlabeled.groupBy("text").agg(F.count("*").alias("n")), "unlabeled-texts")
    for k in range(1, rounds + 1):
        folder = path if k == rounds else f"{steps}/{k}"
        counts = known.unionByName(_shared_counts(model.score(texts, "text", keep=["text", "n"])))
        sums = [F.sum(c).alias(c) for c in known.columns if c != "term"]
        counts.groupBy("term").agg(*sums).write.mode("overwrite").parquet(f"{folder}/stats")
        # Parts of documents may add up to just below 1, so no term is left out for being rare.
        model = finish_dictionary(spark, folder, model.alpha, 0, model.text, started)
    return model

"""Toxicity scores by a factorization machine over hashed terms.

Terms are the distinct words of a text, hashed into buckets. Their document
counts per label, over all labelled texts, pick the buckets that tell the labels
apart. A factorization machine learns a weight for each of them and a short
vector whose products weigh pairs: a group's name beside an insult can count for
more than the two do alone.

A text without any chosen term, null and empty texts included, gets the model's
base rate. Without labels of both kinds every score is the share of toxic labels.
Where a document is labelled more than once, toxic wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.tables import held_out, read, stored
from textsift.llm.words import hashed_words

BUCKETS = 1 << 20
#: Buckets the machine learns about, the best by the likelihood-ratio test.
FEATURES = 1024
#: Labelled texts the machine is fitted on at most, drawn by a hash of their words.
FIT_ROWS = 40_000
#: Least likelihood ratio of a chosen term; chance exceeds it once in 10,000 terms.
MIN_RATIO = 15.0
THRESHOLD = 0.3
_CHUNK = 500


@dataclass
class FactorizationMachine:
    """``feature[bucket]`` is a bucket's number, or -1; ``pairs`` has a vector for each."""

    feature: np.ndarray
    bias: float
    weights: np.ndarray
    pairs: np.ndarray

    def score(self, texts: np.ndarray, features: np.ndarray, n_texts: int) -> np.ndarray:
        """Probability per text, from (text, feature) couples without repeats."""
        raw = self.bias + np.bincount(texts, self.weights[features], n_texts)
        for v in self.pairs[features].T:
            raw += 0.5 * (np.bincount(texts, v, n_texts) ** 2 - np.bincount(texts, v * v, n_texts))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def hash_terms(docs: DataFrame) -> DataFrame:
    """``docs`` with ``terms``, the buckets of the text's distinct words, in place of ``text``."""
    kept = [c for c in docs.columns if c not in ("text", "terms")]

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                rows = batch.slice(at, _CHUNK)
                hashes, counts = hashed_words([t or "" for t in rows.column("text").to_pylist()])
                texts = np.repeat(np.arange(rows.num_rows), counts)
                couples = np.unique(texts * BUCKETS + (hashes % BUCKETS).astype(np.int64))
                ends = np.searchsorted(couples, np.arange(rows.num_rows + 1) * BUCKETS).astype(np.int32)
                buckets = pa.array((couples % BUCKETS).astype(np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends), buckets)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), lists], names=[*kept, "terms"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    needed = docs.select(*kept, F.col("text").cast("string"))
    return needed.mapInArrow(terms, ", ".join([*fields, "terms array<int>"]))


def _choose_terms(labelled: DataFrame, totals: list[int]) -> np.ndarray:
    """Buckets whose document counts differ most between the labels."""
    terms = labelled.select("toxic", F.explode("terms").alias("bucket"))
    counts = terms.groupBy("bucket").agg(F.sum(1 - F.col("toxic")).alias("n0"), F.sum("toxic").alias("n1"))
    n = F.col("n0") + F.col("n1")
    ratio = F.lit(0.0)
    for k, total in enumerate(totals):
        share = total / sum(totals)
        with_term, without = F.col(f"n{k}"), F.lit(total) - F.col(f"n{k}")
        rest = F.greatest(F.lit(sum(totals)) - n, F.lit(1))
        ratio += F.when(with_term > 0, 2 * with_term * F.ln(with_term / (n * share))).otherwise(0)
        ratio += F.when(without > 0, 2 * without * F.ln(without / (rest * share))).otherwise(0)
    best = counts.select("bucket", ratio.alias("ratio")).where(F.col("ratio") >= MIN_RATIO)
    rows = best.orderBy(F.desc("ratio"), "bucket").limit(FEATURES).collect()
    return np.array(sorted(r["bucket"] for r in rows), np.int64)


def _fit(x: np.ndarray, y: np.ndarray, factors: int, epochs: int, seed: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Adam on the logistic loss; ``x`` has a row of 0 and 1 per text."""
    draw = np.random.default_rng(seed)
    rate = np.clip(y.mean(), 1e-4, 1 - 1e-4)
    values = [np.array([np.log(rate / (1 - rate))]), np.zeros(x.shape[1]), draw.normal(0, 0.05, (x.shape[1], factors))]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for epoch in range(epochs):
        order = draw.permutation(len(y))
        for at in range(0, len(y), 256):
            rows = order[at : at + 256]
            b, (bias, w, v), step = x[rows].astype(np.float64), values, step + 1
            sums = b @ v
            raw = bias + b @ w + 0.5 * ((sums**2).sum(1) - b @ (v**2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[rows]) / len(rows)
            from_x = b.T @ error
            slopes = [
                error.sum(keepdims=True),
                from_x + 1e-5 * w,
                b.T @ (error[:, None] * sums) - v * from_x[:, None] + 1e-4 * v,
            ]
            speed = 0.02 * (1 - epoch / epochs)
            for k, g in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                m, s = first[k] / (1 - 0.9**step), second[k] / (1 - 0.99**step)
                values[k] = values[k] - speed * m / (np.sqrt(s) + 1e-8)
    return float(values[0][0]), values[1], values[2]


def learn_toxicity(
    labelled: DataFrame, fit_rows: int = FIT_ROWS, factors: int = 8, epochs: int = 20, seed: int = 0
) -> FactorizationMachine:
    """Fit on ``labelled`` (terms, toxic 0 or 1); rows with a null label are left out.

    Term counts come from all rows. The machine itself is fitted on ``fit_rows``
    of them at most.
    """
    labelled = labelled.select("terms", F.col("toxic").cast("int")).where("toxic IN (0, 1)")
    by_label = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    totals = [by_label.get(0, 0), by_label.get(1, 0)]
    feature = np.full(BUCKETS, -1, np.int16)
    if not all(totals):
        base = np.clip(totals[1] / max(1, sum(totals)), 1e-6, 1 - 1e-6)
        return FactorizationMachine(feature, float(np.log(base / (1 - base))), np.zeros(0), np.zeros((0, factors)))
    chosen = _choose_terms(labelled, totals)
    feature[chosen] = np.arange(len(chosen))

    share = fit_rows / sum(totals)
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("terms"), F.lit(1_000_000)) < int(share * 1_000_000))
    known = F.array_intersect("terms", F.lit(chosen.tolist()).cast("array<int>"))
    rows = labelled.select("toxic", F.array_sort(known).alias("terms")).limit(fit_rows).collect()
    rows.sort(key=lambda r: (r["toxic"], r["terms"]))  # the same fit whatever order the rows arrive in
    x = np.zeros((len(rows), len(chosen)), np.uint8)
    for k, row in enumerate(rows):
        x[k, feature[row["terms"]]] = 1
    bias, weights, pairs = _fit(x, np.array([r["toxic"] for r in rows], np.float64), factors, epochs, seed)
    return FactorizationMachine(feature, bias, weights, pairs)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``docs`` without its terms, with ``score`` (0 to 1) and ``predicted`` (0 or 1)."""
    kept = [c for c in docs.columns if c not in ("terms", "score", "predicted")]
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                rows = batch.slice(at, _CHUNK)
                terms = rows.column("terms")
                texts = np.repeat(np.arange(rows.num_rows), pc.list_value_length(terms).to_numpy())
                features = model.feature[terms.flatten().to_numpy()]
                known = features >= 0
                scores = model.score(texts[known], features[known], rows.num_rows)
                columns = [*(rows.column(c) for c in kept), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "score", "predicted"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, "terms").mapInArrow(score, f"{fields}, score double, predicted int")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out from learning."""
    docs = read(spark, root, "documents").select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    docs = stored(hash_terms(docs), "toxicity-terms")
    labels = read(spark, root, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Labels grow with the documents, so they are merged, not broadcast, at every size.
    labelled = docs.where(~F.col("held_out")).join(labels.where("toxic IS NOT NULL").hint("merge"), "doc_id")
    machine = learn_toxicity(stored(labelled.select("terms", "toxic"), "toxicity-labelled"))
    return score_toxicity(docs, machine)

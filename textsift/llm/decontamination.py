"""Benchmark decontamination: n-gram seeds, then local alignment.

Seeds are the rare word trigrams of the benchmark items. Passages of documents around
any of the items' trigrams are cut out first, and they tell how common each is: it is no
seed if far more passages hold it than hold the rarer two thirds of its item's trigrams.
So phrases of everyday language do not join every document to every item, and an item
that is copied everywhere keeps its seeds. Passages with a seed are joined to its items
and aligned word by word with the Smith-Waterman algorithm, which scores copies with
words changed, added or dropped. Passages with too few of an item's words to reach the
score in any order are not aligned with it.

An edited copy that kept none of an item's seeds is not found. One that kept half of the
item in one piece has a seed, unless the item repeats itself.

An item is found in a document if the best alignment reaches ``MIN_SCORE`` of the
item's score against itself. Items of fewer than three words, null items and null
or empty documents match nothing. Items with equal texts are all reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.tables import read, stored
from textsift.llm.words import hashed_words

#: Words kept on both sides of seed hits; items longer than this are aligned in part by other hits.
MARGIN = 100
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Times by which more passages may hold a seed than the rarer two thirds of its item's trigrams.
COMMON = 20
#: Items with no more trigrams than this keep all of them as seeds.
FEW_TRIGRAMS = 6
_FILTER_BITS = 24
_CHUNK = 500


def _trigrams(words: np.ndarray) -> np.ndarray:
    """Hashes of all three-word windows, as signed 64-bit values."""
    w = words.astype(np.uint64)
    mixed = (w[:-2] * np.uint64(0x9E3779B97F4A7C15) + w[1:-1]) * np.uint64(0xBF58476D1CE4E5B9) + w[2:]
    mixed ^= mixed >> np.uint64(31)
    return (mixed * np.uint64(0x94D049BB133111EB)).view(np.int64)


def _item_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = hashed_words(batch.column("text").to_pylist())
        parts = np.split(words, np.cumsum(counts)[:-1])
        grams = [_trigrams(p).tolist() if len(p) > 2 else [] for p in parts]
        hashes = pa.list_(pa.int64())
        columns = [batch.column("item_id"), pa.array([p.tolist() for p in parts], hashes), pa.array(grams, hashes)]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "item_words", "grams"])


def _hits(texts: list[str | None], item_filter: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words, words per text, and the trigrams that pass ``item_filter``: hash, place and text of each."""
    words, counts = hashed_words([t or "" for t in texts])
    if len(words) < 3:
        nothing = np.zeros(0, np.int64)
        return words, counts, nothing, nothing, nothing
    doc = np.repeat(np.arange(len(counts)), counts)
    grams = _trigrams(words)
    at = np.flatnonzero(item_filter[grams >> (64 - _FILTER_BITS)] & (doc[:-2] == doc[2:]))
    return words, counts, grams[at], at, doc[at]


def _slot_filter(grams: DataFrame) -> np.ndarray:
    """One bit per slot of the hashed trigrams, whatever their number."""
    slots = grams.select(F.shiftright("gram", 64 - _FILTER_BITS).alias("slot")).distinct().toPandas()["slot"]
    item_filter = np.zeros(1 << _FILTER_BITS, bool)
    item_filter[slots.to_numpy(np.int64)] = True
    return item_filter


def rare_seeds(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """The ``grams`` (gram, item_id) that are rare enough for seeds, given in how many passages (gram, n) each occurs."""
    held = grams.join(counts, "gram", "left").select("gram", "item_id", F.coalesce("n", F.lit(0)).alias("n"))
    usual = F.expr("percentile_disc(2 / 3) WITHIN GROUP (ORDER BY n)")
    items = held.groupBy("item_id").agg(F.count("*").alias("size"), F.greatest(usual, F.lit(1)).alias("usual"))
    rare = (F.col("size") <= FEW_TRIGRAMS) | (F.col("n") <= COMMON * F.col("usual"))
    return held.join(items, "item_id").where(rare).select("gram", "item_id")


def _passages(docs: DataFrame, item_filter: np.ndarray) -> DataFrame:
    """The stretches of words around trigrams that pass ``item_filter``, with these trigrams."""
    shared = docs.sparkSession.sparkContext.broadcast(item_filter)

    def cut(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, counts, grams, hits, doc = _hits(rows.column("text").to_pylist(), shared.value)
        if not len(hits):
            return
        # A passage ends where the next hit is too far away to align with the same copy of an item.
        new = np.concatenate([[0], np.flatnonzero((np.diff(hits) > MARGIN) | (np.diff(doc) > 0)) + 1])
        last = np.append(new[1:], len(hits)) - 1
        starts = (np.cumsum(counts) - counts)[doc[new]]
        low = np.maximum(hits[new] - MARGIN, starts)
        high = np.minimum(hits[last] + 3 + MARGIN, starts + counts[doc[new]])
        hashes = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id").take(pa.array(doc[new])),
                pa.array(low - starts),
                pa.array([words[a:b].astype(np.int64) for a, b in zip(low, high, strict=True)], hashes),
                pa.array([np.unique(g) for g in np.split(grams, new[1:])], hashes),
            ],
            names=["doc_id", "first_word", "words", "grams"],
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                yield from cut(batch.slice(at, _CHUNK))

    return docs.mapInArrow(find, "doc_id long, first_word long, words array<long>, grams array<long>")


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score of each item within its passage, and the passage word it ends at.

    All couples advance together, one item word at a time.
    """
    n, width = len(items), max(map(len, passages))
    long = np.full((n, width), -1, np.int64)
    for k, p in enumerate(passages):
        long[k, : len(p)] = p
    slope = GAP * np.arange(width + 1)
    row, best, end = np.zeros((n, width + 1), np.int32), np.zeros(n, np.int32), np.zeros(n, np.int64)
    for k in range(max(map(len, items))):
        word = np.array([i[k] if k < len(i) else -2 for i in items])
        step = np.where(long == word[:, None], MATCH, MISMATCH)
        fresh = np.maximum(row + GAP, 0)
        fresh[:, 1:] = np.maximum(fresh[:, 1:], row[:, :-1] + step)
        # Gaps along the passage: the best cell to the left, less the words skipped.
        row = (np.maximum.accumulate(fresh - slope, axis=1) + slope).astype(np.int32)
        top = row.max(axis=1)
        end = np.where(top > best, row.argmax(axis=1), end)
        best = np.maximum(best, top)
    return best, end


def _may_reach(item: np.ndarray, passage: np.ndarray, min_score: float) -> bool:
    """Whether the passage has enough of the item's words: only these add to the score."""
    return np.count_nonzero(np.isin(item, passage)) >= min_score * len(item)


def _align_all(couples: DataFrame, min_score: float) -> DataFrame:
    """The best alignment of each item with its passage, where it reaches ``min_score``."""

    def align_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = zip(batch["item_words"], batch["words"], strict=True)
            batch = batch[np.fromiter((_may_reach(i, p, min_score) for i, p in both), bool, len(batch))]
            order = batch["words"].map(len).sort_values(kind="stable").index
            batch = batch.loc[order]
            for at in range(0, len(batch), 64):
                rows = batch.iloc[at : at + 64]
                score, end = align(list(rows["item_words"]), list(rows["words"]))
                share = score / (MATCH * rows["item_words"].map(len).to_numpy())
                yield rows[["doc_id", "item_id"]].assign(score=share, last_word=rows["first_word"].to_numpy() + end - 1)

    aligned = couples.mapInPandas(align_batches, "doc_id long, item_id long, score double, last_word long")
    return aligned.where(F.col("score") >= min_score)


def find_items(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Where ``benchmark`` (item_id, text) occurs in ``docs`` (doc_id, text).

    Returns one row per document and item found: doc_id, item_id, ``score`` (1 for
    a verbatim copy) and ``last_word``, the number of the document's word where the
    alignment ends.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna()
    items = stored(items.mapInArrow(_item_grams, "item_id long, item_words array<long>, grams array<long>"), "items")
    grams = stored(items.select(F.explode("grams").alias("gram"), "item_id").distinct(), "trigrams")
    passages = stored(_passages(docs, _slot_filter(grams)), "passages")

    place = ["doc_id", "first_word"]
    held = passages.select(*place, F.explode("grams").alias("gram"))
    seeds = stored(rare_seeds(grams, held.groupBy("gram").agg(F.count("*").alias("n"))), "seeds")
    couples = held.join(seeds, "gram")
    couples = couples.select(*place, "item_id").distinct()
    couples = couples.join(passages.select(*place, "words"), place)
    couples = couples.join(items.select("item_id", "item_words"), "item_id")
    best = F.max(F.struct("score", "last_word")).alias("best")
    found = _align_all(couples, min_score).groupBy("doc_id", "item_id").agg(best)
    return found.select("doc_id", "item_id", "best.score", "best.last_word")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(read(spark, root, "documents"), read(spark, root, "benchmark"))

"""Quality rules: text statistics and bands of n-gram perplexity per language.

Spark counts the 4-grams of the texts' UTF-8 bytes, which tell apart the characters
of every script. A modified Kneser-Ney model made from the counts is kept as one
sorted array of n-gram keys per order with their values, where n-grams are found by
binary search. It holds all n-grams of the corpus; so few bytes follow each other in
written text that their number levels off as the corpus grows. Each document gets its
perplexity per letter under the model, so
that marks between the words raise it however regular they are. For every
language the median logarithm and its median absolute deviation set a lower and
an upper bound; documents outside are rejected: shouting, symbols between words
and random letters lie above, endless repetition below.

Texts that are null, empty or blank have no words and no perplexity; the word
rule rejects them. Documents without a language share one band.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.language_id import letters
from textsift.llm.tables import read, stored
from textsift.llm.worker import kept_by_worker

ORDER = 4
BITS = 8
SYMBOLS = 1 << BITS
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Width of the band in robust standard deviations, and the least deviation assumed.
BAND_WIDTH = 6.0
LEAST_DEVIATION = 0.02
_BLANKS = b" \t\n\x0b\x0c\r"
_MARKS = b"#*$%&|<>"
_CHUNK = 500


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the 4-grams that end at each byte, and the texts' ends."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    start = bytes(ORDER - 1)
    symbols = np.frombuffer(start + start.join(encoded), np.uint8).astype(np.uint32)
    lengths = np.array([len(t) for t in encoded], np.int64)
    begins = np.cumsum(lengths + len(start)) - lengths
    keys = np.zeros(len(symbols) - len(start), np.uint32)
    for k in range(ORDER):
        keys = keys << np.uint32(BITS) | symbols[k : k + len(keys)]
    inside = np.ones(len(symbols), bool)
    inside[(begins[:, None] - np.arange(1, ORDER)).ravel()] = False
    return keys[inside[len(start) :]], np.cumsum(lengths)


def _letter_counts(texts: list[str]) -> np.ndarray:
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    before = np.concatenate([[0], np.cumsum(kept_by_worker("letters", letters)[codes])])
    return np.diff(before[np.cumsum([len(t) for t in texts])], prepend=0)


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each 4-gram of bytes occurs in all texts: gram, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                grams, n = np.unique(_grams(batch.column(0).slice(at, _CHUNK).to_pylist())[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(n)], names=["gram", "n"])

    texts = docs.select(F.col("text").cast("string")).dropna()
    return texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _looked_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray, otherwise: float) -> np.ndarray:
    """The values of ``wanted`` in a table with sorted keys."""
    if not len(keys):
        return np.full(len(wanted), otherwise)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


@dataclass
class KneserNey:
    """Per order, from 1: sorted n-gram keys, what they add to the shorter n-gram's share, and
    sorted context keys with the weight they leave to the shorter n-gram."""

    keys: list[np.ndarray]
    added: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """ln P(last symbol | the ones before) for each 4-gram key, seen in training or not."""
        p = np.full(len(grams), 1 / SYMBOLS)
        tables = zip(self.keys, self.added, self.contexts, self.backoff, strict=True)
        for order, (keys, added, contexts, backoff) in enumerate(tables, 1):
            gram = grams.astype(np.int64) % SYMBOLS**order
            p = p * _looked_up(gram // SYMBOLS, contexts, backoff, 1.0) + _looked_up(gram, keys, added, 0.0)
        return np.log(p)


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> KneserNey:
    """Modified Kneser-Ney model (three discounts per order) from sorted 4-gram keys and counts."""
    tables = [(grams.astype(np.int64), counts.astype(np.float64))]
    for order in range(ORDER - 1, 0, -1):  # shorter n-grams count the distinct symbols before them
        keys, n = np.unique(tables[0][0] % SYMBOLS**order, return_counts=True)
        tables.insert(0, (keys, n.astype(np.float64)))
    model = KneserNey([], [], [], [])
    for keys, n in tables:
        ones, twos, threes, fours = (max(1, int((n == k).sum())) for k in (1, 2, 3, 4))
        y = ones / (ones + 2 * twos)
        steps = [1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
        discounts = np.array([0, *(np.clip(d, 0.1, k + 0.9) for k, d in enumerate(steps))])
        discount = discounts[np.minimum(n, 3).astype(int)]
        contexts, inverse = np.unique(keys // SYMBOLS, return_inverse=True)
        total = np.bincount(inverse, n)
        model.keys.append(keys)
        model.added.append(((n - discount) / total[inverse]).astype(np.float32))
        model.contexts.append(contexts)
        model.backoff.append((np.bincount(inverse, discount) / total).astype(np.float32))
    return model


def _repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = np.zeros(len(words) + 2, bool)
    at = np.flatnonzero(np.fromiter((w in often for w in windows), bool, len(windows)))
    for k in range(3):
        covered[at + k] = True
    return int(covered.sum())


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text.

    Words are runs of anything but ASCII white space.
    """
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in re.split("\n", text) if line.strip(" \t\x0b\x0c\r")]
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, _BLANKS))),
        len(data) - len(data.translate(None, _MARKS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def measure(docs: DataFrame, model: KneserNey) -> DataFrame:
    """doc_id, lang, the text's statistics and ``log_perplexity`` (null without words)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                rows = batch.slice(at, _CHUNK)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                grams, ends = _grams(texts)
                distinct, which = np.unique(grams, return_inverse=True)
                sums = np.concatenate([[0], np.cumsum(shared.value.log_probabilities(distinct)[which])])[ends]
                loss = -np.diff(sums, prepend=0) / np.maximum(_letter_counts(texts), 1)
                columns = list(zip(*map(text_statistics, texts), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("lang")]
                    + [pa.array(c, pa.int64()) for c in columns]
                    + [pa.array(loss, mask=np.array(columns[0]) == 0)],
                    names=["doc_id", "lang", *names, "log_perplexity"],
                )

    needed = docs.select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string"))
    ids = needed.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{n} long" for n in names)
    return needed.mapInArrow(score, f"doc_id {ids}, lang string, {counts}, log_perplexity double")


def perplexity_bands(measured: DataFrame) -> DataFrame:
    """Per language the bounds ``low`` and ``high`` of a normal text's log perplexity."""
    group = F.coalesce("lang", F.lit("")).alias("band")
    rows = measured.where("NOT base_failed").select(group, "log_perplexity")
    middle = rows.groupBy("band").agg(F.percentile_approx("log_perplexity", 0.5, 1000).alias("median"))
    apart = rows.join(middle, "band").groupBy("band", "median")
    apart = apart.agg(F.percentile_approx(F.abs(F.col("log_perplexity") - F.col("median")), 0.5, 1000).alias("mad"))
    width = BAND_WIDTH * F.greatest(F.lit(LEAST_DEVIATION), 1.4826 * F.col("mad"))
    return apart.select("band", (F.col("median") - width).alias("low"), (F.col("median") + width).alias("high"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics, perplexity and verdict of ``docs`` (doc_id, text, lang).

    ``base_failed`` marks texts of under 50 words and those where over half of the
    words lie in repeated 3-word windows; ``kept`` also asks for a perplexity
    within the language's band.
    """
    counts = count_grams(docs).toArrow().sort_by("gram")
    model = kneser_ney(counts["gram"].to_numpy(), counts["n"].to_numpy())
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    measured = measure(docs, model).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated)
    measured = stored(measured, "perplexity")
    inside = F.col("log_perplexity").between(F.col("low"), F.col("high"))
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    banded = measured.withColumn("band", F.coalesce("lang", F.lit("")))
    return banded.join(perplexity_bands(measured), "band", "left").withColumn("kept", kept).drop("band", "low", "high")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge_quality(read(spark, root, "documents")).drop("lang")

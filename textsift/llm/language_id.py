"""Language identification by bit-sliced Bloom filters over letter trigrams.

Every language has a Bloom filter of the trigrams that are common in it. The
filters lie crosswise: for each filter position one row of bits, a bit per
language. Joining the rows of a trigram's positions by AND gives at once the
bitmask of all languages that contain it. Per document the masks are counted
for each language, the counts are corrected for the filters' false positives,
and the language with the highest count wins.

Texts that are null or have no letter get ``und`` and score 0, as do all texts
when no language was learned. A text with letters but no known trigram gets the
language with the most training text. Ties go to the first name in code point
order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from textsift.llm.tables import held_out, read
from textsift.llm.worker import kept_by_worker

UNDETERMINED = "und"
HASHES = 3
#: A trigram belongs to a language if it makes up at least this share of the language's
#: trigrams, which leaves at most 1 / MIN_SHARE of them ...
MIN_SHARE = 2e-5
#: ... and at least this part of its share in the language where it is most common.
MIN_OF_BEST = 0.2
_CHUNK_CHARS = 500_000


def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed trigrams of lower-cased texts, and where each text's trigrams end.

    Other characters than letters count as one blank; a trigram's middle is a letter.
    """
    texts = [t.lower() for t in texts]
    codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = kept_by_worker("letters", letters)[codes]
    codes = np.where(letter, codes, 0).astype(np.int64)
    grams = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    keep = letter[1:-1]
    ends = np.cumsum([len(t) + 1 for t in texts])
    kept = np.concatenate([[0], np.cumsum(keep)])
    return grams[keep], kept[np.minimum(ends, len(keep))]


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with a bounded number of bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    sizes = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        limit = (sizes[at - 1] if at else 0) + _CHUNK_CHARS
        to = max(at + 1, int(np.searchsorted(sizes, limit, "right")))
        yield batch.slice(at, to - at)
        at = to


@dataclass
class LanguageFilters:
    """What prediction needs; ``slices[p]`` has the languages whose filter has bit p set."""

    languages: list[str]
    slices: np.ndarray
    false_positives: np.ndarray
    most_common: int


def _positions(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    bits = np.uint64(size.bit_length() - 1)
    for k in range(HASHES):
        yield (mixed >> (np.uint64(64 - 20 * k) - bits)) & np.uint64(size - 1)


def learn_languages(docs: DataFrame) -> LanguageFilters:
    """Filters of every non-null ``lang`` in ``docs`` (text, lang), from counts over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            for lang in np.unique(langs):
                rows = batch.filter(pa.array(langs == lang))
                for part in _chunks(rows):
                    grams, n = np.unique(_trigrams(part.column("text").to_pylist())[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([str(lang)] * len(n)), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"]
                    )

    known = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = counts.withColumn("total", F.sum("n").over(Window.partitionBy("lang")))
    share = share.withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= MIN_SHARE)
    best = F.max("share").over(Window.partitionBy("gram"))
    rows = share.withColumn("best", best).where(F.col("share") >= MIN_OF_BEST * F.col("best")).toPandas()

    languages = sorted(rows["lang"].unique())
    largest = int(rows.groupby("lang").size().max()) if languages else 1
    size = 1 << max(10, (8 * largest - 1).bit_length())
    slices = np.zeros((size, -(-max(1, len(languages)) // 64)), np.uint64)
    filled = np.zeros(len(languages))
    for k, lang in enumerate(languages):
        positions = np.unique(np.concatenate(list(_positions(rows.gram[rows.lang == lang].to_numpy(), size))))
        slices[positions, k // 64] |= np.uint64(1 << k % 64)
        filled[k] = len(positions) / size
    totals = rows.groupby("lang")["total"].first()
    return LanguageFilters(languages, slices, filled**HASHES, int(np.argmax(totals)) if languages else 0)


def _best(filters: LanguageFilters, texts: list[str]) -> tuple[list[str], np.ndarray]:
    grams, ends = _trigrams(texts)
    n = np.diff(ends, prepend=0)
    if not filters.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    masks = None
    for p in _positions(grams, len(filters.slices)):
        masks = filters.slices[p] if masks is None else masks & filters.slices[p]
    found = np.empty((len(filters.languages), len(texts)))
    for k in range(len(filters.languages)):
        hits = np.concatenate([[0], np.cumsum(masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1))]).astype(np.int64)
        found[k] = np.diff(hits[ends], prepend=0)
    wrong = filters.false_positives[:, None]
    found = np.clip((found - wrong * n) / (1 - wrong), 0, None)
    best = np.where(found.max(axis=0) > 0, found.argmax(axis=0), filters.most_common)
    score = np.minimum(1, found.max(axis=0) / np.maximum(n, 1))
    return [filters.languages[b] if k else UNDETERMINED for b, k in zip(best, n, strict=True)], score


def predict_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's trigrams known in that language."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*kept).withColumn("text", F.col("text").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _chunks(batch):
                langs, score = _best(shared.value, [t or "" for t in rows.column("text").to_pylist()])
                columns = [*rows.columns, pa.array(langs, pa.string()), pa.array(score, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    filters = learn_languages(docs.where(~F.col("held_out")))
    return predict_language(docs.drop("lang"), filters).drop("text")

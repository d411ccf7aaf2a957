"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A text is the multiset of its five-word shingles. A shingle weighs its number of
occurrences times the mean inverse document frequency of its words. (Its own
document frequency would make the text that copies share the lightest part of
them.) Improved consistent weighted sampling (Ioffe, 2010) draws samples that two
texts share with a probability equal to their weighted Jaccard similarity. Groups
of samples form bands; texts that agree on a band are candidates, and their exact
weighted Jaccard similarity decides.

Candidates are not compared all with all. Texts with equal shingles count as one.
Shingles that no other candidate has bound a text's similarity from above, which
rules most couples out unseen. In every band's bucket the text with the least of
its own is compared with the others, and texts that link form a class. In buckets
that still hold several classes, members of the smallest ones are compared with
those of the others, more in each round, until all are one class or have been
compared or ruled out. So no link between candidates is lost, and a bucket of
thousands of copies takes little more than one comparison each.

Texts of one to four words have a single shingle of all their words. Texts without
words, null ones included, are alike to nothing and get a class of their own. Rows
that repeat a doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.llm.components import connected_components
from textsift.llm.tables import read, stored
from textsift.llm.words import hashed_words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: 10 bands of 3 samples miss one in 1,300 pairs at a similarity of 0.8 and fewer above.
BANDS, ROWS = 10, 3
WORD_SLOTS = 1 << 20
_CHUNK = 100
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _ODD2
    x ^= x >> np.uint64(27)
    return x * _ODD


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each slot of hashed words, over all ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n_docs = np.zeros(WORD_SLOTS + 1, np.int64), 0
        for batch in batches:
            n_docs += batch.num_rows
            for at in range(0, batch.num_rows, _CHUNK):
                words, counts = hashed_words([t or "" for t in batch.column("text").slice(at, _CHUNK).to_pylist()])
                rows = np.repeat(np.arange(len(counts)), counts)
                couples = np.unique(rows * WORD_SLOTS + (words % np.uint64(WORD_SLOTS)).astype(np.int64))
                np.add.at(seen, couples % WORD_SLOTS, 1)
        seen[WORD_SLOTS] = n_docs
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], names=["slot", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "slot long, n long")
    table = counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()  # WORD_SLOTS rows at most
    found = np.zeros(WORD_SLOTS + 1)
    found[table["slot"].to_numpy()] = table["n"].to_numpy()
    return np.log1p(found[-1] / np.maximum(found[:-1], 1)).astype(np.float32)


def weighted_shingles(texts: list[str | None], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, with their weights, and each text's number of them."""
    return shingles_of_words(*hashed_words([t or "" for t in texts]), idf)


def shingles_of_words(words: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``weighted_shingles`` of texts given as the hashes of all their words and each text's number of words."""
    n = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), n)
    start = np.arange(len(text)) + np.repeat(np.cumsum(counts) - counts - (np.cumsum(n) - n), n)
    end = np.repeat(np.cumsum(counts), n)
    key, weight, size = np.zeros(len(text), np.uint64), np.zeros(len(text), np.float32), np.zeros(len(text), np.float32)
    for k in range(SHINGLE_WORDS):
        at = start + k
        inside = at < end
        word = words[np.where(inside, at, 0)]
        key = np.where(inside, _mix(key + word + np.uint64(1)), key)
        weight += np.where(inside, idf[(word % np.uint64(WORD_SLOTS)).astype(np.int64)], 0)
        size += inside
    # The text's number on top keeps texts apart in one sort; 50 bits tell a text's shingles apart.
    key = text.astype(np.uint64) << np.uint64(50) | key >> np.uint64(14)
    order = np.argsort(key)
    key = key[order]
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    weight = np.add.reduceat((weight / np.maximum(size, 1))[order], new) if len(key) else weight
    key = key[new]
    per_text = np.bincount((key >> np.uint64(50)).astype(np.int64), minlength=len(counts))
    return key & np.uint64((1 << 50) - 1), weight, per_text


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from the lowest 21 bits."""
    return ((bits & np.uint64(0x1FFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-21)


def sample(keys: np.ndarray, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """The k-th consistent weighted sample of each text, as a hash of the shingle and its level."""
    random = _mix(keys + np.uint64((k + 1) * int(_ODD) % (1 << 64)))
    more = _mix(random)
    r = -np.log(_uniform(random) * _uniform(random >> np.uint64(21)))
    c = np.log(-np.log(_uniform(more) * _uniform(more >> np.uint64(21))))
    beta = _uniform(random >> np.uint64(42))
    level = np.floor(np.log(weights) / r + beta)
    value = c - r * (level - beta + 1)
    least = np.repeat(np.minimum.reduceat(value, starts), sizes)
    at = np.flatnonzero(value == least)
    at = at[np.searchsorted(at, starts)]  # ties go to the smallest shingle
    return _mix(keys[at] + level[at].astype(np.int64).astype(np.uint64) * _ODD2)


def signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Per text with words: doc_id, ``same`` (two hashes of all its shingles) and ``bands``."""
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def sign(rows: pa.RecordBatch) -> pa.RecordBatch:
        keys, weights, sizes = weighted_shingles(rows.column("text").to_pylist(), shared.value)
        some = np.flatnonzero(sizes)
        sizes = sizes[some]
        starts = np.cumsum(sizes) - sizes
        bands = np.zeros((len(some), BANDS), np.int64)
        same = np.zeros((len(some), 2), np.int64)
        if len(some):
            exact = keys * _ODD + weights.view(np.uint32)
            for k in range(2):
                exact = _mix(exact + np.uint64(1))
                same[:, k] = np.add.reduceat(exact, starts).view(np.int64)
            for band in range(BANDS):
                joint = np.full(len(some), band, np.uint64)
                for row in range(ROWS):
                    joint = _mix(joint + sample(keys, weights, starts, sizes, band * ROWS + row))
                bands[:, band] = joint.view(np.int64)
        columns = [rows.column("doc_id").take(pa.array(some)), *(pa.array(list(x), pa.list_(pa.int64())) for x in (same, bands))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "same", "bands"])

    def sign_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                yield sign(batch.slice(at, _CHUNK))

    return docs.mapInArrow(sign_all, "doc_id long, same array<long>, bands array<long>")


def _hashed(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc``, ``words`` (their hashes, a third of the size of its shingles) and the ``weight`` of all shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                rows = batch.slice(at, _CHUNK)
                words, counts = hashed_words([t or "" for t in rows.column("text").to_pylist()])
                _, weights, sizes = shingles_of_words(words, counts, shared.value)
                total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights, len(sizes))
                parts = [w.tobytes() for w in np.split(words.astype(np.uint32), np.cumsum(counts)[:-1])]
                columns = [rows.column("doc_id"), pa.array(parts, pa.binary()), pa.array(total)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "words", "weight"])

    return docs.mapInArrow(encode, "doc long, words binary, weight double")


def _shingles(words: list[bytes], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``weighted_shingles`` of texts in the form of ``_hashed``."""
    counts = np.fromiter((len(w) // 4 for w in words), np.int64, len(words))
    return shingles_of_words(np.frombuffer(b"".join(words), np.uint32).astype(np.uint64), counts, idf)


def _common_weights(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc``, its ``weight`` and ``common``, the weight of those of its shingles that other ``texts`` have too."""
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                rows = batch.slice(at, _CHUNK)
                keys, weights, sizes = _shingles(rows.column("words").to_pylist(), shared.value)
                docs = np.repeat(rows.column("doc").to_numpy(), sizes)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys.view(np.int64), docs, weights)], names=["key", "doc", "weight"])

    shingles = texts.select("doc", "words").mapInArrow(weigh, "key long, doc long, weight float")
    own = shingles.groupBy("key").agg(F.min("doc").alias("doc"), F.max("doc").alias("last"), F.max("weight").alias("own"))
    own = own.where("doc = last").groupBy("doc").agg(F.sum("own").alias("own"))
    common = F.col("weight") - F.coalesce("own", F.lit(0.0))
    return texts.select("doc", "weight").join(own, "doc", "left").select("doc", "weight", common.alias("common"))


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones; keys ascend."""
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    common = b[0][at] == a[0]
    shared = np.minimum(a[1][common], b[1][at[common]]).sum(dtype=np.float64)
    return float(shared / (a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64) - shared))


def _similar(couples: DataFrame, texts: DataFrame, idf: np.ndarray, min_similarity: float) -> DataFrame:
    """The ``couples`` (a, b) whose weighted Jaccard similarity is high enough."""
    shared = couples.sparkSession.sparkContext.broadcast(idf)

    def side(rows: pa.RecordBatch, name: str) -> list[tuple[np.ndarray, np.ndarray]]:
        """Shingles and weights of one side's texts, worked out once for each text."""
        _, first, place = np.unique(rows.column(name).to_numpy(), return_index=True, return_inverse=True)
        keys, weights, sizes = _shingles(rows.column(f"{name}_words").take(pa.array(first)).to_pylist(), shared.value)
        ends = np.cumsum(sizes)[:-1]
        texts = list(zip(np.split(keys, ends), np.split(weights, ends), strict=True))
        return [texts[i] for i in place]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                rows = batch.slice(at, _CHUNK)
                alike = [weighted_jaccard(x, y) >= min_similarity for x, y in zip(side(rows, "a"), side(rows, "b"), strict=True)]
                yield rows.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    for name in "ab":
        couples = couples.join(texts.select(F.col("doc").alias(name), F.col("words").alias(f"{name}_words")), name)
    return couples.mapInArrow(compare, "a long, b long")


def _mixed(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``members`` of buckets that hold several classes, with ``class`` and its ``size`` there."""
    if roots is None:
        members = members.withColumn("class", F.col("doc"))
    else:
        members = members.join(roots.withColumnRenamed("node", "doc"), "doc", "left")
        members = members.withColumn("class", F.coalesce("root", "doc")).drop("root")
    sizes = members.groupBy("bucket", "class").agg(F.count("*").alias("size"))
    classes = sizes.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    several = classes.where("low < high").select("bucket")
    return stored(members.join(several, "bucket").join(sizes, ["bucket", "class"]), "near-members")


def _link(members: DataFrame, texts: DataFrame, idf: np.ndarray, min_similarity: float) -> DataFrame | None:
    """``node`` and ``root`` of all texts linked within the buckets of ``members``.

    ``members`` has bucket, band (the bucket's place in ``bands``), doc, bands, weight and common.
    """
    roots, leaders = None, 1
    mixed = _mixed(members, roots)
    while not mixed.isEmpty():
        order = Window.partitionBy("bucket").orderBy("size", F.desc(F.col("common") / F.col("weight")), "doc")
        lead = mixed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= leaders).drop("rank", "band", "size")
        lead = stored(lead, "near-leaders")
        a, b = lead.alias("a"), mixed.alias("b")
        most = F.least("a.common", "b.common")  # what the two may share at most
        possible = most * (1 + min_similarity) >= (F.col("a.weight") + F.col("b.weight")) * (min_similarity * (1 - 1e-6))
        near = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.class") != F.col("b.class")) & possible
        if roots is not None:
            # Texts that share several buckets are compared in the first of them.
            before = (F.slice(f"{side}.bands", F.lit(1), F.col("b.band")) for side in "ab")
            near &= ~F.arrays_overlap(*before)
        couples = a.join(b, near).select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct()
        links = _similar(couples, texts, idf, min_similarity)
        if roots is not None:
            links = links.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        roots = connected_components(links)
        rest = mixed.drop("class", "size").join(lead.select("bucket", "doc"), ["bucket", "doc"], "left_anti")
        mixed = _mixed(rest, roots)
        leaders *= 16
    return roots


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """doc_id and ``class_id``, the smallest doc_id of the texts it is linked with, for ``docs`` (doc_id, text)."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    idf = word_weights(docs)
    signed = stored(signatures(docs, idf), "signatures")
    # Equal texts count as one, the one with the smallest id.
    equal = signed.groupBy("same").agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"))
    equal = stored(equal, "distinct-texts")
    buckets = equal.select("doc", "bands", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stored(buckets.join(shared, "bucket"), "buckets")
    candidates = docs.join(members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
    texts = stored(_hashed(candidates.dropDuplicates(["doc_id"]), idf), "words")
    # A text with too much of its own is like no other.
    weights = _common_weights(texts, idf).where(F.col("common") >= F.col("weight") * (min_similarity * (1 - 1e-6)))
    roots = _link(members.join(weights, "doc"), texts, idf, min_similarity)

    classes = equal.select("same", "doc")
    if roots is not None:
        classes = classes.join(roots, F.col("doc") == F.col("node"), "left")
        classes = classes.select("same", F.coalesce("root", "doc").alias("doc"))
    found = signed.join(classes, "same").groupBy("doc_id").agg(F.min("doc").alias("class_id"))
    ids = docs.select("doc_id").distinct()
    return ids.join(found, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, root, "documents"))

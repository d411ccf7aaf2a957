"""Scoring documents by cross-entropy difference between two language models.

A target model (of texts one wants more of) and a background model (of all other
texts) have the same form: word bigrams interpolated with word frequencies over
one shared vocabulary. A document's score is the mean over its words of the
background model's loss minus the target model's: the higher, the more it reads
like the target. A document's own counts are taken out of the model it belongs to,
so none vouches for itself.

Every word and bigram of the corpus has a count of its own, under a 64-bit hash, and
the counts never lie in one place together. Documents are handled in groups: a group
cuts its distinct words and bigrams by hash into ``FAN`` parts, sends off each with its
counts and gets back those of the whole corpus. So a word found everywhere is sent once
a group, not once a document. Where there are more than ``FAN`` groups, at most about
that many meet in one place, which asks on for all of them in the same way, with finer
parts. So a group sends ``FAN`` rows however large the corpus is, and a place holds no
more than a few groups do; a corpus ``FAN`` times as large takes one more such step.

Texts that are null or have no word get score 0. Without target texts the target
model knows nothing and all words cost it the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.tables import read, stored
from textsift.llm.words import LongWordHashes, hashed_words

#: Weight of the bigram estimate against the word frequency.
BIGRAM_WEIGHT = 0.6
#: Words of a group of documents.
GROUP_WORDS = 1 << 19
#: Parts that a group's words and bigrams are cut into, and groups that meet in one place.
FAN = 1 << 10
_CHUNK = 100


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed byte by byte: all lowest bytes first, then the next ones."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in groups: their ids and numbers of words, the distinct words, and all words as places among these."""

    def group() -> pa.RecordBatch:
        places, vocabulary = pd.factorize(np.concatenate([w for _, w, _ in held]))
        columns = [pa.concat_arrays([i for i, _, _ in held]), pa.array(np.concatenate([n for _, _, n in held]))]
        columns = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        columns += [pa.array([_pack(x)], pa.binary()) for x in (vocabulary, places)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_ids", "counts", "vocabulary", "words"])

    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, _CHUNK):
            rows = batch.slice(at, _CHUNK)
            words, counts = hashed_words([t or "" for t in rows.column("text").to_pylist()], LongWordHashes)
            held.append((rows.column("doc_id"), words, counts))
            size += len(words)
            if size >= GROUP_WORDS:
                yield group()
                held, size = [], 0
    if held:
        yield group()


class _Grams:
    """The words and bigrams of a group of documents.

    ``words`` and ``pairs`` give each word, and each word with the one before it, as
    places in ``keys``, the ascending hashes of all distinct ones. Words have even
    hashes, bigrams odd ones.
    """

    def __init__(self, group: dict) -> None:
        self.counts = np.array(group["counts"], np.int64)
        self.texts = np.repeat(np.arange(len(self.counts)), self.counts)
        self.target = np.zeros(len(self.counts), np.int64)
        self.target[group["targets"] or []] = 1
        self.starts = (np.cumsum(self.counts) - self.counts)[self.counts > 0]
        vocabulary, words = _unpack(group["vocabulary"]), _unpack(group["words"]).astype(np.int64)
        before = np.concatenate([[0], words[:-1]]).astype(np.int64)[: len(words)]
        before[self.starts] = len(vocabulary)  # the start of a text
        pairs, distinct = pd.factorize(before * len(vocabulary) + words)
        first, second = np.divmod(distinct, max(1, len(vocabulary)))
        mixed = np.append(vocabulary, np.uint64(0))[first] * np.uint64(0x9E3779B97F4A7C15) + vocabulary[second]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        keys = np.concatenate([vocabulary & ~np.uint64(1), mixed | np.uint64(1)])
        order = np.argsort(keys)
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        self.keys, self.words, self.pairs = keys[order], place[words], place[pairs + len(vocabulary)]


_ASKED = "group long, part long, keys binary, n0 binary, n1 binary"
_TOLD = "group long, part long, n0 binary, total0 long, n1 binary, total1 long, vocabulary long"


def _cut(group: int, part: int, fan: int, width: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """Ascending hashes of a part and their counts in both models, cut into ``fan`` finer parts.

    ``width`` is the range of hashes of a finer part. Empty parts are sent too, as each
    also tells its share of the totals.
    """
    parts = np.arange(part * fan, part * fan + fan)
    cuts = np.searchsorted(columns[0], parts[1:].astype(np.uint64) * np.uint64(width))
    packed = [pa.array([_pack(x) for x in np.split(c, cuts)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(np.full(fan, group)), pa.array(parts), *packed], names=["group", "part", "keys", "n0", "n1"])


def _ask(groups: DataFrame, fan: int) -> DataFrame:
    """Each group's distinct hashes and their counts in both models, in parts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                group = batch.slice(k, 1).to_pylist()[0]
                grams = _Grams(group)
                of_model = grams.target[grams.texts]
                columns = [grams.keys]
                for model in (0, 1):
                    mine = of_model == model
                    columns.append(sum(np.bincount(x[mine], minlength=len(grams.keys)) for x in (grams.words, grams.pairs)))
                yield _cut(group["group"], 0, fan, 2**64 // fan, columns)

    return groups.mapInArrow(ask, _ASKED)


class _Meeting:
    """What several groups ask of one part: their distinct hashes and the sums of their counts."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows
        keys = [_unpack(k) for k in rows["keys"].to_pylist()]
        self.ends = np.cumsum([len(k) for k in keys])[:-1]
        self.keys, self.place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = [np.concatenate([_unpack(x) for x in rows[n].to_pylist()]) for n in ("n0", "n1")]
        self.counts = [np.bincount(self.place, n, len(self.keys)).astype(np.int64) for n in counts]

    def tell(self, counts: list[np.ndarray], totals: list[int], vocabulary: int) -> pa.Table:
        """For each group, the corpus's counts of its hashes, and the part's totals."""
        columns = {"group": self.rows["group"], "part": self.rows["part"]}
        for model, n in enumerate(counts):
            columns[f"n{model}"] = pa.array([_pack(x) for x in np.split(n[self.place], self.ends)], pa.binary())
            columns[f"total{model}"] = pa.array(np.full(self.rows.num_rows, totals[model]))
        return pa.table({**columns, "vocabulary": pa.array(np.full(self.rows.num_rows, vocabulary))})


def _told(answers: pa.Table) -> tuple[list[np.ndarray], list[int], int]:
    """The corpus's counts of all hashes that a group asked for, in ascending order, and the totals."""
    answers = answers.sort_by("part")
    counts = [np.concatenate([_unpack(x) for x in answers[n].to_pylist()]).astype(np.int64) for n in ("n0", "n1")]
    return counts, [sum(answers[n].to_pylist()) for n in ("total0", "total1")], sum(answers["vocabulary"].to_pylist())


def _corpus_counts(asked: DataFrame, n_groups: int, fan: int, width: int) -> DataFrame:
    """Answers to what ``n_groups`` groups ask of each part; ``width`` is the range of hashes of a part."""

    def answer(rows: pa.Table) -> pa.Table:
        meeting = _Meeting(rows)
        words = meeting.keys & np.uint64(1) == 0
        return meeting.tell(meeting.counts, [int(n[words].sum()) for n in meeting.counts], np.count_nonzero(words))

    if n_groups <= fan or width < fan:
        return asked.groupBy("part").applyInArrow(answer, _TOLD)

    def ask_on(key: tuple, rows: pa.Table) -> pa.Table:
        meeting = _Meeting(rows.drop_columns("place"))
        return pa.Table.from_batches([_cut(key[0].as_py(), rows["part"][0].as_py(), fan, width // fan, [meeting.keys, *meeting.counts])])

    def pass_on(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return _Meeting(rows.drop_columns("place")).tell(*_told(answers))

    # Each part has as many places as its groups need; a place then asks as one group.
    n_places = -(-n_groups // fan)
    place = F.col("part") * n_places + F.pmod(F.xxhash64("group"), F.lit(n_places))
    asked = stored(asked.withColumn("place", place), "asked-counts")
    further = stored(asked.groupBy("place").applyInArrow(ask_on, _ASKED), "merged-counts")
    answers = _corpus_counts(further, n_places, fan, width // fan)
    return asked.groupBy("place").cogroup(answers.groupBy("group")).applyInArrow(pass_on, _TOLD)


def _losses(grams: _Grams, seen: list[np.ndarray], totals: list[int], vocabulary: int) -> list[np.ndarray]:
    """Each text's mean loss by both models, given the corpus's counts of ``grams.keys``."""

    def own(places: np.ndarray) -> np.ndarray:
        """How often each word or bigram occurs in its own text."""
        couples, distinct = pd.factorize(grams.texts * len(grams.keys) + places)
        return np.bincount(couples, minlength=len(distinct))[couples]

    own_words, own_pairs = own(grams.words), own(grams.pairs)
    losses = []
    for model in (0, 1):
        mine = grams.target[grams.texts] == model
        n_words = seen[model][grams.words] - own_words * mine
        n_pairs = seen[model][grams.pairs] - own_pairs * mine
        frequency = (n_words + 1) / (totals[model] - grams.counts[grams.texts] * mine + vocabulary)
        before = np.concatenate([[0], n_words[:-1]])[: len(n_words)]
        before[grams.starts] = 0
        weight = np.where(before > 0, BIGRAM_WEIGHT, 0)
        p = weight * np.minimum(1, n_pairs / np.maximum(before, 1)) + (1 - weight) * frequency
        losses.append(np.bincount(grams.texts, -np.log(p), len(grams.counts)) / np.maximum(grams.counts, 1))
    return losses


def score_documents(docs: DataFrame, labels: DataFrame | None = None, fan: int = FAN) -> DataFrame:
    """n_words, both models' mean losses and ``score`` for ``docs`` (doc_id, text).

    ``labels`` (doc_id, target boolean) tells the target texts; without it, ``docs`` has the column ``target``.
    ``fan``, a power of two, is explained above; scores don't depend on it.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{ids}>, counts array<long>, vocabulary binary, words binary"
    groups = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(_group, schema)
    groups = stored(groups.withColumn("group", F.monotonically_increasing_id()), "word-groups")
    n_groups = groups.count()

    # Labels grow with the documents, so they are merged, not broadcast, at every size.
    wanted = (docs if labels is None else labels).where("target").select("doc_id").distinct()
    targets = groups.select("group", F.posexplode("doc_ids").alias("place", "doc_id")).join(wanted.hint("merge"), "doc_id")
    targets = targets.groupBy("group").agg(F.collect_list("place").alias("targets"))
    groups = groups.join(targets.hint("merge"), "group", "left")
    answers = _corpus_counts(_ask(groups, fan), n_groups, fan, 2**64 // fan)

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        grams = _Grams(group.to_pylist()[0])
        seen, totals, vocabulary = _told(answers)
        losses = _losses(grams, seen, totals, vocabulary + 1)
        doc_ids = group["doc_ids"].combine_chunks().flatten()
        names = ["doc_id", "n_words", "background_loss", "target_loss", "score"]
        return pa.table([doc_ids, *map(pa.array, [grams.counts, *losses, losses[0] - losses[1]])], names=names)

    scored = groups.groupBy("group").cogroup(answers.groupBy("group"))
    return scored.applyInArrow(score, f"doc_id {ids}, n_words long, background_loss double, target_loss double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much every document reads like those labelled as good."""
    labels = read(spark, root, "labels").groupBy("doc_id").agg((F.max("quality") == 1).alias("target"))
    return score_documents(read(spark, root, "documents"), labels)

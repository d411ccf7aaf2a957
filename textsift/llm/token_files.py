"""Token ids of a corpus in directly addressable binary files.

An id is split into 8-bit chunks, one level per chunk. A level keeps a byte for
every id that reaches it, and a bitmap that says which of them continue on the
next level; a rank directory counts the set bits before every 512th. The n-th
id is read by following at most four (byte, bit, rank) lookups, without
decoding its neighbours.

``write_tokens`` stores a corpus as Parquet files of such segments:

* ``segments``: ``part``, ``first`` (ids before the segment in its part),
  ``n_tokens``, ``doc_ids`` and ``lengths`` (ids per document), and per level
  ``levels`` (the bytes), ``bitmaps`` and ``ranks``;
* ``parts``: ``part`` and ``base``, the number of ids in all parts before it.

Parts and segments follow each other in ascending document id, so the id at
position p of the corpus is in the segment whose ``base + first`` is the last
one not above p.

Rows with a null text count as empty documents. Null document ids come first;
documents that repeat an id follow each other, ordered by text. An empty table
gives files without rows.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.llm.tables import read
from textsift.llm.worker import kept_by_worker
from textsift.sources.storage import run_folder

RANK_STEP = 512
SEGMENT_TOKENS = 1 << 20
SEGMENT_SCHEMA = (
    "part int, first long, n_tokens long, doc_ids array<long>, lengths array<int>, "
    "levels array<binary>, bitmaps array<binary>, ranks array<binary>"
)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, bitmaps and rank directories of an array of ids."""
    levels, bitmaps, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while len(rest):
        longer = rest > 0xFF
        levels.append((rest & 0xFF).astype(np.uint8).tobytes())
        bitmaps.append(np.packbits(longer, bitorder="little").tobytes())
        counts = np.add.reduceat(longer, np.arange(0, len(rest), RANK_STEP), dtype=np.int64)
        ranks.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
        rest = rest[longer] >> np.uint32(8)
    return levels, bitmaps, ranks


def unpack(levels: list[bytes], bitmaps: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level, bitmap in zip(reversed(levels), reversed(bitmaps), strict=True):
        here = np.frombuffer(level, np.uint8).astype(np.uint32)
        longer = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(here), bitorder="little").view(bool)
        here[longer] |= ids << np.uint32(8)
        ids = here
    return ids


def id_at(levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes], position: int) -> int:
    """One id of a segment, read without decoding the others."""
    value = 0
    for k, (level, bitmap, rank) in enumerate(zip(levels, bitmaps, ranks, strict=True)):
        value |= level[position] << 8 * k
        if not bitmap[position >> 3] >> (position & 7) & 1:
            break
        block = position // RANK_STEP
        before = int.from_bytes(bitmap[block * RANK_STEP // 8 : position // 8 + 1], "little")
        before &= (1 << (position - block * RANK_STEP)) - 1
        position = int.from_bytes(rank[4 * block : 4 * block + 4], "little") + before.bit_count()
    return value


#: Characters that lower-casing or composing may change beyond what ``str.lower`` does.
_BEYOND_LATIN = re.compile("[\u0300-\U0010ffff]")


def _byte_letters() -> dict[int, int]:
    """The character by which byte-level vocabularies write each byte: itself if it prints, else one from U+0100 on."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printed]
    return {b: b for b in printed} | {b: 256 + k for k, b in enumerate(others)}


class WordEncoder:
    """Token ids of texts, each distinct word encoded once.

    Only for tokenizers that lower-case texts, cut them by a pattern that drops
    white space, and encode each piece by its bytes, so that a text's ids are
    those of its words in order. Words of Latin characters are cut here, and their pieces
    go straight to the tokenizer's model; all others go through the whole tokenizer.
    Two generations of words and pieces are kept, about ``2 * capacity`` of them, so
    frequent ones stay and memory is bounded.
    """

    def __init__(self, tokenizer_json: str, capacity: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.capacity = Tokenizer.from_str(tokenizer_json), capacity
        self.model = self.tokenizer.model
        split = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]
        self.cut = regex.compile(split["pattern"]["Regex"]).findall
        self.byte_letters = _byte_letters()
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        # Lower-casing first changes no id, but makes more words equal;
        # texts that may hold a special token keep their case.
        texts = [t if "<|" in t or _BEYOND_LATIN.search(t) else t.lower() for t in texts]
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.young) > self.capacity:
            self.young, self.old = {}, self.young
        young = self.young
        for word in {w for ws in words for w in ws if w not in young}:
            young[word] = self._kept(word, self._word)
        return [b"".join(map(young.__getitem__, ws)) for ws in words]

    def _kept(self, key: str, encode: Callable[[str], bytes]) -> bytes:
        ids = self.young.get(key)
        if ids is None:
            ids = self.old.get(key)
        return encode(key) if ids is None else ids

    def _word(self, word: str) -> bytes:
        if "<|" in word or _BEYOND_LATIN.search(word):
            return _little_endian(self.tokenizer.encode(word, add_special_tokens=False).ids)
        word = word.lower()
        if word.isalpha():
            return self._piece(word)
        coded = []
        for piece in self.cut(word):
            ids = self.young[piece] = self._kept(piece, self._piece)
            coded.append(ids)
        return b"".join(coded)

    def _piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.byte_letters)
        return _little_endian([t.id for t in self.model.tokenize(letters)])


def _little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encoder(tokenizer_json: str, by_word: bool) -> Callable[[list[str]], list[bytes]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    if by_word:
        return WordEncoder(tokenizer_json)
    encode = Tokenizer.from_str(tokenizer_json).encode_batch_fast
    return lambda texts: [_little_endian(e.ids) for e in encode(texts, add_special_tokens=False)]


def _segments(tokenizer_json: str, by_word: bool, end_id: int, segment_tokens: int):
    end = np.array([end_id], "<u4").tobytes()

    def segment(part: int, first: int, doc_ids: list, coded: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(coded), "<u4")
        levels, bitmaps, ranks = pack(ids)
        columns = [part], [first], [len(ids)], [doc_ids], [[len(c) // 4 for c in coded]], [levels], [bitmaps], [ranks]
        types = (
            pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()),
            pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.binary()),
        )
        names = [c.split()[0] for c in SEGMENT_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept between tasks, with the words it has seen.
        encoder = kept_by_worker(("encoder", tokenizer_json, by_word), lambda: _encoder(tokenizer_json, by_word))
        part, first, size, doc_ids, coded = 0, 0, 0, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                part = rows.column("part")[0].as_py()
                texts = [t or "" for t in rows.column("text").to_pylist()]
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder(texts), strict=True):
                    doc_ids.append(doc_id)
                    coded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= segment_tokens:
                        yield segment(part, first, doc_ids, coded)
                        first, size, doc_ids, coded = first + size, 0, [], []
        if coded:
            yield segment(part, first, doc_ids, coded)

    return encode


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Encode ``docs`` (doc_id, text) in ascending ``doc_id`` order into ``folder``.

    ``end_id`` follows each document. ``by_word`` says that the tokenizer is
    one that ``WordEncoder`` can serve, which lets each distinct word be encoded once.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    segments = ordered.mapInArrow(_segments(tokenizer_json, by_word, end_id, segment_tokens), SEGMENT_SCHEMA)
    segments.write.parquet(f"{folder}/segments")
    # One row per written partition.
    parts = docs.sparkSession.read.parquet(f"{folder}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    parts.select("part", base).write.parquet(f"{folder}/parts")


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments of a token folder with ``start``, the ids before each in the corpus."""
    parts = spark.read.parquet(f"{folder}/parts")
    segments = spark.read.parquet(f"{folder}/segments")
    return segments.join(parts, "part").withColumn("start", F.col("base") + F.col("first")).drop("base")


def token_at(spark: SparkSession, folder: str, position: int) -> int | None:
    """The id at one position of the corpus; None beyond its end."""
    at = F.lit(position)
    found = read_segments(spark, folder).where((F.col("start") <= at) & (at < F.col("start") + F.col("n_tokens")))
    row = found.select("start", "levels", "bitmaps", "ranks").first()
    return row and id_at(row.levels, row.bitmaps, row.ranks, position - row.start)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ids (unsigned 32-bit, little-endian)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["levels"], row["bitmaps"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"], pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    columns = "start", "doc_ids", "lengths", "levels", "bitmaps"
    return (
        read_segments(spark, folder)
        .select(*columns)
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
    )


def encode_documents(
    spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write ``docs`` as token files and report each document as read back from them.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32, the CRC-32
    of the document's ids as little-endian unsigned 32-bit integers.
    """
    folder = run_folder(spark, "token_files")
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_tokens(docs, folder, os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id, by_word=True)
    return read_documents(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of the ``documents`` table, checked document by document."""
    return encode_documents(spark, read(spark, root, "documents"))

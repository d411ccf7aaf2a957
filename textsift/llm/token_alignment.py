"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenizers cut a text into tokens. Where tokens of both end at the same byte, the
text is cut, and the tokens between two cuts form a group. To find the groups, every
token points to the farthest-right token of the other side that overlaps it, and one
that no other reaches beyond points to itself. Doubling all pointers at once leads each
token to the last one of its group in a number of steps that grows with the logarithm
of the longest group.

Each token of a group is linked with each of the group's tokens on the other side. A
pair of ids counts the documents that hold it linked, over the whole corpus; per
document the counts of its links show how usual its alignment is.

Documents are worked on in chunks. Neither tokenizer's tokens reach across the blank
before a word, so each distinct word of a chunk is encoded and aligned once. Chunks send
only their distinct pairs to be counted, not those of each document.

Texts that are null, empty or not kept whole by both tokenizers (such as those that hold
U+2581, which the second writes for a blank) have no tokens: zeros and an empty hash.
Repeated rows are documents of their own, null ids included. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.tables import read, stored
from textsift.llm.worker import kept_by_worker

#: Bytes of text in a chunk, if it has more than one document.
CHUNK_BYTES = 2 << 20
#: Before each blank that follows a word and precedes another.
_WORD_START = re.compile(r"(?<=\S)(?= +\S)")
#: How the byte-level tokenizer cuts texts before it joins bytes.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ROW = (
    "chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, n_pairs array<long>, place binary, times binary, pair array<long>, n_docs array<long>"
)
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _byte_of_letter() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteEncoder:
    """A byte-level BPE tokenizer from its JSON file. Special tokens in texts are plain text.

    Its ids follow the order of its merges, which lets a faster library that takes
    ids for ranks give the same ones; other files are refused. That library fails on very
    long runs of white space, so words of such length go to the one the file is made for.
    """

    long_word = 10_000

    def __init__(self, tokenizer_json: str):
        import tiktoken

        file, letters = json.loads(tokenizer_json), _byte_of_letter()
        model, special = file["model"], {t["id"] for t in file["added_tokens"]}
        ids = {bytes(map(letters.__getitem__, t)): k for t, k in model["vocab"].items() if k not in special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        order = [model["vocab"][t] for t in merged]
        if order != sorted(order):
            raise ValueError("the tokenizer's ids don't follow the order of its merges")
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, k in ids.items():
            self.tokens[k] = token
        self._encode = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ids, special_tokens={}).encode_ordinary
        self._json = tokenizer_json

    @cached_property
    def _tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode_long(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def __call__(self, words: list[str]) -> list[list[int]]:
        return [self._encode(w) if len(w) < self.long_word else self._encode_long(w) for w in words]


class PieceEncoder:
    """A SentencePiece tokenizer from its model file; it puts the blank before a text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = self._pieces.id_to_piece(list(range(len(self._pieces))))
        self.tokens = [
            bytes([int(name[3:5], 16)]) if self._pieces.is_byte(k) else name.replace("▁", " ").encode()
            for k, name in enumerate(names)
        ]

    def __call__(self, words: list[str]) -> list[list[int]]:
        return self._pieces.encode([w[1:] for w in words], num_threads=1)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token on both sides, numbered from 0, for tokens that end at these ascending bytes.

    Both sides cover the same bytes without gaps.
    """
    to_b = np.searchsorted(ends_b, ends_a)
    to_a = np.searchsorted(ends_a, ends_b)
    own = len(ends_a) + np.arange(len(ends_b))
    pointer = np.concatenate([len(ends_a) + to_b, np.where(ends_a[to_a] == ends_b, own, to_a)])
    while (further := pointer[pointer]).tobytes() != pointer.tobytes():
        pointer = further
    group = np.unique(pointer, return_inverse=True)[1]
    return group[: len(ends_a)], group[len(ends_a) :]


def _counted(groups: np.ndarray, ids: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group in ascending order, with how often they occur there."""
    keys, times = np.unique(groups * n_ids + ids, return_counts=True)
    return keys // n_ids, keys % n_ids, times


def _slots(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each of ``sizes``, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class AlignedWords:
    """Distinct words with their tokens, groups and linked id pairs."""

    def __init__(self, words: list[str], encode_a: ByteEncoder, encode_b: PieceEncoder):
        sides = [(encode(words), encode.tokens) for encode in (encode_a, encode_b)]
        whole = np.ones(len(words), bool)
        for coded, tokens in sides:
            same = (b"".join(map(tokens.__getitem__, ids)) == w.encode() for ids, w in zip(coded, words, strict=True))
            whole &= np.fromiter(same, bool, len(words))
        self.whole = whole
        flat, counts, ends, word = [], [], [], []
        for coded, tokens in sides:
            kept = [ids if ok else [] for ids, ok in zip(coded, whole, strict=True)]
            counts.append(np.fromiter(map(len, kept), np.int64, len(words)))
            flat.append(np.fromiter((k for ids in kept for k in ids), np.int64, int(counts[-1].sum())))
            ends.append(np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens))[flat[-1]]))
            word.append(np.repeat(np.arange(len(words)), counts[-1]))
        del sides, coded, kept  # lists of numbers, several times the size of the arrays
        self.n_a, self.n_b = counts
        if not len(flat[0]):
            self.n_groups, self.n_pairs = np.zeros((2, len(words)), np.int64)
            self.pair, self.times, self.text = np.zeros(0, np.int64), np.zeros(0, np.int64), [""] * len(words)
            return
        groups = group_ends(*ends)
        n_groups = int(groups[0][-1]) + 1
        word_of_group = np.zeros(n_groups, np.int64)
        word_of_group[groups[0]] = word[0]
        self.n_groups = np.bincount(word_of_group, minlength=len(words))

        # Every distinct id of a group's one side with every one of its other side.
        a_group, a, a_times = _counted(groups[0], flat[0], len(encode_a.tokens))
        b_group, b, b_times = _counted(groups[1], flat[1], len(encode_b.tokens))
        sizes = np.bincount(b_group, minlength=n_groups)
        at = np.repeat((np.cumsum(sizes) - sizes)[a_group], sizes[a_group]) + _slots(sizes[a_group])
        from_a = np.repeat(np.arange(len(a)), sizes[a_group])
        self.pair = a[from_a] << 32 | b[at]
        self.times = a_times[from_a] * b_times[at]
        self.n_pairs = np.bincount(word_of_group[a_group[from_a]], minlength=len(words))
        self.text = self._texts(groups, flat, counts)

    @staticmethod
    def _texts(groups: tuple[np.ndarray, np.ndarray], flat: list[np.ndarray], counts: list[np.ndarray]) -> list[str]:
        """Each word's groups as ``a1,a2|b1;``."""
        group, ids = np.concatenate(groups), np.concatenate(flat)
        side = np.repeat([0, 1], [len(flat[0]), len(flat[1])])
        order = np.lexsort([side, group])
        group, ids, side = group[order], ids[order], side[order]
        last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)
        parts = [""] * (2 * len(ids))
        parts[::2] = map(str, ids.tolist())
        parts[1::2] = np.where(last, np.where(side == 0, "|", ";"), ",").tolist()
        ends = 2 * np.cumsum(counts[0] + counts[1])
        return ["".join(parts[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def _align_chunk(chunk: int, doc_ids: list, texts: list[str], encode_a: ByteEncoder, encode_b: PieceEncoder) -> pa.RecordBatch:
    """One row (see ``_ROW``) of all documents of a chunk and its distinct pairs.

    ``place`` and ``times`` have each document's distinct pairs, as places in ``pair``, and how often it holds them linked.
    """
    places: dict[str, int] = {}
    coded = [[places.setdefault(w, len(places)) for w in _WORD_START.split(f" {t}")] if t else [] for t in texts]
    words = AlignedWords(list(places), encode_a, encode_b)
    coded = [c if c and words.whole[c].all() else [] for c in coded]
    hashes = [hashlib.sha256("".join(map(words.text.__getitem__, c))[:-1].encode()).hexdigest() if c else "" for c in coded]

    # Words count once per document, and then their pairs.
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    code = np.fromiter((k for c in coded for k in c), np.int64, int(lengths.sum()))
    doc, word, times = _counted(np.repeat(np.arange(len(coded)), lengths), code, max(1, len(places)))
    pair, place = np.unique(words.pair, return_inverse=True)
    n = words.n_pairs[word]
    at = np.repeat((np.cumsum(words.n_pairs) - words.n_pairs)[word], n) + _slots(n)
    key, inverse = np.unique(np.repeat(doc, n) * max(1, len(pair)) + place[at], return_inverse=True)
    links = np.bincount(inverse, np.repeat(times, n) * words.times[at], len(key)).astype(np.int64)
    pair_doc, place = key // max(1, len(pair)), key % max(1, len(pair))

    def total(per_word: np.ndarray) -> np.ndarray:
        return np.bincount(doc, times * per_word[word], len(coded)).astype(np.int64)

    values = (
        chunk, doc_ids, total(words.n_a), total(words.n_b), total(words.n_groups),
        np.bincount(pair_doc, links, len(coded)).astype(np.int64), hashes, np.bincount(pair_doc, minlength=len(coded)),
        place.astype("<u4").tobytes(), links.astype("<u8").tobytes(), pair, np.bincount(place, minlength=len(pair)),
    )
    longs, names = pa.list_(pa.int64()), [c.split()[0] for c in _ROW.split(", ")]
    types = pa.int64(), longs, longs, longs, longs, longs, pa.list_(pa.string()), longs, pa.binary(), pa.binary(), longs, longs
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)


def _aligned_chunks(docs: DataFrame, tokenizer_json: str, piece_model: bytes, chunk_bytes: int) -> DataFrame:
    """``docs`` (doc_id, text) in chunks, see ``_align_chunk``."""
    files = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = kept_by_worker("aligned tokenizers", lambda: (ByteEncoder(files.value[0]), PieceEncoder(files.value[1])))
        chunk, size, doc_ids, texts = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= chunk_bytes:
                    yield _align_chunk(chunk, doc_ids, texts, *encoders)
                    chunk, size, doc_ids, texts = chunk + 1, 0, [], []
        if doc_ids:
            yield _align_chunk(chunk, doc_ids, texts, *encoders)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, _ROW)


def _document_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document from chunks with ``counts``: place, n_docs and best of each of the chunk's pairs."""
    for batch in batches:
        all_counts = batch.column("counts")
        for k, row in enumerate(batch.drop_columns("counts").to_pylist()):
            counts = {c: all_counts[k].values.field(c).to_numpy() for c in ("place", "n_docs", "best")}
            order = np.argsort(counts["place"])
            place, times = np.frombuffer(row["place"], "<u4"), np.frombuffer(row["times"], "<u8").astype(np.int64)
            doc, n = np.repeat(np.arange(len(row["doc_id"])), row["n_pairs"]), len(row["doc_id"])
            best, count_sum = np.zeros((2, n), np.int64)
            if len(place):
                np.add.at(best, doc, times * counts["best"][order][place])
                np.add.at(count_sum, doc, times * counts["n_docs"][order][place])
            values = {**row, "n_best": best, "count_sum": count_sum}
            names = [c.split()[0] for c in _RESULT.split(", ")]
            types = [pa.int64()] * (len(names) - 1) + [pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(values[c], t) for c, t in zip(names, types, strict=True)], names=names)


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Alignment of two tokenizers' tokens for every row of ``docs`` (doc_id, text).

    The first tokenizer, a byte-level BPE given as its JSON, encodes a blank and the
    text; the second, a SentencePiece model, the text, to which it adds the blank. Returns
    doc_id; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links whose pair
    has the highest count of all pairs with the same first id; ``count_sum``, the sum of
    the pairs' counts over all links; and ``groups_sha256``, the SHA-256 of the groups
    written as ``a1,a2|b1;a3|b2,b3``.
    """
    chunks = stored(_aligned_chunks(docs, tokenizer_json, piece_model, chunk_bytes), "aligned-chunks")
    pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("pair", "n_docs")).alias("place", "p")).select("chunk", "place", "p.*")
    counts = pairs.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).cast("int").alias("best"))
    known = pairs.select("chunk", "place", "pair").join(counts, "pair")
    known = known.groupBy("chunk").agg(F.collect_list(F.struct("place", "n_docs", "best")).alias("counts"))
    chunks = chunks.drop("pair", "n_docs").join(known, "chunk", "left").withColumn("counts", F.coalesce("counts", F.array().cast(known.schema["counts"].dataType)))
    return chunks.mapInArrow(_document_sums, _RESULT)


def document_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens by ``byte_bpe_50k.json`` aligned with those by ``piece_bpe_32k.model``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        return align_tokens(read(spark, root, "documents"), tokenizer_json, f.read())

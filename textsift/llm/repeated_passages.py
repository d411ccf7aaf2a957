"""Removing passages that repeat anywhere in the corpus, found by blockwise suffix sorting.

A byte goes if a ``WIDTH``-byte string that covers it also starts somewhere else,
in the same text or another. To sort all suffixes of a corpus at once would take
many times its size, so they are sorted one bucket at a time:

1. Each ``WIDTH``-byte string belongs to the bucket of its *anchor*, the substring
   of ``ANCHOR`` bytes with the smallest hash. Equal strings have equal anchors and
   share a bucket. Consecutive strings mostly have the same anchor; together they
   form a stretch of text, and only stretches are shuffled, as hashes.
2. A stretch that occurs twice or more as a whole is repeated throughout.
3. Where a bucket has several different stretches, their texts are fetched and
   their suffixes sorted (``suffix_blocks``), each task holding a bounded block of
   buckets at a time. A bucket with very many different stretches is counted by
   hashes of its single strings instead, so that no task holds all of it.

Matches never cross texts. Null texts count as empty; texts shorter than ``WIDTH``
bytes stay as they are. Equal rows are repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.suffix_blocks import repeated_windows
from textsift.llm.tables import read, stored
from textsift.llm.worker import kept_by_worker

WIDTH = 200
ANCHOR = 64
#: Bytes of text whose suffixes are sorted together.
BLOCK_BYTES = 1 << 21
#: Buckets with more different stretches than this are counted by their single strings.
LARGE_BUCKET = 20_000
_CHUNK_BYTES = 1 << 19
_BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64."""

    def multiply() -> np.ndarray:
        factors = np.ones((2, size), np.uint64)
        factors[:, 1:] = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64)
        return np.multiply.accumulate(factors, axis=1)

    size = 1 << max(2 * _CHUNK_BYTES, n).bit_length()
    return tuple(kept_by_worker(("powers", base, size), multiply))


class RollingHash:
    """Hash of any substring of ``data`` in constant time."""

    def __init__(self, data: np.ndarray, base: int):
        powers, self.inverse = _powers(base, len(data) + 1)
        values = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.inverse[: len(self.sums)][starts])


def _least_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` consecutive values, the first of equal ones."""
    bits = np.uint64(len(values).bit_length())
    marked = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = marked
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    least = np.minimum(after[:n], upto[width - 1 : width - 1 + n])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Slices with a bounded number of bytes in ``column``, or one row."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            limit = (sizes[at - 1] if at else 0) + _CHUNK_BYTES
            to = max(at + 1, int(np.searchsorted(sizes, limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def _stretches(width: int, anchor: int):
    names = "doc_id", "start", "length", "bucket", "hash1", "hash2"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches, "data"):
            texts = [t or b"" for t in rows.column("data").to_pylist()]
            sizes = np.array([len(t) for t in texts], np.int64)
            data = np.frombuffer(b"".join(texts), np.uint8)
            if len(data) < width:
                continue
            one, two = (RollingHash(data, b) for b in _BASES)
            grams = one(slice(0, len(data) - anchor + 1), slice(anchor, None))
            least = _least_positions(grams, width - anchor + 1)
            text = np.repeat(np.arange(len(texts)), sizes)
            whole = text[: len(least)] == text[width - 1 :]
            changed = (np.diff(least) != 0) | (np.diff(text[: len(least)]) != 0) | (np.diff(whole) != 0)
            first = np.concatenate([[0], np.flatnonzero(changed) + 1])
            last = np.concatenate([first[1:] - 1, [len(least) - 1]])
            first, last = first[whole[first]], last[whole[first]]
            ends = last + width
            columns = [
                rows.column("doc_id").take(pa.array(text[first])),
                pa.array(first - (np.cumsum(sizes) - sizes)[text[first]]),
                pa.array((ends - first).astype(np.int32)),
                *(pa.array(h.view(np.int64)) for h in (grams[least[first]], one(first, ends), two(first, ends))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=list(names))

    return cut


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches asked of each text."""
    for rows in _chunks(batches, "data"):
        found = [
            (row["doc_id"], p["start"], p["bucket"], p["single"], p["large"], row["data"][p["start"] : p["start"] + p["length"]])
            for row in rows.to_pylist()
            for p in row["parts"]
            if p["start"] + p["length"] <= len(row["data"])
        ]
        types = pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary()
        names = "doc_id", "start", "bucket", "single", "large", "data"
        columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)] if found else []
        if columns:
            yield pa.RecordBatch.from_arrays(columns, names=list(names))


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges > 0), np.flatnonzero(edges < 0) - 1


def _sort_buckets(width: int, block_bytes: int):
    """Repeated spans of stretches that arrive ordered by bucket."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        doc_ids, begins, _, single, data = zip(*rows, strict=True)
        sizes = np.array([len(d) for d in data], np.int64)
        offsets = np.cumsum(sizes) - sizes
        n = sizes - width + 1
        starts = np.arange(n.sum()) + np.repeat(offsets - (np.cumsum(n) - n), n)
        repeated = np.zeros(sizes.sum(), bool)
        repeated[starts] = repeated_windows(np.frombuffer(b"".join(data), np.uint8), starts, width)
        first, last = _runs(repeated)  # a stretch's last bytes start no string, which parts the runs
        row = np.searchsorted(offsets, first, "right") - 1
        keep = np.array(single)[row]
        first, last, row = first[keep], last[keep], row[keep]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.array(doc_ids, np.int64)[row]),
                pa.array(np.array(begins, np.int64)[row] + first - offsets[row]),
                pa.array((last - first + width).astype(np.int32)),
            ],
            names=["doc_id", "start", "length"],
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "bucket", "single", "data")), strict=True):
                if size >= block_bytes and row[2] != rows[-1][2]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield spans(rows)

    return sort


def _strings(width: int):
    """Hashes of every ``width``-byte string of the stretches."""

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches, "data"):
            data = rows.column("data").to_pylist()
            sizes = np.array([len(d) for d in data], np.int64)
            n = sizes - width + 1
            row = np.repeat(np.arange(len(data)), n)
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            starts = within + (np.cumsum(sizes) - sizes)[row]
            joined = np.frombuffer(b"".join(data), np.uint8)
            hashes = (RollingHash(joined, b)(starts, starts + width).view(np.int64) for b in _BASES)
            columns = [rows.column(c).take(pa.array(row)) for c in ("doc_id", "start", "single")]
            columns[1] = pa.array(np.asarray(columns[1]) + within)
            yield pa.RecordBatch.from_arrays(
                [*columns, *map(pa.array, hashes)], names=["doc_id", "start", "single", "hash1", "hash2"]
            )

    return hash_all


def repeated_spans(
    docs: DataFrame, width: int = WIDTH, anchor: int = ANCHOR, block_bytes: int = BLOCK_BYTES, large: int = LARGE_BUCKET
) -> DataFrame:
    """doc_id, start and length of spans of ``docs`` (doc_id, data binary) made of repeated strings.

    Spans may overlap; together they cover every repeated ``width``-byte string.
    """
    schema = "doc_id long, start long, length int, bucket long, hash1 long, hash2 long"
    stretches = stored(docs.mapInArrow(_stretches(width, anchor), schema), "stretches")
    shared = stretches.groupBy("bucket").count().where("count > 1").select("bucket")
    stretches = stored(stretches.join(shared, "bucket"), "shared-stretches")
    content = ["bucket", "hash1", "hash2"]
    place = F.min(F.struct("doc_id", "start", "length")).alias("place")
    contents = stored(stretches.groupBy(*content).agg(F.count("*").alias("n"), place), "contents")
    whole = stretches.join(contents.where("n > 1").select(*content), content).select("doc_id", "start", "length")

    buckets = contents.groupBy("bucket").agg(F.count("*").alias("different"), F.min("n").alias("least"))
    buckets = buckets.where("different > 1 AND least = 1").select("bucket", (F.col("different") > large).alias("large"))
    part = F.struct("place.start", "place.length", "bucket", (F.col("n") == 1).alias("single"), "large")
    parts = contents.join(buckets, "bucket").groupBy("place.doc_id").agg(F.collect_list(part).alias("parts"))
    fetched = docs.join(parts, "doc_id").mapInArrow(
        _fetch, "doc_id long, start long, bucket long, single boolean, large boolean, data binary"
    )
    fetched = stored(fetched, "stretch-texts")
    ordered = fetched.where("NOT large").repartition("bucket").sortWithinPartitions("bucket")
    sorted_ones = ordered.mapInArrow(_sort_buckets(width, block_bytes), "doc_id long, start long, length int")

    strings = fetched.where("large").mapInArrow(
        _strings(width), "doc_id long, start long, single boolean, hash1 long, hash2 long"
    )
    again = strings.groupBy("hash1", "hash2").count().where("count > 1").select("hash1", "hash2")
    counted = strings.where("single").join(again, ["hash1", "hash2"]).select("doc_id", "start", F.lit(width).alias("length"))
    return whole.union(sorted_ones).union(counted)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _chunks(batches, "data"):
        out = []
        for doc_id, data, spans in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "data", "spans")), strict=True):
            kept, at, removed, n_spans = [], 0, 0, 0
            end = -1
            inside = (s for s in spans or [] if s["start"] + s["length"] <= len(data))
            for span in sorted((s["start"], s["start"] + s["length"]) for s in inside):
                if span[0] > end:
                    kept.append(data[at : span[0]])
                    n_spans += 1
                    removed += span[1] - span[0]
                else:
                    removed += max(0, span[1] - end)
                at = end = max(end, span[1])
            out.append((doc_id, len(data), removed, n_spans, b"".join([*kept, data[at:]])))
        types = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
        names = "doc_id", "n_bytes", "n_removed", "n_spans", "kept"
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=list(names)
        )


def remove_repeats(docs: DataFrame, width: int = WIDTH, **options: int) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept`` (the remaining bytes) of ``docs`` (doc_id, text).

    Ids should be unique: what is found under an id is cut from all its rows, and
    rows without an id stay whole.
    """
    data = F.coalesce(F.encode(F.col("text").cast("string"), "utf-8"), F.lit(b"")).alias("data")
    docs = docs.select(F.col("doc_id").cast("long"), data)
    spans = repeated_spans(docs, width, **options)
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return docs.join(spans, "doc_id", "left").mapInArrow(_remove, schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated passages takes from every document."""
    cleaned = remove_repeats(read(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Groups of near copies by 64-bit SimHash fingerprints, found with a Gray-order index.

A text's shingles are its runs of three lower-cased words, repeats included; a text
of one or two words has one shingle of all of them. A bit of the fingerprint is set
where more than half of the shingles' hashes have it. Two documents are linked when
their fingerprints differ in at most two bits, and a component is all documents
linked directly or through others.

The index is a tree. A node of the upper levels stands for all fingerprints that agree
on a pattern of masked bits. Two differing bits touch at most two of four equal
stretches of a fingerprint, so linked fingerprints agree on the other two and meet
in one of six nodes; the same division of the 32 bits left leads to nodes whose
members agree on 48 bits. Nodes with one member are dropped as a whole. The others
hold 2**16 fingerprints at most, whatever the corpus. Their members are sorted by Gray
rank, which puts fingerprints with few differing bits side by side, and neighbours are
joined bottom-up into nodes that know the bits on which their members agree. A
search adds up the differences on the way down and leaves a branch once there are
more than two.

Equal fingerprints count as one, so copies cost nothing. Null, empty and blank
texts have fingerprint zero and are linked like any other. Repeated rows each get
a row of their own. Rows without a doc_id link others but name no component; one
that has no id at all gets a null component_id. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.components import connected_components
from textsift.llm.tables import read, stored

SHINGLE_WORDS = 3
MAX_DIFFERENT_BITS = 2
SEED = 42
#: Members of a node of the lower levels.
FANOUT = 8
#: Fingerprints looked up at once, which bounds the memory of a search.
_SEARCHES = 4096
_HASHES = 1 << 16


def fingerprint(text: str | None) -> int:
    """SimHash of a text as an unsigned number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(SHINGLE_WORDS, len(words)) - 1
    starts, ends = starts[: len(words) - last], ends[last:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _HASHES):
        spans = zip(starts[at : at + _HASHES].tolist(), ends[at : at + _HASHES].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and ``fingerprint``, its 64 bits as a signed long, for every row of ``docs`` (doc_id, text)."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py()) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(of_batches, "doc_id long, fingerprint long")


def _masks(bits: list[int]) -> list[tuple[int, list[int]]]:
    """The six ways to agree on two quarters of ``bits``: a mask as a signed number, and the bits left."""
    quarter = len(bits) // 4
    quarters = [bits[k * quarter : (k + 1) * quarter] for k in range(4)]
    ways = []
    for two in combinations(range(4), 2):
        mask = sum(1 << b for k in two for b in quarters[k])
        ways.append((mask - (mask >> 63 << 64), [b for k in range(4) if k not in two for b in quarters[k]]))
    return ways


def _nodes(members: DataFrame, masks: Column) -> DataFrame:
    """``members`` under the nodes of ``masks`` (agreed bits), without nodes that have a single member."""
    below = members.withColumn("mask", F.explode(masks))
    below = below.withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))
    several = below.groupBy("mask", "pattern").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return below.join(several, ["mask", "pattern"])


def _gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the order in which neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(prints: np.ndarray, first: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nodes over sorted fingerprints, leaves first: pattern, agreed bits, and where each node's children start.

    ``first`` has the place of the first fingerprint of each upper node; no node reaches across.
    """
    levels = [(prints, np.full(len(prints), ~np.uint64(0)), np.arange(len(prints) + 1))]
    while len(levels[-1][0]) > len(first):
        pattern, agreed, _ = levels[-1]
        sizes = np.diff(np.append(first, len(pattern)))
        place = np.arange(len(pattern)) - np.repeat(first, sizes)
        starts = np.flatnonzero(place % FANOUT == 0)
        lead = np.repeat(pattern[starts], np.diff(np.append(starts, len(pattern))))
        differing = np.bitwise_or.reduceat((pattern ^ lead) | ~agreed, starts)
        levels.append((pattern[starts], ~differing, np.append(starts, len(pattern))))
        first = np.searchsorted(starts, first)
    return levels


def near_pairs(prints: np.ndarray, first: np.ndarray, most: int = MAX_DIFFERENT_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (a, b), a < b, of fingerprints in the same upper node that differ in ``most`` bits or fewer.

    ``prints`` are sorted by upper node and Gray rank; ``first`` has the place where each node starts.
    """
    levels = _levels(prints, first)
    last = [np.arange(1, len(prints) + 1)]  # where the leaves of each node end
    for _, _, starts in levels[1:]:
        last.append(last[-1][starts[1:] - 1])
    sizes = np.diff(np.append(first, len(prints)))
    top = np.repeat(np.arange(len(first)), sizes)
    for at in range(0, len(prints), _SEARCHES):
        query = np.arange(at, min(at + _SEARCHES, len(prints)))
        node = top[query]
        pattern, agreed, _ = levels[-1]
        differences = np.bitwise_count((prints[query] ^ pattern[node]) & agreed[node]).astype(np.int64)
        for k in range(len(levels) - 1, 0, -1):
            _, above, starts = levels[k]
            pattern, agreed, _ = levels[k - 1]
            n = starts[node + 1] - starts[node]
            child = np.arange(n.sum()) + np.repeat(starts[node] - (np.cumsum(n) - n), n)
            query, node, differences = (np.repeat(x, n) for x in (query, node, differences))
            new = agreed[child] & ~above[node]
            differences = differences + np.bitwise_count((prints[query] ^ pattern[child]) & new)
            keep = (differences <= most) & (last[k - 1][child] > query + 1)
            query, node, differences = query[keep], child[keep], differences[keep]
        apart = query < node
        yield query[apart], node[apart]


def _roots(n: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The first of all places linked with each of ``n`` places."""
    a, b = (np.concatenate([p[side] for p in pairs]) for side in (0, 1))
    root = np.arange(n)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join all near fingerprints of each node; rows come sorted by node."""

    def links(rows: np.ndarray) -> pa.RecordBatch:
        mask, pattern, prints = rows
        order = np.lexsort([_gray_rank(prints), pattern, mask])
        mask, pattern, prints = mask[order], pattern[order], prints[order]
        new = (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])
        root = _roots(len(prints), list(near_pairs(prints, np.flatnonzero(np.concatenate([[True], new])))))
        linked = root != np.arange(len(root))
        sides = (pa.array(x[linked].view(np.int64)) for x in (prints, prints[root]))
        return pa.RecordBatch.from_arrays(list(sides), names=["a", "b"])

    rest = np.zeros((3, 0), np.uint64)
    for batch in batches:
        new = np.stack([batch.column(c).to_numpy().view(np.uint64) for c in ("mask", "pattern", "fingerprint")])
        rest = np.concatenate([rest, new], axis=1)
        if rest.shape[1]:
            ends = np.flatnonzero((rest[:2] != rest[:2, -1:]).any(axis=0))  # the last node may go on
            whole = ends[-1] + 1 if len(ends) else 0
            if whole:
                yield links(rest[:, :whole])
                rest = rest[:, whole:]
    if rest.shape[1]:
        yield links(rest)


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints of ``prints`` that lead to all others within reach."""
    ways = _masks(list(range(64)))
    upper = _nodes(prints.select("fingerprint").distinct(), F.array(*[F.lit(mask) for mask, _ in ways]))
    below = F.array(*[F.array(*[F.lit(mask | more) for more, _ in _masks(bits)]) for mask, bits in ways])
    way = F.array_position(F.array(*[F.lit(mask) for mask, _ in ways]), F.col("mask")).cast("int")
    lower = _nodes(upper.select("fingerprint", F.element_at(below, way).alias("masks")), F.col("masks"))
    lower = lower.select("mask", "pattern", "fingerprint").repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
    return lower.mapInArrow(_search, "a long, b long")


def near_copy_components(docs: DataFrame) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the document's own included.
    """
    prints = stored(fingerprints(docs), "fingerprints")
    roots = connected_components(near_fingerprints(prints))
    ids = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    ids = ids.join(roots, F.col("fingerprint") == F.col("node"), "left")
    ids = stored(ids.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "fingerprint-roots")
    components = ids.groupBy("root").agg(F.min("first").alias("component_id"))
    found = prints.join(ids.join(components, "root").select("fingerprint", "component_id"), "fingerprint")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy component of every document."""
    return near_copy_components(read(spark, root, "documents"))

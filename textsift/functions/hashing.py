"""Hashes: the stable fold bucket of a key and the feature bucket of a term.

* ``fold_bucket``: first 8 hex digits of ``md5("<seed>:<key>")`` as an unsigned
  integer, modulo 100. Pure SQL, so it is independent of partitioning and any
  engine can reproduce it.
* ``term_bucket``: standard MurmurHash3 x86-32 (seed 42) of the term's UTF-8
  bytes, read as a signed integer, non-negative modulo the width. This is the
  hash of MLlib's ``HashingTF``, so buckets agree with ``HashingTF.indexOf``.
  Spark SQL's ``hash()`` uses a different tail rule, so the hash is computed in
  vectorized UDFs (numpy over slices of Arrow batches of terms).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

# MurmurHash3 x86-32 constants.
_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_M = np.uint32(5)
_N = np.uint32(0xE6546B64)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)
TERM_SEED = 42
# Terms hashed at once, whatever the size of a batch.
_SLICE = 1 << 16


def fold_bucket(key: Column | str, seed: int = 42, modulus: int = 100) -> Column:
    """Stable bucket in [0, modulus) of a key: md5 of 'seed:key', first 8 hex digits, modulo."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(modulus)).cast("long")


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_k(k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, 15)
    return k * _C2


def _fmix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint32(16))
    h = h * _F1
    h = h ^ (h >> np.uint32(13))
    h = h * _F2
    return h ^ (h >> np.uint32(16))


def murmur3_batch(items: list[bytes], seed: int = TERM_SEED) -> np.ndarray:
    """MurmurHash3 x86-32 of many byte strings at once, as signed 32-bit integers."""
    return murmur3_array(pa.array(items, pa.large_binary()), seed)


def murmur3_array(terms: pa.Array, seed: int = TERM_SEED) -> np.ndarray:
    """As ``murmur3_batch``, of an Arrow array of strings: read in place, a bounded number at a time."""
    out = np.empty(len(terms), np.int32)
    for at in range(0, len(terms), _SLICE):
        part = terms.slice(at, _SLICE).cast(pa.large_binary())
        _, offsets, data = part.buffers()
        ends = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        flat = np.frombuffer(data or b"", np.uint8)
        out[at : at + len(part)] = _murmur3(flat, ends[:-1], np.diff(ends), seed)
    return out


def _murmur3(flat: np.ndarray, starts: np.ndarray, lens: np.ndarray, seed: int) -> np.ndarray:
    """Hashes of the terms that lie at ``starts`` in ``flat``."""
    h = np.full(len(lens), seed, np.uint32)
    blocks = lens // 4
    longer = np.arange(len(lens))
    with np.errstate(over="ignore"):
        for j in range(int(blocks.max(initial=0))):
            longer = longer[blocks[longer] > j]
            at = starts[longer] + 4 * j
            block = sum(flat[at + k].astype(np.uint32) << np.uint32(8 * k) for k in range(4))
            h[longer] = _rotl(h[longer] ^ _mix_k(block), 13) * _M + _N
        tail = np.zeros(len(lens), np.uint32)
        for k in range(3):
            rest = np.flatnonzero(lens % 4 > k)
            tail[rest] |= flat[(starts + 4 * blocks)[rest] + k].astype(np.uint32) << np.uint32(8 * k)
        h = np.where(lens % 4 > 0, h ^ _mix_k(tail), h)
        return _fmix(h ^ lens.astype(np.uint32)).view(np.int32)


@F.arrow_udf(ArrayType(IntegerType()))
def murmur3_terms(terms: pa.Array) -> pa.Array:
    """Signed MurmurHash3 x86-32 (seed 42) of every term of each list, in order; NULL gives an empty list."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(terms), 0).to_numpy(zero_copy_only=False))
    hashed = pa.array(murmur3_array(terms.flatten()))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), hashed)


@F.pandas_udf(IntegerType())
def murmur3_term(terms: pd.Series) -> pd.Series:
    """Signed MurmurHash3 x86-32 (seed 42) of each term's UTF-8 bytes; NULL stays NULL."""
    mask = terms.notna().to_numpy()
    result = np.zeros(len(terms), dtype=np.int32)
    if mask.any():
        encoded = [t.encode("utf-8") for t in terms[mask]]
        result[mask] = murmur3_batch(encoded)
    s = pd.Series(result, index=terms.index, dtype="Int32")
    s[~mask] = pd.NA
    return s


def term_bucket(term: Column | str, num_features: int) -> Column:
    """Feature bucket of a term at the given width, as ``HashingTF`` assigns it."""
    t = F.col(term) if isinstance(term, str) else term
    return F.pmod(murmur3_term(t), F.lit(num_features)).cast("int")

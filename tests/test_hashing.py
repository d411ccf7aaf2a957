"""Term buckets agree with MLlib's HashingTF; the fold hash is stable."""

from __future__ import annotations

import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from textsift.functions.hashing import fold_bucket, murmur3_batch, murmur3_terms, term_bucket


def test_fixed_terms_match_hashing_tf(spark):
    h = HashingTF(numFeatures=500000)
    terms = ["money", "free", "win", "meeting", "中", "café", "", "abcd", "abcde", "x" * 200]
    mine = [int(v) % 500000 for v in murmur3_batch([t.encode() for t in terms])]
    assert mine == [h.indexOf(t) for t in terms]
    assert mine[:4] == [66103, 211073, 402398, 170020]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=90), min_size=1, max_size=40))
def test_random_terms_match_hashing_tf(spark, terms):
    h = HashingTF(numFeatures=65536)
    mine = [int(v) % 65536 for v in murmur3_batch([t.encode("utf-8") for t in terms])]
    assert mine == [h.indexOf(t) for t in terms]


def test_term_bucket_column(spark):
    df = spark.createDataFrame([("money",), (None,), ("free",)], "t string")
    got = [r[0] for r in df.select(term_bucket("t", 500000)).collect()]
    assert got == [66103, None, 211073]


def test_fold_bucket_example(spark):
    assert spark.range(1).select(fold_bucket(F.lit(7))).collect()[0][0] == 7


def test_hashing_needs_little_memory_beside_the_terms():
    terms = [b"term%08d" % k for k in range(300_000)] + [b"x" * 5000]
    tracemalloc.start()
    hashes = murmur3_batch(terms)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
    assert hashes[[0, 70_000, 300_000]].tolist() == [int(murmur3_batch([terms[k]])[0]) for k in (0, 70_000, 300_000)]


def test_hashes_of_term_lists_keep_their_order(spark):
    df = spark.createDataFrame([(["money", "free"],), ([],), (None,), (["money"],)], "t array<string>").coalesce(1)
    got = [[h % 500000 for h in r[0]] for r in df.select(murmur3_terms("t")).collect()]
    assert got == [[66103, 211073], [], [], [66103]]

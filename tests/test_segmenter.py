"""Corpus-learned Chinese word segmentation on made-up subjects."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import regex

from plain_models import read
from textsift.operators import segmenter
from textsift.plans import mail_jobs


def test_learns_and_cuts_words(spark):
    # Made-up subjects: 中文 and 学习 recur as words; 好 appears alone.
    rows = [
        (1, "中文学习 free"),
        (2, "学习中文!"),
        (3, "Re: 中文 学习 42"),
        (4, "好中文"),
        (5, None),
        (6, ""),
    ]
    docs = spark.createDataFrame(rows, "msg_id long, text string")
    words = {r.word for r in segmenter.learn_words(docs, min_docs=3).collect()}
    assert {"中文", "学习"} <= words
    got = {r.msg_id: r.tokens for r in segmenter.segment(docs, segmenter.learn_words(docs, min_docs=3)).collect()}
    assert got[1] == ["中文", "学习", "free"]
    assert got[2] == ["学习", "中文"]
    assert got[3] == ["re", "中文", "学习", "42"]
    assert got[4] == ["好", "中文"]
    assert got[5] == [] and got[6] == []


def plain_words(subjects):
    """word -> (occurrences, cohesion, freedom), counted place by place."""
    n, before, after = Counter(), defaultdict(Counter), defaultdict(Counter)
    for text in set(subjects) - {None}:
        for run in regex.findall(r"(?:(?=[\p{L}\p{N}])\p{Han})+", text):
            for i in range(len(run)):
                for j in range(i + 1, min(i + 4, len(run)) + 1):
                    s = run[i:j]
                    n[s] += 1
                    before[s][run[i - 1] if i else ""] += 1
                    after[s][run[j : j + 1]] += 1
    size = sum(c for s, c in n.items() if len(s) == 1)

    def entropy(counts):
        return -sum(c / sum(counts.values()) * math.log(c / sum(counts.values())) for c in counts.values())

    found = {}
    for s, c in n.items():
        if len(s) > 1 and c >= 5:
            cohesion = min(math.log(c * size / (n[s[:k]] * n[s[k:]])) for k in range(1, len(s)))
            freedom = min(entropy(before[s]), entropy(after[s]))
            if cohesion >= 3 and freedom >= 1:
                found[s] = c, cohesion, freedom
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_discovered_words_equal_a_plain_count(spark, data_dir, tables, tmp_path):
    root = str(data_dir / tables)
    want = plain_words([r["subject"] for r in read(root, "han_subjects")])
    got = {r.word: r[1:] for r in mail_jobs.discover_han_words(spark, root, str(tmp_path)).collect()}
    assert got.keys() == want.keys() and (want or tables == "odd")
    for word, values in want.items():
        assert got[word] == pytest.approx(values)
    if want:  # the stored dictionary serves the segmenter
        word = max(want, key=len)
        docs = spark.createDataFrame([(1, word)], "msg_id long, text string")
        words = spark.read.parquet(f"{tmp_path}/dictionary")
        assert segmenter.segment(docs, words).first().tokens == [word]


def test_no_words_without_han_texts(spark):
    texts = spark.createDataFrame([(None,), ("",), ("abc 12",)], "text string")
    assert segmenter.discover_words(texts).collect() == []
    assert segmenter.discover_words(texts.limit(0)).collect() == []

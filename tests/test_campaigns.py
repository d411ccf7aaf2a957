"""Campaigns of near-equal subjects against all pairs compared one by one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from textsift.operators import similarity
from textsift.plans import campaign_jobs, mail_jobs, model_jobs


def plain_groups(sets, threshold):
    """Smallest id that near pairs lead to, for each id."""
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(k for k in sets if sets[k])
    for i, a in enumerate(ids):
        for b in ids[:i]:
            common = len(sets[a] & sets[b])
            if common and common / len(sets[a] | sets[b]) >= threshold:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in sets}


def plain_shingles(tokens):
    return set(zip(tokens, tokens[1:])) or set(tokens)


def some_sets(seed):
    """A campaign with a common core, chains of neighbours and sets that share only common items."""
    draw = random.Random(seed)
    sets = {k: set(range(100, 118)) | {draw.randrange(2000) for _ in range(draw.randint(0, 6))} for k in range(150)}
    for k in range(150, 190):
        sets[k] = set(range(5000 + k, 5010 + k))
    for k in range(190, 300):
        sets[k] = {draw.randrange(40) for _ in range(draw.randint(1, 12))}
    return sets | {300: {1}, 301: {1}, 302: set()}


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_groups_equal_those_of_all_pairs(spark, threshold):
    sets = some_sets(int(threshold * 10))
    rows = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "id long, items array<long>")
    found = {r.node: r.root for r in similarity.similar_groups(rows, threshold).collect()}
    assert {k: found.get(k, k) for k in sets} == plain_groups(sets, threshold)


def test_no_common_items_give_no_groups(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [3]), (3, [])], "id long, items array<long>")
    assert similarity.similar_groups(rows, 0.7) is None


def plain_campaigns(texts):
    """Group of every message from (msg_id, text, tokens)."""
    first = {}
    for msg_id, text, _ in sorted(texts):
        first.setdefault(text, msg_id)
    tokens = {first[text]: plain_shingles(t) for _, text, t in texts if text}
    groups = plain_groups(tokens, campaign_jobs.MIN_SIMILARITY)
    return {m: groups[first[text]] if text else m for m, text, _ in texts}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_near_duplicate_subjects_on_the_tables(spark, data_dir, table):
    root = str(data_dir / table)
    tokens = {r.msg_id: r.tokens for r in mail_jobs.tokenize(spark, root).collect()}
    texts = [(r.msg_id, r.text, tokens[r.msg_id]) for r in mail_jobs.normalize_text(spark, root).collect()]
    group = plain_campaigns(texts)
    texts_of = {}
    for m, text, _ in texts:
        texts_of.setdefault(group[m], set()).add(text)
    expected = {(m, group[m], text) for m, text, _ in texts if text and len(texts_of[group[m]]) > 1}
    found = campaign_jobs.near_duplicate_subjects(spark, root)
    assert {tuple(r) for r in found.collect()} == expected
    assert expected or table == "odd"


def test_split_keeps_campaigns_together(spark, data_dir):
    root = str(data_dir / "sf0.001")
    rows = campaign_jobs.campaign_safe_split(spark, root).collect()
    examples = {r.msg_id: r for r in model_jobs.prepare_training_set(spark, root).collect()}
    tokens = {r.msg_id: r.tokens for r in mail_jobs.tokenize(spark, root).collect()}
    group = plain_campaigns([(m, r.text, tokens[m]) for m, r in examples.items()])
    assert {(r.msg_id, r.label, r.text, r.group_id) for r in rows} == {(m, r.label, r.text, group[m]) for m, r in examples.items()}
    key = F.conv(F.substring(F.md5(F.concat(F.lit("42:"), F.col("id").cast("string"))), 1, 8), 16, 10).cast("long") % 100
    keys = spark.createDataFrame([(g,) for g in set(group.values())], "id long").select("id", key.alias("key")).collect()
    folds = {r.id: "train" if r.key < 70 else "test" for r in keys}
    assert {r.msg_id: r.fold for r in rows} == {r.msg_id: folds[r.group_id] for r in rows}

"""Plans used at scale give the same results as the small-data plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textsift.operators.naive_bayes import DictionaryModel, TfidfModel, train_dictionary, train_tfidf
from textsift.plans.common import examples


@pytest.fixture()
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_dictionary_join_without_broadcast(spark, sf001, tmp_path, no_broadcast):
    ex = examples(spark, sf001)
    train_dictionary(ex.where("fold = 'train'"), str(tmp_path / "d"))
    model = DictionaryModel.load(spark, str(tmp_path / "d"))
    test = ex.where("fold = 'test'")
    scored = model.score(test, "msg_id", keep=["msg_id"])
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    shuffled = {r.msg_id: r.p_spam for r in scored.collect()}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    broadcast = {r.msg_id: r.p_spam for r in model.score(test, "msg_id", keep=["msg_id"]).collect()}
    assert shuffled.keys() == broadcast.keys()
    for k in broadcast:
        assert shuffled[k] == pytest.approx(broadcast[k], rel=1e-12)


def test_tfidf_lookup_is_broadcast(spark, sf001, tmp_path):
    """Scoring with the bucket table broadcasts it; the only shuffle is the per-document sum."""
    examples(spark, sf001).write.parquet(str(tmp_path / "ex"))
    ex = spark.read.parquet(str(tmp_path / "ex"))
    train_tfidf(ex.where("fold = 'train'"), str(tmp_path / "t"))
    model = TfidfModel.load(spark, str(tmp_path / "t"))
    scored = model.score(ex.where("fold = 'test'"), "msg_id", keep=["msg_id"])
    scored.collect()
    plan = scored._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final
    assert final.count("Exchange hashpartitioning") == 1


def test_results_do_not_depend_on_partitioning(spark, sf001, tmp_path):
    ex = examples(spark, sf001)
    train_dictionary(ex.where("fold = 'train'"), str(tmp_path / "a"))
    train_dictionary(ex.where("fold = 'train'").repartition(13, F.rand(seed=5)), str(tmp_path / "b"))
    a = DictionaryModel.load(spark, str(tmp_path / "a"))
    b = DictionaryModel.load(spark, str(tmp_path / "b"))
    assert sorted(a.terms.collect()) == sorted(b.terms.collect())
    assert a.log_prior == b.log_prior


def test_test_rows_never_change_the_model(spark, sf001, tmp_path):
    ex = examples(spark, sf001)
    changed = ex.withColumn("text", F.when(F.col("fold") == "test", F.lit("zzz qqq")).otherwise(F.col("text")))
    a = train_tfidf(ex.where("fold = 'train'"), str(tmp_path / "a"))
    b = train_tfidf(changed.where("fold = 'train'"), str(tmp_path / "b"))
    assert sorted(a.buckets.collect()) == sorted(b.buckets.collect())
    assert a.weight_total == b.weight_total


def test_hot_term_skew_split(spark, tmp_path):
    """A term found in every document: the skew-split join gives the same scores."""
    rows = [(i, i % 3 == 0, "re " + ("free money" if i % 3 == 0 else f"meeting {i % 7}")) for i in range(3000)]
    docs = spark.createDataFrame([(i, int(s), t) for i, s, t in rows], "msg_id long, label long, text string")
    train_dictionary(docs.where("msg_id % 10 < 7"), str(tmp_path / "d"))
    model = DictionaryModel.load(spark, str(tmp_path / "d"))
    test = docs.where("msg_id % 10 >= 7")
    expected = {r.msg_id: r.spam_score for r in model.score(test, "msg_id", keep=["msg_id"]).collect()}
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        scored = model.score(test, "msg_id", keep=["msg_id"])
        got = {r.msg_id: r.spam_score for r in scored.collect()}
        plan = scored._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan.split("== Initial Plan ==")[0]
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == pytest.approx(expected[k], rel=1e-12)

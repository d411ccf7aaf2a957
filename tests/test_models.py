"""Both Naive Bayes models on a five-document corpus with known scores, and against MLlib."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from textsift.functions.text import TOKEN_PATTERN
from textsift.operators.model_search import dictionary_variants, tfidf_variants
from textsift.operators.naive_bayes import DictionaryModel, TfidfModel, train_dictionary, train_tfidf

TRAIN = [
    (1, 1, "free money free"),
    (2, 1, "win money"),
    (3, 0, "meeting today"),
    (4, 0, "free meeting"),
    (5, 0, "lunch today"),
]
TEXTS = ["free money", "meeting today", "free lunch", "zebra", ""]
DICTIONARY = [
    (-4.836282, -3.445864, 0.800659, 1),
    (-3.332205, -5.643088, 0.090226, 0),
    (-4.143135, -4.544476, 0.400990, 0),
    (-0.559616, -0.847298, 0.428571, 0),
    (-0.559616, -0.847298, 0.428571, 0),
]
TFIDF = [
    (-18.386083, -17.833049, 0.634839, 1),
    (-17.545369, -19.038767, 0.183412, 0),
    (-22.892372, -23.756572, 0.296463, 0),
    (-24.071751, -24.359431, 0.428572, 0),
    (-0.559616, -0.847298, 0.428571, 0),
]


@pytest.fixture(scope="module")
def corpus(spark):
    train = spark.createDataFrame(TRAIN, "doc_id long, label long, text string")
    test = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    return train, test


@pytest.fixture(scope="module")
def models(spark, corpus, tmp_path_factory):
    train, _ = corpus
    base = str(tmp_path_factory.mktemp("models"))
    train_dictionary(train, f"{base}/dictionary")
    train_tfidf(train, f"{base}/tfidf")
    return DictionaryModel.load(spark, f"{base}/dictionary"), TfidfModel.load(spark, f"{base}/tfidf")


def _check(scored, expected):
    rows = {r.doc_id: r for r in scored.collect()}
    assert len(rows) == len(expected)
    for i, (ham, spam, p, pred) in enumerate(expected):
        r = rows[i]
        assert r.ham_score == pytest.approx(ham, abs=1e-5)
        assert r.spam_score == pytest.approx(spam, abs=1e-5)
        assert r.p_spam == pytest.approx(p, abs=1e-5)
        assert r.prediction == pred


def test_dictionary_scores(models, corpus):
    _, test = corpus
    _check(models[0].score(test, "doc_id"), DICTIONARY)


def test_tfidf_scores(models, corpus):
    _, test = corpus
    _check(models[1].score(test, "doc_id"), TFIDF)


def test_dictionary_table(models):
    d = models[0]
    assert d.vocabulary_size == 6
    assert d.token_total == {0: 6, 1: 5}
    rows = {(r.term, r.label): r for r in d.rows().collect()}
    assert len(rows) == 12
    assert rows[("free", 1)].term_count == 2 and rows[("free", 1)].doc_count == 1
    assert rows[("free", 1)].log_theta == pytest.approx(math.log(3 / 11))
    assert rows[("free", 1)].log_prior == pytest.approx(math.log(3 / 7))


def test_tfidf_table(models):
    t = models[1]
    rows = {(r.bucket, r.label): r for r in t.rows().collect()}
    free = rows[(211073, 1)]
    assert free.df == 2 and free.idf == pytest.approx(math.log(2))
    assert t.default_idf == pytest.approx(math.log(6))


def test_both_classes_required(spark, tmp_path):
    one = spark.createDataFrame([(1, 1, "a")], "doc_id long, label long, text string")
    with pytest.raises(ValueError):
        train_dictionary(one, str(tmp_path / "d"))
    with pytest.raises(ValueError):
        train_tfidf(one, str(tmp_path / "t"))


def test_matches_mllib(spark, corpus, models):
    """Same class scores as the MLlib pipelines built with the same text settings."""
    from textsift.operators.mllib import dictionary_pipeline, tfidf_pipeline

    train, test = corpus
    train_l = train.withColumn("label", F.col("label").cast("double"))
    ours = {"dictionary": models[0], "tfidf": models[1]}
    for name, pipe in (("dictionary", dictionary_pipeline()), ("tfidf", tfidf_pipeline())):
        fitted = pipe.fit(train_l)
        ml = fitted.transform(test).select("doc_id", vector_to_array("rawPrediction").alias("raw"))
        ml_rows = {r.doc_id: r.raw for r in ml.collect()}
        mine = {r.doc_id: r for r in ours[name].score(test, "doc_id").collect()}
        for doc_id, raw in ml_rows.items():
            assert mine[doc_id].ham_score == pytest.approx(raw[0], abs=1e-9)
            assert mine[doc_id].spam_score == pytest.approx(raw[1], abs=1e-9)


def test_pipelines_on_mail(spark, sf001, tmp_path):
    """On real examples too, including empty and unknown-term texts."""
    from textsift.operators.mllib import dictionary_pipeline, tfidf_pipeline
    from textsift.plans.common import examples

    ex = examples(spark, sf001)
    train = ex.where("fold = 'train'")
    test = ex.where("fold = 'test'")
    tables = {
        "dictionary": train_dictionary(train, str(tmp_path / "d")),
        "tfidf": train_tfidf(train, str(tmp_path / "t")),
    }
    for name, pipe in (("dictionary", dictionary_pipeline()), ("tfidf", tfidf_pipeline())):
        fitted = pipe.fit(train.withColumn("label", F.col("label").cast("double")))
        ml = {r.msg_id: r.raw for r in fitted.transform(test).select("msg_id", vector_to_array("rawPrediction").alias("raw")).collect()}
        mine = {r.msg_id: r for r in tables[name].score(test, "msg_id", keep=["msg_id"]).collect()}
        assert ml.keys() == mine.keys()
        for k, raw in ml.items():
            assert mine[k].spam_score == pytest.approx(raw[1], rel=1e-9)
            assert mine[k].ham_score == pytest.approx(raw[0], rel=1e-9)


def test_variants_match_single_models(spark, corpus, models):
    train, test = corpus
    tr = train.select(F.lit(1).alias("part"), "label", "text")
    trains_on = spark.createDataFrame([(1, 1)], "variant int, part int")
    te = test.select(F.array(F.lit(1)).alias("variants"), F.col("doc_id").alias("key"), F.lit(0).cast("long").alias("label"), "text")
    sd = spark.createDataFrame([(1, 1)], "variant int, min_df int")
    st = spark.createDataFrame([(1, 500000)], "variant int, num_features long")
    d, sizes = dictionary_variants(tr, trains_on, te, sd)
    t, _ = tfidf_variants(tr, trains_on, te, st)
    assert sizes.collect()[0].vocabulary_size == 6
    for scored, expected in ((d, DICTIONARY), (t, TFIDF)):
        rows = {r.key: r for r in scored.collect()}
        for i, (ham, spam, _, pred) in enumerate(expected):
            assert rows[i].ham_score == pytest.approx(ham, abs=1e-5)
            assert rows[i].spam_score == pytest.approx(spam, abs=1e-5)
            assert rows[i].prediction == pred


def test_min_df_drops_rare_terms(spark, tmp_path):
    docs = spark.createDataFrame(
        [(1, 1, "a b"), (2, 1, "a c"), (3, 0, "d d"), (4, 0, "d e")], "doc_id long, label long, text string"
    )
    m = train_dictionary(docs, str(tmp_path / "m"), min_df=2)
    assert sorted(r.term for r in m.terms.collect()) == ["a", "d"]
    assert m.token_total == {0: 3, 1: 2}


def test_min_doc_freq_matches_mllib(spark, corpus, tmp_path):
    train, test = corpus
    m = train_tfidf(train, str(tmp_path / "t"), min_doc_freq=2)
    tok = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False)
    pipe = Pipeline(stages=[tok, HashingTF(inputCol="tokens", outputCol="tf", numFeatures=500000),
                            IDF(inputCol="tf", outputCol="features", minDocFreq=2), NaiveBayes(smoothing=1.0)])
    fitted = pipe.fit(train.withColumn("label", F.col("label").cast("double")))
    ml = {r.doc_id: r.raw for r in fitted.transform(test).select("doc_id", vector_to_array("rawPrediction").alias("raw")).collect()}
    mine = {r.doc_id: r for r in m.score(test, "doc_id").collect()}
    for doc_id, raw in ml.items():
        assert mine[doc_id].ham_score == pytest.approx(raw[0], abs=1e-9)
        assert mine[doc_id].spam_score == pytest.approx(raw[1], abs=1e-9)


def test_binary_bucket_counts(spark):
    from textsift.operators.naive_bayes import bucket_counts

    docs = spark.createDataFrame([(1, "free free money")], "doc_id long, text string")
    assert sorted(r.tf for r in bucket_counts(docs, "doc_id").collect()) == [1.0, 2.0]
    assert sorted(r.tf for r in bucket_counts(docs, "doc_id", binary=True).collect()) == [1.0, 1.0]


def test_update_equals_full_training(spark, sf001, tmp_path):
    from textsift.operators.naive_bayes import update_dictionary, update_tfidf
    from textsift.plans.common import examples

    ex = examples(spark, sf001).where("fold = 'train'")
    first, later = ex.where("bucket < 40"), ex.where("bucket >= 40")
    for min_df in (1, 2):
        full = train_dictionary(ex, str(tmp_path / f"full{min_df}"), min_df=min_df)
        part = train_dictionary(first, str(tmp_path / f"first{min_df}"), min_df=min_df)
        upd = update_dictionary(part, later, str(tmp_path / f"upd{min_df}"))
        assert sorted(upd.terms.collect()) == sorted(full.terms.collect())
        assert (upd.n_docs, upd.vocabulary_size, upd.token_total) == (full.n_docs, full.vocabulary_size, full.token_total)
    full_t = train_tfidf(ex, str(tmp_path / "full_t"))
    upd_t = update_tfidf(train_tfidf(first, str(tmp_path / "first_t")), later, str(tmp_path / "upd_t"))
    a = {r.bucket: r for r in full_t.buckets.collect()}
    b = {r.bucket: r for r in upd_t.buckets.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k].df == a[k].df
        assert b[k].log_theta_1 == pytest.approx(a[k].log_theta_1, rel=1e-12)
    assert upd_t.weight_total[1] == pytest.approx(full_t.weight_total[1], rel=1e-12)


def test_one_pass_scores_equal_each_model(models, corpus):
    from textsift.operators.classify import score_both

    _, test = corpus
    both = {r.doc_id: r for r in score_both(models[0], models[1], test, "doc_id").collect()}
    for i, (ham, spam, _, _) in enumerate(DICTIONARY):
        assert both[i].d_ham == pytest.approx(ham, abs=1e-5) and both[i].d_spam == pytest.approx(spam, abs=1e-5)
    for i, (ham, spam, _, _) in enumerate(TFIDF):
        assert both[i].t_ham == pytest.approx(ham, abs=1e-5) and both[i].t_spam == pytest.approx(spam, abs=1e-5)

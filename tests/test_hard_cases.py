"""Rows that are rare but must not stop or distort a job. All mail here is made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from textsift.functions import mime
from textsift.functions import text as TX
from textsift.functions.decoding import decode_body_text, decode_subject_value
from textsift.operators import evaluation as E
from textsift.operators import mail as M
from textsift.operators.model_search import dictionary_variants
from textsift.operators.naive_bayes import DictionaryModel, train_dictionary, train_tfidf
from textsift.plans import model_jobs
from textsift.streaming import jobs as S


def test_header_of_any_number_of_lines(spark):
    header = "Subject: a" + "\n b" * 200_000
    df = spark.createDataFrame([(header,)], "h string").select(mime.subject("h").alias("s"))
    assert df.first().s == header.removeprefix("Subject: ")


@pytest.mark.parametrize("word", ["=?hex?B?aGVsbG8=?=", "=?rot13?Q?abc?=", "=?undefined?Q?abc?=", "=?a\0b?Q?abc?="])
def test_words_in_no_text_charset_stay_as_written(word):
    assert decode_subject_value(word) == word


def test_body_starts_after_all_headers_and_attached_mail_is_no_text():
    assert decode_body_text(b"A: 1\nno colon here\nB: 2\n\nbody", True) == "body"
    assert decode_body_text(b"Content-Type: message/rfc822\n\nSubject: x\n\ninner", True) is None


def test_markup_inside_a_word_leaves_it_whole(spark):
    rows = {"vi<!-- x -->agra": "viagra", "a<b>b</b>": "a b", "&#00000065;&#x0000042;": "AB"}
    df = spark.createDataFrame([(k,) for k in rows], "h string").select(TX.html_to_text("h").alias("t"))
    assert [r.t for r in df.collect()] == list(rows.values())


def test_auc_over_many_distinct_scores(spark):
    draw = np.random.default_rng(0)
    label, score = draw.integers(0, 2, 100_000), draw.permutation(100_000) / 100_000
    order = label[np.argsort(score)]
    wins = np.cumsum(1 - order)[order == 1].sum()
    rows = spark.createDataFrame(list(zip(label.tolist(), score.tolist(), strict=True)), "label long, p_spam double")
    scored = rows.withColumn("model", F.lit("m"))
    for _ in range(2):
        assert E.auc(scored).first().auc == pytest.approx(wins / (label.sum() * (1 - label).sum()), abs=1e-9)


def test_every_minimum_has_a_row_even_without_a_vocabulary(spark):
    docs = spark.createDataFrame([(1, 1, "buy now"), (2, 0, "see you"), (3, 0, "you there")], "key long, label long, text string")
    settings = spark.createDataFrame([(1, 1), (2, 1000)], "variant int, min_df int")
    rows = docs.withColumn("variants", F.array(F.lit(1), F.lit(2)))
    trains_on = spark.createDataFrame([(1, 0), (2, 0)], "variant int, part int")
    scored, sizes = dictionary_variants(docs.withColumn("part", F.lit(0)), trains_on, rows, settings)
    assert sorted(map(tuple, sizes.collect()))[1] == (2, 0)
    assert {r.prediction for r in scored.where("variant = 2").collect()} == {0}


def test_copies_of_a_campaign_are_split_by_salt(spark):
    rows = [(k, "TRAIN", 1 if k < 50 else k, bytes([min(k, 50)])) for k in range(60)]
    files = spark.createDataFrame(rows, "msg_id long, split string, length long, content binary")
    groups = M.duplicate_groups(files)
    assert [(r.first_msg_id, r.n_messages) for r in groups.where("n_messages > 9").collect()] == []
    same = files.withColumn("content", F.lit(b"x")).withColumn("length", F.lit(1))
    assert M.duplicate_groups(same).first().msg_ids == list(range(60))
    assert "salt" in M.duplicate_groups(same)._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    docs = spark.createDataFrame([(1, "free money"), (1, "money"), (0, "lunch at noon")], "label long, text string")
    train_dictionary(docs, f"{folder}/dictionary")
    train_tfidf(docs, f"{folder}/tfidf")
    return folder


def late_requests(spark, folder: str) -> None:
    """A table of several files; the older half of the requests arrives last, each request twice."""
    rows = spark.range(60).select(
        F.col("id").alias("request_id"),
        F.timestamp_seconds(1_780_000_000 - 86_400 * 3 * F.col("id")).alias("submitted_at"),
        F.timestamp_seconds(1_780_000_000 - 86_400 * 3 * F.col("id")).alias("arrived_at"),
        F.lit("web").alias("client"),
        F.lit("free money money").alias("subject"),
    )
    rows.union(rows).repartition(5).write.parquet(f"{folder}/score_requests.parquet")


def test_streams_read_tables_of_several_files_and_late_rows(spark, models, tmp_path):
    late_requests(spark, str(tmp_path))
    got = S.run_classify_stream(spark, str(tmp_path), f"{models}/tfidf", str(tmp_path / "work"))
    assert sorted(r.request_id for r in got.collect()) == list(range(60))


def test_retries_in_one_batch_are_scored_once(spark, models, tmp_path):
    late_requests(spark, str(tmp_path))
    got = S.run_request_upsert(spark, str(tmp_path), f"{models}/dictionary", str(tmp_path / "work")).collect()
    one = spark.createDataFrame([(1, "free money money")], "request_id long, text string")
    want = DictionaryModel.load(spark, f"{models}/dictionary").score(one, "request_id").first().p_spam
    assert [r.p_spam for r in got] == pytest.approx([want] * 60)


def test_requests_are_classified_with_saved_models_alone(spark, models, tmp_path):
    late_requests(spark, str(tmp_path))
    requests = spark.read.parquet(f"{tmp_path}/score_requests.parquet")
    got = model_jobs.classify_requests(spark, requests, models).collect()
    assert sorted(r.request_id for r in got) == list(range(60)) and {r.dictionary_verdict for r in got} == {"spam"}

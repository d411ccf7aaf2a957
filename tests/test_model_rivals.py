"""Jobs that judge labels, months and models, against plain-Python statements of their rules."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

import plain_models as P
from conftest import close
from plain_mail import subject
from textsift.operators import evaluation
from textsift.operators.logistic import LogisticModel, train_logistic
from textsift.plans import model_jobs, search_jobs
from textsift.sources.storage import run_folder


@pytest.fixture(scope="module")
def examples(sf001):
    return P.examples(sf001)


def plain_logistic(docs, penalty):
    """Weights and intercept at the minimum of the loss, by Newton's method on dense vectors."""
    model = P.Tfidf(docs)
    place = {j: k for k, j in enumerate(sorted(model.idf))}
    x = np.zeros((len(docs), len(place) + 1))
    x[:, -1] = 1
    for row, (_, text) in enumerate(docs):
        for j, tf in Counter(P.buckets(text)).items():
            x[row, place[j]] = tf * model.idf[j]
    y = np.array([label for label, _ in docs], float)
    ridge = np.append(np.full(len(place), penalty), 0.0)
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + ridge * w
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(ridge + 1e-12), slope)
    assert abs(slope).max() < 1e-9
    return {j: w[k] for j, k in place.items()}, w[-1], model.idf


def made_up_mail(seed, n):
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(60)]
    return [(int(k % 3 == 0), " ".join(draw.choices(words[: 40 if k % 3 else 60], k=draw.randint(0, 9)))) for k in range(n)]


def test_logistic_model_is_the_minimum_of_its_loss(spark):
    docs = made_up_mail(1, 300)
    weights, intercept, idf = plain_logistic(docs, 0.01)
    path = f"{run_folder(spark, 'logistic')}/model"
    train_logistic(spark.createDataFrame(docs, "label long, text string"), path)
    test = [(k, t) for k, (_, t) in enumerate(made_up_mail(2, 80))] + [(900, None), (901, "never seen"), (902, "W1, w2!")]
    model = LogisticModel.load(spark, path)
    found = {r.id: r for r in model.score(spark.createDataFrame(test, "id long, text string"), ["id"]).collect()}
    assert len(found) == len(test) and model.text.token_pattern
    for k, text in test:
        x = Counter(P.buckets(P.normalize(text)))
        p = 1 / (1 + math.exp(-intercept - sum(n * idf.get(j, 0) * weights.get(j, 0) for j, n in x.items())))
        assert found[k].p_spam == pytest.approx(p, rel=0.002)
        assert found[k].prediction == int(found[k].p_spam > 0.5)


def test_logistic_regression_moves_only_buckets_in_use(spark):
    docs = made_up_mail(3, 100)
    model = train_logistic(spark.createDataFrame(docs, "label long, text string"), run_folder(spark, "in-use"))
    assert model.pipeline.stages[-1].numFeatures == len({j for _, text in docs for j in P.buckets(text)})


def test_logistic_model_of_texts_without_terms_is_its_intercept(spark):
    docs = spark.createDataFrame([(1, ""), (0, ""), (0, None), (0, "!")], "label long, text string")
    model = train_logistic(docs, run_folder(spark, "no-terms"))
    assert [r.p_spam for r in model.score(docs, ["label"]).collect()] == pytest.approx([0.25] * 4, rel=0.01)


def test_logistic_model_needs_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        train_logistic(spark.createDataFrame([(1, "a")], "label long, text string"), run_folder(spark, "one-class"))


def test_label_errors_follow_their_rules(spark, sf001, examples):
    p = {"dictionary": {}, "tfidf": {}}
    for fold in range(5):
        train = [(lab, text) for lab, _, b, _, text in examples.values() if b % 5 != fold]
        for name, model in (("dictionary", P.Dictionary(train)), ("tfidf", P.Tfidf(train))):
            p[name] |= {m: model.score(text)[2] for m, (_, _, b, _, text) in examples.items() if b % 5 == fold}
    usual = {
        (name, c): np.mean([s if c else 1 - s for m, s in scores.items() if examples[m][0] == c])
        for name, scores in p.items() for c in (0, 1)
    }

    def doubted(m):
        other = 1 - examples[m][0]
        return all((q := s[m] if other else 1 - s[m]) > 0.5 and q >= usual[name, other] for name, s in p.items())

    expected = {m: (examples[m][0], 1 - examples[m][0], examples[m][4]) for m in examples if doubted(m)}
    found = search_jobs.find_label_errors(spark, sf001).collect()
    assert expected and {r.msg_id: (r.label, r.suggested_label, r.text) for r in found} == expected
    assert all(close(r.dictionary_p_spam, p["dictionary"][r.msg_id]) and close(r.tfidf_p_spam, p["tfidf"][r.msg_id]) for r in found)


def month_start(t):
    return datetime(t.year, t.month, 1)


def labels_known_before(folder, end):
    """Decided label of each message from the records dated before ``end`` (None: all)."""
    names = {r["category"]: r["label"] for r in P.read(folder, "categories")}
    records = defaultdict(set)
    for r in P.read(folder, "mail_labels"):
        name = (r["category"] or "").strip(" \t\r\n\x0b\x0c").lower()
        if name in names and (end is None or r["labeled_at"].replace(tzinfo=None) < end):
            records[r["msg_id"]].add((r["labeled_at"], names[name]))
    latest = {m: {lab for t, lab in rs if t == max(rs)[0]} for m, rs in records.items()}
    return {m: next(iter(labs)) for m, labs in latest.items() if len(labs) == 1}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_backtest_equals_a_retraining_each_month(spark, data_dir, table):
    folder = str(data_dir / table)
    mail = {
        r["msg_id"]: (r["received_at"].replace(tzinfo=None), P.normalize(subject(r["content"])))
        for r in P.read(folder, "mail_files") if r["split"] == "TRAIN" and r["received_at"]
    }
    final, expected = labels_known_before(folder, None), {}
    for start in {month_start(t) for m, (t, _) in mail.items() if m in final}:
        known = labels_known_before(folder, start)
        train = [(known[m], text) for m, (t, text) in mail.items() if t < start and m in known]
        if len({lab for lab, _ in train}) < 2:
            continue
        test = [(final[m], text) for m, (t, text) in mail.items() if month_start(t) == start and m in final]
        for name, model in (("dictionary", P.Dictionary(train)), ("tfidf", P.Tfidf(train))):
            expected[name, start] = {"n_train": len(train), **P.confusion([(lab, model.score(text)[3]) for lab, text in test])}
    rows = search_jobs.backtest_by_month(spark, folder).collect()
    found = {(r.model, datetime.fromtimestamp(r.test_month.timestamp(), timezone.utc).replace(tzinfo=None)): r for r in rows}
    assert expected and found.keys() == expected.keys()
    for key, values in expected.items():
        assert all(close(found[key][c], v) for c, v in values.items()), key


def test_explanations_add_up_to_the_verdict(spark, sf001, examples):
    model = P.Dictionary([(lab, text) for lab, _, _, fold, text in examples.values() if fold == "train"])
    expected = {}
    for r in P.read(sf001, "mail_files"):
        if r["split"] == "TEST":
            text = P.normalize(subject(r["content"]))
            verdict = ("ham", "spam")[model.score(text)[3]]
            for term, n in Counter(P.tokens(text)).items():
                if term in model.vocab:
                    expected[r["msg_id"], term] = n, n * (model.theta[1][term] - model.theta[0][term]), verdict
    found = {(r.msg_id, r.term): r for r in model_jobs.explain_verdicts(spark, sf001).collect()}
    assert found.keys() == expected.keys()
    assert all((found[k].occurrences, found[k].verdict) == (n, v) and close(found[k].contribution, c) for k, (n, c, v) in expected.items())


def test_saved_models_tell_what_they_learned(spark):
    lines = [("Spam", "Win win, now"), ("ham", "lunch now"), ("spam", "win"), ("junk", "never"), ("ham", None)]
    folder = run_folder(spark, "lines")
    spark.createDataFrame([(c if t is None else f"{c}, {t}",) for c, t in lines], "value string").write.text(f"{folder}/lines")
    names = spark.createDataFrame([("spam", 1), ("ham", 0)], "category string, label long")
    model_jobs.train_on_stored_lines(spark, f"{folder}/lines", names, f"{folder}/models")
    found = {(r.model, r.feature, r.label): r for r in model_jobs.saved_model_rows(spark, f"{folder}/models").collect()}
    docs = [(1, "win win now"), (0, "lunch now"), (1, "win")]
    plain, hashed, expected = P.Dictionary(docs), P.Tfidf(docs), {}
    for term in plain.vocab:
        for c in (0, 1):
            holding = sum(lab == c and term in text.split() for lab, text in docs)
            bucket = P.buckets(term)[0]
            expected["dictionary", term, c] = holding, plain.theta[c][term], plain.prior[c]
            expected["tfidf", str(bucket), c] = holding, hashed.log_theta(c, bucket), hashed.prior[c]
    assert found.keys() == expected.keys()
    for key, (n, theta, prior) in expected.items():
        assert found[key].doc_count == n and close(found[key].log_theta, theta) and close(found[key].log_prior, prior)


def test_intervals_match_a_bootstrap_over_documents():
    draw = np.random.default_rng(3)
    docs = np.stack([draw.random(400) < 0.4, draw.random(400) < 0.5, draw.random(400) < 0.3], axis=1).astype(int)
    docs[:200, 1] = docs[:200, 0]
    outcomes = [(*map(int, key), n) for key, n in Counter(map(tuple, docs.tolist())).items()]
    found = {(m, metric): (value, low, high) for m, metric, value, low, high in evaluation.resampled_metrics(outcomes)}
    times = draw.poisson(1, (20_000, len(docs)))
    label, first, second = docs.T

    def metric(times, name, flag):
        whole = {"accuracy": np.ones(len(label)), "precision": flag, "recall": label}[name]
        part = (flag == label) if name == "accuracy" else flag * label
        return times @ part / (times @ whole)

    for name in ("accuracy", "precision", "recall"):
        one, two = (metric(times, name, f) for f in (first, second))
        once = [metric(np.ones(len(docs)), name, f) for f in (first, second)]
        for model, values, value in (("dictionary", one, once[0]), ("tfidf", two, once[1]), ("difference", one - two, once[0] - once[1])):
            got = found[model, name]
            assert got[0] == pytest.approx(value)
            assert np.quantile(values, 0.015) <= got[1] <= np.quantile(values, 0.035)
            assert np.quantile(values, 0.965) <= got[2] <= np.quantile(values, 0.985)


def test_metrics_without_a_value_have_no_interval():
    rows = {(m, metric): rest for m, metric, *rest in evaluation.resampled_metrics([(0, 0, 1, 5)])}
    assert rows["dictionary", "precision"] == rows["difference", "precision"] == rows["tfidf", "recall"] == [None] * 3
    assert rows["tfidf", "precision"] == [0.0] * 3 and rows["dictionary", "accuracy"][0] == 1.0
    assert all(r == [None] * 3 for r in map(lambda r: list(r[2:]), evaluation.resampled_metrics([])))

"""Model jobs against the plain-Python statement of the pipeline, on sf0.01 and the dirty sample."""

from __future__ import annotations

import math
from collections import Counter

import pytest

import plain_models as R
from plain_mail import body, subject
from textsift.plans import mail_jobs, model_jobs, search_jobs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def sample(request, data_dir):
    folder = str(data_dir / request.param)
    ex = R.examples(folder)
    train = [(v[0], v[4]) for v in ex.values() if v[3] == "train"]
    return {
        "folder": folder,
        "examples": ex,
        "dictionary": R.Dictionary(train),
        "tfidf": R.Tfidf(train),
        "test": {m: v for m, v in ex.items() if v[3] == "test"},
    }


def _approx(a, b):
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_prepare_training_set(spark, sample):
    got = {r.msg_id: (r.label, r.category, r.fold, r.text) for r in model_jobs.prepare_training_set(spark, sample["folder"]).collect()}
    assert got == {m: (v[0], v[1], v[3], v[4]) for m, v in sample["examples"].items()}


def test_build_dictionary_and_priors(spark, sample):
    d = sample["dictionary"]
    got = {(r.term, r.label): (r.term_count, r.doc_count) for r in model_jobs.build_dictionary(spark, sample["folder"]).collect()}
    expected = {(w, c): (d.tc[c][w], d.dc[c][w]) for c in (0, 1) for w in d.vocab if d.tc[c][w] > 0}
    assert got == expected
    priors = {r.label: (r.n_docs, r.log_prior) for r in model_jobs.class_priors(spark, sample["folder"]).collect()}
    for c in (0, 1):
        assert priors[c][0] == d.n[c] and _approx(priors[c][1], d.prior[c])


def test_train_dictionary_model(spark, sample):
    d = sample["dictionary"]
    rows = model_jobs.train_dictionary_model(spark, sample["folder"]).collect()
    assert len(rows) == 2 * len(d.vocab)
    for r in rows:
        assert r.term_count == d.tc[r.label][r.term]
        assert _approx(r.log_theta, d.theta[r.label][r.term])
        assert _approx(r.log_prior, d.prior[r.label])


def test_train_tfidf_model(spark, sample):
    t = sample["tfidf"]
    rows = model_jobs.train_tfidf_model(spark, sample["folder"]).collect()
    assert len(rows) == 2 * len(t.df)
    for r in rows:
        assert r.df == t.df[r.bucket]
        assert _approx(r.idf, t.idf[r.bucket])
        assert r.weight_sum == pytest.approx(t.s[r.label].get(r.bucket, 0.0), rel=1e-9, abs=1e-9)
        assert r.log_theta == pytest.approx(t.log_theta(r.label, r.bucket), rel=1e-9)


def test_scores(spark, sample):
    for job, model in ((model_jobs.score_dictionary_nb, sample["dictionary"]), (model_jobs.score_tfidf_nb, sample["tfidf"])):
        got = {r.msg_id: r for r in job(spark, sample["folder"]).collect()}
        assert set(got) == set(sample["test"])
        for m, v in sample["test"].items():
            ham, spam, p, pred = model.score(v[4])
            assert got[m].ham_score == pytest.approx(ham, rel=1e-9)
            assert got[m].spam_score == pytest.approx(spam, rel=1e-9)
            assert got[m].p_spam == pytest.approx(p, rel=1e-9, abs=1e-12)
            assert got[m].prediction == pred and got[m].label == v[0]


def test_compare_models(spark, sample):
    got = {r.model: r.asDict() for r in model_jobs.compare_models(spark, sample["folder"]).collect()}
    for name in ("dictionary", "tfidf"):
        pairs = [(v[0], sample[name].score(v[4])[3]) for v in sample["test"].values()]
        exp = R.confusion(pairs)
        row = got[name]
        for k, e in exp.items():
            assert (row[k] is None and e is None) or row[k] == pytest.approx(e)


def test_hashing_tf_and_idf(spark, sample):
    files = {r["msg_id"]: r for r in R.read(sample["folder"], "mail_files")}
    got = {(r.msg_id, r.bucket): r.tf for r in model_jobs.hashing_tf(spark, sample["folder"]).collect()}
    expected = {}
    for m, r in files.items():
        for b, n in Counter(R.buckets(R.normalize(subject(r["content"])))).items():
            expected[(m, b)] = float(n)
    assert got == expected
    t = sample["tfidf"]
    idf = {r.bucket: (r.df, r.idf) for r in model_jobs.fit_idf(spark, sample["folder"]).collect()}
    assert set(idf) == set(t.df)
    weights = {(r.msg_id, r.bucket): r.weight for r in model_jobs.apply_tfidf(spark, sample["folder"]).collect()}
    exp_w = {}
    for m, v in sample["test"].items():
        for b, n in Counter(R.buckets(v[4])).items():
            exp_w[(m, b)] = n * t.idf.get(b, t.default_idf)
    assert weights.keys() == exp_w.keys()
    for k in exp_w:
        assert weights[k] == pytest.approx(exp_w[k])


def test_classify_subjects(spark, sample):
    files = {r["msg_id"]: r for r in R.read(sample["folder"], "mail_files") if r["split"] == "TEST"}
    got = {r.msg_id: r for r in model_jobs.classify_subjects(spark, sample["folder"]).collect()}
    assert set(got) == set(files)
    for m, r in files.items():
        raw = subject(r["content"])
        text = R.normalize(raw)
        assert got[m].subject == raw
        for name in ("dictionary", "tfidf"):
            _, _, p, pred = sample[name].score(text)
            assert getattr(got[m], f"{name}_p_spam") == pytest.approx(p, rel=1e-9, abs=1e-12)
            assert getattr(got[m], f"{name}_verdict") == ("spam" if pred else "ham")


def test_cross_validation(spark, sample):
    ex = sample["examples"]
    got = {(r.model, r.k): r.asDict() for r in search_jobs.cross_validate_models(spark, sample["folder"]).collect()}
    for k in range(5):
        train = [(v[0], v[4]) for v in ex.values() if v[2] % 5 != k]
        test = [v for v in ex.values() if v[2] % 5 == k]
        for name, cls in (("dictionary", R.Dictionary), ("tfidf", R.Tfidf)):
            model = cls(train)
            exp = R.confusion([(v[0], model.score(v[4])[3]) for v in test])
            for key in ("n", "tp", "fp", "fn", "tn"):
                assert got[(name, k)][key] == exp[key]


def test_tuning_and_learning_curve(spark, sample):
    ex = sample["examples"]
    train = [(v[0], v[4]) for v in ex.values() if v[3] == "train"]
    test = [v for v in ex.values() if v[3] == "test"]
    got = {r.min_df: r.asDict() for r in search_jobs.tune_min_df(spark, sample["folder"]).collect()}
    for m in (1, 2, 3, 5, 10):
        model = R.Dictionary(train, min_df=m)
        exp = R.confusion([(v[0], model.score(v[4])[3]) for v in test])
        assert got[m]["vocabulary_size"] == len(model.vocab)
        assert {k: got[m][k] for k in ("tp", "fp", "fn", "tn")} == {k: exp[k] for k in ("tp", "fp", "fn", "tn")}
    got = {r.num_features: r.asDict() for r in search_jobs.tune_num_features(spark, sample["folder"]).collect()}
    for w in (4096, 65536, 262144, 500000):
        model = R.Tfidf(train, width=w)
        exp = R.confusion([(v[0], model.score(v[4])[3]) for v in test])
        assert got[w]["n_buckets"] == len(model.df)
        assert {k: got[w][k] for k in ("tp", "fp", "fn", "tn")} == {k: exp[k] for k in ("tp", "fp", "fn", "tn")}
    got = {(r.model, r.train_pct): r.asDict() for r in search_jobs.learning_curve(spark, sample["folder"]).collect()}
    for p in (10, 30, 50, 70):
        tr = [(v[0], v[4]) for v in ex.values() if v[2] < p]
        for name, cls in (("dictionary", R.Dictionary), ("tfidf", R.Tfidf)):
            model = cls(tr)
            exp = R.confusion([(v[0], model.score(v[4])[3]) for v in test])
            assert got[(name, p)]["n_train"] == len(tr)
            assert {k: got[(name, p)][k] for k in ("tp", "fp", "fn", "tn")} == {k: exp[k] for k in ("tp", "fp", "fn", "tn")}


def test_rankings_and_bins(spark, sample):
    scored = {name: [(v[0], sample[name].score(v[4])[2]) for v in sample["test"].values()] for name in ("dictionary", "tfidf")}
    auc = {r.model: r for r in model_jobs.auc_by_model(spark, sample["folder"]).collect()}
    for name, rows in scored.items():
        pos = [p for l, p in rows if l == 1]
        neg = [p for l, p in rows if l == 0]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert auc[name].auc == pytest.approx(wins / (len(pos) * len(neg)))
    thr = {(r.model, round(r.threshold, 1)): r for r in model_jobs.precision_recall_by_threshold(spark, sample["folder"]).collect()}
    for name, rows in scored.items():
        for i in range(1, 10):
            t = round(0.1 * i, 1)
            exp = R.confusion([(l, int(p >= t)) for l, p in rows])
            assert (thr[(name, t)].tp, thr[(name, t)].fp) == (exp["tp"], exp["fp"])
    cal = {(r.model, r.bin): r for r in model_jobs.score_calibration(spark, sample["folder"]).collect()}
    for name, rows in scored.items():
        bins = Counter(min(int(math.floor(10 * p)), 9) for _, p in rows)
        assert {b: cal[(name, b)].n for b in bins} == dict(bins)


def test_term_views(spark, sample):
    d = sample["dictionary"]
    top = {(r.label, r.term_rank): r.term for r in model_jobs.top_terms_per_class(spark, sample["folder"]).collect()}
    for c in (0, 1):
        ranked = sorted((w for w in d.vocab if d.tc[c][w] > 0), key=lambda w: (-d.tc[c][w], w))[:20]
        assert [top[(c, i + 1)] for i in range(len(ranked))] == ranked
    odds = {r.term: r.log_odds for r in model_jobs.term_log_odds(spark, sample["folder"]).collect()}
    expected = {w: d.theta[1][w] - d.theta[0][w] for w in d.vocab if d.dc[0][w] + d.dc[1][w] >= 5}
    assert odds.keys() == expected.keys()
    overlap = {r.text: (r.n_train, r.n_test, r.n_spam) for r in model_jobs.train_test_overlap(spark, sample["folder"]).collect()}
    per = {}
    for v in sample["examples"].values():
        if v[4]:
            a = per.setdefault(v[4], [0, 0, 0])
            a[0 if v[3] == "train" else 1] += 1
            a[2] += v[0] == 1
    assert overlap == {t: tuple(a) for t, a in per.items() if a[0] and a[1]}


def test_compare_on_text(spark, sample):
    files = {r["msg_id"]: r for r in R.read(sample["folder"], "mail_files")}
    ex = sample["examples"]

    def text(m):
        s, b = subject(files[m]["content"]), body(files[m]["content"])
        return R.normalize(" ".join(x for x in (s, b) if x is not None))

    train = [(v[0], text(m)) for m, v in ex.items() if v[3] == "train"]
    got = {r.model: r for r in model_jobs.compare_models_on_text(spark, sample["folder"]).collect()}
    for name, cls in (("dictionary", R.Dictionary), ("tfidf", R.Tfidf)):
        model = cls(train)
        exp = R.confusion([(v[0], model.score(text(m))[3]) for m, v in ex.items() if v[3] == "test"])
        assert (got[name].tp, got[name].fp, got[name].fn, got[name].tn) == (exp["tp"], exp["fp"], exp["fn"], exp["tn"])


def test_vocabulary_estimate_within_five_percent(spark, sample):
    exact = {}
    for r in R.read(sample["folder"], "mail_files"):
        terms = exact.setdefault(r["split"], set())
        terms.update(R.tokens(subject(r["content"])))
        terms.update(R.tokens(body(r["content"])))
    got = {r.split: r.n_terms_estimate for r in mail_jobs.vocabulary_size_approx(spark, sample["folder"]).collect()}
    for split, terms in exact.items():
        assert abs(got[split] - len(terms)) <= 0.05 * len(terms)


def test_review_lists(spark, sample):
    files = {r["msg_id"]: r for r in R.read(sample["folder"], "mail_files")}
    d, t = sample["dictionary"], sample["tfidf"]
    mis = {r.msg_id: r for r in model_jobs.misclassified_messages(spark, sample["folder"]).collect()}
    expected = {m for m, v in sample["test"].items() if d.score(v[4])[3] != v[0] or t.score(v[4])[3] != v[0]}
    assert set(mis) == expected
    for m in expected:
        assert mis[m].text == sample["test"][m][4]
    docs = {m: (v[0], v[4]) for m, v in sample["test"].items()}
    docs.update({m: (None, R.normalize(subject(r["content"]))) for m, r in files.items() if r["split"] == "TEST"})
    dis = {r.msg_id: r for r in model_jobs.model_disagreements(spark, sample["folder"]).collect()}
    assert set(dis) == {m for m, (_, text) in docs.items() if d.score(text)[3] != t.score(text)[3]}
    for m, r in dis.items():
        assert r.label == docs[m][0]
        assert r.split == ("TEST" if docs[m][0] is None else "TRAIN")


def test_filter_vs_model(spark, sample):
    latest = {}
    for r in R.read(sample["folder"], "filter_verdicts"):
        key = (r["msg_id"], r["filter_name"])
        rank = (r["checked_at"], r["verdict_id"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, r["verdict"])
    expected = {}
    for (m, f), (_, verdict) in latest.items():
        if verdict is None or m not in sample["test"]:
            continue
        label, text = sample["test"][m][0], sample["test"][m][4]
        pred = sample["tfidf"].score(text)[3]
        e = expected.setdefault(f, [0, 0, 0, 0])
        e[0] += 1
        e[1] += verdict == pred
        e[2] += verdict == label
        e[3] += pred == label
    got = {r.filter_name: [r.n, r.n_agree, r.n_filter_right, r.n_model_right]
           for r in model_jobs.filter_vs_model_agreement(spark, sample["folder"]).collect()}
    assert got == expected


def test_labeled_lines_evaluation(spark, sample):
    cats = {r["category"]: r["label"] for r in R.read(sample["folder"], "categories")}
    rows = []
    for r in R.read(sample["folder"], "class_lines"):
        v = r["value"][:-1] if r["value"].endswith("\r") else r["value"]
        if ", " not in v:
            continue
        cat, text = v.split(", ", 1)
        key = cat.strip(" \t\r\n\x0b\x0c").lower()
        if key in cats:
            rows.append((r["file"].split("/")[0], cats[key], R.normalize(text)))
    train = [(lab, text) for fold, lab, text in rows if fold == "training"]
    test = [(lab, text) for fold, lab, text in rows if fold == "test"]
    got = {r.model: r for r in model_jobs.evaluate_on_labeled_lines(spark, sample["folder"]).collect()}
    for name, cls in (("dictionary", R.Dictionary), ("tfidf", R.Tfidf)):
        model = cls(train)
        exp = R.confusion([(lab, model.score(text)[3]) for lab, text in test])
        assert (got[name].tp, got[name].fp, got[name].fn, got[name].tn) == (exp["tp"], exp["fp"], exp["fn"], exp["tn"])


def test_score_drift_by_week(spark, sample):
    import datetime as dt

    files = {}
    for r in R.read(sample["folder"], "mail_files"):
        if r["split"] == "TEST" and r["received_at"] is not None:
            files[r["msg_id"]] = r
    expected = {}
    for m, r in files.items():
        ts = r["received_at"].replace(tzinfo=None)
        week = dt.datetime.combine(ts.date() - dt.timedelta(days=ts.weekday()), dt.time())
        text = R.normalize(subject(r["content"]))
        for name in ("dictionary", "tfidf"):
            _, _, p, pred = sample[name].score(text)
            e = expected.setdefault((name, week), [0, 0.0, 0])
            e[0] += 1
            e[1] += p
            e[2] += pred
    got = {(r.model, r.week): r for r in model_jobs.score_drift_by_week(spark, sample["folder"]).collect()}
    assert got.keys() == expected.keys()
    for k, (n, total, flagged) in expected.items():
        assert got[k].n == n and got[k].n_flagged == flagged
        assert got[k].mean_p_spam == pytest.approx(total / n)


def test_load_model_matches_scoring(spark, sample):
    got = {(r.msg_id, r.model): r for r in model_jobs.load_model(spark, sample["folder"]).collect()}
    assert len(got) == 2 * len(sample["test"])
    for m, v in sample["test"].items():
        for name in ("dictionary", "tfidf"):
            ham, spam, p, pred = sample[name].score(v[4])
            assert got[(m, name)].spam_score == pytest.approx(spam, rel=1e-9)
            assert got[(m, name)].prediction == pred


def test_incremental_update_matches_full_training(spark, sample):
    got = {r.model: r for r in model_jobs.incremental_model_update(spark, sample["folder"]).collect()}
    for name in ("dictionary", "tfidf"):
        exp = R.confusion([(v[0], sample[name].score(v[4])[3]) for v in sample["test"].values()])
        assert (got[name].tp, got[name].fp, got[name].fn, got[name].tn) == (exp["tp"], exp["fp"], exp["fn"], exp["tn"])
        assert got[name].n_train == sample[name].n[0] + sample[name].n[1]

"""Jobs about points in time, and jobs whose values are easy to state, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

import plain_models as P
from conftest import close
from plain_mail import subject
from textsift.functions.decoding import decode_body_text
from textsift.plans import history_jobs, mail_jobs, model_jobs
from textsift.streaming import stream_jobs


def label_records(folder):
    names = {r["category"]: r["label"] for r in P.read(folder, "categories")}
    records = defaultdict(set)
    for r in P.read(folder, "mail_labels"):
        name = (r["category"] or "").strip(" \t\r\n\x0b\x0c").lower()
        if name in names:
            records[r["msg_id"]].add((r["labeled_at"], names[name]))
    return records


def decide(records):
    latest = {label for at, label in records if at == max(records)[0]}
    return latest.pop() if len(latest) == 1 else None


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_quality_by_release(spark, data_dir, table):
    folder = str(data_dir / table)
    labels = {m: decide(r) for m, r in label_records(folder).items()}
    releases, last = P.read(folder, "filter_releases"), {}
    for v in P.read(folder, "filter_verdicts"):
        ran = [(r["released_at"], r["release_id"], r["version"]) for r in releases if r["filter_name"] == v["filter_name"] and r["released_at"] <= v["checked_at"]]
        key = v["filter_name"], max(ran)[2] if ran else None, v["msg_id"]
        last[key] = max(last.get(key, ()), (v["checked_at"], v["verdict_id"], v["verdict"] is not None, v["verdict"] or 0))
    pairs = defaultdict(list)
    for (name, version, msg), (*_, given, verdict) in last.items():
        if labels.get(msg) is not None:
            pairs[name, version].append((labels[msg], verdict if given else 1 - labels[msg]))
    found = {(r.filter_name, r.version): r for r in history_jobs.filter_quality_by_release(spark, folder).collect()}
    assert found.keys() == pairs.keys() and any(v is None for _, v in pairs)
    for key, rows in pairs.items():
        assert all(close(found[key][c], v) for c, v in P.confusion(rows).items()), key


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_sender_history_knows_nothing_of_the_future(spark, data_dir, table):
    folder = str(data_dir / table)
    records = label_records(folder)
    mail = {
        r["msg_id"]: (r["envelope_from"].rpartition("@")[2].strip().lower(), r["received_at"])
        for r in P.read(folder, "mail_files") if r["envelope_from"] is not None and r["received_at"] is not None
    }
    expected = {}
    for msg, (domain, at) in mail.items():
        earlier = [m for m, (d, t) in mail.items() if d == domain and t < at]
        known = [decide(k) for m in earlier if (k := {r for r in records.get(m, ()) if r[0] < at})]
        expected[msg] = domain, len(earlier), known.count(1), known.count(0)
    found = {r.msg_id: tuple(r)[1:] for r in history_jobs.sender_history_features(spark, folder).collect()}
    assert found == expected and any(row[2] for row in expected.values())


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_decoded_bodies_equal_those_of_the_mail_parser(spark, data_dir, table):
    folder = str(data_dir / table)
    expected = {}
    for r in P.read(folder, "mail_files"):
        text = r["content"].decode("utf-8", "replace")
        has_body = text.startswith(("\n", "\r\n")) or text == "\r" or "\n\n" in text or "\n\r\n" in text or text.endswith("\n\r")
        expected[r["msg_id"]] = decode_body_text(r["content"], has_body)
    assert {r.msg_id: r.body for r in mail_jobs.extract_body_decoded(spark, folder).collect()} == expected


def test_values_of_saved_models_classes_and_timings(spark, sf001):
    examples = P.examples(sf001)
    train = [(lab, text) for lab, _, _, fold, text in examples.values() if fold == "train"]
    saved = {r.model: tuple(r)[1:] for r in model_jobs.save_model(spark, sf001).collect()}
    assert saved == {"dictionary": (len(train), 2, len(P.Dictionary(train).vocab), 1.0), "tfidf": (len(train), 2, 500_000, 1.0)}
    spam = {(m, fold, text) for m, (_, name, _, fold, text) in examples.items() if name == "spam"}
    assert {tuple(r) for r in model_jobs.filter_by_class(spark, sf001).collect()} == spam
    times = {r.model: r for r in model_jobs.timing_report(spark, sf001).collect()}
    assert {(m, r.n_train, r.n_test) for m, r in times.items()} == {(m, len(train), len(examples) - len(train)) for m in saved}
    assert all(r.train_seconds > 0 and r.test_seconds > 0 for r in times.values())


def test_mail_stream_gives_the_models_verdicts(spark, sf001):
    train = [(lab, text) for lab, _, _, fold, text in P.examples(sf001).values() if fold == "train"]
    models, names = (P.Dictionary(train), P.Tfidf(train)), ("ham", "spam")
    found = {r.msg_id: r for r in stream_jobs.classify_mail_stream(spark, sf001).collect()}
    mail = {r["msg_id"]: subject(r["content"]) for r in P.read(sf001, "mail_files") if r["split"] == "TEST"}
    assert found.keys() == mail.keys()
    for msg, raw in mail.items():
        scores, row = [m.score(P.normalize(raw)) for m in models], found[msg]
        assert (row.subject, row.dictionary_verdict, row.tfidf_verdict) == (raw, *[names[s[3]] for s in scores])
        assert close(row.dictionary_p_spam, scores[0][2]) and close(row.tfidf_p_spam, scores[1][2])

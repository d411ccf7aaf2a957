"""Models that are refreshed, and a model that learns from unlabeled mail, against plain-Python versions."""

from __future__ import annotations

from collections import Counter

import pytest

import plain_models as P
from plain_mail import subject
from textsift.operators.model_versions import put_into_use, version_in_use
from textsift.operators.naive_bayes import DictionaryModel, train_dictionary, train_tfidf
from textsift.plans import model_jobs


def test_refreshing_puts_only_better_models_into_use(spark, sf001, tmp_path):
    models = str(tmp_path)
    # Made-up examples that teach the old models next to nothing.
    old_docs = [(0, "offer"), (0, "money"), (1, "meeting"), (1, "report")]
    old = spark.createDataFrame(old_docs, "label long, text string")
    train_dictionary(old, f"{models}/dictionary")
    train_tfidf(old, f"{models}/tfidf")
    got = {(r.model, r.version): r.asDict() for r in model_jobs.refresh_models(spark, sf001, models).collect()}

    examples = P.examples(sf001).values()
    train = [(label, text) for label, _, _, fold, text in examples if fold == "train"]
    test = [(label, text) for label, _, _, fold, text in examples if fold == "test"]
    for name, kind in (("dictionary", P.Dictionary), ("tfidf", P.Tfidf)):
        right = {}
        for version, docs in (("old", old_docs), ("candidate", train)):
            model = kind(docs)
            want = P.confusion([(label, model.score(text)[3]) for label, text in test])
            row = got[name, version]
            assert {c: row[c] for c in want} == pytest.approx(want)
            right[version] = want["tp"] + want["tn"]
        assert got[name, "candidate"]["in_use"] == (right["candidate"] > right["old"]) != got[name, "old"]["in_use"]
    assert got["dictionary", "candidate"]["in_use"]
    now = version_in_use(spark, models, "dictionary")
    assert DictionaryModel.load(spark, now).n_docs == dict(Counter(label for label, _ in train))

    # The next candidates are equal to the models in use, which therefore stay.
    again = model_jobs.refresh_models(spark, sf001, models).collect()
    assert all(r.in_use == (r.version == "old") for r in again if got[r.model, "candidate"]["in_use"])
    assert version_in_use(spark, models, "dictionary") == now
    put_into_use(spark, models, "dictionary", "dictionary")
    assert version_in_use(spark, models, "dictionary") == f"{models}/dictionary"


def plain_semi_supervised(train, unlabeled, rounds=10):
    """The last model's class sizes, term counts and scores, with one dictionary of counts per class."""
    model = P.Dictionary(train)
    for _ in range(rounds):
        shares = [(text, model.score(text)[2]) for text in unlabeled]
        sizes, counts = dict(Counter(label for label, _ in train)), {0: Counter(), 1: Counter()}
        weighted = [(text, {label: 1.0}) for label, text in train] + [(text, {0: 1 - p, 1: p}) for text, p in shares]
        for text, parts in weighted[len(train) :]:
            for c, part in parts.items():
                sizes[c] += part
        for text, parts in weighted:
            for term in P.tokens(text):
                for c in (0, 1):
                    counts[c][term] += parts.get(c, 0.0)
        vocabulary, n = set(counts[0]) | set(counts[1]), sum(sizes.values())
        model.vocab = vocabulary
        model.prior = {c: P.math.log((sizes[c] + 1) / (n + 2)) for c in (0, 1)}
        total = {c: sum(counts[c].values()) + len(vocabulary) for c in (0, 1)}
        model.theta = {c: {w: P.math.log((counts[c][w] + 1) / total[c]) for w in vocabulary} for c in (0, 1)}
    return model


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_semi_supervised_scores_equal_a_plain_version(spark, data_dir, tables, tmp_path):
    root = str(data_dir / tables)
    examples, labeled = P.examples(root), P.decided_labels(root)
    texts = {r["msg_id"]: P.normalize(subject(r["content"])) for r in P.read(root, "mail_files")}
    train = [(label, text) for label, _, _, fold, text in examples.values() if fold == "train"]
    model = plain_semi_supervised(train, [t for k, t in texts.items() if k not in labeled])
    got = {r.msg_id: r for r in model_jobs.train_semi_supervised_model(spark, root, str(tmp_path)).collect()}
    assert got.keys() == {k for k, e in examples.items() if e[3] == "test"}
    for k, row in got.items():
        ham, spam, p, prediction = model.score(examples[k][4])
        assert (row.ham_score, row.spam_score, row.p_spam) == pytest.approx((ham, spam, p), rel=1e-6, abs=1e-9)
        assert (row.label, row.prediction) == (examples[k][0], prediction)
    assert DictionaryModel.load(spark, f"{tmp_path}/dictionary").vocabulary_size == len(model.vocab)

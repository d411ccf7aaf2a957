"""Label resolution on made-up label records, including dirty ones."""

from __future__ import annotations

import datetime as dt

from textsift.operators import labels as L

T1 = dt.datetime(2026, 1, 1)
T2 = dt.datetime(2026, 1, 2)


def test_resolution_rules(spark):
    categories = spark.createDataFrame(
        [("spam", 1, True, "x"), ("ham", 0, False, "y")], "category string, label long, positive boolean, description string"
    )
    files = spark.createDataFrame([(m,) for m in range(1, 8)], "msg_id long")
    records = spark.createDataFrame(
        [
            (1, " Spam\t", T1, "import"),       # trimmed, any case
            (1, " Spam\t", T1, "import"),       # exact repeat counts once
            (2, "ham", T1, "import"),
            (2, "spam", T2, "person-01"),     # relabel: later wins
            (3, "spam", T2, "person-01"),
            (3, "ham", T2, "person-02"),      # disagreement at the latest time: no label
            (4, None, T1, "import"),            # invalid
            (5, "unsure", T1, "import"),        # invalid
            (6, "   ", T1, "import"),           # blank: invalid
            (99, "spam", T1, "import"),         # orphan
            (7, "HAM", T1, "import"),
        ],
        "msg_id long, category string, labeled_at timestamp, labeler string",
    )
    labels, quarantine = L.resolve_labels(records, categories, files)
    got = {r.msg_id: (r.label, r.category, r.labeled_at, r.n_records) for r in labels.collect()}
    assert got == {1: (1, "spam", T1, 1), 2: (1, "spam", T2, 2), 7: (0, "ham", T1, 1)}
    q = sorted((r.msg_id, r.reason) for r in quarantine.collect())
    assert q == [(4, "invalid_category"), (5, "invalid_category"), (6, "invalid_category"), (99, "orphan")]
    conflicts = {r.msg_id: (r.n_spam, r.n_ham, r.decided_label) for r in L.label_conflicts(records, categories, files).collect()}
    assert conflicts == {2: (1, 1, 1), 3: (1, 1, None)}

"""Mail jobs against the plain-Python rules, over the dirty sample tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from plain_mail import body, defects, subject
from textsift.plans import mail_jobs


def _files(folder):
    t = pq.read_table(f"{folder}/mail_files.parquet", columns=["msg_id", "split", "length", "content"]).to_pylist()
    return {r["msg_id"]: r for r in t}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_subjects(spark, folder):
    files = _files(folder)
    got = {r.msg_id: r.subject for r in mail_jobs.extract_subject(spark, folder).collect()}
    assert set(got) == set(files)
    bad = [m for m, r in files.items() if got[m] != subject(r["content"])]
    assert bad == []


def test_bodies(spark, folder):
    files = _files(folder)
    got = {r.msg_id: r.body for r in mail_jobs.extract_body(spark, folder).collect()}
    bad = [m for m, r in files.items() if got[m] != body(r["content"])]
    assert bad == []


def test_malformed(spark, folder):
    files = _files(folder)
    got = {}
    for r in mail_jobs.malformed_mail(spark, folder).collect():
        got.setdefault(r.msg_id, set()).add(r.defect)
    expected = {m: defects(r["content"], r["length"]) for m, r in files.items()}
    expected = {m: d for m, d in expected.items() if d}
    assert got == expected


def test_combined_text(spark, folder):
    files = _files(folder)
    got = {r.msg_id: r.text for r in mail_jobs.combine_subject_body(spark, folder).collect()}
    for m, r in files.items():
        s, b = subject(r["content"]), body(r["content"])
        assert got[m] == " ".join(x for x in (s, b) if x is not None)


def test_ingest_is_idempotent(spark, folder, tmp_path):
    first = mail_jobs.ingest_mail_files(spark, folder, str(tmp_path / "run"))
    rows1 = sorted((r.msg_id, r.split, bytes(r.content)) for r in first.collect())
    second = mail_jobs.ingest_mail_files(spark, folder, str(tmp_path / "run"))
    rows2 = sorted((r.msg_id, r.split, bytes(r.content)) for r in second.collect())
    assert rows1 == rows2
    files = _files(folder)
    usable = {m for m, r in files.items() if r["length"] > 0 and "no_body" not in defects(r["content"], r["length"])}
    assert {m for m, _, _ in rows1} == usable


def test_leak_marker_audit(spark, folder):
    import re

    import plain_models as R
    from plain_mail import _split

    labels = R.decided_labels(folder)
    seen, counts = set(), {}
    for r in R.read(folder, "mail_files"):
        if r["split"] != "TRAIN" or r["msg_id"] in seen:
            continue
        seen.add(r["msg_id"])
        s = subject(r["content"])
        tag = s is not None and "[spam]" in s.lower()
        headers = _split(r["content"])[0]
        flag = any(re.fullmatch(r"(?i)x-spam-flag:[ \t]*yes[ \t]*\r?", h) for h in headers)
        lab = labels.get(r["msg_id"], (None,))[0]
        c = counts.setdefault(lab, [0, 0, 0, 0])
        c[0] += 1
        c[1] += tag
        c[2] += flag
        c[3] += tag or flag
    got = {r.label: [r.n_messages, r.n_subject_tag, r.n_header_flag, r.n_either]
           for r in mail_jobs.leak_marker_audit(spark, folder).collect()}
    assert got == counts


def test_hash_collisions(spark, folder):
    import plain_models as R

    terms = set()
    for r in R.read(folder, "mail_files"):
        terms.update(R.tokens(R.normalize(subject(r["content"]))))
    per = {}
    for t in terms:
        per.setdefault(R.buckets(t)[0], set()).add(t)
    expected = {b: sorted(ts) for b, ts in per.items() if len(ts) >= 2}
    got = {r.bucket: r.terms for r in mail_jobs.hash_collisions(spark, folder).collect()}
    assert got == expected


def test_html_to_text(spark, folder):
    import re

    def strip(t):
        t = re.sub(r"(?is)<script\b[^>]*>.*?</script\s*>", " ", t)
        t = re.sub(r"(?is)<style\b[^>]*>.*?</style\s*>", " ", t)
        t = re.sub(r"(?s)<!--.*?-->", " ", t)
        t = re.sub(r"(?s)</?[A-Za-z!?][^>]*>", " ", t)
        for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "),
                        ("&middot;", "·"), ("&copy;", "©")):
            t = t.replace(ent, ch)
        t = re.sub(r"&#([0-9]{1,7});", lambda m: chr(int(m.group(1))), t)
        t = re.sub(r"&#[xX]([0-9A-Fa-f]{1,6});", lambda m: chr(int(m.group(1), 16)), t)
        t = t.replace("&amp;", "&")
        return re.sub(r"\s+", " ", t).strip(" ")

    files = _files(folder)
    got = {r.msg_id: r.text for r in mail_jobs.html_to_text(spark, folder).collect()}
    expected = {m: strip(body(r["content"])) for m, r in files.items() if body(r["content"]) is not None}
    assert got == expected


def test_sender_domain_spam_rate(spark, folder):
    import plain_models as R

    labels = R.decided_labels(folder)
    seen, per = set(), {}
    for r in R.read(folder, "mail_files"):
        if r["msg_id"] in seen:
            continue
        seen.add(r["msg_id"])
        sender = r["envelope_from"]
        if sender is None or "@" not in sender or not sender.rsplit("@", 1)[1]:
            continue
        lab = labels.get(r["msg_id"], (None,))[0]
        e = per.setdefault(sender.rsplit("@", 1)[1].lower(), [0, 0, 0])
        e[0] += 1
        e[1] += lab is not None
        e[2] += lab == 1
    got = {r.sender_domain: [r.n_messages, r.n_labeled, r.n_spam] for r in mail_jobs.sender_domain_spam_rate(spark, folder).collect()}
    assert got == per


def test_duplicate_groups_on_campaign_copies(spark):
    """Made-up listing: one message copied under many ids, a repeated listing, and singletons."""
    from textsift.operators.mail import duplicate_groups

    rows = [(i, "TRAIN" if i % 2 else "TEST", bytearray(b"Subject: win\n\nbuy now")) for i in range(1, 301)]
    rows += [(1000, "TRAIN", bytearray(b"Subject: a\n\nx")), (1000, "TRAIN", bytearray(b"Subject: a\n\nx"))]
    rows += [(2000, "TEST", bytearray(b"Subject: b\n\ny")), (2001, "TEST", bytearray(b"Subject: b\n\ny"))]
    rows += [(3000, "TRAIN", bytearray(b""))] * 3
    df = spark.createDataFrame([(m, s, len(c), c) for m, s, c in rows], "msg_id long, split string, length long, content binary")
    got = {r.first_msg_id: r for r in duplicate_groups(df, salt_buckets=7).collect()}
    assert set(got) == {1, 2000}
    assert got[1].n_messages == 300 and got[1].msg_ids == list(range(1, 301))
    assert (got[1].n_train, got[1].n_test) == (150, 150)
    assert got[2000].msg_ids == [2000, 2001]


def test_subject_campaigns(spark, folder):
    import re as _re

    import plain_models as R

    labels = R.decided_labels(folder)
    seen, per = set(), {}
    for r in R.read(folder, "mail_files"):
        if r["msg_id"] in seen:
            continue
        seen.add(r["msg_id"])
        norm = R.normalize(subject(r["content"]))
        if not norm:
            continue
        tpl = _re.sub(r"[0-9]+", "#", norm)
        e = per.setdefault(tpl, [0, set(), 0, 0, 0])
        lab = labels.get(r["msg_id"], (None,))[0]
        e[0] += 1
        e[1].add(norm)
        e[2] += lab is not None
        e[3] += lab == 1
        e[4] += r["split"] == "TEST"
    expected = {t: [e[0], len(e[1]), e[2], e[3], e[4]] for t, e in per.items() if e[0] >= 2}
    got = {r.template: [r.n_messages, r.n_subjects, r.n_labeled, r.n_spam, r.n_test]
           for r in mail_jobs.subject_campaigns(spark, folder).collect()}
    assert got == expected

"""Plain-Python statement of labels, examples and both Naive Bayes models, for checking the jobs.

Everything here loops over rows in memory; it is only meant for the small
sample tables.
"""

from __future__ import annotations

import hashlib
import math
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

from plain_mail import subject
from textsift.functions.hashing import murmur3_batch

TOKEN = regex.compile(r"(?=[\p{L}\p{N}])\p{Han}|[^\P{L}\p{Han}]+|\p{N}+")


def read(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def normalize(text):
    if text is None:
        return ""
    out, in_gap = [], False
    for ch in text.lower():
        if unicodedata.category(ch)[0] in "LN":
            out.append(ch)
            in_gap = False
        elif not in_gap:
            out.append(" ")
            in_gap = True
    return "".join(out).strip(" ")


def tokens(text):
    return TOKEN.findall((text or "").lower())


def fold_bucket(msg_id: int) -> int:
    return int(hashlib.md5(f"42:{msg_id}".encode()).hexdigest()[:8], 16) % 100


def decided_labels(folder: str) -> dict:
    """msg_id -> (label, category, labeled_at, n_records) for messages with a file."""
    cats = {r["category"]: r["label"] for r in read(folder, "categories")}
    files = {r["msg_id"] for r in read(folder, "mail_files")}
    records = {(r["msg_id"], r["category"], r["labeled_at"], r["labeler"]) for r in read(folder, "mail_labels")}
    per = defaultdict(list)
    for m, c, t, _ in records:
        key = c.strip(" \t\r\n\x0b\x0c").lower() if c is not None else None
        if key in cats and m in files:
            per[m].append((t, cats[key], key))
    out = {}
    for m, recs in per.items():
        latest = max(t for t, _, _ in recs)
        at = {(lab, name) for t, lab, name in recs if t == latest}
        if len({lab for lab, _ in at}) == 1:
            lab, name = next(iter(at))
            out[m] = (lab, name, latest, len(recs))
    return out


def examples(folder: str) -> dict:
    """msg_id -> (label, category, bucket, fold, text) for labeled TRAIN mail."""
    labels = decided_labels(folder)
    out = {}
    for r in read(folder, "mail_files"):
        if r["split"] != "TRAIN" or r["msg_id"] not in labels:
            continue
        b = fold_bucket(r["msg_id"])
        lab, cat, _, _ = labels[r["msg_id"]]
        out[r["msg_id"]] = (lab, cat, b, "train" if b < 70 else "test", normalize(subject(r["content"])))
    return out


def _softmax_p(ham, spam):
    gap = ham - spam
    return 0.0 if gap > 700 else 1.0 / (1.0 + math.exp(gap))


class Dictionary:
    def __init__(self, docs, alpha=1.0, min_df=1):
        self.n = Counter(lab for lab, _ in docs)
        tc = {0: Counter(), 1: Counter()}
        dc = {0: Counter(), 1: Counter()}
        for lab, text in docs:
            t = tokens(text)
            tc[lab].update(t)
            dc[lab].update(set(t))
        vocab = {w for w in set(dc[0]) | set(dc[1]) if dc[0][w] + dc[1][w] >= min_df}
        self.vocab, self.tc, self.dc = vocab, tc, dc
        v = len(vocab)
        total = {c: sum(tc[c][w] for w in vocab) for c in (0, 1)}
        n = self.n[0] + self.n[1]
        self.prior = {c: math.log((self.n[c] + alpha) / (n + 2 * alpha)) for c in (0, 1)}
        self.theta = {c: {w: math.log((tc[c][w] + alpha) / (total[c] + alpha * v)) for w in vocab} for c in (0, 1)}

    def score(self, text):
        s = dict(self.prior)
        for w in tokens(text):
            if w in self.vocab:
                for c in (0, 1):
                    s[c] += self.theta[c][w]
        return s[0], s[1], _softmax_p(s[0], s[1]), int(s[1] > s[0])


def buckets(text, width=500000):
    t = tokens(text)
    return [int(h) % width for h in murmur3_batch([w.encode() for w in t])]


class Tfidf:
    def __init__(self, docs, alpha=1.0, width=500000):
        self.width = width
        n = len(docs)
        self.n = Counter(lab for lab, _ in docs)
        df = Counter()
        per_doc = []
        for lab, text in docs:
            b = Counter(buckets(text, width))
            df.update(b.keys())
            per_doc.append((lab, b))
        self.df = df
        self.idf = {j: math.log((n + 1) / (d + 1)) for j, d in df.items()}
        self.default_idf = math.log(n + 1)
        s = {0: Counter(), 1: Counter()}
        for lab, b in per_doc:
            for j, tf in b.items():
                s[lab][j] += tf * self.idf[j]
        self.s = s
        total = {c: sum(s[c].values()) for c in (0, 1)}
        self.prior = {c: math.log((self.n[c] + alpha) / (n + 2 * alpha)) for c in (0, 1)}
        self.log_theta = lambda c, j: math.log((s[c].get(j, 0.0) + alpha) / (total[c] + alpha * width))

    def score(self, text):
        sc = dict(self.prior)
        for j, tf in Counter(buckets(text, self.width)).items():
            x = tf * self.idf.get(j, self.default_idf)
            for c in (0, 1):
                sc[c] += x * self.log_theta(c, j)
        return sc[0], sc[1], _softmax_p(sc[0], sc[1]), int(sc[1] > sc[0])


def ratio(a, b):
    return a / b if b else None


def confusion(pairs):
    tp = sum(1 for l, p in pairs if l == 1 and p == 1)
    fp = sum(1 for l, p in pairs if l == 0 and p == 1)
    fn = sum(1 for l, p in pairs if l == 1 and p == 0)
    tn = sum(1 for l, p in pairs if l == 0 and p == 0)
    n = tp + fp + fn + tn
    return dict(n=n, tp=tp, fp=fp, fn=fn, tn=tn, accuracy=ratio(tp + tn, n), precision=ratio(tp, tp + fp),
                recall=ratio(tp, tp + fn))

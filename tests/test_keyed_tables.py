"""Keyed tables that are rewritten beside their stream, live quality and sender bursts, against plain batch results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import plain_models as P
from plain_mail import subject
from test_streaming import _land, _two_runs, models
from textsift.streaming import jobs as S
from textsift.streaming.keyed_table import KeyedTable

SCHEMA = "k long, t long, v string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, "k", "t")


def rows_of(table):
    return sorted(map(tuple, table.read().collect()))


def batch(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_rewriting_changes_no_row_and_keeps_each_key_once(spark, table, tmp_path):
    assert rows_of(table) == []
    table.rewrite()
    table.write_batch(batch(spark, (1, 1, "a"), (2, 1, "b")), 0)
    table.write_batch(batch(spark, (1, 2, "c"), (1, 2, "d"), (3, 0, None)), 1)
    expected = [(1, 2, "d"), (2, 1, "b"), (3, 0, None)]
    assert rows_of(table) == expected
    for _ in range(2):
        table.rewrite()
        assert rows_of(table) == expected
    assert sorted(map(tuple, spark.read.schema(SCHEMA).parquet(f"{table.folder}/versions/v=1").collect())) == expected
    # A batch that runs beside the rewriting, an old one again, and late rows.
    table.write_batch(batch(spark, (2, 0, "late"), (4, 5, "e")), 2)
    table.write_batch(batch(spark, (1, 9, "replayed")), 0)
    assert rows_of(table) == [*expected, (4, 5, "e")]
    table.rewrite()
    assert rows_of(table) == [*expected, (4, 5, "e")]


def test_replaced_folders_are_freed_one_rewriting_later(spark, table, tmp_path):
    for n in range(3):
        table.write_batch(batch(spark, (n, n, "x")), n)
        table.rewrite()
    folders = {p.name for p in (tmp_path / "table").glob("*/*=*")}
    assert folders == {"batch_id=2", "v=1", "v=2"}
    # Another object has written nothing itself, so it removes nothing.
    other = KeyedTable(spark, table.folder, SCHEMA, "k", "t")
    for n in (3, 4):
        other.rewrite()
        table.write_batch(batch(spark, (n, n, "x")), n)
    assert folders < {p.name for p in (tmp_path / "table").glob("*/*=*")} and len(rows_of(other)) == 5


def test_a_rewriting_stopped_midway_loses_and_repeats_nothing(spark, table, tmp_path):
    table.write_batch(batch(spark, (1, 1, "a")), 0)
    table.write_batch(batch(spark, (2, 1, "b")), 1)
    # What a stopped rewriting leaves: some rows and no mark that all are there.
    batch(spark, (1, 1, "a")).write.parquet(f"{table.folder}/versions/v=1")
    (tmp_path / "table/versions/v=1/_SUCCESS").unlink()
    assert rows_of(table) == [(1, 1, "a"), (2, 1, "b")]
    table.rewrite()
    assert rows_of(table) == [(1, 1, "a"), (2, 1, "b")]


def test_verdicts_stay_the_same_when_rewritten_beside_the_stream(spark, sf001, models, tmp_path):
    requests = pq.read_table(f"{sf001}/score_requests.parquet")
    found = []
    for name, settings in (("plain", {}), ("rewritten", {"rewrite_every": 0.5, "max_bytes_per_trigger": 1})):
        (tmp_path / name).mkdir()
        out = _two_runs(tmp_path / name, requests, "arrived_at", lambda src: S.run_request_upsert(
            spark, src, models["dictionary"], str(tmp_path / name / "work"), pattern="*.parquet", **settings))
        found.append(sorted(map(tuple, out.collect())))
    assert found[0] == found[1] and found[0]


def plain_bursts(rows):
    by_sender = defaultdict(list)
    for r in {r["delivery_id"]: r for r in rows}.values():
        if (r["sender"] or "").strip():
            by_sender[r["sender"].strip().lower()].append((r["sent_at"], r["recipients"] or 0))
    for sender, sent in by_sender.items():
        sent.sort()
        runs = [[sent[0]]]
        for x in sent[1:]:
            if x[0] - runs[-1][-1][0] <= timedelta(minutes=10):
                runs[-1].append(x)
            else:
                runs.append([x])
        yield from ((sender, r[0][0], r[-1][0], len(r), sum(n for _, n in r)) for r in runs if len(r) >= 10)


@pytest.mark.parametrize("order", ["arrived_at", "delivery_id", "outcome"])
def test_bursts_equal_those_of_all_deliveries(spark, data_dir, tmp_path, order):
    log = pq.read_table(f"{data_dir}/sf0.01/delivery_log.parquet")
    # Made up: a burst of one sender with gaps of exactly ten minutes, and one a microsecond short of joining it.
    last = max(log.column("sent_at").to_pylist())
    times = [last + timedelta(minutes=10 * k) for k in range(1, 13)]
    times += [times[-1] + timedelta(minutes=10, microseconds=1) + timedelta(minutes=k) for k in range(10)]
    more = {"delivery_id": [-k for k in range(len(times))], "sent_at": times, "arrived_at": times,
            "sender": [" Gap@x.example\t"] * len(times), "recipients": [None, *range(len(times) - 1)], "outcome": ["refused"] * len(times)}
    log = pa.concat_tables([log, pa.table(more, schema=log.schema)])
    out = _two_runs(tmp_path, log, order, lambda src: S.run_sender_bursts(spark, src, str(tmp_path / "work"), pattern="*.parquet"))
    plain = [(s, a.replace(tzinfo=None), b.replace(tzinfo=None), *n) for s, a, b, *n in plain_bursts(log.to_pylist())]
    texts = out.select("sender", *[F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") for c in ("first_sent_at", "last_sent_at")], "n_deliveries", "n_recipients")
    assert sorted(map(tuple, texts.collect())) == sorted((s, f"{a:%F %T.%f}", f"{b:%F %T.%f}", *n) for s, a, b, *n in plain)
    assert sum(r[0] == "gap@x.example" for r in plain) == 2


@pytest.mark.parametrize("first", ["mail", "labels"])
def test_live_quality_equals_the_batch_result_in_any_order(spark, sf001, models, tmp_path, first):
    work, source = str(tmp_path / "work"), tmp_path / "landing"
    staged = [tmp_path / "staged-mail", tmp_path / "staged-labels"]
    for folder in (source, *staged):
        folder.mkdir()
    mail = [(f, f"mail-{f.name}") for f in _land(pq.read_table(f"{sf001}/mail_files.parquet"), staged[0], "msg_id", 2)]
    labels = [(f, f"labels-{f.name}") for f in _land(pq.read_table(f"{sf001}/mail_labels.parquet"), staged[1], "labeler", 2)]
    order = [*mail, *labels] if first == "mail" else [labels[1], mail[1], labels[0], mail[0]]
    categories = spark.read.parquet(f"{sf001}/categories.parquet")
    for file, name in order:
        file.rename(source / name)
        out = S.run_live_quality(spark, str(source), categories, models, work, "mail-*.parquet", "labels-*.parquet")
    known, flags = P.decided_labels(sf001), {}
    docs = [(1, "free money now"), (1, "win money"), (0, "meeting today"), (0, "lunch at noon")]
    plain = {"dictionary": P.Dictionary(docs), "tfidf": P.Tfidf(docs)}
    expected = defaultdict(Counter)
    for r in {r["msg_id"]: r for r in P.read(sf001, "mail_files") if r["split"] == "TRAIN"}.values():
        text, label = P.normalize(subject(r["content"])), known.get(r["msg_id"], (None,))[0]
        for name, model in plain.items():
            flag = flags.setdefault((name, text), model.score(text)[3])
            outcome = "n_waiting" if label is None else ("tn", "fp", "fn", "tp")[2 * label + flag]
            expected[name, r["modified_at"].date()][outcome] += 1
    found = {(r.model, r.landed_day): r for r in out.collect()}
    assert found.keys() == expected.keys()
    for key, counts in expected.items():
        assert all(found[key][c] == counts[c] for c in ("tp", "fp", "fn", "tn", "n_waiting")), key
        n = sum(counts.values()) - counts["n_waiting"]
        assert found[key].accuracy == (pytest.approx((counts["tp"] + counts["tn"]) / n) if n else None)

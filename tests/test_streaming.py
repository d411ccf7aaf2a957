"""Streams over files that land in batches: restarts lose and repeat nothing, and equal batch results."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from textsift.operators import labels as L
from textsift.operators import mail as M
from textsift.operators.naive_bayes import train_dictionary, train_tfidf
from textsift.streaming import jobs as S

N_FILES = 4


def _land(table, out_dir, order_col, parts=N_FILES):
    """Split a table into arrival-ordered files; returns their paths in landing order."""
    t = table.sort_by(order_col)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = out_dir / f"part-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def models(spark, sf001, tmp_path_factory):
    base = tmp_path_factory.mktemp("stream-models")
    docs = spark.createDataFrame(
        [(1, 1, "free money now"), (2, 1, "win money"), (3, 0, "meeting today"), (4, 0, "lunch at noon")],
        "doc_id long, label long, text string",
    )
    train_tfidf(docs, str(base / "tfidf"))
    train_dictionary(docs, str(base / "dictionary"))
    return {"tfidf": str(base / "tfidf"), "dictionary": str(base / "dictionary")}


def _two_runs(tmp_path, table, order_col, run):
    """Land half the files, run, land the rest, run again, then run once more with nothing new."""
    src = tmp_path / "landing"
    src.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _land(table, staged, order_col)
    for f in files[: N_FILES // 2]:
        f.rename(src / f.name)
    run(str(src))
    for f in files[N_FILES // 2:]:
        f.rename(src / f.name)
    run(str(src))
    return run(str(src))


def test_classify_stream_restart(spark, sf001, models, tmp_path):
    from textsift.operators.naive_bayes import TfidfModel
    from textsift.functions import text as TX

    table = pq.read_table(f"{sf001}/score_requests.parquet")
    work = str(tmp_path / "work")
    out = _two_runs(tmp_path, table, "arrived_at",
                    lambda src: S.run_classify_stream(spark, src, models["tfidf"], work, pattern="*.parquet"))
    rows = out.collect()
    ids = [r.request_id for r in rows]
    assert len(ids) == len(set(ids)) == len(set(table.column("request_id").to_pylist()))
    batch = spark.read.parquet(f"{sf001}/score_requests.parquet").dropDuplicates(["request_id"])
    docs = batch.select("request_id", TX.normalize("subject").alias("text"))
    expected = {r.request_id: r.p_spam for r in TfidfModel.load(spark, models["tfidf"]).score(docs, "request_id").collect()}
    assert {r.request_id: r.p_spam for r in rows} == pytest.approx(expected)


def test_request_upsert_replay(spark, sf001, models, tmp_path):
    table = pq.read_table(f"{sf001}/score_requests.parquet")
    work = str(tmp_path / "work")
    out = _two_runs(tmp_path, table, "arrived_at",
                    lambda src: S.run_request_upsert(spark, src, models["dictionary"], work, pattern="*.parquet"))
    rows = out.collect()
    assert len(rows) == len({r.request_id for r in rows}) == len(set(table.column("request_id").to_pylist()))
    latest = spark.read.parquet(f"{sf001}/score_requests.parquet").groupBy("request_id").agg(F.max("arrived_at").alias("a"))
    expected = {r.request_id: r.a for r in latest.collect()}
    assert {r.request_id: r.arrived_at for r in rows} == expected


def test_request_upsert_touches_no_earlier_file_and_replays_alike(spark, sf001, models, tmp_path):
    src, staged, work = tmp_path / "landing", tmp_path / "staged", tmp_path / "work"
    src.mkdir()
    staged.mkdir()
    files = _land(pq.read_table(f"{sf001}/score_requests.parquet"), staged, "arrived_at", parts=2)

    def run():
        return sorted(S.run_request_upsert(spark, str(src), models["dictionary"], str(work), pattern="*.parquet").collect())

    def written():
        return {f: f.stat().st_mtime_ns for f in (work / "verdicts").rglob("*.parquet")}

    files[0].rename(src / files[0].name)
    run()
    before = written()
    files[1].rename(src / files[1].name)
    table = run()
    after = written()
    assert before.items() < after.items()
    # As if the run had ended before the last batch was marked as done.
    for mark in ("1", ".1.crc"):
        (work / "checkpoint" / "commits" / mark).unlink()
    assert run() == table


def test_ingest_stream_equals_batch(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/mail_files.parquet")
    work = str(tmp_path / "work")
    out = _two_runs(tmp_path, table, "modified_at",
                    lambda src: S.run_ingest_stream(spark, src, work, pattern="*.parquet"))
    got = sorted(r.msg_id for r in out.collect())
    messages, _ = M.ingest_mail_files(spark.read.parquet(f"{sf001}/mail_files.parquet"))
    assert got == sorted(r.msg_id for r in messages.collect())
    quarantined = spark.read.parquet(f"{work}/quarantine").select("msg_id").collect()
    assert len(quarantined) == len({r.msg_id for r in quarantined})


def test_label_upsert_any_order(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/mail_labels.parquet")
    shuffled = table.take(pa.array(list(reversed(range(table.num_rows)))))
    categories = spark.read.parquet(f"{sf001}/categories.parquet")
    files = spark.read.parquet(f"{sf001}/mail_files.parquet")
    work = str(tmp_path / "work")
    out = _two_runs(tmp_path, shuffled, "msg_id",
                    lambda src: S.run_label_upsert(spark, src, categories, files, work, pattern="*.parquet"))
    expected, bad = L.resolve_labels(spark.read.parquet(f"{sf001}/mail_labels.parquet"), categories, files)
    assert sorted(out.collect()) == sorted(expected.collect())
    quarantined = spark.read.parquet(f"{work}/quarantine").drop("batch_id")
    assert Counter(quarantined.collect()) == Counter(bad.collect())


def test_verdict_counts_restart(spark, sf001, models, tmp_path):
    table = pq.read_table(f"{sf001}/score_requests.parquet")
    work = str(tmp_path / "work")
    out = _two_runs(tmp_path, table, "arrived_at",
                    lambda src: S.run_verdict_counts(spark, src, models["tfidf"], work, pattern="*.parquet"))
    total = sum(r.n_requests for r in out.collect())
    assert total == len(set(table.column("request_id").to_pylist()))

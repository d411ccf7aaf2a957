"""Normalization, tokens and markup removal."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from textsift.functions import text as TX


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr("s").alias("r")).collect()[0].r


def test_normalize_examples(spark):
    assert _one(spark, TX.normalize, "  Re: FREE,\n money!! ") == "re free money"
    assert _one(spark, TX.normalize, "!!!") == ""
    assert _one(spark, TX.normalize, None) == ""


def test_tokenize_examples(spark):
    assert _one(spark, TX.tokenize, "Re: DVD's $4000 café 中文x1") == ["re", "dvd", "s", "4000", "café", "中", "文", "x", "1"]
    assert _one(spark, TX.tokenize, "") == []
    assert _one(spark, TX.tokenize, None) == []
    df = spark.createDataFrame([("free, free!",)], "s string")
    assert df.select(TX.tokens_to_text(TX.tokenize("s"))).collect()[0][0] == "free free"


def test_html_examples(spark):
    assert _one(spark, TX.html_to_text, '<script>t="</p>"</script><p>a &amp; b</p>') == "a & b"
    assert _one(spark, TX.html_to_text, "x &#60; &#x41;&amp;lt; &copy;<!-- c --> <STYLE>p{}</style>y") == "x < A&lt; © y"
    assert _one(spark, TX.html_to_text, "  plain \n text ") == "plain text"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30), min_size=1, max_size=20))
def test_normalize_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(
        TX.normalize("s").alias("n"),
        TX.normalize(TX.normalize("s")).alias("nn"),
        TX.tokenize("s").alias("t"),
        TX.tokenize(TX.normalize("s")).alias("tn"),
    ).collect()
    for r in rows:
        assert r.n == r.nn
        assert r.n == r.n.strip() and "  " not in r.n
        assert r.t == r.tn


def test_caller_segmenter(spark):
    df = spark.createDataFrame([("A-b c",), (None,)], "s string")
    got = [r[0] for r in df.select(TX.tokenize_with(lambda t: t.split("-"), "s")).collect()]
    assert got == [["a", "b c"], [""]]


def test_folds_are_disjoint_complete_and_stable(spark, sf001):
    from pyspark.sql import functions as F

    from textsift.operators.dataset import train_test_split
    from textsift.sources.tables import read_table

    files = read_table(spark, sf001, "mail_files")
    a = {r.msg_id: r.fold for r in train_test_split(files).collect()}
    b = {r.msg_id: r.fold for r in train_test_split(files.repartition(7, F.rand(seed=3))).collect()}
    train_ids = {r.msg_id for r in files.where("split = 'TRAIN'").select("msg_id").distinct().collect()}
    assert a == b
    assert set(a) == train_ids
    assert set(a.values()) <= {"train", "test"}


def test_utc_calendar_in_other_session_zone(spark):
    import datetime as dt

    from textsift.functions.calendar import utc_date, utc_floor

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 2026-03-01 02:30 UTC is still February in New York.
        df = spark.sql("SELECT TIMESTAMP '2026-03-01 02:30:00 UTC' AS ts")
        row = df.select(utc_floor("ts", "month").alias("m"), utc_date("ts").alias("d"),
                        utc_floor("ts", "month").cast("long").alias("epoch")).collect()[0]
        assert row.d == dt.date(2026, 3, 1)
        assert row.epoch == int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_model_settings_normalize_like_the_default(spark):
    from textsift.operators.naive_bayes import TextSettings

    df = spark.createDataFrame([("  Re: FREE,\n money!! ",), (None,)], "s string")
    rows = df.select(TX.normalize("s").alias("a"), TextSettings().normalize("s").alias("b")).collect()
    assert all(r.a == r.b for r in rows)

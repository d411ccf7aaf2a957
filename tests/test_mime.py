"""Subject and body views of raw mail, on small messages built here (invented content)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textsift.functions import decoding, mime

# Made-up messages covering the layouts the views must handle.
CASES = [
    (b"From a@example.com Mon\nSubject: Lunch today\n\nAt noon.\n", "Lunch today", "At noon.\n"),
    (b"Subject: Re: long\r\n topic\r\n\r\nYes", "Re: long\r\n topic", "Yes"),
    (b"To: b@example.com\n\nSubject: in body", None, "Subject: in body"),
    (b"Subject: =?Big5?B?pKQ=?=\n\nx", "=?Big5?B?pKQ=?=", "x"),
    (
        b'Subject: s\nContent-Type: multipart/alternative; boundary="b"\n\n--b\nContent-Type: text/plain\n\none\n'
        b"--b\nContent-Type: text/html\n\n<p>two</p>\n--b--\n",
        "s",
        "Content-Type: text/plain\n\none",
    ),
    (
        b'Subject: s\nContent-Type: multipart/mixed; boundary="b"\n\n--b\nContent-Transfer-Encoding: base64\n\nd2lu',
        "s",
        "Content-Transfer-Encoding: base64\n\nd2lu",
    ),
    (b"Subject: s\nContent-Transfer-Encoding: quoted-printable\n\na=3Db", "s", "a=3Db"),
    (b"Subject:\nX: y", "", None),
    (b"", None, None),
    (b"\n\nonly body", None, "\nonly body"),
    (b"SUBJECT:   spaced\t\r\n\r\n", "spaced\t", ""),
    (b"Subject: caf\xe9 bad\n\nb\xffody", "caf� bad", "b�ody"),
    (b"Content-Type: MULTIPART/mixed;\n boundary=zz\nSubject: t\n\n--zz\r\nA\r\n--zz\r\nB\r\n", "t", "A"),
    (b"Content-Type: multipart/mixed; boundary=b\nSubject: y\n\n--b\nX: y\n\none\n--b", "y", "X: y\n\none"),
    (b"Content-Type: multipart/mixed; boundary=b\r\nSubject: z\r\n\r\n--b\r\nX: y\r\n\r\none\r\n--b", "z", "X: y\r\n\r\none"),
    (b"Content-Type: multipart/mixed; boundary=b\nSubject: s\n\n--bX\r\n--b\r\nA\r\r\n--b--\r\n", "s", "A\r"),
    # A longer line starting like the delimiter comes first: the exact line is found later.
    (b"Content-Type: multipart/mixed; boundary=b\nSubject: u\n\n--bX\n--b\nA\n--b--\n", "u", "A"),
    (b"Content-Type: multipart/mixed; boundary=b\nSubject: v\n\nintro\n--b", "v", ""),
    (b"Content-Type: multipart/mixed; boundary=b\nSubject: w\n\npreamble only\n", "w", "preamble only\n"),
    (b"Content-Type: multipart/mixed; boundary=b\nSubject: x\n\n--b\n--b\n", "x", ""),
]
DECODED = {1: ("Re: long topic", "Yes"), 3: ("中", "x"), 4: ("s", "one"), 5: ("s", "win"), 6: ("s", "a=b")}


@pytest.fixture(scope="module")
def views(spark):
    df = spark.createDataFrame([(i, bytearray(c)) for i, (c, _, _) in enumerate(CASES)], "id long, content binary")
    out = mime.with_views(df, keep_parts=True).select(
        "id", "content", "subject", "body", F.col("_has_body").alias("has_body")
    )
    out = out.select(
        "*",
        decoding.decoded_subject("subject").alias("subject_decoded"),
        decoding.decoded_body("content", "has_body").alias("body_decoded"),
    )
    return {r.id: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_subject_and_body_as_written(views, i):
    _, subject, body = CASES[i]
    assert views[i].subject == subject
    assert views[i].body == body


@pytest.mark.parametrize("i", sorted(DECODED))
def test_decoded_views(views, i):
    subject, body = DECODED[i]
    assert views[i].subject_decoded == subject
    assert views[i].body_decoded == body


def test_no_body_has_no_decoded_body(views):
    assert views[7].body_decoded is None
    assert views[8].body_decoded is None


def test_combine_skips_null_side(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b"), ("a", None), (None, None)], "s string, b string")
    got = [r[0] for r in df.select(mime.combine("s", "b")).collect()]
    assert got == ["a b", "b", "a", ""]
    got = [r[0] for r in df.select(mime.combine("s", "b", "")).collect()]
    assert got == ["ab", "b", "a", ""]


def test_decode_subject_value_rules():
    assert decoding.decode_subject_value("=?UTF-8?Q?caf=C3=A9?= =?UTF-8?B?IQ==?=") == "café!"
    assert decoding.decode_subject_value("=?nope?B?YQ==?=") == "=?nope?B?YQ==?="
    assert decoding.decode_subject_value("plain  text") == "plain  text"
    assert decoding.decode_subject_value(None) is None


def test_invalid_byte_before_empty_line(spark):
    """A Latin-1 byte right before the empty line must not hide it (made-up message)."""
    from textsift.operators import mail as M

    df = spark.createDataFrame([(1, 9, bytearray(b"Subject: caf\xe9\n\nbody"))], "msg_id long, length long, content binary")
    row = df.select(M.quarantine_reason(F.col("length"), F.col("content")).alias("r")).collect()[0]
    assert row.r is None
    views = mime.with_views(df).collect()[0]
    assert views.subject == "caf�" and views.body == "body"


def test_broken_encoded_words_stay_as_written():
    assert decoding.decode_subject_value("=?utf-8?Q?a=ZZb?=") == "=?utf-8?Q?a=ZZb?="
    assert decoding.decode_subject_value("=?utf-8?B?!!!?=") == "=?utf-8?B?!!!?="
    assert decoding.decode_subject_value("=?utf-8?Q?a_b=21?=") == "a b!"
    assert decoding.decode_subject_value("=?big5?B?pKQ=?=\r\n =?big5?B?pKQ=?=") == "中中"

"""Labeled lines: parsing without CSV rules and write/read round trips."""

from __future__ import annotations


from textsift.operators import dataset as D
from textsift.sources import lines as LN


def test_parse_examples(spark):
    lines = spark.createDataFrame(
        [(1, "training/part-0", "spam,  "), (2, "test/part-1", "ham, a, b"), (3, "test/p", "junk"),
         (4, "test/p", ""), (5, "training/p", 'Spam, "q", x\r')],
        "line_id long, file string, value string",
    )
    got = {r.line_id: (r.fold, r.category, r.text) for r in D.read_labeled_lines(lines).collect()}
    assert got == {
        1: ("training", "spam", " "),
        2: ("test", "ham", "a, b"),
        3: ("test", "junk", None),
        4: ("test", "", None),
        5: ("training", "Spam", '"q", x'),
    }


def test_labeled_lines_round_trip(spark, tmp_path):
    ex = spark.createDataFrame(
        [("train", "spam", "a, \"b\"\r\nc"), ("test", "ham", ""), ("train", "ham", "x")],
        "fold string, category string, text string",
    )
    LN.write_labeled_lines(ex, str(tmp_path / "lines"))
    back = LN.read_labeled_line_files(spark, str(tmp_path / "lines"))
    got = sorted((r.fold, r.category, r.text) for r in back.collect())
    assert got == [("test", "ham", ""), ("train", "ham", "x"), ("train", "spam", 'a, "b"  c')]


def test_class_text_round_trip(spark, tmp_path):
    ex = spark.createDataFrame([("spam", "a\nb"), ("ham", ""), ("ham", "c")], "category string, text string")
    LN.write_class_text(ex, str(tmp_path / "classes"))
    got = sorted((r.category, r.text) for r in LN.read_class_text(spark, str(tmp_path / "classes")).collect())
    assert got == [("ham", ""), ("ham", "c"), ("spam", "a b")]

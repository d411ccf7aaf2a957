"""Turning the ``documents`` table into training tokens, stage by stage.

Every stage takes (spark, docs, root) and returns a DataFrame that is written out
and read back as the next one's ``docs``. ``root`` is the folder of the input tables.
All stages but the last return the columns they were given.

Ids may be repeated or null. Rows with the same id and text are one document, present
several times; all others are documents of their own, with or without an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.decontamination import find_items
from textsift.llm.language_id import UNDETERMINED, learn_languages, predict_language
from textsift.llm.near_duplicates import near_duplicate_classes
from textsift.llm.source_mix import mix_sources
from textsift.llm.tables import read, stored
from textsift.llm.token_files import encode_documents

#: Least share of a text's trigrams that its language must know.
MIN_LANGUAGE_SCORE = 0.3


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which tells documents apart where ids do not."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def _by_key(keyed: DataFrame) -> DataFrame:
    """``keyed`` documents with their keys for ids."""
    return keyed.select(F.col("_row").alias("doc_id"), "text", "source")


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters or in no known language go.

    If no document has a ``lang`` to learn from, all of them stay.
    """
    filters = learn_languages(docs)
    if not filters.languages:
        return docs
    # Names by position, as a document may have columns of its own called like the prediction's.
    names = {c: c if c == "text" else f"_{k}" for k, c in enumerate(docs.columns)}
    rows = docs.select(*[F.col(c).alias(name) for c, name in names.items()])
    known = predict_language(rows, filters).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.select(*[F.col(name).alias(c) for c, name in names.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row, the one with the smallest id, of each group of near duplicates; rows without an id come last."""
    keyed = _keyed(docs)
    classes = near_duplicate_classes(_by_key(keyed)).withColumnRenamed("doc_id", "_row")
    members = keyed.select("_row", "doc_id").distinct().join(classes, "_row")
    order = F.struct(F.isnull("doc_id"), "doc_id", "_row")
    first = members.groupBy("class_id").agg(F.min_by("_row", order).alias("_row")).select("_row")
    return keyed.dropDuplicates(["_row"]).join(first, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    keyed = _keyed(docs)
    found = find_items(_by_key(keyed), read(spark, root, "benchmark")).select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(found, "_row", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the mix of sources takes it.

    A source with more words than its target gives some of its documents, one with
    fewer repeats them, three times at most.
    """
    keyed = _keyed(docs)
    taken, _ = mix_sources(_by_key(keyed))
    # What is taken of a repeated row is the sum over all its copies, which share it.
    share = F.round(F.max("taken") / F.sum("size")).cast("int")
    times = taken.where("taken > 0").groupBy(F.col("doc_id").alias("_row")).agg(share.alias("_times"))
    copies = keyed.join(times.where("_times > 0"), "_row")
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids as directly addressable files, listed as read back from them."""
    return encode_documents(spark, docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("source mix", mix_to_weights),
    ("token files", write_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs

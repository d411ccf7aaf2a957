"""Jobs that see mail campaigns as one: subjects that differ only slightly belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions import text as TX
from textsift.operators import dataset as D
from textsift.operators import mail as M
from textsift.operators.similarity import neighbour_pairs, similar_groups
from textsift.plans.common import examples, tables
from textsift.sources.storage import stored

#: Least share of common pairs of adjacent words.
MIN_SIMILARITY = 0.7


def campaigns(messages: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Distinct non-empty texts of ``messages`` (msg_id, text) with their campaign.

    Columns: text, first_id (the text's smallest msg_id), group_id (the smallest msg_id of
    all texts that near pairs lead to) and n_texts, the number of texts in that group.
    """
    texts = messages.where(F.col("text") != "").groupBy("text").agg(F.min("msg_id").alias("first_id"))
    texts = stored(texts, "distinct-texts")
    groups = similar_groups(texts.select(F.col("first_id").alias("id"), neighbour_pairs(TX.tokenize("text")).alias("items")), min_similarity)
    if groups is None:
        return texts.select("text", "first_id", F.col("first_id").alias("group_id"), F.lit(1).cast("long").alias("n_texts"))
    found = texts.join(groups, F.col("first_id") == F.col("node"), "left")
    found = stored(found.select("text", "first_id", F.coalesce("root", "first_id").alias("group_id")), "text-groups")
    return found.join(found.groupBy("group_id").agg(F.count("*").alias("n_texts")), "group_id")


def near_duplicate_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose subject is nearly that of another one: msg_id, cluster_id, text (normalized).

    Subjects with nothing but exact copies have no row; ``duplicate_messages`` and
    ``subject_campaigns`` show those.
    """
    messages = M.subjects(tables(spark, root).mail_files).select("msg_id", TX.normalize("subject").alias("text"))
    messages = stored(messages, "subjects")
    several = campaigns(messages).where("n_texts > 1").select("text", F.col("group_id").alias("cluster_id"))
    return messages.join(several, "text").select("msg_id", "cluster_id", "text")


def campaign_safe_split(spark: SparkSession, root: str) -> DataFrame:
    """Labeled mail in folds that share no campaign: msg_id, label, text, group_id, fold.

    The fold follows from the campaign, so a model is never tested on near copies of
    its training mail. Messages without text are campaigns of their own.
    """
    labeled = stored(examples(spark, root).select("msg_id", "label", "text"), "labeled-subjects")
    found = labeled.join(campaigns(labeled).select("text", "group_id"), "text", "left")
    grouped = found.select("msg_id", "label", "text", F.coalesce("group_id", "msg_id").alias("group_id"))
    return D.with_fold(grouped, "group_id").drop("bucket")

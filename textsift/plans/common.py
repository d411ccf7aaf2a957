"""Shared steps of the named jobs: input tables, training examples and trained models.

A job that needs models trains both on the 'train' fold, saves them to its run
folder and loads them back, exactly as a later scoring job would. The labeled
examples are written once to the run folder so that both trainers and the
scorers read a small Parquet table instead of re-parsing raw mail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators import dataset as D
from textsift.operators.naive_bayes import DEFAULT_WIDTH, DictionaryModel, TfidfModel, train_dictionary, train_tfidf
from textsift.sources.storage import run_folder
from textsift.sources.tables import Tables

MODELS = ("dictionary", "tfidf")


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back, cutting the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def examples(spark: SparkSession, root: str, view: str = "subject") -> DataFrame:
    """Labeled TRAIN examples: msg_id, label, category, bucket, fold, text (normalized)."""
    t = tables(spark, root)
    return D.labeled_texts(t.mail_files, t.mail_labels, t.categories, view=view)


@dataclass
class ModelRun:
    """Examples and both trained, saved and reloaded models of one run."""

    folder: str
    examples: DataFrame
    dictionary: DictionaryModel
    tfidf: TfidfModel

    @property
    def train(self) -> DataFrame:
        return self.examples.where(F.col("fold") == "train")

    @property
    def test(self) -> DataFrame:
        return self.examples.where(F.col("fold") == "test")

    def model(self, name: str):
        return self.dictionary if name == "dictionary" else self.tfidf

    def score(self, name: str, docs: DataFrame, key: str = "msg_id", keep: list[str] | None = None) -> DataFrame:
        return self.model(name).score(docs, key, "text", keep)

    def scored_test(self, keep: list[str] | None = None) -> DataFrame:
        """Both models' scores on the test fold: keep columns, model, ham_score, spam_score, p_spam, prediction.

        One scoring pass computes both models' scores; the two are then
        unpivoted into one row per message and model.
        """
        from textsift.operators.classify import score_both

        keep = keep or ["msg_id", "label"]
        both = score_both(self.dictionary, self.tfidf, self.test, "msg_id", keep=keep)
        rows = F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("model"), F.col(f"{p}_ham").alias("ham_score"),
                             F.col(f"{p}_spam").alias("spam_score"))
                    for name, p in (("dictionary", "d"), ("tfidf", "t"))
                ]
            )
        )
        long = both.select(*keep, rows.alias("s")).select(*keep, "s.*")
        ham, spam = F.col("ham_score"), F.col("spam_score")
        return long.select(
            *keep,
            "model",
            "ham_score",
            "spam_score",
            (F.lit(1.0) / (F.lit(1.0) + F.exp(ham - spam))).alias("p_spam"),
            F.when(spam > ham, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("prediction"),
        )


def train_models(
    spark: SparkSession,
    root: str,
    job: str,
    view: str = "subject",
    num_features: int = DEFAULT_WIDTH,
    min_df: int = 1,
    alpha: float = 1.0,
    folder: str | None = None,
) -> ModelRun:
    """Prepare examples, train both models on the 'train' fold, save them and load them back.

    They are saved under ``folder``, by default a new one for this run.
    """
    folder = folder or run_folder(spark, job)
    ex = materialize(examples(spark, root, view), f"{folder}/examples")
    train = ex.where(F.col("fold") == "train")
    train_dictionary(train, f"{folder}/models/dictionary", alpha=alpha, min_df=min_df)
    train_tfidf(train, f"{folder}/models/tfidf", alpha=alpha, num_features=num_features)
    return ModelRun(
        folder,
        ex,
        DictionaryModel.load(spark, f"{folder}/models/dictionary"),
        TfidfModel.load(spark, f"{folder}/models/tfidf"),
    )

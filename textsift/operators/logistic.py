"""Logistic regression on TF-IDF weights, as an MLlib pipeline.

Features are those of the TF-IDF model (same text preparation, term hash and IDF). The
model is the minimum of the mean logistic loss plus ``penalty`` / 2 times the sum of
squared weights, with a free intercept. MLlib finds it by L-BFGS: every step is one pass
over the sparse training vectors, summed in a tree. Features are not standardized, so the
penalty acts on the weights as stated. A bucket whose value never varies in training, as
one that no message fills, weighs 0 at the minimum: a selector leaves these out, so that a
step moves one number for each bucket in use instead of ``num_features``.

The saved folder is a ``PipelineModel``, which prepares raw text by itself, with the
text and label settings beside it.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.operators.mllib import tfidf_pipeline
from textsift.operators.naive_bayes import DEFAULT_WIDTH, TextSettings, read_settings, write_settings

PENALTY = 0.01
#: The search ends once a step improves the loss by less than this part of it.
_TOLERANCE = 1e-12
_MAX_STEPS = 1000


@dataclass
class LogisticModel:
    """A saved logistic regression with the settings it was trained with."""

    pipeline: PipelineModel
    penalty: float
    text: TextSettings

    def score(self, docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
        """``keep``, p_spam and prediction for every row of ``docs``; a text without terms gets the intercept alone."""
        named = docs.select(*keep, F.col(text_col).alias("text"))
        p_spam = vector_to_array("probability")[1]
        scored = self.pipeline.transform(named).select(*keep, p_spam.alias("p_spam"))
        return scored.withColumn("prediction", (F.col("p_spam") > 0.5).cast("long"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        settings = read_settings(spark, path)
        if settings.get("model") != "logistic":
            raise ValueError(f"{path} does not hold a logistic model")
        return cls(PipelineModel.load(f"{path}/pipeline"), settings["penalty"], TextSettings(**settings["text"]))


def train_logistic(docs: DataFrame, path: str, penalty: float = PENALTY, num_features: int = DEFAULT_WIDTH) -> LogisticModel:
    """Fit the model on ``docs`` (label 0 or 1, text) and save it at ``path``; both classes must be present."""
    classes = docs.agg(F.count_if(F.col("label") == 0).alias("ham"), F.count_if(F.col("label") == 1).alias("spam")).first()
    if not classes.ham or not classes.spam:
        raise ValueError(f"training needs documents of both classes, got {classes.ham} ham and {classes.spam} spam")
    features = tfidf_pipeline(num_features=num_features).getStages()[:-1]
    in_use = VarianceThresholdSelector(featuresCol="features", outputCol="in_use", varianceThreshold=0.0)
    train = docs.select(F.col("label").cast("double").alias("label"), "text")
    stages = Pipeline(stages=[*features, in_use]).fit(train).stages
    if not stages[-1].selectedFeatures:  # a regression needs features, even if all are 0
        stages = stages[:-1]
    regression = LogisticRegression(
        featuresCol=stages[-1].getOutputCol(),
        regParam=penalty,
        elasticNetParam=0.0,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_MAX_STEPS,
    )
    pipeline = PipelineModel([*stages, regression.fit(PipelineModel(stages).transform(train))])
    pipeline.write().overwrite().save(f"{path}/pipeline")
    settings = TextSettings()
    write_settings(
        docs.sparkSession,
        path,
        {"model": "logistic", "penalty": penalty, "num_features": num_features, "text": asdict(settings)},
    )
    return LogisticModel(pipeline, penalty, settings)

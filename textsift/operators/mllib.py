"""The two models as MLlib pipelines, for applications that exchange ``PipelineModel`` folders.

The pipelines prepare text exactly like the table models (normalization as a
``SQLTransformer``, the same token pattern in a ``RegexTokenizer``) and fit
MLlib's multinomial ``NaiveBayes`` with the same smoothing, so their raw
predictions equal the table models' class scores (the tests check this).

The table models in :mod:`textsift.operators.naive_bayes` are the ones the
jobs use: their parameters stay in tables, while MLlib keeps the TF-IDF model
as a dense class-by-width matrix and ``CountVectorizer`` collects the whole
vocabulary on the driver, which does not scale with the corpus.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, RegexTokenizer, SQLTransformer

from textsift.functions.text import NON_WORD_RUN, TOKEN_PATTERN

_NORMALIZE = (
    "SELECT *, trim(regexp_replace(lower(coalesce({col}, '')), '{pattern}', ' ')) AS normalized FROM __THIS__"
)


def _prepare(text_col: str) -> list:
    pattern = NON_WORD_RUN.replace("\\", "\\\\")
    return [
        SQLTransformer(statement=_NORMALIZE.format(col=text_col, pattern=pattern)),
        RegexTokenizer(inputCol="normalized", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False),
    ]


def tfidf_pipeline(text_col: str = "text", num_features: int = 500_000, alpha: float = 1.0,
                   min_doc_freq: int = 0) -> Pipeline:
    """Normalize, tokenize, HashingTF, IDF and multinomial NaiveBayes; fit on a double ``label`` column."""
    return Pipeline(
        stages=[
            *_prepare(text_col),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features, binary=False),
            IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
            NaiveBayes(smoothing=alpha, modelType="multinomial"),
        ]
    )


def dictionary_pipeline(text_col: str = "text", alpha: float = 1.0, min_df: int = 1) -> Pipeline:
    """Normalize, tokenize, CountVectorizer (no vocabulary cap) and multinomial NaiveBayes."""
    return Pipeline(
        stages=[
            *_prepare(text_col),
            CountVectorizer(inputCol="tokens", outputCol="features", minDF=float(min_df), vocabSize=2**31 - 1),
            NaiveBayes(smoothing=alpha, modelType="multinomial"),
        ]
    )

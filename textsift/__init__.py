"""textsift: spam classification of mail and text corpora on Spark.

Raw mail is read into DataFrames, split into subject and body views, labeled,
normalized and tokenized; two multinomial Naive Bayes models (a term dictionary
model and a hashed TF-IDF model) are trained as Spark aggregations, saved as
tables, and used to score tables and streams. Evaluation jobs compare the
models with each other and with earlier filters.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

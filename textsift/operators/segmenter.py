"""Chinese word segmentation with a word list learned from the corpus.

Runs of Han characters carry no spaces, so the plain tokenizer splits them into
single characters. This segmenter finds multi-character words instead:

1. **Learn words.** Every n-gram of 2 to ``max_len`` Han characters inside a
   Han run is counted by the number of distinct messages that contain it
   (one partial aggregation). An n-gram is a word when it occurs in at least
   ``min_docs`` messages and its characters stick together: the n-gram's
   message count is at least ``min_cohesion`` times that of its rarer
   character. Callers may pass their own word list instead.
2. **Segment.** Each Han run is cut left to right, taking at each position
   the longest word that starts there, else one character. The lookup is a
   join of each run's candidate n-grams with the word list on the n-gram
   (a shuffle join, so the word list never has to fit in one task); the
   greedy cut then runs per Han run over at most ``len(run) * max_len``
   matched candidates.

Other text (letter runs, number runs) is tokenized exactly as ``tokenize``
does, and the output keeps the order of the subject.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from textsift.sources.storage import stored

# Han runs kept whole, other letters in runs, numbers in runs.
SEGMENT_PATTERN = r"[\p{IsHan}&&[\p{L}\p{N}]]+|[\p{L}&&[^\p{IsHan}]]+|\p{N}+"
HAN = r"[\p{IsHan}&&[\p{L}\p{N}]]+"
HAN_RUN = f"^{HAN}$"


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(SEGMENT_PATTERN), F.lit(0))


def learn_words(docs: DataFrame, text_col: str = "text", key: str = "msg_id", max_len: int = 4,
                min_docs: int = 3, min_cohesion: float = 0.5) -> DataFrame:
    """Multi-character Han words of a corpus: word, n_docs."""
    runs = docs.select(key, F.explode(_pieces(F.col(text_col))).alias("run")).where(F.col("run").rlike(HAN_RUN))
    grams = runs.select(
        key,
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.least(F.lit(max_len), F.length("run"))),
                    lambda n: F.transform(
                        F.sequence(F.lit(1), F.length("run") - n + 1), lambda i: F.substring("run", i, n)
                    ),
                )
            )
        ).alias("gram"),
    ).distinct()
    counts = grams.groupBy("gram").agg(F.count("*").alias("n_docs"))
    chars = counts.where(F.length("gram") == 1).select(F.col("gram").alias("char"), F.col("n_docs").alias("char_docs"))
    candidates = counts.where((F.length("gram") >= 2) & (F.col("n_docs") >= min_docs))
    per_char = candidates.select("gram", "n_docs", F.explode(F.split("gram", "(?!^)")).alias("char"))
    rarest = per_char.join(chars, "char").groupBy("gram", "n_docs").agg(F.min("char_docs").alias("rarest"))
    return rarest.where(F.col("n_docs") >= F.lit(min_cohesion) * F.col("rarest")).select(
        F.col("gram").alias("word"), "n_docs"
    )


def discover_words(texts: DataFrame, max_len: int = 4, min_occurrences: int = 5, min_cohesion: float = 3.0,
                   min_freedom: float = 1.0) -> DataFrame:
    """Multi-character Han words of ``texts`` (text), by how they hold together and what stands around them.

    Columns: word, occurrences, cohesion, freedom. Cohesion is the least pointwise mutual
    information over all ways to cut the word in two: low if its parts meet by chance.
    Freedom is the lower entropy of the characters before and after it, the edge of a Han
    run being one of them: low if the string is only a piece of a longer word. Repeated
    and NULL texts don't count.
    """
    distinct = texts.select("text").where(F.col("text").isNotNull()).distinct()
    runs = distinct.select(F.explode(F.regexp_extract_all("text", F.lit(HAN), F.lit(0))).alias("run"))

    def place(i: Column, n: Column) -> Column:
        before = F.when(i > 1, F.substring("run", i - 1, F.lit(1))).otherwise("")
        sides = F.array(F.concat(F.lit("<"), before), F.concat(F.lit(">"), F.substring("run", i + n, F.lit(1))))
        return F.struct(F.substring("run", i, n).alias("gram"), sides.alias("sides"))

    places = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.least(F.lit(max_len), F.length("run"))),
            lambda n: F.transform(F.sequence(F.lit(1), F.length("run") - n + 1), lambda i: place(i, n)),
        )
    )
    beside = runs.select(F.explode(places).alias("p")).select("p.gram", F.explode("p.sides").alias("beside"))
    beside = beside.groupBy("gram", "beside").agg(F.count("*").alias("c"))
    entropy = F.log(F.sum("c")) - F.sum(F.col("c") * F.log("c")) / F.sum("c")
    sides = beside.groupBy("gram", F.left("beside", F.lit(1)).alias("side")).agg(F.sum("c").alias("n"), entropy.alias("entropy"))
    grams = stored(sides.groupBy("gram").agg(F.max("n").alias("n"), F.min("entropy").alias("freedom")), "han-strings")

    n_chars = grams.where(F.length("gram") == 1).agg(F.sum("n")).first()[0] or 0
    enough = (F.length("gram") > 1) & (F.col("n") >= min_occurrences) & (F.col("freedom") >= min_freedom)
    cuts = grams.where(enough).select("*", F.explode(F.sequence(F.lit(1), F.length("gram") - 1)).alias("k"))
    cuts = cuts.select("gram", "n", "freedom", F.left("gram", F.col("k")).alias("a"), F.expr("substring(gram, k + 1)").alias("b"))
    for part in "ab":
        cuts = cuts.join(grams.select(F.col("gram").alias(part), F.col("n").alias(f"n_{part}")), part)
    together = F.log(F.col("n") * F.lit(float(n_chars)) / (F.col("n_a") * F.col("n_b")))
    words = cuts.groupBy("gram", "n", "freedom").agg(F.min(together).alias("cohesion"))
    return words.where(F.col("cohesion") >= min_cohesion).select(
        F.col("gram").alias("word"), F.col("n").alias("occurrences"), "cohesion", "freedom"
    )


@F.pandas_udf(ArrayType(StringType()))
def _greedy_cut(runs: pd.Series, matches: pd.Series) -> pd.Series:
    out = []
    for run, found in zip(runs, matches):
        longest = {}
        if found is not None:
            for m in found:
                pos, length = int(m["pos"]), int(m["len"])
                if length > longest.get(pos, 1):
                    longest[pos] = length
        words, i = [], 0
        while i < len(run):
            step = longest.get(i + 1, 1)
            words.append(run[i:i + step])
            i += step
        out.append(words)
    return pd.Series(out, index=runs.index, dtype=object)


def segment(docs: DataFrame, words: DataFrame, key: str = "msg_id", text_col: str = "text",
            max_len: int = 4) -> DataFrame:
    """Ordered words of each document: key, tokens (every document keeps a row)."""
    pieces = docs.select(key, F.posexplode_outer(_pieces(F.col(text_col))).alias("piece_pos", "piece"))
    han = pieces.where(F.col("piece").rlike(HAN_RUN))
    candidates = han.select(
        key,
        "piece_pos",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(2), F.greatest(F.lit(2), F.least(F.lit(max_len), F.length("piece")))),
                    lambda n: F.transform(
                        F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("piece") - n + 1)),
                        lambda i: F.struct(i.alias("pos"), n.alias("len"), F.substring("piece", i, n).alias("gram")),
                    ),
                )
            )
        ).alias("c"),
    ).select(key, "piece_pos", "c.*")
    matched = candidates.join(words.select(F.col("word").alias("gram")), "gram").groupBy(key, "piece_pos").agg(
        F.collect_list(F.struct("pos", "len")).alias("matches")
    )
    cut = han.join(matched, [key, "piece_pos"], "left").select(
        key, "piece_pos", _greedy_cut(F.col("piece"), F.col("matches")).alias("words")
    )
    other = pieces.where(F.col("piece").isNotNull() & ~F.col("piece").rlike(HAN_RUN)).select(
        key, "piece_pos", F.array("piece").alias("words")
    )
    empty = pieces.where(F.col("piece").isNull()).select(key, "piece_pos", F.array().cast("array<string>").alias("words"))
    parts = cut.unionByName(other).unionByName(empty)
    ordered = parts.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("piece_pos", "words"))).alias("p"))
    return ordered.select(key, F.flatten(F.transform("p", lambda s: s["words"])).alias("tokens"))

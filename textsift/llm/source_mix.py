"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots, each filled with a block of equally many words.
Slot i belongs to the source in whose stretch of the cumulated target shares the
point i * 0.618... (mod 1) falls, so every stretch of the schedule, however
short, holds the sources close to their shares. A source's documents are
shuffled, repeated as often as its target asks for and cut into blocks; its n-th slot
takes its n-th block. Sources that the schedule leaves a block short get it at the end,
so each gives its target to the word.

Sources count by code point, null last, and weigh 5, 2, 1, 5, 2, 1, ... of all
words. No source is repeated more than three times: what a target has above
that is shared among the other sources by weight until none is above.

Documents without words (null, empty or blank texts) take no part in the mix and
get ``taken`` 0. Reruns over the same rows give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.llm.tables import read, stored

WEIGHTS = 5, 2, 1
MAX_REPEATS = 3
#: Words of a block.
BLOCK_WORDS = 64
GOLDEN = 0.6180339887498949
#: Parts into which running sums and ranks are split, so that no task holds a whole source.
PARTS = 512


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> list[float]:
    """Words each source gives to the mix, for sources of these sizes in order."""
    total, capped = float(sum(sizes)), set()
    weight = [weights[k % len(weights)] for k in range(len(sizes))]
    while True:
        rest = total - sum(max_repeats * sizes[k] for k in capped)
        open_weight = sum(w for k, w in enumerate(weight) if k not in capped) or 1
        result = [max_repeats * s if k in capped else rest * weight[k] / open_weight for k, s in enumerate(sizes)]
        above = {k for k, s in enumerate(sizes) if k not in capped and result[k] > max_repeats * s}
        if not above:
            return [float(r) for r in result]
        capped |= above


def _running_start(df: DataFrame, key: str, amount: str, part: str, order: list[str], name: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over the rows before each, per key.

    Parts are summed first, so a window covers one part of a key at most.
    """
    sums = df.groupBy(key, part).agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(key, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum(amount).over(within), F.lit(0))
    return df.join(sums, [key, part]).withColumn(name, start).drop("_before")


def schedule(spark: SparkSession, shares: list[float], n_slots: int) -> DataFrame:
    """slot, source (index into ``shares``) and ``rank``, the source's slots before it."""
    total = sum(shares) or 1.0
    bounds, upto = [], 0.0
    for share in shares[:-1]:
        upto += share / total
        bounds.append(upto)
    point = (F.col("id") * F.lit(GOLDEN)) % 1.0
    # The number of bounds at or below the point is the source's index.
    index = F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda b: b <= point)) if bounds else F.lit(0)
    slots = spark.range(n_slots).select(F.col("id").alias("slot"), index.alias("source_index"), F.lit(1).alias("one"))
    slots = slots.withColumn("part", F.floor(F.col("slot") * PARTS / max(1, n_slots)))
    ranked = _running_start(slots, "source_index", "one", "part", ["slot"], "rank")
    return ranked.select("slot", "source_index", "rank")


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of ``docs`` (doc_id, text, source).

    Returns the documents (doc_id, source, size, source_size, target, taken) and the
    mix itself: slot, doc_id, ``first`` and ``words``, a stretch of the document's words.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", F.col("source").cast("string"), count_words(F.col("text").cast("string")).alias("size"))
    sized = stored(sized, "mix-sizes")
    # One row per source. Spark orders strings by their UTF-8 bytes, which is code point order.
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    wanted = targets([r["size"] for r in totals])
    rows = [(k, r["source"], r["size"], t, round(t)) for k, (r, t) in enumerate(zip(totals, wanted, strict=True))]
    sources = spark.createDataFrame(rows, "source_index int, source string, source_size long, target double, wanted long")
    sized = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])

    # A source's documents in shuffled order, as one run of words cut into blocks.
    mixed = F.xxhash64(F.col("doc_id").cast("string"), "size")
    words = sized.where("size > 0").select("doc_id", "source_index", "source_size", "wanted", "size", mixed.alias("shuffle"))
    words = words.withColumn("part", F.pmod("shuffle", F.lit(PARTS)))
    words = _running_start(words, "source_index", "size", "part", ["shuffle", "doc_id"], "start")
    # The run is repeated as long as the target lasts; no block ends where the run does.
    words = words.withColumn("again", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
    words = words.withColumn("start", F.col("start") + F.col("again") * F.col("source_size"))
    words = words.withColumn("end", F.least(F.col("start") + F.col("size"), F.col("wanted"))).where("start < end")
    last = F.floor((F.col("end") - 1) / block_words)
    pieces = words.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)))
    low = F.greatest(F.col("start"), F.col("block") * block_words)
    high = F.least(F.col("end"), (F.col("block") + 1) * block_words)
    pieces = pieces.select(
        "source_index", "block", "doc_id", (low - F.col("start")).alias("first"), (high - low).alias("words")
    )

    # The schedule gives a source a slot more or less than its target has blocks. What is over stays empty,
    # and what is missing follows at the end.
    n_slots = round(sum(wanted) / block_words)
    blocks = sources.select("source_index", F.ceil(F.col("wanted") / block_words).alias("blocks"))
    slots = schedule(spark, wanted, n_slots)
    given = slots.groupBy("source_index").agg(F.count("*").alias("given"))
    short = blocks.join(given, "source_index", "left").fillna(0, ["given"]).where("given < blocks")
    more = short.select("source_index", F.explode(F.sequence("given", F.col("blocks") - 1)).alias("rank"), "given")
    place = F.lit(n_slots) + (F.col("rank") - F.col("given")) * max(1, len(rows)) + F.col("source_index")
    slots = slots.select("slot", "source_index", "rank").unionByName(more.select(place.alias("slot"), "source_index", "rank"))
    mix = slots.withColumnRenamed("rank", "block").join(pieces, ["source_index", "block"]).select("slot", "doc_id", "first", "words")

    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    result = sized.join(taken, "doc_id", "left").fillna(0, ["taken"])
    return result.select("doc_id", "source", "size", "source_size", "target", "taken"), mix


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix_sources(read(spark, root, "documents"))[0]

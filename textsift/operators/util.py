"""Small planning helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_row(df: DataFrame) -> dict:
    """The single row of a global aggregate, as a dict (a handful of numbers)."""
    row = df.collect()
    if len(row) != 1:
        raise ValueError(f"expected one aggregate row, got {len(row)}")
    return row[0].asDict()


def top_k(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    Stage one ranks inside (group, salt) slices and keeps k rows of each;
    stage two ranks those survivors, at most ``salt_buckets * k`` rows per
    group. The global top k is always among the survivors, so the result is
    exact while no task sees more than one slice of a large group. ``order``
    must be a total order (break ties on a unique column).
    """
    from pyspark.sql import Window

    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets)))
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def occurrences_and_presence(docs: DataFrame, items: Column, item_type: str, name: str, keep: list[str]) -> DataFrame:
    """``keep``, ``name``, _occ, _doc: a row per item, per distinct item of a document, and per document.

    ``_occ`` is 1 for the first kind, ``_doc`` for the other two; the last has a
    NULL item. All lie in one array, so each document is read and prepared once.
    """
    nothing = F.array().cast(f"array<{item_type}>")
    prepared = docs.select(*keep, F.coalesce(items, nothing).alias("_items"))
    document = F.array(F.lit(None).cast(item_type))
    entries = F.concat("_items", F.array_distinct("_items"), document)
    rows = prepared.select(*keep, F.size("_items").alias("_n"), F.posexplode(entries).alias("_at", name))
    is_item = F.col("_at") < F.col("_n")
    return rows.select(*keep, name, is_item.cast("int").alias("_occ"), (~is_item).cast("int").alias("_doc"))

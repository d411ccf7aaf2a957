"""Groups of sets that are alike, by an exact set-similarity join with prefix filtering.

Two sets are near when the items they share make up at least ``threshold`` of all items
of the two. If every set lists its rarest items first, near sets share one of the first
few, so only sets that meet in the bucket of such an item are compared, and only where
their places in it leave room for enough common items.

A campaign can put a large part of all sets into one bucket, most of them near each
other. Comparing all couples would take the square of its size, so buckets are worked
off by leaders: a few sets are compared with all others of the bucket, what is near is
linked, and a bucket is done when all its sets are linked with each other or have been
leaders. Leaders come from the smallest groups first and grow in number each round. No
near pair is ever missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsift.operators.components import connected_components
from textsift.operators.util import top_k
from textsift.sources.storage import stored

_ROUNDING = 1e-9
_MORE_LEADERS = 16


def neighbour_pairs(tokens: Column) -> Column:
    """The distinct pairs of adjacent tokens as hashes; a single token stands for itself."""
    pairs = F.transform(F.sequence(F.lit(1), F.size(tokens) - 1), lambda k: F.xxhash64(F.element_at(tokens, k), F.element_at(tokens, k + 1)))
    return (
        F.when(F.size(tokens) > 1, F.array_distinct(pairs))
        .when(F.size(tokens) == 1, F.array(F.xxhash64(F.element_at(tokens, 1))))
        .otherwise(F.array().cast("array<bigint>"))
    )


def rarest_first(sets: DataFrame) -> DataFrame:
    """``sets`` (id, items) with the items that the fewest sets have in front."""
    rows = sets.select("id", F.explode("items").alias("item"))
    counts = rows.groupBy("item").agg(F.count("*").alias("n"))
    ordered = F.array_sort(F.collect_list(F.struct("n", "item")))
    return rows.join(counts, "item").groupBy("id").agg(ordered.getField("item").alias("items"))


def _open_buckets(entries: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``entries`` of buckets that hold several groups, with their group and its size there."""
    if roots is None:
        entries = entries.withColumn("group", F.col("id"))
    else:
        entries = entries.join(roots.withColumnRenamed("node", "id"), "id", "left")
        entries = entries.withColumn("group", F.coalesce("root", "id")).drop("root")
    sizes = entries.groupBy("item", "group").agg(F.count("*").alias("group_size"))
    several = sizes.groupBy("item").agg(F.count("*").alias("groups")).where("groups > 1").select("item")
    return stored(entries.join(sizes.join(several, "item"), ["item", "group"]), "similar-buckets")


def similar_groups(sets: DataFrame, threshold: float) -> DataFrame | None:
    """``node`` and ``root``, the smallest id that near pairs lead to, for sets (id long, items array of distinct longs).

    Sets that are their own root have no row; None when no two sets share a bucket.
    """
    sets = stored(rarest_first(sets), "similar-sets")
    size = F.size("items")
    prefix = F.slice("items", F.lit(1), (size - F.ceil(size * threshold - _ROUNDING) + 1).cast("int"))
    entries = sets.select("id", size.alias("size"), F.posexplode(prefix).alias("place", "item"))
    roots, n_leaders = None, 1
    buckets = _open_buckets(entries, roots)
    while not buckets.isEmpty():
        leaders = stored(top_k(buckets, "item", [F.col("group_size"), F.col("id")], n_leaders).drop("rank"), "similar-leaders")
        a, b = leaders.alias("a"), buckets.alias("b")
        room = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
        enough = room * (1 + threshold) >= (F.col("a.size") + F.col("b.size")) * threshold - _ROUNDING
        met = a.join(b, (F.col("a.item") == F.col("b.item")) & (F.col("a.group") != F.col("b.group")) & enough)
        couples = met.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
        for side in "ab":
            couples = couples.join(sets.select(F.col("id").alias(side), F.col("items").alias(f"{side}_items")), side)
        common = F.size(F.array_intersect("a_items", "b_items"))
        near = couples.where(common / (F.size("a_items") + F.size("b_items") - common) >= threshold).select("a", "b")
        if roots is not None:
            near = near.union(roots.select("node", "root"))
        roots = connected_components(near)
        rest = buckets.join(leaders.select("item", "id"), ["item", "id"], "left_anti")
        buckets = _open_buckets(rest.select("id", "size", "place", "item"), roots)
        n_leaders *= _MORE_LEADERS
    return roots

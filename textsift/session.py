"""Spark settings the jobs are designed for, and a session builder that applies them.

* Adaptive execution re-plans at run time: it coalesces small shuffle
  partitions, turns joins with a side measured small into broadcasts, and
  splits skewed join partitions (hot terms in scoring joins).
* Timestamps are read and grouped (days, months) in UTC.
* Arrow carries batches to the pandas UDFs (term hashing, decoding); a batch
  holds at most 2,000 rows, so whole messages of up to ~100 kB keep a
  Python worker's batch near 200 MB.
* Streams keep the keys they have seen in RocksDB, outside the JVM's heap.
* Session windows are merged in each task first, so a hot key sends few rows on.
* ``spark.checkpoint.dir`` must name a folder every executor can reach: jobs
  write their tables, models and stream checkpoints under it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "textsift", checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()

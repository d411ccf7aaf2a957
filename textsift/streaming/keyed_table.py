"""A table with one row per key that a stream writes as changes and that is rewritten from time to time.

A batch adds its rows in a folder of its own, ``changes/batch_id=<n>``, and touches nothing
else. A rewriting merges all whole batches and the previous version into a new one,
``versions/v=<n>``, where n is the last batch it holds. Spark marks a folder that is written
in full, and folders without that mark don't count, so

* readers take the last whole version and the batches after it, never half of one;
* a batch that is written during a rewriting is kept for the next one;
* a rewriting that was stopped has changed nothing and can be run again;
* a batch that is replayed after a rewriting is older than the version and ignored.

A rewriting also frees the folders that the one before it has replaced, so that readers
who began before can finish. Only folders that this object wrote itself are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """Rows of ``schema`` under ``folder``; per ``key`` the one with the greatest ``order`` column counts.

    Of rows that are equal in both, the greatest counts, so that order of arrival doesn't matter.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str, order: str):
        self.spark, self.folder, self.schema, self.key, self.order = spark, folder, schema, key, order
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's rows; a replayed batch replaces its own."""
        self._write(rows, "changes/batch_id", batch_id)

    def read(self) -> DataFrame:
        """The table as of the last whole batch."""
        return self._latest(*self._parts())

    def rewrite(self) -> None:
        """Merge all whole batches into a new version and free what the previous version has replaced."""
        version, batches = self._parts()
        if batches:
            self._write(self._latest(version, batches), "versions/v", max(batches))
            self._free(self._replaced)
            below = [*self._numbers("changes/batch_id", whole=False), -1]
            self._replaced = {self._path("changes/batch_id", n) for n in below if n <= max(batches)}
            if version is not None:
                self._replaced.add(self._path("versions/v", version))

    def _path(self, kind: str, number: int) -> str:
        return f"{self.folder}/{kind}={number}"

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        path = self._path(kind, number)
        rows.write.mode("overwrite").parquet(path)
        self._written.add(path)

    def _hadoop(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self, kind: str, whole: bool = True) -> list[int]:
        """Batches or versions that are there, by default only those written in full."""
        parent, _, name = kind.partition("/")
        folder, fs = self._hadoop(f"{self.folder}/{parent}")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(n.partition("=")[2]) for n in names if n.startswith(f"{name}=")]
        return sorted(n for n in numbers if not whole or fs.exists(self._hadoop(f"{self._path(kind, n)}/_SUCCESS")[0]))

    def _parts(self) -> tuple[int | None, list[int]]:
        """The last version and the batches after it."""
        batches = self._numbers("changes/batch_id")  # listed first: what a new version replaces stays readable
        version = max(self._numbers("versions/v"), default=None)
        return version, [n for n in batches if version is None or n > version]

    def _latest(self, version: int | None, batches: list[int]) -> DataFrame:
        paths = [self._path("changes/batch_id", n) for n in batches]
        if version is not None:
            paths.append(self._path("versions/v", version))
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        last = F.max(F.struct(self.order, F.struct(*rows.columns).alias("row"))).alias("last")
        return rows.groupBy(self.key).agg(last).select("last.row.*")

    def _free(self, paths: set[str]) -> None:
        for path in paths & self._written:
            folder, fs = self._hadoop(path)
            fs.delete(folder, True)
            self._written.discard(path)

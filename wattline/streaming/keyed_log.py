"""The newest row of every key, kept as a log of changes that is merged now and then."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.models.registry import path_exists
from wattline.sources.sinks import drop_folder

MERGE_EVERY = 50


class KeyedLog:
    """A table under ``root`` with one row for each key, written by a ``foreachBatch`` sink.

    A micro-batch writes its changed rows alone, to ``changes/<batch id>``.  Every
    ``merge_every`` batches the table as a whole goes to ``merged/<batch id>``, so readers
    have at most that many change folders to look at.  A batch that is replayed after a
    failure replaces its own folders and leaves the same table.

    ``gone`` is an SQL condition on rows that take their key out of the table.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str, gone: str = "false",
                 merge_every: int = MERGE_EVERY):
        self.spark, self.root, self.keys, self.gone, self.merge_every = spark, root.rstrip("/"), list(keys), gone, merge_every
        self.columns = spark.createDataFrame([], schema).columns
        self.schema = f"{schema}, _batch long"
        self._written: list[tuple[str, int]] = []

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/{batch_id:020d}"

    def _complete(self, kind: str) -> list[int]:
        """Batch ids of the folders of one kind whose write has ended."""
        if not path_exists(self.spark, f"{self.root}/{kind}"):
            return []
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{kind}")
        names = [f.getPath().getName() for f in path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)]
        return [int(n) for n in names if n.isdigit() and path_exists(self.spark, f"{self.root}/{kind}/{n}/_SUCCESS")]

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self._folder(kind, batch_id))
        self._written.append((kind, batch_id))

    def _newest(self, merged: int | None) -> DataFrame:
        """The table from one merged state, if any, and the changes after it."""
        paths = [self._folder("changes", i) for i in self._complete("changes") if merged is None or i > merged]
        if merged is not None:
            paths.append(self._folder("merged", merged))
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        others = [c for c in self.columns if c not in self.keys]
        last = F.max_by(F.struct(*others, "_batch"), "_batch").alias("_last")
        rows = self.spark.read.schema(self.schema).parquet(*paths).groupBy(*self.keys).agg(last)
        return rows.select(*self.keys, "_last.*").where(f"NOT ({self.gone})").select(*self.columns, "_batch")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the changed rows of a micro-batch, at most one for each key."""
        self._write(batch.select(*self.columns, F.lit(batch_id).cast("long").alias("_batch")), "changes", batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            self._merge(batch_id)

    def _merge(self, batch_id: int) -> None:
        before = max((i for i in self._complete("merged") if i < batch_id), default=None)
        self._write(self._newest(before), "merged", batch_id)
        if before is None:
            return
        # A replay of this batch, and readers that have begun, still need the state before it.
        old = {w for w in self._written if w[1] < before or w == ("changes", before)}
        for kind, number in old:
            drop_folder(self.spark, self._folder(kind, number))
        self._written = [w for w in self._written if w not in old]

    def read(self) -> DataFrame:
        """The current table."""
        return self._newest(max(self._complete("merged"), default=None)).select(*self.columns)

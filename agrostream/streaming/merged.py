"""The last row of each key over all batches of a stream, in a bounded number of folders.

A batch writes only the rows that it changed, to a folder of its own. Whenever enough folders of one
size have come together, they are merged into a larger one, which holds the last row of each key.
The folders that hold the batches before a given one follow from its number alone: with folders
merged by tens, batches 0 to 234 lie in two folders of 100, three of 10 and five of 1. A batch
that is repeated after a failure therefore finds exactly what it found at first.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .state import BATCH_COL, nothing_there, remove_folder


class MergedRows:
    """Rows below ``root`` with the columns of ``schema``; of rows that agree in ``keys`` the last batch's counts.

    Use one object for a run of a stream. It removes folders that it wrote itself, ``merge_at`` batches after they
    were merged, so that readers have time to finish. What an earlier run wrote and this one merges stays on disk unread.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], merge_at: int = 8):
        self.spark, self.root, self.keys, self.merge_at = spark, root, list(keys), merge_at
        self.schema = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
        self._written: set[str] = set()
        self._merged: list[tuple[int, str]] = []

    def _path(self, first: int, size: int) -> str:
        return os.path.join(self.root, f"batches-{first}-{first + size - 1}")

    def folders(self, batch_id: int, since: int = 0) -> list[str]:
        """The folders that hold the batches from ``since``, where one of them begins, to the one before ``batch_id``."""
        size = 1
        while size * self.merge_at <= batch_id:
            size *= self.merge_at
        found, first = [], 0
        while first < batch_id:
            if first + size > batch_id:
                size //= self.merge_at
                continue
            if first >= since:
                found.append(self._path(first, size))
            first += size
        return found

    def _last(self, folders: list[str]) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        rest = [c for c in rows.columns if c not in self.keys]
        last = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), BATCH_COL).alias("last"))
        return last.select(*self.keys, "last.*").select(*rows.columns)

    def next_batch(self) -> int:
        """The number after that of the last batch that wrote a row."""
        try:
            rows = self.spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(self.root)
        except AnalysisException as error:
            if nothing_there(error):
                return 0
            raise
        last = rows.agg(F.max(BATCH_COL)).first()[0]
        return 0 if last is None else last + 1

    def before(self, batch_id: int, condition: Column | None = None) -> DataFrame:
        """The last row of each key in the batches before ``batch_id``. A ``condition`` on keys reaches the scan."""
        if batch_id <= 0:
            return self.spark.createDataFrame([], self.schema).drop(BATCH_COL)
        rows = self._last(self.folders(batch_id))
        return (rows if condition is None else rows.where(condition)).drop(BATCH_COL)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)
        self._written.add(path)

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Write the rows of a batch, one for each key; the same batch again replaces them."""
        columns = self.schema.names[:-1]
        self._write(rows.select(*columns, F.lit(batch_id).cast("long").alias(BATCH_COL)), self._path(batch_id, 1))
        size, count = 1, batch_id + 1
        while count % (size * self.merge_at) == 0:
            size *= self.merge_at
        if size > 1:
            parts = [*self.folders(batch_id, since=count - size), self._path(batch_id, 1)]
            # Rows with near values of the last key lie together, so that a look at a span of them skips the others.
            self._write(self._last(parts).sortWithinPartitions(self.keys[-1]), self._path(count - size, size))
            self._merged += [(batch_id, p) for p in parts if p in self._written]
        due = [p for at, p in self._merged if at + self.merge_at <= batch_id]
        self._merged = [(at, p) for at, p in self._merged if at + self.merge_at > batch_id]
        for path in due:
            remove_folder(self.spark, path)
            self._written.discard(path)

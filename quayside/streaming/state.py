"""Stored state of keyed streams: a micro-batch rewrites only the buckets that it touches.

Each finished micro-batch has a folder of its own, named by its number, with one sub-folder for
each bucket of keys that changed. A bucket's current rows are those of the newest batch that wrote it.
A batch that runs again after a failure reads the state as it was before that batch, so it
gives the same result; a folder without Spark's success marker is never read. Old folders are
left to the storage's retention.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import cut_lineage
from quayside.sources.store import as_schema, folder_names

_BUCKET = "_bucket"


class KeyedState:
    """Rows of ``schema`` under ``root``, in ``buckets`` buckets of the column ``key``.

    Choose ``buckets`` so that one holds a few hundred megabytes. Every ``compact_every`` batches
    all buckets are written, so a reader looks at no more folders than that.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, buckets: int = 16, compact_every: int = 50):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self.buckets, self.compact_every = buckets, compact_every

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _current(self, before: int | None) -> dict[int, str]:
        """The folder of each bucket's newest rows, from batches below ``before``."""
        found: dict[int, str] = {}
        for name in sorted(folder_names(self.spark, self.root), reverse=True):
            if before is not None and int(name.split("-")[0]) >= before:
                continue
            inside = folder_names(self.spark, f"{self.root}/{name}")
            if "_SUCCESS" in inside:
                for part in inside:
                    if part.startswith(_BUCKET):
                        found.setdefault(int(part.split("=")[1]), f"{self.root}/{name}/{part}")
            if len(found) == self.buckets:
                break
        return found

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, of all buckets or the given ones, or the rows before a batch."""
        paths = [path for b, path in self._current(before).items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def update(self, batch: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Replaces the rows of all touched buckets by ``combine`` of their rows and the batch's.

        ``combine`` must keep at least one row for each key. Returns the written buckets.
        """
        batch = cut_lineage(as_schema(self._complete(batch), self.schema).withColumn(_BUCKET, self._bucket()))
        touched = sorted(r[0] for r in batch.select(_BUCKET).distinct().collect())
        if touched and batch_id % self.compact_every == self.compact_every - 1:
            touched = list(range(self.buckets))
        if touched:
            self.replace(combine(self.read(touched, before=batch_id).unionByName(batch.drop(_BUCKET))), batch_id)
        return touched

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Writes ``rows`` as all rows of the buckets that they are in."""
        dealt = as_schema(self._complete(rows), self.schema).withColumn(_BUCKET, self._bucket()).repartition(_BUCKET)
        dealt.write.partitionBy(_BUCKET).parquet(f"{self.root}/{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    def _complete(self, rows: DataFrame) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).unionByName(rows, allowMissingColumns=True)

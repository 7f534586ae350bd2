"""Parquet-backed load targets with append, partition overwrite and copy-on-write.

Plain Parquet tables reject ``DELETE``, ``UPDATE`` and ``MERGE``. A ``LoadTable`` keeps
each state of a target in its own version folder under the table root:

* ``append`` adds files to the current version (a Spark job commit; a failed job
  leaves no visible files);
* ``overwrite_partitions`` replaces only the partitions present in the written rows
  (dynamic partition overwrite);
* ``replace`` writes the next state to a new version folder and points the table there,
  so a plan that still reads the old state is never overwritten underneath.

The catalog name is re-registered at every change, so ``spark.table(name)`` always reads
the current state; a table without a name is only files. Old versions are left in place for readers still using them; this
module never deletes files. A crash during the file commit is not rolled back: the
guarantees assume one writer per table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class LoadRejected(RuntimeError):
    """A guarded load refused its batch; the target is unchanged."""


def _schema(schema: str | StructType) -> StructType:
    s = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    assert isinstance(s, StructType)
    return s


def as_schema(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Select ``schema``'s columns by name and convert to its types (an INSERT's implicit casts)."""
    s = _schema(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in s.fields])


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system Spark can reach; empty if the folder doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List many partition folders in a few tasks per core rather than in one task for each folder."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


class LoadTable:
    """A Parquet table under ``root`` with versioned states, in the catalog if it has a name.

    Opening a root that already holds versions continues with the newest finished one (it has
    Spark's ``_SUCCESS`` marker), so loads go on across sessions. ``reopen=False`` starts
    empty, for jobs that record their own progress and restore it.
    """

    def __init__(self, spark: SparkSession, name: str | None, root: str, schema: str | StructType,
                 partition_by: list[str] | None = None, version: int = 0,
                 cluster_by: list[str] | None = None, reopen: bool = True):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self.schema = _schema(schema)
        self.partition_by = list(partition_by or [])
        self.version = version
        # Folder of each written version; names carry a random token so a version
        # folder left half-written by a stopped run is never reused.
        self.paths: dict[int, str] = {}
        self._registered_at: str | None = None
        # Columns to range-cluster rows on before a partitioned write: the partition
        # column first, then an id, so each partition is written by few tasks (few files)
        # while a very large partition is still split across tasks.
        self.cluster_by = list(cluster_by or [])
        if reopen and version == 0:
            for folder in sorted(folder_names(spark, self.root), reverse=True):
                if folder[:1] == "v" and "_SUCCESS" in folder_names(spark, f"{self.root}/{folder}"):
                    self.version = int(folder[1:].split("-")[0])
                    self.paths[self.version] = f"{self.root}/{folder}"
                    break

    # ------------------------------------------------------------------ state
    def location(self, version: int | None = None) -> str:
        v = self.version if version is None else version
        if v not in self.paths:
            self.paths[v] = f"{self.root}/v{v:06d}-{uuid.uuid4().hex[:8]}"
        return self.paths[v]

    def state(self) -> dict:
        """Version and folders, enough to restore this table in a later session."""
        return {"version": self.version, "paths": {str(k): v for k, v in self.paths.items()}}

    def restore(self, state: dict) -> None:
        self.version = int(state["version"])
        self.paths = {int(k): v for k, v in state["paths"].items()}
        self.register()

    def read_version(self, version: int) -> DataFrame:
        """An earlier state, read from its own folder (never rewritten)."""
        df = self.spark.read.schema(self.schema).parquet(self.location(version))
        return df.select(*[f.name for f in self.schema.fields])

    def read(self) -> DataFrame:
        """The current state (an empty typed frame before the first write)."""
        if self.version == 0:
            return self.spark.createDataFrame([], self.schema)
        with few_listing_tasks(self.spark):
            df = self.spark.read.schema(self.schema).parquet(self.location())
        return df.select(*[f.name for f in self.schema.fields])

    def read_where(self, column: str, value: dt.date | int | str) -> DataFrame:
        """The rows with one value of ``column``.

        For a date or number that the table is partitioned by, only that partition's folder is
        listed, so the cost doesn't grow with the partitions stored.
        """
        if self.version and self.partition_by[:1] == [column] and isinstance(value, (dt.date, int)):
            folder = f"{self.location()}/{column}={value}"
            if not folder_names(self.spark, folder):
                return self.spark.createDataFrame([], self.schema)
            df = self.spark.read.schema(self.schema).option("basePath", self.location()).parquet(folder)
            return df.select(*[f.name for f in self.schema.fields])
        return self.read().filter(F.col(column) == F.lit(value))

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        """Write rows into the current version's folder; add their partitions to the catalog."""
        writer, written = self._writer(df, mode)
        writer.options(**options).parquet(self.location())
        self.register(written)

    def _writer(self, df: DataFrame, mode: str):
        out, written = as_schema(df, self.schema), None
        if self.partition_by and self.cluster_by:
            # An explicit partition count: adaptive execution would otherwise merge the
            # ranges of a small load into one task that writes every partition serially.
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
            out = out.repartitionByRange(n, *[F.col(c) for c in self.cluster_by])
        if self.partition_by and self.name is not None:
            # The partitions written are noted in passing; there is one entry for each, not for each row.
            values = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in self.partition_by]),
                               {"ignoreNullFields": "false"})
            written = Observation()
            out = out.observe(written, F.to_json(F.collect_set(values)).alias("partitions"))
        w = out.write.mode(mode)
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        return w, written

    def _add_partitions(self, written: Observation | None) -> None:
        """Add the partitions of one write to the catalog, or look for all if they aren't known."""
        found = [json.loads(p) for p in json.loads((written.get if written else {}).get("partitions") or "[]")]
        if written is None or any(v is None for p in found for v in p.values()):
            self.spark.catalog.recoverPartitions(self.name)
        elif found:
            specs = (", ".join(f"`{c}` = '{v.replace(chr(92), chr(92) * 2).replace(chr(39), chr(92) + chr(39))}'"
                               for c, v in p.items()) for p in found)
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS " + " ".join(f"PARTITION ({s})" for s in specs))

    def register(self, written: Observation | None = None) -> None:
        """Point the catalog name at the current state; ``written`` tells which partitions are new."""
        if self.version == 0 or self.name is None:
            return
        if self._registered_at == self.location() and self.spark.catalog.tableExists(self.name):
            # Same folder: only the partitions just written can be new.
            if self.partition_by:
                self._add_partitions(written)
            self.spark.catalog.refreshTable(self.name)
            return
        if self.spark.catalog.tableExists(self.name):
            existing = self.spark.catalog.getTable(self.name)
            if existing.tableType not in ("EXTERNAL", "TEMPORARY"):
                # Dropping a managed table would delete its data; never do that here.
                raise ValueError(f"{self.name} exists as a {existing.tableType} table; not replacing it")
            # Dropping an external table removes the catalog entry only, never files.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        parts = f" PARTITIONED BY ({', '.join(self.partition_by)})" if self.partition_by else ""
        self.spark.sql(f"CREATE TABLE {self.name} ({cols}) USING parquet{parts} LOCATION '{self.location()}'")
        if self.partition_by:
            self._add_partitions(written)
        self._registered_at = self.location()

    # ------------------------------------------------------------------ changes
    def create(self) -> "LoadTable":
        """Create the empty typed table (``CREATE TABLE``)."""
        return self.replace(self.spark.createDataFrame([], self.schema))

    def replace(self, df: DataFrame) -> "LoadTable":
        """Write ``df`` as the next state in a new version folder and switch to it."""
        writer, written = self._writer(df, "errorifexists")
        writer.parquet(self.location(self.version + 1))
        self.version += 1
        self.register(written)
        return self

    def append(self, df: DataFrame) -> "LoadTable":
        """Append rows to the current state (``INSERT INTO``)."""
        if self.version == 0:
            return self.replace(df)
        self._write(df, "append")
        return self

    def overwrite_partitions(self, df: DataFrame) -> "LoadTable":
        """Replace only the partitions that ``df`` has rows for; keep all others.

        ``df`` must not read this table's current files (materialise it first).
        """
        if not self.partition_by:
            raise ValueError("overwrite_partitions needs a partitioned table")
        if self.version == 0:
            return self.replace(df)
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        return self

    def truncate(self) -> "LoadTable":
        """Empty the table, keeping its schema (``DELETE FROM t``)."""
        return self.replace(self.spark.createDataFrame([], self.schema))

    def delete_where(self, predicate) -> "LoadTable":
        """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
        return self.replace(self.read().filter(~F.coalesce(predicate, F.lit(False))))

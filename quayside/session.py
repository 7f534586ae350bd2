"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write tables or cut lineage need a folder every executor can reach. On a
cluster that is the folder named by ``spark.checkpoint.dir``; it is read from the
session and never replaced. Only when the session names none (a laptop, a test) is a
folder under the session's warehouse directory used and recorded as the checkpoint dir.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_NAME = "quayside-work"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints."""
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not spark.conf.get("spark.master", "local").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    root = os.path.join(warehouse, _FALLBACK_NAME)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job; runs never share or reuse paths."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and return a plan that reads it.

    Used by iterative jobs so a lost executor recomputes from the last checkpoint rather
    than from the start of the loop. Never a local (executor-memory) checkpoint.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Removes each step's shuffle files as soon as the step has ended: its result is a stored table then."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)

"""Running totals, maxima and last values in an order, without a task that holds a whole group.

A window over an item's whole ledger sorts all of its rows in one task, and one item may hold a
third of the table. Here the rows are range-partitioned in group and order, so a large group is
spread over many tasks. Each task computes the running values of its own part; a small table
with one row per group and part gives what the parts before it add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import cut_lineage

_PART = "_part"


class Ordered:
    """Rows laid out by ``group`` and ``order``; the columns of both must identify a row.

    Range bounds are sampled, so the layout is written once to the checkpoint folder: every later
    step, and a task that runs again after an executor is lost, sees the same parts.
    """

    def __init__(self, rows: DataFrame, group: list[str], order: list[str]):
        parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        self.group, self.order = group, order
        self.rows = cut_lineage(rows.repartitionByRange(parts, *group, *order).withColumn(_PART, F.spark_partition_id()))

    def running(self, before: bool = False, **columns: tuple[str, Column]) -> "Ordered":
        """Adds each column's running ``sum``, ``max`` or ``last`` value that isn't NULL.

        Values run up to and including the row, or with ``before`` up to the row before it.
        They are NULL as long as there is no value.
        """
        keys = [_PART, *self.group]
        here = Window.partitionBy(*keys).orderBy(*self.order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
        earlier = Window.partitionBy(*self.group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
        place = F.struct(*self.order)
        whole, carried, combined = {}, {}, {}
        for name, (kind, value) in columns.items():
            held = f"_{name}"
            if kind == "last":
                whole[held] = F.max_by(value, F.when(value.isNotNull(), place))
                carried[held] = F.last(held, ignorenulls=True).over(earlier)
                combined[name] = F.coalesce(F.last(value, ignorenulls=True).over(here), F.col(f"_before{held}"))
            elif kind == "max":
                whole[held] = F.max(value)
                carried[held] = F.max(held).over(earlier)
                combined[name] = F.greatest(F.max(value).over(here), F.col(f"_before{held}"))
            else:
                whole[held] = F.sum(value)
                carried[held] = F.sum(held).over(earlier)
                own = F.sum(value).over(here)
                combined[name] = F.coalesce(own + F.col(f"_before{held}"), own, F.col(f"_before{held}"))
        parts = self.rows.groupBy(*keys).agg(*(v.alias(k) for k, v in whole.items()))
        parts = parts.select(*keys, *(v.alias(f"_before{k}") for k, v in carried.items()))
        out = object.__new__(Ordered)
        out.group, out.order = self.group, self.order
        out.rows = self.rows.join(parts, keys).withColumns(combined).drop(*(f"_before{k}" for k in carried))
        return out

    def with_columns(self, **columns: Column) -> "Ordered":
        out = object.__new__(Ordered)
        out.group, out.order, out.rows = self.group, self.order, self.rows.withColumns(columns)
        return out

    def result(self) -> DataFrame:
        return self.rows.drop(_PART)

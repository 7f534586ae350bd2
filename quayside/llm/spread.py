"""Computing something once for each distinct value and joining it back to every row.

One value may stand on a third of all rows, and a plain join would bring all of them into one
task. Rows are therefore dealt into ``SLOTS`` slots by their id. Grouping by the value notes
in one number which slots it occurs in, and its result is repeated for these only: a rare
value still has one copy, a hot one is spread over ``SLOTS`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 64


def slot(row_id: str) -> Column:
    """The slot of a row."""
    return F.pmod(F.xxhash64(row_id), F.lit(SLOTS)).cast("int")


def slots_used() -> Column:
    """Aggregate over column ``slot``: the slots that a group's rows are in."""
    return F.expr("bit_or(shiftleft(1L, slot))")


def join_back(rows: DataFrame, distinct: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """``rows`` (with ``slot``) joined with ``distinct`` (with ``slots``, from ``slots_used``) on ``on``."""
    copies = distinct.withColumn("slot", F.explode(F.expr(
        f"filter(sequence(0, {SLOTS - 1}), s -> getbit(slots, s) = 1)"))).drop("slots")
    return rows.join(copies, [*on, "slot"], how).drop("slot")

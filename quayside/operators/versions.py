"""Versioned (history) tables: current versions and point-in-time reads.

A history table holds one row per version of an entity with ``[valid_from, valid_to)``
bounds. Both operators are single-pass: ``current_versions`` is a hash aggregate with
map-side partial aggregation (``max_by``), so an entity with many versions never lands
whole in one task before being reduced, and no sort is needed; ``versions_as_of`` is a
plain filter that Parquet can push down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import ts_ntz


def current_versions(history: DataFrame, key: str, order_col: str = "valid_from") -> DataFrame:
    """One row per ``key``: the version with the largest ``order_col``, columns unchanged.

    Rows equal in ``key`` and ``order_col`` must be copies, which makes the pick
    deterministic. Each column has an aggregate of its own, so the optimizer drops those a
    job doesn't use and the scan reads only the rest.
    """
    latest = [F.max_by(c, order_col).alias(c) for c in history.columns if c != key]
    return history.groupBy(key).agg(*latest).select(*history.columns)


def valid_at(instant: Column | str, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """Predicate ``valid_from <= t < valid_to``: at a change instant only the newer version holds."""
    t = ts_ntz(instant) if isinstance(instant, str) else instant
    return (F.col(valid_from) <= t) & (t < F.col(valid_to))


def versions_as_of(history: DataFrame, instant: str, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """The versions valid at ``instant`` (``FOR SYSTEM_TIME AS OF``)."""
    return history.filter(valid_at(instant, valid_from, valid_to))

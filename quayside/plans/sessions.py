"""User sessions: runs of events without a long pause.

A single event is a session too, so one step serves stored and streaming events alike: it
joins sessions that lie close together into longer ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.scans import Ordered
from quayside.plans.model import conform
from quayside.sources import tables

PAUSE = dt.timedelta(minutes=30)
SESSION_SCHEMA = ("user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint, "
                  "steps array<string>")
# ``firsts`` keeps each step with its first occurrence, in order, so that sessions can be joined later.
PART_SCHEMA = ("user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint, "
               "firsts array<struct<ts: timestamp_ntz, event_id: bigint, event_type: string>>")


def single_events(events: DataFrame) -> DataFrame:
    """Every event that has a user and a time as a session of its own."""
    step = F.struct("ts", "event_id", "event_type")
    return conform(events.filter("user_id is not null and ts is not null").select(
        "user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).alias("n_events"),
        F.when(F.col("event_type").isNotNull(), F.array(step)).otherwise(F.array()).alias("firsts")), PART_SCHEMA)


def join_sessions(parts: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Joins each user's sessions that are at most ``pause`` apart.

    Events of one instant are summed up first, so a user and a start identify a row. A very busy
    user's rows are spread over many tasks.
    """
    moments = _summed(parts, "session_start")
    reached = F.col("reached").isNull() | (F.col("session_start") - F.col("reached") > F.lit(pause))
    joined = Ordered(moments, ["user_id"], ["session_start"]) \
        .running(before=True, reached=("max", F.col("session_end"))) \
        .running(began=("last", F.when(reached, F.col("session_start")))).result()
    return _summed(joined, "began")


def _summed(parts: DataFrame, start: str) -> DataFrame:
    """One session for each user and value of ``start``.

    Steps are reduced to one row each before they are listed, so a list is as long as there are
    different steps, not events. A row's events count with its first step only.
    """
    key = ["user_id", "session_start"]
    steps = parts.withColumn("session_start", F.col(start)) \
        .select(*key, "session_end", "n_events", F.posexplode_outer("firsts").alias("place", "step")) \
        .groupBy(*key, "step.event_type").agg(
            F.max("session_end").alias("session_end"), F.min("step").alias("step"),
            F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("n_events"))).alias("n_events"))
    return conform(steps.groupBy(*key).agg(
        F.max("session_end").alias("session_end"), F.sum("n_events").alias("n_events"),
        F.sort_array(F.collect_list("step")).alias("firsts")), PART_SCHEMA)


def session_rows(sessions: DataFrame) -> DataFrame:
    """Joined sessions with the steps taken, in the order of their first occurrence."""
    return conform(sessions.withColumn("steps", F.col("firsts.event_type")), SESSION_SCHEMA)


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's sessions, ended by more than 30 idle minutes, with the steps taken."""
    events = tables.read_table(spark, folder, "events").distinct()
    return session_rows(join_sessions(single_events(events)))

"""Partitioned load targets in the catalog."""

import datetime as dt

import pytest
from quayside.sources.store import LoadTable

SCHEMA = "id bigint, day date, place string"
DAY = dt.date(2020, 1, 1)


def rows(spark, *days, place="a"):
    return spark.createDataFrame([(i, d, place) for i, d in enumerate(days)], SCHEMA)


def partitions(spark, name: str) -> set[str]:
    return {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def test_catalog_knows_the_partitions_of_every_write(spark, scratch_dir):
    t = LoadTable(spark, "days_seen", f"{scratch_dir}/t", SCHEMA, partition_by=["day"], cluster_by=["day", "id"])
    t.append(rows(spark, DAY, DAY))
    t.append(rows(spark, dt.date(2020, 1, 2), DAY))
    t.append(rows(spark))
    t.append(rows(spark).filter("id > 5"))
    assert partitions(spark, "days_seen") == {"day=2020-01-01", "day=2020-01-02"}
    t.overwrite_partitions(rows(spark, dt.date(2020, 1, 2), dt.date(2020, 1, 3), dt.date(2020, 1, 3)))
    assert partitions(spark, "days_seen") == {f"day=2020-01-0{i}" for i in (1, 2, 3)}
    assert spark.table("days_seen").count() == t.read().count() == 6
    t.append(rows(spark, None))
    assert spark.table("days_seen").filter("day is null").count() == 1
    t.replace(rows(spark, dt.date(2020, 1, 9)))
    assert partitions(spark, "days_seen") == {"day=2020-01-09"}


def test_partition_values_may_hold_any_characters(spark, scratch_dir):
    t = LoadTable(spark, "places_seen", f"{scratch_dir}/t", SCHEMA, partition_by=["place", "day"])
    for place in ("it's", "a/b=c", "back\\slash", 'say "x"', "100 %"):
        t.append(rows(spark, DAY, place=place))
    found = {r.place for r in spark.table("places_seen").collect()}
    assert found == {"it's", "a/b=c", "back\\slash", 'say "x"', "100 %"}

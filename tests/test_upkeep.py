"""Stored tables that later runs bring up to date."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quayside.plans import sql_text, upkeep
from quayside.sources.store import LoadTable
from tests.compare import assert_same, spark_rows
from tests.helpers import landed, movie, movie_file, write_table

JOBS = [("customer_dimension_over_runs", upkeep.customer_dimension_over_runs),
        ("movie_catalog_over_runs", upkeep.movie_catalog_over_runs)]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_result_equals_its_sql(spark, request, name, job, folder):
    folder = request.getfixturevalue(folder)
    assert_same(job(spark, folder), folder, sql_text(name))


def version(customer_id: int, name: str, start: int, end: int, **more) -> dict:
    day = dt.datetime
    return {"customer_id": customer_id, "customer_name": name, "bill_to_customer_id": 1, "customer_category": "Shop",
            "primary_contact_person_id": 1, "primary_contact_name": "P", "primary_contact_phone": "1",
            "phone_number": "1", "delivery_city_id": 1, "delivery_address_line1": "A",
            "account_opened_date": dt.date(2012, 1, 1), "valid_from": day(start, 6, 1), "valid_to": day(end, 6, 1), **more}


def test_customers_that_change_leave_and_return(spark, scratch_dir):
    write_table(spark, scratch_dir, "buyer_versions", [
        version(1, "Old", 2012, 2013), version(1, "New", 2013, 9999, delivery_postal_code="7"),
        version(2, "Away", 2012, 2013), version(2, "Away", 2015, 9999),
        version(3, "Same", 2012, 2014), version(3, "Same", 2014, 9999)])
    assert_same(upkeep.customer_dimension_over_runs(spark, scratch_dir), scratch_dir,
                sql_text("customer_dimension_over_runs"))
    rows = sorted(upkeep.customer_dimension_over_runs(spark, scratch_dir).collect(), key=lambda r: r.customer_key)
    assert [(r.customer_id, r.valid_from.year, r.valid_to.year, r.changed_columns) for r in rows] == [
        (1, 2013, 2014, None), (2, 2013, 2014, None), (3, 2013, 9999, None),
        (1, 2014, 9999, ["customer_name", "delivery_postal_code"]), (2, 2016, 9999, None)]


def test_repeating_the_latest_run_changes_nothing(spark, odd, scratch_dir):
    root = os.path.join(scratch_dir, "customers")
    for at in ("2013-01-01", "2015-01-01"):
        upkeep.update_customer_dimension(spark, odd, root, at)
    before = spark_rows(LoadTable(spark, None, root, upkeep.CUSTOMER_DIMENSION_SCHEMA).read())
    upkeep.update_customer_dimension(spark, odd, root, "2015-01-01")
    assert spark_rows(LoadTable(spark, None, root, upkeep.CUSTOMER_DIMENSION_SCHEMA).read()) == before


def test_catalog_keeps_genres_of_all_records_in_any_order_of_runs(spark, scratch_dir):
    g = [{"id": i, "name": "g"} for i in range(4)]
    files = [
        (2013, [movie(1, 90, [g[2]], "first"), movie(2, None, [g[1]]), movie(3, None), movie(5, 80, [])]),
        (2014, [movie(1, None, [g[0]], "no runtime"), movie(2, -70, [g[3], g[3]], "two", 5.0)]),
        (2016, [movie(1, 95, None, "last", None), movie(1, 96, None, "last of all", None)]),
    ]
    rows = [{**landed(i, "movie_json", f"{y}.json", movie_file(r)), "landed_at": dt.datetime(y, 5, 1)}
            for i, (y, r) in enumerate(files)]
    write_table(spark, scratch_dir, "landed_files", rows + [landed(9, "movie_json", "cut.json", '{"movie": [')])
    got = {r.Id: r for r in upkeep.movie_catalog_over_runs(spark, scratch_dir).collect()}
    assert {i: (r.Title, r.RunTime, r.Budget, r.genres_id) for i, r in got.items()} == {
        1: ("last of all", 96, None, [0, 2]), 2: ("two", 70, 1000000.0, [1, 3]), 5: ("T", 80, 5.0e6, None)}
    assert_same(upkeep.movie_catalog_over_runs(spark, scratch_dir), scratch_dir, sql_text("movie_catalog_over_runs"))
    for runs in ([(None, None)], upkeep.CATALOG_RUNS[::-1] + [(2014, 2014)]):
        assert spark_rows(upkeep.movie_catalog_over_runs(spark, scratch_dir, runs)) == spark_rows(
            upkeep.movie_catalog_over_runs(spark, scratch_dir))

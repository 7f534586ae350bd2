"""Targets opened again by another object, large and malformed files, and column pruning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.functions import json as jf
from quayside.plans import reports, warehouse, wrangling
from quayside.plans.refinement import movie_records
from quayside.sources.store import LoadRejected, LoadTable


def test_reopened_target_refuses_a_loaded_day_and_keeps_its_rows(spark, sf001, scratch_dir):
    open_again = lambda: LoadTable(spark, "reopened_totals", f"{scratch_dir}/totals", warehouse.ORDER_TOTALS_SCHEMA)
    first, second = dt.date(2013, 1, 10), dt.date(2013, 1, 11)
    totals = warehouse.order_totals(spark, sf001, first, second).cache()
    warehouse.daily_order_load(open_again(), totals, first)
    warehouse.daily_order_load(open_again(), totals, second)
    assert open_again().read().count() == totals.count()
    with pytest.raises(LoadRejected):
        warehouse.daily_order_load(open_again(), totals, first)
    open_again().delete_where(F.col("order_date") == F.lit(first))
    assert open_again().read().count() == totals.filter(F.col("order_date") == F.lit(second)).count()


def test_document_accepts_exactly_one_object(spark):
    texts = ['{"movie": [{"Id": 1}]}', ' {"movie": []}\n', '{"movie": [{"Id": 1}', '{"movie": []} x', '{"movie": []}, {}',
             '[{"movie": []}]', "", "5", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, content string")
    found = rows.select("k", jf.document("content", "movie array<string>")["movie"].alias("m")).collect()
    assert [r.k for r in found if r.m is not None] == [0, 1]


def test_a_very_large_movie_file_is_read(spark):
    # Made-up content of about 135 MiB in one valid document.
    record = F.concat(F.lit('{"Id": 7, "Overview": "'), F.repeat(F.lit("x"), (1 << 20) + F.col("id").cast("int")), F.lit('"}'))
    content = F.concat(F.lit('{"movie": ['), F.array_join(F.array_repeat(record, 135), ","), F.lit("]}"))
    landed = spark.range(1).select(F.col("id").alias("file_id"), F.lit("movie_json").alias("feed"), F.lit("f").alias("file_name"),
                                   F.current_timestamp().alias("landed_at"), content.alias("content"))
    assert movie_records(landed).agg(F.count("col.Id")).first()[0] == 135


def test_contact_lines_of_white_space_are_data(spark):
    content = "FirstName\tLastName\tEmail\tPhone\tAddress\n\t\t\t\t\n\n   \na\tb\tc\td\te"
    files = spark.createDataFrame([(1, "contact_tsv", "f", dt.datetime(2020, 1, 1), content)],
                                  "file_id long, feed string, file_name string, landed_at timestamp, content string")
    assert wrangling.contact_lines(files).count() == 3
    assert not wrangling.validate_landed_files(files).first().is_valid


def test_lines_meet_the_days_orders_before_any_shuffle(spark, sf001):
    plan = reports.order_details(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan[:plan.index("picked_quantity")].splitlines() if "picked_quantity" in plan else plan.splitlines()
    semi = next(k for k, line in enumerate(lines) if "LeftSemi" in line)
    assert any("RepartitionByExpression" in line for line in lines[:semi])


def test_current_versions_read_only_used_columns(spark, sf001):
    plan = reports.shared_phone(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "delivery_address_line1" not in plan and "phone_number" in plan

"""Streaming jobs: several micro-batches, late repeats, and restarts from the checkpoint."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.plans import reports, warehouse
from quayside.session import new_run_dir
from quayside.sources import tables
from quayside.sources.store import LoadTable
from quayside.streaming import jobs
from tests.compare import spark_rows
from tests.helpers import schema_of


def _split_source(spark, folder: str, name: str, key: str, out: str, parts: int = 3) -> str:
    """Copy a table into ``out/<name>.parquet`` as several files, each a later arrival.

    The last part repeats some rows of the first, so repeats arrive late.
    """
    df = tables.read_table(spark, folder, name)
    target = os.path.join(out, f"{name}.parquet")
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(parts))
    for i in range(parts):
        df.filter(bucket == i).coalesce(1).write.mode("append").parquet(target)
    df.filter(bucket == 0).limit(25).coalesce(1).write.mode("append").parquet(target)
    return out


def test_daily_totals_over_batches_equal_batch_job(spark, sf001, scratch_dir):
    src = _split_source(spark, sf001, "order_lines", "order_line_id", scratch_dir)
    root = new_run_dir(spark, "t")
    target = LoadTable(spark, "totals_t", f"{root}/totals", jobs.DAILY_TOTALS_SCHEMA)
    q = jobs.daily_totals_job(jobs.stream_table(spark, src, "order_lines", max_files_per_trigger=1),
                              tables.orders(spark, sf001), target, f"{root}/ck")
    q.awaitTermination()
    got = {r.order_date: (r.n_lines, r.gross_x100) for r in target.read().collect()}
    lines = tables.order_lines(spark, sf001).join(tables.orders(spark, sf001), "order_id")
    want = lines.groupBy("order_date").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum(F.col("quantity") * F.col("unit_price") * (100 + F.col("tax_rate"))).alias("g"))
    assert got == {r.order_date: (r.n, r.g if r.g is not None else 0) for r in want.collect()}


def test_alerts_are_emitted_once_across_restarts(spark, sf001, scratch_dir):
    src = _split_source(spark, sf001, "invoices", "invoice_id", scratch_dir)
    root = new_run_dir(spark, "t")
    stream = jobs.stream_table(spark, src, "invoices", max_files_per_trigger=2)
    jobs.failed_delivery_alerts_job(stream, f"{root}/alerts", f"{root}/ck").awaitTermination()
    first = spark.read.parquet(f"{root}/alerts").count()
    # A restart over the same checkpoint with no new files emits nothing.
    jobs.failed_delivery_alerts_job(jobs.stream_table(spark, src, "invoices"), f"{root}/alerts",
                                    f"{root}/ck").awaitTermination()
    alerts = spark.read.parquet(f"{root}/alerts")
    assert alerts.count() == first
    assert spark_rows(alerts) == spark_rows(reports.failed_deliveries(spark, sf001))


def test_stream_upsert_equals_batch_upsert(spark, sf001, scratch_dir):
    src = _split_source(spark, sf001, "order_lines", "order_line_id", scratch_dir)
    root = new_run_dir(spark, "t")
    target = warehouse.line_target(spark, root)
    jobs.line_upsert_job(jobs.stream_table(spark, src, "order_lines", max_files_per_trigger=1), target,
                         f"{root}/ck").awaitTermination()
    got = spark_rows(target.read().drop("id_bucket"))
    assert got == spark_rows(warehouse.order_lines_upsert(spark, sf001))


def test_balances_ignore_repeated_transactions(spark, sf001, scratch_dir):
    src = _split_source(spark, sf001, "stock_moves", "stock_item_transaction_id", scratch_dir)
    root = new_run_dir(spark, "t")
    target = LoadTable(spark, "balance_t", f"{root}/b", jobs.BALANCE_SCHEMA)
    jobs.stock_balance_job(jobs.stream_table(spark, src, "stock_moves", max_files_per_trigger=1), target,
                           f"{root}/ck").awaitTermination()
    moves = tables.stock_moves(spark, sf001)
    want = moves.groupBy("stock_item_id").agg(F.sum("quantity").alias("b"), F.count(F.lit(1)).alias("n"),
                                              F.max("transaction_occurred_when").alias("t"))
    assert spark_rows(target.read()) == spark_rows(want)


def _half(spark, folder: str, name: str, key: str, out: str, half: int) -> None:
    tables.read_table(spark, folder, name).filter(F.pmod(F.xxhash64(key), F.lit(2)) == half).coalesce(1) \
        .write.mode("append").parquet(os.path.join(out, f"{name}.parquet"))


@pytest.mark.parametrize("kind", ["totals", "balance", "upsert"])
def test_keyed_streams_go_on_after_a_restart(spark, sf001, scratch_dir, kind):
    """A second run with new objects and new files continues the target of the first."""
    name, key = ("stock_moves", "stock_item_transaction_id") if kind == "balance" else ("order_lines", "order_line_id")
    root = new_run_dir(spark, "restart")
    for half in (0, 1):
        _half(spark, sf001, name, key, scratch_dir, half)
        rows = jobs.stream_table(spark, scratch_dir, name)
        if kind == "totals":
            target = LoadTable(spark, None, f"{root}/t", jobs.DAILY_TOTALS_SCHEMA)
            query = jobs.daily_totals_job(rows, tables.orders(spark, sf001), target, f"{root}/ck")
        elif kind == "balance":
            target = LoadTable(spark, None, f"{root}/t", jobs.BALANCE_SCHEMA)
            query = jobs.stock_balance_job(rows, target, f"{root}/ck")
        else:
            target = warehouse.line_target(spark, root)
            query = jobs.line_upsert_job(rows, target, f"{root}/ck")
        query.awaitTermination()
    found = target.read()
    if kind == "upsert":
        assert spark_rows(found.drop("id_bucket")) == spark_rows(warehouse.order_lines_upsert(spark, sf001))
    elif kind == "balance":
        moves = tables.stock_moves(spark, sf001)
        assert found.agg(F.sum("n_moves")).first()[0] == moves.count()
        assert found.count() == moves.select("stock_item_id").distinct().count()
    else:
        dated = tables.order_lines(spark, sf001).join(tables.orders(spark, sf001), "order_id")
        assert {r.order_date: r.n_lines for r in found.collect()} == {
            r.order_date: r["count"] for r in dated.groupBy("order_date").count().collect()}


def test_hourly_counts_drop_rows_behind_the_watermark(spark, scratch_dir):
    """The row of 10:30 arrives two batches after 15:00 was seen, when its window is closed."""
    files = [[(1, 10, 5), (2, 10, 20), (3, 15, 0)], [(5, 14, 10)], [(4, 10, 30)], [(6, 23, 0)]]
    for rows in files:
        moves = [{"stock_item_transaction_id": i, "stock_item_id": 1, "quantity": Decimal(1),
                  "transaction_occurred_when": dt.datetime(2013, 1, 1, hour, minute)} for i, hour, minute in rows]
        schema = schema_of(spark, "stock_moves")
        spark.createDataFrame([tuple(m.get(f.name) for f in schema) for m in moves], schema).coalesce(1) \
            .write.mode("append").parquet(f"{scratch_dir}/stock_moves.parquet")
    stream = jobs.stream_table(spark, scratch_dir, "stock_moves", max_files_per_trigger=1)
    jobs.hourly_moves_job(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    counts = {r.hour_start.hour: r.n_moves for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert counts == {10: 2, 14: 1, 15: 1}


def test_merging_a_batch_again_changes_nothing(spark, sf001):
    target = warehouse.line_target(spark, new_run_dir(spark, "t"))
    lines = tables.read_table(spark, sf001, "order_lines")
    once = spark_rows(warehouse.upsert_latest(target, lines).read())
    assert spark_rows(warehouse.upsert_latest(target, lines.filter("order_line_id % 2 = 0")).read()) == once

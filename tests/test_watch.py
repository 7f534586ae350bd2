"""Streams without a watermark: any order of arrival, restarts and reports between micro-batches."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.plans import estimates, sessions
from quayside.session import new_run_dir
from quayside.sources import tables
from quayside.sources.store import LoadTable
from quayside.streaming import watch
from quayside.streaming.jobs import stream_table
from quayside.streaming.state import KeyedState
from tests.compare import spark_rows
from tests.helpers import order, write_table

DAY = dt.date(2015, 3, 1)


def arrive(spark, folder, name, rows):
    """Adds a file with ``rows`` to a table of ``folder``."""
    fresh = new_run_dir(spark, "arrival")
    write_table(spark, fresh, name, rows)
    spark.read.parquet(f"{fresh}/{name}.parquet").write.mode("append").parquet(f"{folder}/{name}.parquet")


def invoice(key, order_id, day, credit=False):
    return {"invoice_id": key, "order_id": order_id, "invoice_date": day, "is_credit_note": credit, "customer_id": 1}


def test_uninvoiced_orders_are_reported_and_withdrawn(spark, scratch_dir):
    state = watch.invoiced_state(spark, f"{scratch_dir}/state")

    def run():
        watch.invoiced_orders_job(stream_table(spark, scratch_dir, "customer_orders"), stream_table(spark, scratch_dir, "invoices"),
                                  state, f"{scratch_dir}/ck").awaitTermination()
        return {r.order_id: r.first_invoice_date for r in watch.uninvoiced_orders(state).collect()}

    later = [DAY + dt.timedelta(days=k) for k in range(20)]
    arrive(spark, scratch_dir, "customer_orders", [order(1, DAY), order(2, DAY), order(2, DAY)])
    arrive(spark, scratch_dir, "invoices", [invoice(1, None, later[7]), invoice(2, 1, later[3], credit=True)])
    assert run() == {}
    arrive(spark, scratch_dir, "invoices", [invoice(3, 9, later[8])])
    assert run() == {1: None, 2: None}
    arrive(spark, scratch_dir, "invoices", [invoice(4, 1, later[7]), invoice(5, 2, later[9])])
    assert run() == {2: later[9]}
    assert run() == {2: later[9]}


def move(key, hour, quantity, item=1):
    return {"stock_item_transaction_id": key, "stock_item_id": item, "transaction_type_id": 10, "quantity": Decimal(quantity),
            "transaction_occurred_when": dt.datetime(2015, 1, 1) + dt.timedelta(hours=hour)}


def test_stock_out_alerts_come_in_time_and_are_corrected(spark, scratch_dir):
    def run():
        stock = watch.StockWatch(spark, scratch_dir)
        watch.stock_watch_job(stream_table(spark, scratch_dir, "stock_moves"), stock, f"{scratch_dir}/ck").awaitTermination()
        start = dt.datetime(2015, 1, 1)
        hours = lambda t: t and (t - start).total_seconds() / 3600
        return sorted((r.stock_item_id, hours(r.out_since), hours(r.back_when), int(r.lowest_balance)) for r in stock.alerts().collect())

    arrive(spark, scratch_dir, "stock_moves", [move(1, 0, 5), move(2, 10, -5), move(3, 20, 1, item=2)])
    assert run() == []
    # Another item's row moves the clock on.
    arrive(spark, scratch_dir, "stock_moves", [move(4, 34, 1, item=2), move(2, 10, -5)])
    assert run() == [(1, 10.0, None, 0)]
    # A receipt that arrives late splits the period; repeated rows change nothing.
    arrive(spark, scratch_dir, "stock_moves", [move(5, 12, 2), move(6, 13, -3), move(1, 0, 5), move(7, 40, 9)])
    assert run() == [(1, 13.0, 40.0, -1)]


def test_sessions_are_summed_in_one_pass(spark):
    at = [dt.datetime(2024, 1, 1, 9, m) for m in (0, 10, 59)]
    rows = [(1, at[0], at[1], 4, [(at[0], 2, "view"), (at[1], 3, "buy")]), (1, at[0], at[0], 1, [(at[0], 1, "buy")]),
            (1, at[0], at[0], 2, []), (1, at[2], at[2], 1, []), (2, at[0], at[0], 1, None)]
    summed = sessions._summed(spark.createDataFrame(rows, sessions.PART_SCHEMA), "session_start")
    assert sorted((r.user_id, r.session_start, r.session_end, r.n_events, [tuple(f) for f in r.firsts]) for r in summed.collect()) == [
        (1, at[0], at[1], 7, [(at[0], 1, "buy"), (at[0], 2, "view")]), (1, at[2], at[2], 1, []), (2, at[0], at[0], 1, [])]
    assert "Join" not in summed._jdf.queryExecution().optimizedPlan().toString()


def test_sessions_join_when_a_late_event_closes_the_gap(spark, scratch_dir):
    start = dt.datetime(2015, 1, 1, 23, 50)

    def event(key, minute, kind):
        return {"event_id": key, "user_id": 1, "ts": start + dt.timedelta(minutes=minute), "event_type": kind}

    state = watch.session_state(spark, f"{scratch_dir}/state")

    def run():
        watch.sessions_job(stream_table(spark, scratch_dir, "events"), state, f"{scratch_dir}/ck").awaitTermination()
        found = sessions.session_rows(state.read()).collect()
        return sorted(((r.session_start - start).seconds // 60, (r.session_end - start).seconds // 60, r.n_events, r.steps) for r in found)

    arrive(spark, scratch_dir, "events", [event(1, 0, "view"), event(2, 31, "cart"), event(3, 61, None), event(3, 61, None)])
    assert run() == [(0, 0, 1, ["view"]), (31, 61, 2, ["cart"])]
    arrive(spark, scratch_dir, "events", [event(4, 30, "buy"), event(5, 0, "view"), {"event_id": 6, "ts": start}])
    assert run() == [(0, 61, 5, ["view", "buy", "cart"])]


def test_streamed_sessions_equal_stored_ones(spark, odd, scratch_dir):
    events = tables.read_table(spark, odd, "events")
    for part in (2, 0, 1, 0):
        events.filter(F.pmod(F.xxhash64("event_id", "ts"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(
            os.path.join(scratch_dir, "events.parquet"))
    state = watch.session_state(spark, f"{scratch_dir}/state")
    watch.sessions_job(stream_table(spark, scratch_dir, "events", max_files_per_trigger=1), state, f"{scratch_dir}/ck").awaitTermination()
    assert spark_rows(sessions.session_rows(state.read())) == spark_rows(sessions.user_sessions(spark, odd))


def test_a_batch_that_runs_again_changes_nothing_and_only_touched_buckets_are_written(spark, scratch_dir):
    state = KeyedState(spark, scratch_dir, "k long, n long", "k", buckets=8, compact_every=4)
    add = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    rows = lambda keys: spark.createDataFrame([(k, 1) for k in keys], "k long, n long")
    assert len(state.update(rows(range(40)), 0, add)) == 8
    assert len(state.update(rows([3]), 1, add)) == 1
    state.update(rows([3]), 1, add)
    assert {r.k: r.n for r in state.read().collect()} == {k: 1 + (k == 3) for k in range(40)}
    assert state.update(rows([]), 2, add) == []
    assert len(state.update(rows([4]), 3, add)) == 8
    assert state.read().agg(F.sum("n")).first()[0] == 42


def test_customers_of_ranges_are_close_to_the_exact_number(spark, sf001, scratch_dir):
    got = {(r.day, r.days): r.n_customers for r in estimates.active_customers_any_range(spark, sf001).collect()}
    orders = tables.read_table(spark, sf001, "customer_orders").select("order_date", "customer_id").distinct().collect()
    by_day = {}
    for r in orders:
        by_day.setdefault(r.order_date, set()).add(r.customer_id)
    assert set(got) == {(day, n) for day in by_day for n in (7, 30, 365)}
    off = []
    for (day, n), found in got.items():
        exact = len(set().union(*(by_day.get(day - dt.timedelta(days=k), ()) for k in range(n))))
        off.append(0 if abs(found - exact) <= 1 else abs(found - exact) / exact)
    assert max(off) <= 0.15 and sum(x <= 0.05 for x in off) >= 0.95 * len(off)


def test_a_summary_stays_as_it_is_when_another_day_arrives(spark, scratch_dir):
    summaries = LoadTable(spark, None, scratch_dir, estimates.DAY_SUMMARY_SCHEMA)
    orders = lambda rows: spark.createDataFrame(rows, "order_date date, customer_id long")
    estimates.summarise_days(orders([(DAY, 1), (DAY, 2)]), summaries)
    before = bytes(summaries.read().first().customers)
    estimates.summarise_days(orders([(DAY + dt.timedelta(days=3), 2), (DAY, 3)]), summaries)
    assert before in [bytes(r.customers) for r in summaries.read().filter(F.col("order_date") == F.lit(DAY)).collect()]
    found = estimates.customers_in_ranges(summaries.read(), [1, 3, 4]).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(1, 1), (1, 3), (3, 1), (3, 3), (4, 3), (4, 3)]

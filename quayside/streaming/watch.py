"""Streams whose rows arrive in any order, however late, and whose reports stay right.

A watermark would drop late rows. These jobs keep what they need of every key in a
``KeyedState`` instead, so a late row corrects its key alone. Reports are read from that state at
any time, also between micro-batches, with the newest time seen in the stream as the present.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.model import conform
from quayside.plans.sessions import PART_SCHEMA, SESSION_SCHEMA, join_sessions, session_rows, single_events
from quayside.plans.stock import STOCK_OUT_SCHEMA, lasting, stock_outs
from quayside.session import new_run_dir
from quayside.streaming.jobs import stream_table
from quayside.streaming.state import KeyedState


def _start(stream: DataFrame, checkpoint: str, update, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --------------------------------------------------------------------------- orders without an invoice

# ``latest`` is the newest date of any invoice in the row's group; rows without an order only carry that.
INVOICED_SCHEMA = "order_id bigint, customer_id bigint, order_date date, first_invoice_date date, latest date"
UNINVOICED_SCHEMA = "order_id bigint, customer_id bigint, order_date date, first_invoice_date date"


def invoiced_state(spark: SparkSession, root: str) -> KeyedState:
    return KeyedState(spark, root, INVOICED_SCHEMA, "order_id")


def invoiced_orders_job(orders: DataFrame, invoices: DataFrame, state: KeyedState, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keeps each order's earliest invoice date while both streams arrive.

    Only minima and maxima are kept, so repeated rows change nothing and need no memory.
    """
    rows = orders.select("order_id", "customer_id", "order_date").unionByName(
        invoices.filter(~F.col("is_credit_note")).select(
            "order_id", F.col("invoice_date").alias("first_invoice_date"), F.col("invoice_date").alias("latest")),
        allowMissingColumns=True)

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(
            F.max("customer_id").alias("customer_id"), F.max("order_date").alias("order_date"),
            F.min("first_invoice_date").alias("first_invoice_date"), F.max("latest").alias("latest"))

    def update(batch: DataFrame, batch_id: int) -> None:
        # Invoices without an order are one hot key, so a batch is reduced before it is dealt out.
        state.update(merged(batch), batch_id, merged)

    return _start(rows, checkpoint, update, available_now)


def uninvoiced_orders(state: KeyedState, days: int = 7) -> DataFrame:
    """Orders whose deadline, ``days`` after the order date, has passed without an invoice.

    It has passed once an invoice of any order is dated later. An invoice in time that still
    arrives takes the order off the report.
    """
    rows = state.read()
    present = rows.agg(F.max("latest")).first()[0]
    deadline = F.date_add("order_date", days)
    late = F.col("first_invoice_date").isNull() | (F.col("first_invoice_date") > deadline)
    return conform(rows.filter("order_id is not null").filter(late & (deadline < F.lit(present).cast("date"))), UNINVOICED_SCHEMA)


def uninvoiced_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Orders without an invoice a week after the order date, from the order and invoice streams."""
    root = new_run_dir(spark, "uninvoiced_orders_stream")
    state = invoiced_state(spark, f"{root}/state")
    invoiced_orders_job(stream_table(spark, folder, "customer_orders"), stream_table(spark, folder, "invoices"), state,
                        f"{root}/_checkpoint").awaitTermination()
    return uninvoiced_orders(state)


# --------------------------------------------------------------------------- items out of stock

INSTANT_SCHEMA = "stock_item_id bigint, at timestamp_ntz, quantity decimal(28,3)"
# ``out_since`` is NULL in the one row of each item that carries the time of its newest ledger row.
PERIOD_SCHEMA = f"{STOCK_OUT_SCHEMA}, latest timestamp_ntz"


class StockWatch:
    """Each item's ledger by instant, and the periods without stock that follow from it."""

    def __init__(self, spark: SparkSession, root: str):
        self.instants = KeyedState(spark, f"{root}/instants", INSTANT_SCHEMA, "stock_item_id")
        self.periods = KeyedState(spark, f"{root}/periods", PERIOD_SCHEMA, "stock_item_id")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Adds a batch of new ledger rows and works out the periods of its items again."""
        def summed(rows: DataFrame) -> DataFrame:
            return rows.groupBy("stock_item_id", "at").agg(F.sum("quantity").alias("quantity"))

        touched = self.instants.update(summed(batch.withColumnRenamed("transaction_occurred_when", "at")), batch_id, summed)
        if touched:
            known = self.instants.read(touched, before=batch_id + 1)
            latest = known.groupBy("stock_item_id").agg(F.max("at").alias("latest"))
            self.periods.replace(stock_outs(known).unionByName(latest, allowMissingColumns=True), batch_id)

    def alerts(self, at_least: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
        """Periods without stock that lasted ``at_least`` so long by the newest time in the stream."""
        periods = self.periods.read()
        now = periods.agg(F.max("latest")).first()[0]
        return conform(lasting(periods.filter(F.col("out_since").isNotNull()), F.lit(now).cast("timestamp_ntz"), at_least),
                       STOCK_OUT_SCHEMA)


def stock_watch_job(moves: DataFrame, watch: StockWatch, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the watch current while ledger rows arrive; repeated rows are dropped by id."""
    rows = moves.dropDuplicates(["stock_item_transaction_id"]).select("stock_item_id", "transaction_occurred_when", "quantity")
    return _start(rows, checkpoint, watch.update, available_now)


def stock_out_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Items out of stock for a day or longer, from the ledger stream."""
    root = new_run_dir(spark, "stock_out_alerts_stream")
    watch = StockWatch(spark, root)
    stock_watch_job(stream_table(spark, folder, "stock_moves"), watch, f"{root}/_checkpoint").awaitTermination()
    return watch.alerts()


# --------------------------------------------------------------------------- sessions

def session_state(spark: SparkSession, root: str) -> KeyedState:
    return KeyedState(spark, root, PART_SCHEMA, "user_id")


def sessions_job(events: DataFrame, state: KeyedState, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps each user's sessions while events arrive; a late event may join two sessions."""
    return _start(single_events(events.dropDuplicates()), checkpoint,
                  lambda batch, batch_id: state.update(batch, batch_id, join_sessions) and None, available_now)


def user_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The sessions of ``plans.sessions.user_sessions``, from the event stream."""
    root = new_run_dir(spark, "user_sessions_stream")
    state = session_state(spark, f"{root}/state")
    sessions_job(stream_table(spark, folder, "events"), state, f"{root}/_checkpoint").awaitTermination()
    return conform(session_rows(state.read()), SESSION_SCHEMA)

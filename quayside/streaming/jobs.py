"""Structured Streaming versions of the incremental jobs.

Each job reads a trade table as a file stream, keeps its state in the streaming
checkpoint, and writes through an exactly-once path:

* append-only outputs use the Parquet file sink (its commit log makes restarts emit
  nothing twice);
* keyed tables (totals, balances, the line target) are upserted per micro-batch inside
  ``foreachBatch``; the upserts are idempotent, so a micro-batch replayed after a crash
  changes nothing the second time.

De-duplication by id keeps one state entry per id seen (no watermark), so repeats are
dropped however late they arrive; at large scale run these with the RocksDB state store.
The ``*_job`` functions start a query; the table functions run it with
``trigger(availableNow=True)`` over everything present and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions import json as jf
from quayside.functions.money import gross_x100, round_x100
from quayside.plans.model import conform
from quayside.plans.warehouse import ORDER_LINE_SCHEMA, line_target, upsert_latest
from quayside.session import new_run_dir
from quayside.sources import tables
from quayside.sources.store import LoadTable


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A trade table read as a file stream (new files under its path become new rows).

    The path is given as a one-name glob so both a single Parquet file and a folder of
    part files can be streamed.
    """
    path = f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _upsert_by_key(target: LoadTable, updates: DataFrame, key: list[str]) -> None:
    """Replace the rows of ``updates``' keys in ``target`` (copy-on-write, idempotent).

    The micro-batch is read twice, so it is kept meanwhile: its state must not advance twice.
    """
    updates = updates.persist()
    kept = target.read().join(updates.select(*key), key, "left_anti")
    target.replace(kept.unionByName(updates.select(*[f.name for f in target.schema.fields])))
    updates.unpersist()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


# --------------------------------------------------------------------------- daily totals

DAILY_TOTALS_SCHEMA = "order_date date, n_lines bigint, gross_x100 decimal(38,5)"


def daily_totals_job(lines: DataFrame, orders: DataFrame, target: LoadTable, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Maintain line count and gross per order date as order lines stream in.

    Repeated lines are dropped by id (state kept for every id, so late repeats are
    caught); lines join the static de-duplicated orders for their date; the running
    aggregate's changed dates are upserted into ``target`` every micro-batch.
    """
    dedup = lines.dropDuplicates(["order_line_id"])
    dated = dedup.join(orders.select("order_id", "order_date"), "order_id")
    agg = dated.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(gross_x100("quantity", "unit_price", "tax_rate")), F.lit(0)).cast("decimal(38,5)")
        .alias("gross_x100"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _upsert_by_key(target, batch, ["order_date"])

    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return (w.trigger(availableNow=True) if available_now else w).start()


def order_lines_stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Gross value and distinct lines per order date, maintained from the line stream."""
    root = new_run_dir(spark, "order_lines_stream_daily_totals")
    target = LoadTable(spark, "order_daily_totals", f"{root}/totals", DAILY_TOTALS_SCHEMA)
    _run(daily_totals_job(stream_table(spark, folder, "order_lines"), tables.orders(spark, folder), target,
                          f"{root}/_checkpoint"))
    out = target.read().withColumn("gross", round_x100(F.col("gross_x100")))
    return conform(out, "order_date date, n_lines bigint, gross decimal(38,2)")


# --------------------------------------------------------------------------- stock balance

BALANCE_SCHEMA = "stock_item_id bigint, balance decimal(28,3), n_moves bigint, last_move_when timestamp_ntz"


def stock_balance_job(moves: DataFrame, target: LoadTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each item's balance, movement count and last movement time current."""
    dedup = moves.dropDuplicates(["stock_item_transaction_id"])
    agg = dedup.groupBy("stock_item_id").agg(
        F.sum("quantity").cast("decimal(28,3)").alias("balance"), F.count(F.lit(1)).alias("n_moves"),
        F.max("transaction_occurred_when").alias("last_move_when"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _upsert_by_key(target, batch, ["stock_item_id"])

    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return (w.trigger(availableNow=True) if available_now else w).start()


def stock_moves_stream_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Running stock balance per item, maintained from the ledger stream."""
    root = new_run_dir(spark, "stock_moves_stream_balance")
    target = LoadTable(spark, "stock_balance", f"{root}/balance", BALANCE_SCHEMA)
    _run(stock_balance_job(stream_table(spark, folder, "stock_moves"), target, f"{root}/_checkpoint"))
    return conform(target.read(), BALANCE_SCHEMA)


# --------------------------------------------------------------------------- delivery alerts

ALERT_SCHEMA = "invoice_id bigint, order_id bigint, comment string"


def failed_delivery_alerts_job(invoices: DataFrame, out_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Append one alert per invoice whose second delivery event has a name but no status.

    Invoices are de-duplicated by id in state, so a re-sent invoice never alerts twice;
    the Parquet sink's commit log makes a restart from the checkpoint emit nothing twice.
    """
    dedup = invoices.dropDuplicates(["invoice_id"])
    v = jf.parse("returned_delivery_data")
    alerts = dedup.select("invoice_id", "order_id", v.alias("v")).select(
        "invoice_id", "order_id",
        jf.variant_scalar(F.col("v"), "$.Events[1].Event").alias("event"),
        jf.variant_scalar(F.col("v"), "$.Events[1].Status").alias("status"),
        jf.variant_scalar(F.col("v"), "$.Events[1].Comment").alias("comment")) \
        .filter(F.col("event").isNotNull() & F.col("status").isNull()).select("invoice_id", "order_id", "comment")
    w = alerts.writeStream.outputMode("append").format("parquet").option("path", out_path) \
        .option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def invoices_stream_failed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for failed deliveries emitted from the invoice stream, each invoice once."""
    root = new_run_dir(spark, "invoices_stream_failed_deliveries")
    _run(failed_delivery_alerts_job(stream_table(spark, folder, "invoices"), f"{root}/alerts", f"{root}/_checkpoint"))
    return conform(spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/alerts"), ALERT_SCHEMA)


# --------------------------------------------------------------------------- line upsert

def line_upsert_job(lines: DataFrame, target: LoadTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of order lines into the line target, keeping latest edits.

    The merge is idempotent and order-independent, so replaying a batch after a crash
    (at-least-once ``foreachBatch``) leaves the target as if it ran once.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(target, batch)

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (w.trigger(availableNow=True) if available_now else w).start()


def order_lines_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The line target after merging the whole order-line stream."""
    root = new_run_dir(spark, "order_lines_stream_upsert")
    target = line_target(spark, root)
    _run(line_upsert_job(stream_table(spark, folder, "order_lines"), target, f"{root}/_checkpoint"))
    return conform(target.read(), ORDER_LINE_SCHEMA)


# --------------------------------------------------------------------------- hourly counts

def hourly_moves_job(moves: DataFrame, out_path: str, checkpoint: str, lateness: str = "2 hours",
                     available_now: bool = True) -> StreamingQuery:
    """Hourly movement counts per item; windows close after ``lateness`` and later rows drop.

    The watermark bounds the state to the open windows; each closed window is appended
    once to the Parquet sink. Watermarks need a zoned timestamp, so the ledger's local
    times are read in the session time zone (run with UTC for exact hour boundaries).
    """
    counted = moves.withColumn("event_time", F.col("transaction_occurred_when").cast("timestamp")) \
        .withWatermark("event_time", lateness) \
        .dropDuplicatesWithinWatermark(["stock_item_transaction_id"]) \
        .groupBy(F.window("event_time", "1 hour").alias("w"), "stock_item_id") \
        .agg(F.count(F.lit(1)).alias("n_moves"), F.sum("quantity").cast("decimal(28,3)").alias("net_quantity"))
    out = counted.select(F.col("w.start").cast("timestamp_ntz").alias("hour_start"), "stock_item_id", "n_moves",
                         "net_quantity")
    w = out.writeStream.outputMode("append").format("parquet").option("path", out_path) \
        .option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def stock_moves_stream_hourly_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-item movement counts from the ledger stream, with a two-hour lateness allowance."""
    root = new_run_dir(spark, "stock_moves_stream_hourly")
    _run(hourly_moves_job(stream_table(spark, folder, "stock_moves"), f"{root}/hourly", f"{root}/_checkpoint"))
    return conform(spark.read.parquet(f"{root}/hourly"),
                   "hour_start timestamp_ntz, stock_item_id bigint, n_moves bigint, net_quantity decimal(28,3)")

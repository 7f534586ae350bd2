"""What the stock ledger tells beyond balances: cost layers and times out of stock.

Both follow an item's ledger in its order. The best seller has a large share of all rows, so the
running values come from ``operators.scans``, which spreads one item over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.scans import Ordered
from quayside.plans.model import conform
from quayside.sources import tables

LAYER_SCHEMA = "stock_item_id bigint, receipt_id bigint, issue_id bigint, quantity decimal(18,3), days_in_stock int"
STOCK_OUT_SCHEMA = "stock_item_id bigint, out_since timestamp_ntz, back_when timestamp_ntz, lowest_balance decimal(28,3)"


def fifo_layers(moves: DataFrame) -> DataFrame:
    """Distinct ledger rows -> which receipt each issued quantity came from, oldest first.

    Number the units an item ever received: a receipt is a stretch of them, and so is what an
    issue took, because units leave in the order they came. Where two stretches overlap, the
    issue took from the receipt. An issue beyond the stock takes what is there; the largest
    shortfall up to then says how much of all earlier demand was never met.
    """
    zero = F.lit(0).cast("decimal(28,3)")
    quantity = F.col("quantity").cast("decimal(28,3)")
    ledger = Ordered(moves.filter("quantity != 0").select(
        "stock_item_id", F.col("transaction_occurred_when").alias("at"), F.col("stock_item_transaction_id").alias("id"),
        "quantity"), ["stock_item_id"], ["at", "id"]) \
        .running(balance=("sum", quantity), received=("sum", F.greatest(quantity, zero))) \
        .running(before=True, missed=("max", -F.col("balance"))).result() \
        .withColumn("missed", F.greatest("missed", zero)) \
        .withColumn("unmet", F.greatest(-F.col("balance") - F.col("missed"), zero))
    issued = F.col("received") - F.col("balance") - F.col("missed") - F.col("unmet")
    # What an issue found no stock for is a piece of its own, without a place among the units.
    pieces = ((F.when(quantity > 0, F.col("received")).otherwise(issued), F.abs(quantity) - F.col("unmet")),
              (F.lit(None), F.col("unmet")))
    row = F.struct("id", F.to_date("at").alias("day"), "size")
    stretches = ledger.select("*", F.inline(F.array(*(
        F.struct(to.cast("decimal(28,3)").alias("to"), size.cast("decimal(18,3)").alias("size")) for to, size in pieces)))) \
        .filter("size > 0").select(
            "stock_item_id", (-F.col("to")).alias("back"), F.when(F.col("to").isNull(), F.col("id")).alias("unmet_id"),
            F.when(quantity > 0, row).alias("receipt"), F.when(quantity < 0, row).alias("issue"))
    # What no issue took counts as taken by an issue without id.
    first = [F.coalesce(F.min(F.when(F.col(kind).isNotNull(), F.col("back"))), zero).alias(kind) for kind in ("receipt", "issue")]
    none = F.struct(F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("date").alias("day"),
                    (F.col("issue") - F.col("receipt")).alias("size"))
    rest = stretches.groupBy("stock_item_id").agg(*first).filter("receipt < issue") \
        .select("stock_item_id", F.col("receipt").alias("back"), none.alias("issue"))
    ends = stretches.unionByName(rest, allowMissingColumns=True).groupBy("stock_item_id", "back", "unmet_id").agg(
        F.max("receipt").alias("receipt"), F.max("issue").alias("issue"))
    # Between two neighbouring ends the units belong to the receipt and the issue that end next.
    # Unmet pieces come before all ends, so they meet no receipt; the first end has an issue of its own.
    shared = Ordered(ends, ["stock_item_id"], ["back", "unmet_id"]) \
        .running(r=("last", _units("receipt")), i=("last", _units("issue"))).result() \
        .select("stock_item_id", F.col("r.id").alias("receipt_id"), F.col("i.id").alias("issue_id"),
                (F.least("r.to", "i.to") - F.greatest("r.from", "i.from")).alias("quantity"),
                F.datediff("i.day", "r.day").alias("days_in_stock"))
    return conform(shared, LAYER_SCHEMA)


def _units(kind: str) -> Column:
    """The units (from, to] of the receipt or issue that ends at a row; an unmet piece is counted from 0."""
    size = F.col(f"{kind}.size")
    to = F.coalesce(-F.col("back"), size)
    return F.when(F.col(kind).isNotNull(), F.struct(f"{kind}.id", f"{kind}.day", (to - size).alias("from"), to.alias("to")))


def stock_fifo_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Every issued quantity with the receipt it came from, and what remains of each receipt."""
    return fifo_layers(tables.stock_moves(spark, folder))


def stock_outs(instants: DataFrame) -> DataFrame:
    """(stock_item_id, at, quantity), one row per item and instant -> unbroken periods without stock.

    A period begins with an instant that leaves the balance at 0 or less and ends with the next
    one that leaves it above 0 (``back_when``, NULL if there is none yet).
    """
    out = F.col("balance") <= 0
    was_out = F.col("earlier").isNotNull() & (F.col("balance") - F.col("quantity") <= 0)
    return Ordered(instants, ["stock_item_id"], ["at"]) \
        .running(balance=("sum", F.col("quantity").cast("decimal(28,3)"))) \
        .running(before=True, earlier=("last", F.col("at"))) \
        .running(out_since=("last", F.when(out & ~was_out, F.col("at")))).result() \
        .filter(F.col("out_since").isNotNull()).groupBy("stock_item_id", "out_since").agg(
            F.min(F.when(~out, F.col("at"))).alias("back_when"), F.min(F.when(out, F.col("balance"))).alias("lowest_balance"))


def lasting(periods: DataFrame, now: Column, at_least: dt.timedelta) -> DataFrame:
    """The periods that lasted ``at_least`` so long by ``now``."""
    return periods.filter(F.coalesce("back_when", now) - F.col("out_since") >= F.lit(at_least))

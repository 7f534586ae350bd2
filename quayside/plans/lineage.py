"""Chain resolution over the trade tables: backorder chains and bill-to accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.chains import resolve_chains, resolve_chains_cycles_to_minimum
from quayside.plans.model import conform, current_customers
from quayside.sources import tables


def backorder_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Every order traced through backorder links to the order that started its chain.

    An order A with ``backorder_order_id`` B is B's parent; with several parents the
    smallest id is followed. Links to absent orders are ignored. A walk that meets an
    order twice gives NULL root and depth.
    """
    o = tables.orders(spark, folder).select("order_id", "backorder_order_id")
    ids = o.select(F.col("order_id").alias("node"))
    parents = o.filter(F.col("backorder_order_id").isNotNull()) \
        .groupBy(F.col("backorder_order_id").alias("node")).agg(F.min("order_id").alias("nxt"))
    links = ids.join(parents, "node", "left")
    out = resolve_chains(links)
    return conform(out.select(F.col("node").alias("order_id"), F.col("root").alias("root_order_id"),
                              F.col("dist").alias("depth")),
                   "order_id bigint, root_order_id bigint, depth int")


def bill_to_account_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's chain of bill-to accounts resolved to the account that pays.

    Current versions only. A customer pays when its bill-to account is itself or has no
    version. A chain that enters a cycle is paid by the smallest customer id on the
    cycle; hops count the links followed until that customer is first reached.
    """
    cur = current_customers(spark, folder).select(F.col("customer_id").alias("node"),
                                                 F.col("bill_to_customer_id").alias("b"))
    known = cur.select(F.col("node").alias("b"))
    links = cur.join(known.withColumn("_k", F.lit(True)), "b", "left").select(
        "node", F.when(F.col("_k") & (F.col("b") != F.col("node")), F.col("b")).alias("nxt"))
    resolved = resolve_chains_cycles_to_minimum(links)
    return conform(resolved.select(F.col("node").alias("customer_id"), F.col("root").alias("paying_customer_id"),
                                   F.col("dist").alias("hops")),
                   "customer_id bigint, paying_customer_id bigint, hops int")

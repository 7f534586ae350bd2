"""Data-quality audits: re-sent rows and dangling references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.model import conform
from quayside.sources import tables

# Tables that may receive re-sent rows, with the id in their first column.
AUDITED_TABLES = [("customer_orders", "order_id"), ("order_lines", "order_line_id"),
                  ("invoices", "invoice_id"), ("stock_moves", "stock_item_transaction_id")]

# Foreign references the loads rely on: (child table, column, parent table, column).
REFERENCES = [
    ("order_lines", "order_id", "customer_orders", "order_id"),
    ("order_lines", "stock_item_id", "stock_catalog", "stock_item_id"),
    ("customer_orders", "customer_id", "buyer_versions", "customer_id"),
    ("invoices", "order_id", "customer_orders", "order_id"),
    ("invoice_lines", "invoice_id", "invoices", "invoice_id"),
    ("stock_moves", "purchase_order_id", "purchase_orders", "purchase_order_id"),
    ("buyer_versions", "delivery_city_id", "geo_cities", "city_id"),
    ("purchase_orders", "supplier_id", "trade_suppliers", "supplier_id"),
]


def _audit(df: DataFrame, name: str, id_col: str) -> DataFrame:
    # Whole rows grouped once: row count and distinct-row count from the same pass.
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    rows = per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")) \
        .withColumn("table_name", F.lit(name))
    ids = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_c")) \
        .agg(F.count_if(F.col("_c") > 1).alias("n_repeated_ids")).withColumn("table_name", F.lit(name))
    # Two one-row aggregates matched on the table name.
    return rows.join(ids, "table_name", "inner")


def repeated_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and repeated ids per table that may receive re-sent rows."""
    parts = [_audit(tables.read_table(spark, folder, t), t, k) for t, k in AUDITED_TABLES]
    return conform(reduce(DataFrame.unionByName, parts),
                   "table_name string, n_rows bigint, n_distinct bigint, n_repeated_ids bigint")


def _dangling(spark: SparkSession, folder: str, child: str, col: str, parent: str, pcol: str) -> DataFrame:
    values = tables.read_table(spark, folder, child).select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    keys = tables.read_table(spark, folder, parent).select(F.col(pcol).alias("v")).distinct() \
        .withColumn("_found", F.lit(True))
    # Counting the child's values per distinct value first keeps the join to one row per value.
    per_value = values.groupBy("v").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.join(keys, "v", "left").agg(
        F.lit(f"{child}.{col} -> {parent}.{pcol}").alias("check_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_checked"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).alias("n_missing"))


def reference_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose reference points at nothing, per foreign reference."""
    parts = [_dangling(spark, folder, *r) for r in REFERENCES]
    return conform(reduce(DataFrame.unionByName, parts), "check_name string, n_checked bigint, n_missing bigint")

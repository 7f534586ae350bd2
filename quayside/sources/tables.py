"""Reading the trade tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.

Some feeds re-send rows: in ``customer_orders``, ``order_lines``, ``invoices`` and
``stock_moves`` an id may repeat, but only as an exact copy of the whole row. The
readers below drop those copies by hashing the id alone (cheaper than hashing the whole
row, and equivalent because copies are identical). Catalyst prunes the unused columns
through the de-duplication, so a narrow query shuffles narrow rows.

A row filter is passed to the reader (``where=``) rather than applied afterwards: it then
runs before the de-duplicating aggregate and reaches the Parquet scan, where a filter
above the aggregate would stay above it. Copies are identical, so filtering first gives
the same rows.

Order lines are de-duplicated on ``(order_id, order_line_id)`` after hash-partitioning on
``order_id``: that partitioning satisfies the de-duplication and is reused by the join to
orders that almost every line job does next, so the largest table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

# Tables whose rows may arrive more than once, with the id that identifies a copy.
RESENT_TABLE_IDS = {
    "customer_orders": "order_id",
    "order_lines": "order_line_id",
    "invoices": "invoice_id",
    "stock_moves": "stock_item_transaction_id",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one table of the trade model."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_table(spark: SparkSession, folder: str, name: str, where: Column | None = None) -> DataFrame:
    """Read a table, keep rows matching ``where``, and drop exact repeated rows."""
    df = read_table(spark, folder, name)
    if where is not None:
        df = df.filter(where)
    key = RESENT_TABLE_IDS.get(name)
    return df.dropDuplicates([key]) if key else df


def orders(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    return distinct_table(spark, folder, "customer_orders", where)


def order_lines(spark: SparkSession, folder: str, where: Column | None = None,
                of_orders: DataFrame | None = None) -> DataFrame:
    """Order lines; with ``of_orders`` only those of its orders, chosen before any line is shuffled."""
    df = read_table(spark, folder, "order_lines")
    if where is not None:
        df = df.filter(where)
    if of_orders is not None:
        df = df.join(of_orders.select("order_id"), "order_id", "left_semi")
    return df.repartition("order_id").dropDuplicates(["order_id", "order_line_id"])


def invoices(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    return distinct_table(spark, folder, "invoices", where)


def stock_moves(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    return distinct_table(spark, folder, "stock_moves", where)


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def stock_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_catalog")


def buyer_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "buyer_versions")


def geo_cities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "geo_cities")


def trade_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_suppliers")


def purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_orders")


def dim_keys(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_keys")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")

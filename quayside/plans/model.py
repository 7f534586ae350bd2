"""Shared views of the trade model used by several jobs.

Each helper returns a lazy DataFrame; the jobs compose them and Catalyst prunes the
columns each one needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.money import gross_x100, net_amount
from quayside.operators.versions import current_versions
from quayside.sources import tables


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast ``df`` to ``schema`` (a DDL string), in that column order."""
    struct = StructType.fromDDL(schema)
    assert isinstance(struct, StructType)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's current version: the one with the latest ``valid_from``."""
    return current_versions(tables.buyer_versions(spark, folder), "customer_id")


def current_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's current version. The city table has a fixed size (a few thousand rows)."""
    return current_versions(tables.geo_cities(spark, folder), "city_id")


def customer_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers with the current version of their delivery city (inner join)."""
    cities = current_cities(spark, folder).select(
        F.col("city_id").alias("delivery_city_id"), "city_name", "state_province_code",
        "state_province_name", "country_name")
    return current_customers(spark, folder).join(F.broadcast(cities), "delivery_city_id", "inner")


def item_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Item-to-group bridge: one row per item and distinct group name (names exact)."""
    cat = tables.stock_catalog(spark, folder)
    return (cat.select("stock_item_id", F.explode(F.array_distinct("stock_groups")).alias("stock_group"))
            .filter(F.col("stock_group").isNotNull()))


def line_amounts(lines: DataFrame) -> DataFrame:
    """Order lines with exact hundredfold gross and net amounts (NULL without a price)."""
    return lines.withColumns({
        "gross_x100": gross_x100("quantity", "unit_price", "tax_rate"),
        "net": net_amount("quantity", "unit_price"),
    })


def order_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id with lines: line count, quantity, hundredfold gross and net sums.

    Lines are reduced to one row per order before any join, so later joins and
    aggregates work on orders, not lines.
    """
    lines = line_amounts(tables.order_lines(spark, folder))
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("gross_x100").alias("gross_x100"),
        F.sum("net").alias("net"),
    )

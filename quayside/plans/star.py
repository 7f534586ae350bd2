"""A star schema built from the trade tables: dimensions with surrogate keys and an order fact.

Customers and cities are history dimensions with one member per version; the fact points to the
versions valid on the order date. Members are looked up per order, before lines are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import json as jf
from quayside.functions.money import gross_x100, round_x100
from quayside.operators.loading import with_identity
from quayside.operators.versions import valid_at
from quayside.session import new_run_dir
from quayside.sources import tables
from quayside.sources.store import LoadTable

ORDER_STAR_SCHEMA = (
    "order_line_id bigint, order_id bigint, order_date date, customer_key bigint, city_key bigint, "
    "stock_item_key bigint, country_key bigint, salesperson_key bigint, picker_key bigint, customer_id bigint, "
    "customer_valid_from timestamp_ntz, city_id bigint, city_valid_from timestamp_ntz, stock_item_id bigint, "
    "country string, quantity int, total_including_tax decimal(18,2)")


def write_dimension(spark: SparkSession, root: str, name: str, members: DataFrame, unique: list[str]) -> DataFrame:
    """Write one row per distinct ``unique`` with a key from 1 on, and return the written table."""
    keyed = with_identity(members.dropDuplicates(unique), 0, [F.col(c) for c in unique], f"{name}_key")
    return LoadTable(spark, None, f"{root}/{name}", keyed.schema).append(keyed).read()


def write_dimensions(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    """The customer, city, country, stock item and employee dimensions."""
    items = tables.stock_catalog(spark, folder).select(
        "stock_item_id", "stock_item_name", jf.json_scalar("custom_fields", "$.CountryOfManufacture").alias("country"))
    people = tables.read_table(spark, folder, "customer_orders") \
        .select(F.explode(F.array("salesperson_person_id", "picked_by_person_id")).alias("employee_id"))
    members = {
        "customer": (tables.buyer_versions(spark, folder).select(
            "customer_id", "customer_name", "customer_category", "delivery_city_id", "valid_from", "valid_to"),
            ["customer_id", "valid_from"]),
        "city": (tables.geo_cities(spark, folder), ["city_id", "valid_from"]),
        "stock_item": (items, ["stock_item_id"]),
        "country": (items.select("country").filter("country is not null"), ["country"]),
        "employee": (people.filter("employee_id is not null"), ["employee_id"]),
    }
    return {name: write_dimension(spark, root, name, rows, unique) for name, (rows, unique) in members.items()}


def _with_version(orders: DataFrame, versions: DataFrame, on: Column, member: Column, name: str) -> DataFrame:
    """One row per order with the latest version valid at the start of its day, as struct ``name``.

    ``member`` starts with the version's ``valid_from``, so the largest one is the latest.
    """
    valid = valid_at(F.col("order_date").cast("timestamp_ntz"))
    found = orders.join(versions, on & valid, "left")
    return found.groupBy("order_id").agg(
        *[F.first(c).alias(c) for c in orders.columns if c != "order_id"], F.max(member).alias(name))


def order_star_rows(spark: SparkSession, folder: str, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per order line of an existing order; key 0 stands for a missing member."""
    o = tables.orders(spark, folder).select("order_id", "order_date", "customer_id", "salesperson_person_id",
                                            "picked_by_person_id")
    buyers = dims["customer"].select(F.col("customer_id").alias("buyer_id"), "customer_key", "delivery_city_id",
                                     "valid_from", "valid_to")
    o = _with_version(o, buyers, F.col("customer_id") == F.col("buyer_id"),
                      F.struct("valid_from", "customer_key", "delivery_city_id"), "buyer") \
        .withColumn("delivery_city_id", F.col("buyer.delivery_city_id"))
    # The city table has a fixed size.
    cities = F.broadcast(dims["city"].select("city_id", "city_key", "valid_from", "valid_to"))
    o = _with_version(o, cities, F.col("delivery_city_id") == F.col("city_id"),
                      F.struct("valid_from", "city_key", "city_id"), "city")
    for role, person in (("salesperson", "salesperson_person_id"), ("picker", "picked_by_person_id")):
        o = o.join(dims["employee"].select(F.col("employee_id").alias(person), F.col("employee_key").alias(f"{role}_key")),
                   person, "left")
    items = dims["stock_item"].join(dims["country"], "country", "left") \
        .select("stock_item_id", "stock_item_key", "country", "country_key")
    keys = ["customer_key", "city_key", "stock_item_key", "country_key", "salesperson_key", "picker_key"]
    return tables.order_lines(spark, folder).join(o, "order_id").join(items, "stock_item_id", "left").withColumns({
        "customer_key": F.col("buyer.customer_key"), "customer_valid_from": F.col("buyer.valid_from"),
        "city_key": F.col("city.city_key"), "city_id": F.col("city.city_id"), "city_valid_from": F.col("city.valid_from"),
        "total_including_tax": round_x100(gross_x100("quantity", "unit_price", "tax_rate"), "decimal(18,2)"),
    }).fillna(0, keys)


def order_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five dimension tables, then the order fact with their keys; return the fact."""
    root = new_run_dir(spark, "order_star")
    rows = order_star_rows(spark, folder, write_dimensions(spark, folder, root))
    return LoadTable(spark, None, f"{root}/order_fact", ORDER_STAR_SCHEMA).append(rows).read()

"""Sales, stock, delivery and customer reports over the trade tables.

Every report is a function ``(spark, folder) -> DataFrame`` whose constants (dates,
years, states, keywords) are keyword parameters. Repeated feed rows are dropped at
read time (``sources.tables``); "current" dimension rows are the latest version.
Aggregations run before fan-out joins so the joins carry one row per order or item,
not per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import json as jf
from quayside.functions.dates import in_year, month_start, ts_ntz
from quayside.functions.money import round_x100, x100_as_double
from quayside.functions.text import code_key, trimmed_length
from quayside.operators.ranking import top_per_group_single, top_per_group_ties
from quayside.operators.versions import versions_as_of
from quayside.plans.model import (
    conform, current_cities, current_customers, customer_geography, item_groups, order_line_totals,
)
from quayside.sources import tables

# Stock groups listed as columns of the year-by-group sales view: (group name, column name).
SALES_VIEW_GROUPS = [
    ("Novelty Items", "novelty_items"),
    ("Clothing", "clothing"),
    ("Mugs", "mugs"),
    ("T-Shirts", "t_shirts"),
    ("Computing Novelties", "computing_novelties"),
    ("USB Novelties", "usb_novelties"),
    ("Furry Footwear", "furry_footwear"),
    ("Toys", "toys"),
    ("Packaging Materials", "packaging_materials"),
]


# --------------------------------------------------------------------------- customers

def customer_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's phone and fax, buying group, and primary contact's phone and fax."""
    cur = current_customers(spark, folder)
    return conform(cur.select(
        "customer_id", "customer_name", F.col("phone_number").alias("phone"), F.col("fax_number").alias("fax"),
        F.col("buying_group_name").alias("company"), F.col("primary_contact_phone").alias("contact_phone"),
        F.col("primary_contact_fax").alias("contact_fax")),
        "customer_id bigint, customer_name string, phone string, fax string, company string, "
        "contact_phone string, contact_fax string")


def shared_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose phone is character-for-character their primary contact's phone."""
    cur = current_customers(spark, folder)
    return conform(cur.filter(F.col("phone_number") == F.col("primary_contact_phone")).select(
        "customer_id", "customer_name", F.col("primary_contact_name").alias("contact_name"),
        F.col("phone_number").alias("phone")),
        "customer_id bigint, customer_name string, contact_name string, phone string")


def lapsed_customers(spark: SparkSession, folder: str, cutoff: str = "2016-01-01") -> DataFrame:
    """Customers with orders before ``cutoff`` and none on or after it."""
    c = F.lit(dt.date.fromisoformat(cutoff))
    per = tables.orders(spark, folder).groupBy("customer_id").agg(
        F.count_if(F.col("order_date") < c).alias("n_before"),
        F.count_if(F.col("order_date") >= c).alias("n_since"))
    return conform(per.filter((F.col("n_before") > 0) & (F.col("n_since") == 0)),
                   "customer_id bigint, n_before bigint, n_since bigint")


def current_customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per customer, all columns unchanged."""
    return current_customers(spark, folder)


def customers_by_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per delivery postal code (current versions), with a row for no code."""
    cur = current_customers(spark, folder)
    return conform(cur.groupBy(F.col("delivery_postal_code").alias("postal_code")).agg(F.count(F.lit(1)).alias("n")),
                   "postal_code string, n bigint")


def state_customer_orders(spark: SparkSession, folder: str, state: str = "MS", year: int = 2015) -> DataFrame:
    """Orders per customer in one state and year, for customers with at least one."""
    in_state = customer_geography(spark, folder).filter(code_key("state_province_code") == state.lower()) \
        .select("customer_id")
    per = tables.orders(spark, folder, where=in_year("order_date", year)) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_orders"))
    return conform(per.join(in_state, "customer_id", "left_semi"), "customer_id bigint, n_orders bigint")


def customer_growth(spark: SparkSession, folder: str, as_of: str = "2015-01-01 00:00:00") -> DataFrame:
    """Customers per state at a past instant and now (current geography for both)."""
    cities = current_cities(spark, folder).select(F.col("city_id").alias("delivery_city_id"), "state_province_name")
    then = versions_as_of(tables.buyer_versions(spark, folder), as_of).select("customer_id", "delivery_city_id")
    now = current_customers(spark, folder).select("customer_id", "delivery_city_id")

    def per_state(v: DataFrame, name: str) -> DataFrame:
        return v.join(F.broadcast(cities), "delivery_city_id").groupBy("state_province_name") \
            .agg(F.count_distinct("customer_id").alias(name))

    both = per_state(then, "n_then").join(per_state(now, "n_now"), "state_province_name", "inner")
    return conform(both.withColumn("increase", F.col("n_now") - F.col("n_then")),
                   "state_province_name string, n_then bigint, n_now bigint, increase bigint")


def customer_versions_as_of(spark: SparkSession, folder: str, as_of: str = "2015-01-01 00:00:00") -> DataFrame:
    """The customer version valid at ``as_of`` (newer version at a change instant)."""
    v = versions_as_of(tables.buyer_versions(spark, folder), as_of)
    return conform(v, "customer_id bigint, customer_name string, delivery_city_id bigint, "
                      "valid_from timestamp_ntz, valid_to timestamp_ntz")


def city_versions_as_of(spark: SparkSession, folder: str, as_of: str = "2015-01-01 00:00:00") -> DataFrame:
    """The city version valid at ``as_of``, all columns unchanged."""
    return versions_as_of(tables.geo_cities(spark, folder), as_of)


def updated_cities(spark: SparkSession, folder: str, since: str = "2015-01-01 00:00:00") -> DataFrame:
    """Cities whose current version began between ``since`` and now, both included."""
    cur = current_cities(spark, folder)
    return conform(cur.filter((F.col("valid_from") >= ts_ntz(since)) & (F.col("valid_from") <= F.localtimestamp())),
                   "city_id bigint, city_name string")


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ordering customer: orders, lines, gross value, first and last order date."""
    per_order = tables.orders(spark, folder).select("order_id", "customer_id", "order_date") \
        .join(order_line_totals(spark, folder), "order_id", "left")
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.sum("gross_x100"), F.lit(0)).alias("gross_x100"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))
    names = current_customers(spark, folder).select("customer_id", "customer_name")
    out = per_customer.join(names, "customer_id", "left").withColumn("gross", round_x100(F.col("gross_x100")))
    return conform(out, "customer_id bigint, customer_name string, n_orders bigint, n_lines bigint, "
                        "gross decimal(38,2), first_order date, last_order date")


# --------------------------------------------------------------------------- sales

def _lines_with_orders(spark: SparkSession, folder: str, order_filter=None) -> DataFrame:
    orders = tables.orders(spark, folder, where=order_filter)
    lines = tables.order_lines(spark, folder, of_orders=None if order_filter is None else orders)
    return lines.join(
        orders.select("order_id", "customer_id", "order_date", "contact_person_id", "salesperson_person_id"),
        "order_id", "inner")


def top_item_by_city(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """For every city, the item name with the most units ordered by its customers in ``year``.

    Ties go to the smallest name; a city without such orders gets 'No Sales'.
    """
    lines = _lines_with_orders(spark, folder, in_year("order_date", year))
    # Reduce lines to (customer, item) before touching dimensions.
    per_customer_item = lines.groupBy("customer_id", "stock_item_id").agg(F.sum("quantity").alias("qty"))
    items = tables.stock_catalog(spark, folder).select("stock_item_id", "stock_item_name")
    cust = current_customers(spark, folder).select("customer_id", F.col("delivery_city_id").alias("city_id"))
    per_city_name = (per_customer_item.join(items, "stock_item_id").join(cust, "customer_id")
                     .groupBy("city_id", "stock_item_name").agg(F.sum("qty").alias("qty")))
    best = top_per_group_single(per_city_name, ["city_id"], "qty", "stock_item_name")
    all_cities = tables.geo_cities(spark, folder).select("city_id").distinct()
    out = all_cities.join(best, "city_id", "left") \
        .select("city_id", F.coalesce("stock_item_name", F.lit("No Sales")).alias("item"))
    return conform(out, "city_id bigint, item string")


def items_sold_elsewhere(spark: SparkSession, folder: str, states: tuple[str, ...] = ("AL", "GA"),
                         year: int = 2014) -> DataFrame:
    """Distinct names of items ordered in ``year`` by customers delivering outside ``states``."""
    geo = customer_geography(spark, folder) \
        .filter(~code_key("state_province_code").isin(*[s.lower() for s in states])).select("customer_id")
    lines = _lines_with_orders(spark, folder, in_year("order_date", year)).select("customer_id", "stock_item_id")
    items = tables.stock_catalog(spark, folder).select("stock_item_id", "stock_item_name")
    sold = lines.join(geo, "customer_id", "left_semi").select("stock_item_id").distinct()
    return conform(sold.join(items, "stock_item_id").select("stock_item_name").distinct(), "stock_item_name string")


def items_not_sold_in_states(spark: SparkSession, folder: str, states: tuple[str, ...] = ("AL", "GA"),
                             year: int = 2014) -> DataFrame:
    """Catalog items never ordered in ``year`` by customers delivering to ``states``."""
    geo = customer_geography(spark, folder) \
        .filter(code_key("state_province_code").isin(*[s.lower() for s in states])).select("customer_id")
    sold = _lines_with_orders(spark, folder, in_year("order_date", year)).select("customer_id", "stock_item_id") \
        .join(geo, "customer_id", "left_semi").select("stock_item_id")
    items = tables.stock_catalog(spark, folder).select("stock_item_id", "stock_item_name")
    return conform(items.join(sold, "stock_item_id", "left_anti"), "stock_item_id bigint, stock_item_name string")


def light_buyers(spark: SparkSession, folder: str, keyword: str = "mug", year: int = 2016,
                 limit: int = 10) -> DataFrame:
    """Customers with 1 to ``limit - 1`` order lines in ``year`` of items matching ``keyword``."""
    pattern = "%" + keyword.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") + "%"
    items = tables.stock_catalog(spark, folder).filter(F.col("search_details").ilike(pattern)).select("stock_item_id")
    per = _lines_with_orders(spark, folder, in_year("order_date", year)).join(items, "stock_item_id", "left_semi") \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_lines")) \
        .filter((F.col("n_lines") >= 1) & (F.col("n_lines") <= limit - 1))
    cust = current_customers(spark, folder).select(
        "customer_id", "customer_name", "phone_number", F.col("primary_contact_name").alias("contact_name"))
    return conform(per.join(cust, "customer_id"),
                   "customer_id bigint, customer_name string, phone_number string, contact_name string, n_lines bigint")


def order_details(spark: SparkSession, folder: str, day: str = "2014-07-01") -> DataFrame:
    """One day's order lines with item, delivery address, geography, customer and contact."""
    lines = _lines_with_orders(spark, folder, F.col("order_date") == F.lit(dt.date.fromisoformat(day)))
    items = tables.stock_catalog(spark, folder).select("stock_item_id", "stock_item_name")
    geo = customer_geography(spark, folder).select(
        "customer_id", "customer_name", F.col("phone_number").alias("phone"),
        F.col("delivery_address_line1").alias("address1"), F.col("delivery_address_line2").alias("address2"),
        "city_name", F.col("state_province_code").alias("state"), "country_name")
    # One contact name per person id (the customer with the smallest id if a person is
    # the primary contact of several), so each order line gives exactly one row.
    contacts = current_customers(spark, folder).groupBy(F.col("primary_contact_person_id").alias("contact_person_id")) \
        .agg(F.min_by("primary_contact_name", "customer_id").alias("contact_name"))
    out = lines.join(items, "stock_item_id").join(geo, "customer_id").join(contacts, "contact_person_id")
    return conform(out, "order_line_id bigint, order_id bigint, stock_item_name string, quantity int, "
                        "address1 string, address2 string, city_name string, state string, country_name string, "
                        "customer_name string, contact_name string, phone string")


def monthly_sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Gross value, quantity and orders per delivery state and calendar month."""
    per_order = tables.orders(spark, folder).select("order_id", "customer_id", month_start("order_date").alias("month")) \
        .join(order_line_totals(spark, folder), "order_id", "inner")
    geo = customer_geography(spark, folder).select("customer_id", "country_name", "state_province_code")
    out = per_order.join(geo, "customer_id").groupBy("country_name", "state_province_code", "month").agg(
        F.sum("quantity").alias("quantity"), F.sum("gross_x100").alias("gross_x100"),
        F.count(F.lit(1)).alias("n_orders"))
    return conform(out.withColumn("gross", round_x100(F.col("gross_x100"))),
                   "country_name string, state_province_code string, month date, quantity bigint, "
                   "gross decimal(38,2), n_orders bigint")


def item_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units, lines and net value per stock item and order month."""
    lines = _lines_with_orders(spark, folder).withColumn("month", month_start("order_date"))
    out = lines.groupBy("stock_item_id", "month").agg(
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).alias("net"))
    return conform(out, "stock_item_id bigint, month date, quantity bigint, n_lines bigint, net decimal(38,2)")


def salesperson_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and net value per salesperson and month, ranked within the month by net."""
    per_order = tables.orders(spark, folder).select(
        "order_id", "salesperson_person_id", month_start("order_date").alias("month")) \
        .join(order_line_totals(spark, folder).select("order_id", "net"), "order_id", "left")
    per = per_order.groupBy("salesperson_person_id", "month").agg(
        F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("net"), F.lit(0)).alias("net"))
    ranked = per.withColumn("month_rank", F.rank().over(Window.partitionBy("month").orderBy(F.desc("net"))))
    return conform(ranked, "salesperson_person_id bigint, month date, n_orders bigint, net decimal(38,2), month_rank int")


def picking_delay_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of picked orders and mean days to picking completion per order month."""
    o = tables.orders(spark, folder)
    delay = F.datediff(F.to_date("picking_completed_when"), F.col("order_date"))
    out = o.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.count("picking_completed_when").alias("n_picked"),
        F.avg(delay).alias("avg_delay_days"))
    return conform(out, "month date, n_orders bigint, n_picked bigint, avg_delay_days double")


def late_line_edits(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Order lines last edited more than ``days`` after their order date."""
    lines = tables.order_lines(spark, folder).select("order_line_id", "order_id", "last_edited_when")
    o = tables.orders(spark, folder).select("order_id", "order_date")
    limit = F.col("order_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(days))
    out = lines.join(o, "order_id").filter(F.col("last_edited_when") > limit) \
        .withColumn("lag_days", F.datediff(F.to_date("last_edited_when"), F.col("order_date")))
    return conform(out, "order_line_id bigint, order_id bigint, order_date date, last_edited_when timestamp_ntz, "
                        "lag_days int")


def top_customer_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with the most order lines in each stock group, ties kept."""
    per_item = _lines_with_orders(spark, folder).groupBy("stock_item_id", "customer_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    per_group = per_item.join(item_groups(spark, folder), "stock_item_id") \
        .groupBy("stock_group", "customer_id").agg(F.sum("n").alias("n"))
    return conform(top_per_group_ties(per_group, ["stock_group"], "n"), "stock_group string, customer_id bigint")


def invoice_order_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice with the unrounded tax-inclusive total of its order's lines (double)."""
    inv = tables.invoices(spark, folder).select("invoice_id", "order_id")
    totals = order_line_totals(spark, folder).select("order_id", "gross_x100")
    out = inv.join(totals, "order_id", "left") \
        .withColumn("order_total", F.coalesce(x100_as_double(F.col("gross_x100")), F.lit(0.0)))
    return conform(out, "invoice_id bigint, order_id bigint, order_total double")


def invoice_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Billed versus ordered quantity and gross per invoice, with a match flag."""
    inv = tables.invoices(spark, folder, where=F.col("order_id").isNotNull()).select("invoice_id", "order_id")
    ordered = order_line_totals(spark, folder).select(
        "order_id", F.col("quantity").alias("ordered_quantity"), "gross_x100")
    billed = tables.invoice_lines(spark, folder).groupBy("invoice_id").agg(
        F.sum("quantity").alias("invoiced_quantity"), F.sum("extended_price").alias("invoiced_gross"))
    out = inv.join(ordered, "order_id", "left").join(billed, "invoice_id", "left").select(
        "invoice_id", "order_id",
        F.coalesce("ordered_quantity", F.lit(0)).alias("ordered_quantity"),
        F.coalesce("invoiced_quantity", F.lit(0)).alias("invoiced_quantity"),
        F.coalesce(round_x100(F.col("gross_x100")), F.lit(0)).alias("ordered_gross"),
        F.coalesce(F.col("invoiced_gross").cast("decimal(38,2)"), F.lit(0)).alias("invoiced_gross"))
    out = out.withColumn("matches", (F.col("ordered_quantity") == F.col("invoiced_quantity"))
                         & (F.col("ordered_gross") == F.col("invoiced_gross")))
    return conform(out, "invoice_id bigint, order_id bigint, ordered_quantity bigint, invoiced_quantity bigint, "
                        "ordered_gross decimal(38,2), invoiced_gross decimal(38,2), matches boolean")


def invoice_page(spark: SparkSession, folder: str, offset: int = 100, size: int = 50) -> DataFrame:
    """One page of invoices in (invoice_date, invoice_id) order, with 1-based positions.

    Only the first ``offset + size`` rows are ever sorted globally (a top-k per task,
    then a merge), so the cost is bounded by the page end, not the table.
    """
    inv = tables.invoices(spark, folder).select("invoice_id", "customer_id", "invoice_date", "order_id")
    head = inv.orderBy("invoice_date", "invoice_id").limit(offset + size)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy("invoice_date", "invoice_id")))
    return conform(numbered.filter(F.col("position") > offset),
                   "position bigint, invoice_id bigint, customer_id bigint, invoice_date date, order_id bigint")


# --------------------------------------------------------------------------- purchasing

def _po_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    po = tables.purchase_orders(spark, folder).select("supplier_id", "order_date", "expected_delivery_date")
    sup = tables.trade_suppliers(spark, folder).select("supplier_id", "delivery_city_id")
    cities = current_cities(spark, folder).select(F.col("city_id").alias("delivery_city_id"), "state_province_code")
    return po.join(F.broadcast(sup), "supplier_id").join(F.broadcast(cities), "delivery_city_id") \
        .withColumn("days", F.datediff("expected_delivery_date", "order_date"))


def _truncated_mean(col: str):
    # Mean truncated toward zero; NULL when no value.
    return F.when(F.count(col) > 0, (F.sum(col) / F.count(col)).cast("int"))


def lead_time_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days from purchase order to expected delivery per supplier state, truncated."""
    out = _po_lead_times(spark, folder).groupBy("state_province_code").agg(_truncated_mean("days").alias("days"))
    return conform(out, "state_province_code string, days int")


def lead_time_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean lead time per supplier state and order month (years pooled), sorted."""
    out = _po_lead_times(spark, folder).groupBy("state_province_code", F.month("order_date").alias("month")) \
        .agg(_truncated_mean("days").alias("days")).orderBy("state_province_code", "month")
    return conform(out, "state_province_code string, days int, month int")


def purchased_quantity(spark: SparkSession, folder: str, year: int = 2013) -> DataFrame:
    """Ledger rows tied to purchase orders of ``year``, each with its item's total quantity."""
    po = tables.purchase_orders(spark, folder).filter(in_year("order_date", year)).select("purchase_order_id")
    moves = tables.stock_moves(spark, folder, where=F.col("purchase_order_id").isNotNull()) \
        .select("stock_item_id", "purchase_order_id", "quantity").join(po, "purchase_order_id", "left_semi")
    items = tables.stock_catalog(spark, folder).select("stock_item_id", "stock_item_name")
    kept = moves.join(items, "stock_item_id")
    totals = kept.groupBy("stock_item_id").agg(F.sum("quantity").alias("total_quantity"))
    return conform(kept.join(totals, "stock_item_id"), "stock_item_name string, total_quantity decimal(28,3)")


def supplier_receipts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Received quantity, receipts and receipts without a purchase order per supplier and year."""
    rec = tables.stock_moves(spark, folder, where=(F.col("quantity") > 0) & F.col("supplier_id").isNotNull())
    per = rec.groupBy("supplier_id", F.year("transaction_occurred_when").alias("year")).agg(
        F.sum("quantity").alias("received"), F.count(F.lit(1)).alias("n_receipts"),
        F.count_if(F.col("purchase_order_id").isNull()).alias("n_without_po"))
    sup = tables.trade_suppliers(spark, folder).select("supplier_id", "supplier_name")
    return conform(per.join(F.broadcast(sup), "supplier_id"),
                   "supplier_id bigint, supplier_name string, year int, received decimal(28,3), "
                   "n_receipts bigint, n_without_po bigint")


def supplier_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier and order year: purchase orders, received orders, on-time orders, mean days late.

    An order is received when the ledger holds a receipt (positive quantity) for it; its
    delivery date is the date of the first receipt. On time means on or before the
    expected delivery date; days late (negative when early) are averaged over received
    orders that have an expected date. Receipts are reduced to one row per purchase
    order before the join.
    """
    receipts = tables.stock_moves(spark, folder, where=F.col("purchase_order_id").isNotNull() & (F.col("quantity") > 0)) \
        .groupBy("purchase_order_id").agg(F.to_date(F.min("transaction_occurred_when")).alias("received_on"))
    po = tables.purchase_orders(spark, folder).select("purchase_order_id", "supplier_id", "order_date",
                                                      "expected_delivery_date")
    late = F.datediff("received_on", "expected_delivery_date")
    per = po.join(receipts, "purchase_order_id", "left").groupBy("supplier_id", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.count("received_on").alias("n_received"),
        F.count_if(F.col("received_on") <= F.col("expected_delivery_date")).alias("n_on_time"),
        F.avg(late).alias("avg_days_late"))
    sup = tables.trade_suppliers(spark, folder).select("supplier_id", "supplier_name")
    return conform(per.join(F.broadcast(sup), "supplier_id", "left"),
                   "supplier_id bigint, supplier_name string, year int, n_orders bigint, n_received bigint, "
                   "n_on_time bigint, avg_days_late double")


# --------------------------------------------------------------------------- stock

def long_descriptions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Items whose search details have at least ``n`` characters, ignoring trailing spaces."""
    cat = tables.stock_catalog(spark, folder)
    return conform(cat.filter(trimmed_length("search_details") >= n), "stock_item_id bigint, stock_item_name string")


def net_stock_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog items whose signed ledger quantities sum above zero."""
    per = tables.stock_moves(spark, folder).groupBy("stock_item_id").agg(F.sum("quantity").alias("net_quantity"))
    items = tables.stock_catalog(spark, folder).select("stock_item_id", "stock_item_name")
    return conform(per.filter(F.col("net_quantity") > 0).join(items, "stock_item_id"),
                   "stock_item_id bigint, stock_item_name string, net_quantity decimal(28,3)")


def stock_on_hand_as_of(spark: SparkSession, folder: str, as_of: str = "2016-01-01 00:00:00") -> DataFrame:
    """Stock on hand and movement count per catalog item before ``as_of``."""
    per = tables.stock_moves(spark, folder, where=F.col("transaction_occurred_when") < ts_ntz(as_of)) \
        .groupBy("stock_item_id").agg(F.sum("quantity").alias("on_hand"), F.count(F.lit(1)).alias("n_moves"))
    items = tables.stock_catalog(spark, folder).select("stock_item_id", "stock_item_name")
    out = items.join(per, "stock_item_id", "left").select(
        "stock_item_id", "stock_item_name", F.coalesce("on_hand", F.lit(0)).alias("on_hand"),
        F.coalesce("n_moves", F.lit(0)).alias("n_moves"))
    return conform(out, "stock_item_id bigint, stock_item_name string, on_hand decimal(28,3), n_moves bigint")


def item_stock_cover(spark: SparkSession, folder: str, as_of: str = "2016-01-01 00:00:00",
                     weeks: int = 12) -> DataFrame:
    """Weeks of stock cover per catalog item at ``as_of``.

    on_hand is the ledger balance before ``as_of``; avg_weekly_demand is the quantity
    ordered on orders dated in the ``weeks`` weeks before ``as_of``, divided by ``weeks``;
    weeks_of_cover is on_hand / avg_weekly_demand, NULL without demand. Ledger and line
    aggregates are reduced per item before joining the catalog.
    """
    t = ts_ntz(as_of)
    end = F.to_date(t)
    start = F.date_sub(end, 7 * weeks)
    on_hand = tables.stock_moves(spark, folder, where=F.col("transaction_occurred_when") < t) \
        .groupBy("stock_item_id").agg(F.sum("quantity").alias("on_hand"))
    recent = tables.orders(spark, folder, where=(F.col("order_date") >= start) & (F.col("order_date") < end)) \
        .select("order_id")
    demand = tables.order_lines(spark, folder, of_orders=recent) \
        .groupBy("stock_item_id").agg((F.sum("quantity") / F.lit(float(weeks))).alias("avg_weekly_demand"))
    items = tables.stock_catalog(spark, folder).select("stock_item_id", "stock_item_name")
    out = items.join(on_hand, "stock_item_id", "left").join(demand, "stock_item_id", "left").select(
        "stock_item_id", "stock_item_name", F.coalesce("on_hand", F.lit(0)).alias("on_hand"),
        F.coalesce("avg_weekly_demand", F.lit(0.0)).alias("avg_weekly_demand"))
    out = out.withColumn("weeks_of_cover", F.when(F.col("avg_weekly_demand") > 0,
                                                  F.col("on_hand").cast("double") / F.col("avg_weekly_demand")))
    return conform(out, "stock_item_id bigint, stock_item_name string, on_hand decimal(28,3), "
                        "avg_weekly_demand double, weeks_of_cover double")


def stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Bought, sold and remaining quantity per stock group with both movements."""
    q = F.col("quantity")
    per_item = tables.stock_moves(spark, folder).groupBy("stock_item_id").agg(
        F.sum(F.when(q > 0, q)).alias("pos"), F.sum(F.when(q < 0, q)).alias("neg"))
    per_group = per_item.join(item_groups(spark, folder), "stock_item_id").groupBy("stock_group").agg(
        F.sum("pos").cast("decimal(28,3)").alias("bought"), F.abs(F.sum("neg")).cast("decimal(28,3)").alias("sold"))
    out = per_group.filter(F.col("bought").isNotNull() & F.col("sold").isNotNull()) \
        .withColumn("remaining", F.col("bought") - F.col("sold"))
    return conform(out, "stock_group string, bought decimal(28,3), sold decimal(28,3), remaining decimal(29,3)")


def _sales_by_group_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute sold quantity per (stock group, year) from negative ledger rows."""
    q = F.col("quantity")
    per_item = tables.stock_moves(spark, folder, where=q < 0) \
        .groupBy("stock_item_id", F.year("transaction_occurred_when").alias("stockyear")) \
        .agg(F.sum("quantity").alias("qty"))
    return per_item.join(item_groups(spark, folder), "stock_item_id") \
        .groupBy("stock_group", "stockyear").agg(F.abs(F.sum("qty")).cast("decimal(28,3)").alias("sold"))


def sales_by_group_year(spark: SparkSession, folder: str, years: tuple[int, ...] = (2013, 2014, 2015, 2016)) -> DataFrame:
    """Sold quantity per stock group, one column per listed year."""
    cells = _sales_by_group_and_year(spark, folder)
    out = cells.groupBy("stock_group").agg(
        *[F.max(F.when(F.col("stockyear") == y, F.col("sold"))).alias(str(y)) for y in years])
    return conform(out, "stock_group string, " + ", ".join(f"`{y}` decimal(28,3)" for y in years))


def sales_by_year_group(spark: SparkSession, folder: str,
                        groups: list[tuple[str, str]] | None = None) -> DataFrame:
    """Sold quantity per year, one column per listed stock group, in year order."""
    groups = groups or SALES_VIEW_GROUPS
    cells = _sales_by_group_and_year(spark, folder)
    out = cells.groupBy("stockyear").agg(
        *[F.max(F.when(F.col("stock_group") == g, F.col("sold"))).alias(c) for g, c in groups]).orderBy("stockyear")
    return conform(out, "stockyear int, " + ", ".join(f"{c} decimal(28,3)" for _, c in groups))


def sales_pivot_views(spark: SparkSession, folder: str) -> DataFrame:
    """Create the session's views ``stockbyyear`` and ``stockbygroup``; return their filled cells.

    The views hold the sold quantities with one column per year and one per stock group.
    """
    sales_by_group_year(spark, folder).createOrReplaceTempView("stockbyyear")
    sales_by_year_group(spark, folder).createOrReplaceTempView("stockbygroup")
    by_year, by_group = spark.table("stockbyyear"), spark.table("stockbygroup")
    years = by_year.unpivot("stock_group", by_year.columns[1:], "stockyear", "quantity") \
        .withColumn("view_name", F.lit("stockbyyear"))
    named = by_group.select("stockyear", *[F.col(c).alias(g) for g, c in SALES_VIEW_GROUPS])
    groups = named.unpivot("stockyear", [f"`{g}`" for g, _ in SALES_VIEW_GROUPS], "stock_group", "quantity") \
        .withColumn("view_name", F.lit("stockbygroup"))
    return conform(years.unionByName(groups).filter(F.col("quantity").isNotNull()),
                   "view_name string, stock_group string, stockyear int, quantity decimal(28,3)")


def multi_group_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items in more than one distinct stock group."""
    cat = tables.stock_catalog(spark, folder).withColumn("n_groups", F.size(F.array_distinct("stock_groups")))
    return conform(cat.filter(F.col("n_groups") > 1), "stock_item_id bigint, n_groups bigint")


def item_group_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Two-column item-to-group bridge from each item's group list."""
    return conform(item_groups(spark, folder), "stock_item_id bigint, stock_group string")


# --------------------------------------------------------------------------- JSON attributes

def _item_origins(spark: SparkSession, folder: str) -> DataFrame:
    cat = tables.stock_catalog(spark, folder)
    return cat.withColumn("origin", jf.json_scalar("custom_fields", "$.CountryOfManufacture"))


def items_by_origin(spark: SparkSession, folder: str, country: str = "China") -> DataFrame:
    """Items whose custom fields give ``country`` (ignoring case and trailing spaces)."""
    out = _item_origins(spark, folder).filter(code_key("origin") == country.lower())
    return conform(out, "stock_item_id bigint, stock_item_name string, origin string")


def item_count_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Items per country of manufacture; the NULL origin row counts 0."""
    out = _item_origins(spark, folder).groupBy("origin").agg(F.count("origin").alias("n"))
    return conform(out, "origin string, n bigint")


def origin_pivot(spark: SparkSession, folder: str, countries: tuple[str, ...] = ("China", "Japan", "USA")) -> DataFrame:
    """Item counts for the listed origins as one row; NULL where no item has the origin."""
    o = _item_origins(spark, folder)
    out = o.agg(*[F.sum(F.when(F.col("origin") == c, F.lit(1))).alias(c) for c in countries])
    return conform(out, ", ".join(f"`{c}` bigint" for c in countries))


def movements_by_origin(spark: SparkSession, folder: str, year: int = 2015) -> DataFrame:
    """Ledger movements in ``year`` per item country of manufacture (NULL origin counts 0)."""
    per_item = tables.stock_moves(spark, folder, where=in_year("transaction_occurred_when", year, timestamp=True)) \
        .groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_item.join(_item_origins(spark, folder).select("stock_item_id", "origin"), "stock_item_id") \
        .groupBy("origin").agg(F.coalesce(F.sum(F.when(F.col("origin").isNotNull(), F.col("n"))), F.lit(0)).alias("n"))
    return conform(out, "origin string, n bigint")


def item_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's distinct string tags from the ``Tags`` array of its custom fields."""
    cat = tables.stock_catalog(spark, folder).select("stock_item_id", jf.parse("custom_fields").alias("v"))
    el = cat.select("stock_item_id", F.explode(jf.variant_array(F.col("v"), "$.Tags")).alias("e"))
    out = el.filter(F.schema_of_variant("e") == "STRING") \
        .select("stock_item_id", F.try_variant_get("e", "$", "string").alias("tag")).distinct()
    return conform(out, "stock_item_id bigint, tag string")


# --------------------------------------------------------------------------- deliveries

def _second_event(spark: SparkSession, folder: str) -> DataFrame:
    inv = tables.invoices(spark, folder).select("invoice_id", "order_id", "customer_id",
                                                jf.parse("returned_delivery_data").alias("v"))
    return inv.select("invoice_id", "order_id", "customer_id",
                      jf.variant_scalar(F.col("v"), "$.Events[1].Event").alias("event"),
                      jf.variant_scalar(F.col("v"), "$.Events[1].Status").alias("status"),
                      jf.variant_scalar(F.col("v"), "$.Events[1].Comment").alias("comment"))


def failed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose second delivery event has a name but no status, with its comment."""
    out = _second_event(spark, folder).filter(F.col("event").isNotNull() & F.col("status").isNull())
    return conform(out, "invoice_id bigint, order_id bigint, comment string")


def failed_delivery_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (customer, comment) pairs over the failed second deliveries."""
    out = _second_event(spark, folder).filter(F.col("event").isNotNull() & F.col("status").isNull()) \
        .select("customer_id", "comment").distinct()
    return conform(out, "customer_id bigint, comment string")


def delivery_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivery event of each invoice's returned delivery data, typed."""
    inv = tables.invoices(spark, folder).select("invoice_id", jf.parse("returned_delivery_data").alias("v"))
    ev = inv.select("invoice_id", F.posexplode(jf.variant_array(F.col("v"), "$.Events")).alias("event_index", "e"))
    e = F.col("e")
    out = ev.select(
        "invoice_id", "event_index",
        jf.variant_scalar(e, "$.Event").alias("event"),
        jf.variant_scalar(e, "$.EventTime").try_cast("timestamp_ntz").alias("event_time"),
        jf.variant_scalar(e, "$.Status").alias("status"),
        jf.variant_scalar(e, "$.Comment").alias("comment"),
        F.try_variant_get(e, "$.DriverID", "bigint").alias("driver_id"))
    return conform(out, "invoice_id bigint, event_index int, event string, event_time timestamp_ntz, "
                        "status string, comment string, driver_id bigint")

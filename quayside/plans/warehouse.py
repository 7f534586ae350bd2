"""Warehouse loads and exports.

* daily and rolling order-total loads into a date-partitioned target (guarded append,
  delete-then-append);
* stock-item migration with promoted JSON attributes;
* purchase-order feed import (JSON shredding, scalar-or-array fields);
* year-by-group sales exported as one JSON array and one XML fragment;
* invoice-line JSON archive with identity ids, for one date or a whole backfill;
* order staging, surrogate-key resolution and the partitioned order fact load;
* a latest-edit upsert of order lines.

Every job writes under a fresh run folder inside the session's shared work folder
(``quayside.session``) and returns the final table state as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import json as jf
from quayside.functions.dates import in_year
from quayside.functions.money import gross_x100, round_x100, tax_x100
from quayside.functions.text import concat_nulls_empty
from quayside.operators.loading import (
    current_max, guarded_append, latest_per_key, lookup_largest, update_from, with_identity,
)
from quayside.operators.ranking import with_positions
from quayside.plans.model import conform, current_cities, current_customers
from quayside.plans.reports import SALES_VIEW_GROUPS, sales_by_year_group
from quayside.session import cut_lineage, new_run_dir
from quayside.sources import tables
from quayside.sources.store import LoadTable

ORDER_TOTALS_SCHEMA = "order_id bigint, order_date date, order_total decimal(18,2), customer_id bigint"


# --------------------------------------------------------------------------- order totals

def dated(col: str, first_day: dt.date | None, last_day: dt.date | None) -> Column:
    """``col`` lies in ``first_day..last_day``; None leaves that end open."""
    inside = F.col(col).isNotNull()
    if first_day is not None:
        inside &= F.col(col) >= F.lit(first_day)
    return inside if last_day is None else inside & (F.col(col) <= F.lit(last_day))


def order_totals(spark: SparkSession, folder: str, first_day: dt.date | None, last_day: dt.date | None) -> DataFrame:
    """Per order dated ``first_day..last_day`` with at least one line: total rounded once.

    Lines without a price add nothing; an order whose lines all lack a price gets NULL.
    The date range is applied to orders before joining lines, so only those orders'
    lines reach the aggregate.
    """
    o = tables.orders(spark, folder, where=dated("order_date", first_day, last_day)) \
        .select("order_id", "order_date", "customer_id")
    lines = tables.order_lines(spark, folder, of_orders=o) \
        .select("order_id", gross_x100("quantity", "unit_price", "tax_rate").alias("g"))
    per = lines.groupBy("order_id").agg(F.sum("g").alias("g"))
    return conform(o.join(per, "order_id").withColumn("order_total", round_x100(F.col("g"), "decimal(18,2)")),
                   ORDER_TOTALS_SCHEMA)


def daily_order_load(target: LoadTable, totals: DataFrame, day: dt.date) -> LoadTable:
    """Append one day's order totals; refuse (unchanged target) if the day is already loaded."""
    return guarded_append(target, totals.filter(F.col("order_date") == F.lit(day)), "order_date", day)


def order_totals_target(spark: SparkSession, root: str) -> LoadTable:
    return LoadTable(spark, "ods_orders", f"{root}/ods_orders", ORDER_TOTALS_SCHEMA, partition_by=["order_date"],
                     cluster_by=["order_date", "order_id"])


def run_daily_order_loads(spark: SparkSession, folder: str, target: LoadTable, days: list[dt.date]) -> LoadTable:
    """Run the guarded daily load for each day in order.

    The totals for all the days are computed in one pass and checkpointed, so each
    daily append reads that small result instead of rescanning the order lines.
    """
    totals = cut_lineage(order_totals(spark, folder, min(days), max(days)))
    for d in days:
        daily_order_load(target, totals, d)
    return target


def daily_order_loads(spark: SparkSession, folder: str, start: str = "2013-01-10", n_days: int = 5) -> DataFrame:
    """The orders target after guarded daily loads for ``n_days`` consecutive dates."""
    first = dt.date.fromisoformat(start)
    target = order_totals_target(spark, new_run_dir(spark, "daily_order_load"))
    run_daily_order_loads(spark, folder, target, [first + dt.timedelta(days=i) for i in range(n_days)])
    return target.read()


def rolling_order_load(target: LoadTable, spark: SparkSession, folder: str, day: dt.date, span_days: int = 7) -> LoadTable:
    """Delete target rows dated before ``day``, then append totals for ``day..day+span``.

    No date check: a date already loaded is appended again.
    """
    target.delete_where(F.col("order_date") < F.lit(day))
    batch = order_totals(spark, folder, day, day + dt.timedelta(days=span_days))
    return target.append(batch)


def rolling_after_daily_loads(spark: SparkSession, folder: str, day: str = "2013-01-01") -> DataFrame:
    """The rolling load applied to the target left by the five daily loads."""
    target = order_totals_target(spark, new_run_dir(spark, "rolling_order_load"))
    first = dt.date(2013, 1, 10)
    run_daily_order_loads(spark, folder, target, [first + dt.timedelta(days=i) for i in range(5)])
    rolling_order_load(target, spark, folder, dt.date.fromisoformat(day))
    return target.read()


# --------------------------------------------------------------------------- stock items

STOCK_ITEM_SCHEMA = (
    "stock_item_id bigint, stock_item_name string, supplier_id bigint, color_id int, unit_package_id int, "
    "outer_package_id int, brand string, size string, lead_time_days int, quantity_per_outer int, "
    "is_chiller_stock boolean, barcode string, tax_rate decimal(18,3), unit_price decimal(18,2), "
    "recommended_retail_price decimal(18,2), typical_weight_per_unit decimal(18,3), marketing_comments string, "
    "internal_comments string, country_of_manufacture string, range string, shelf_life string")


def stock_item_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the 18 base item columns into a new typed table and promote three JSON attributes."""
    cat = tables.stock_catalog(spark, folder).withColumn("_v", jf.parse("custom_fields"))
    rows = cat.withColumns({
        "country_of_manufacture": jf.variant_scalar(F.col("_v"), "$.CountryOfManufacture"),
        "range": jf.variant_scalar(F.col("_v"), "$.Range"),
        "shelf_life": jf.variant_scalar(F.col("_v"), "$.ShelfLife"),
    })
    target = LoadTable(spark, "ods_stock_item", f"{new_run_dir(spark, 'stock_item_migration')}/stock_item",
                       STOCK_ITEM_SCHEMA).create()
    return target.append(rows).read()


# --------------------------------------------------------------------------- purchase-order feed

IMPORTED_ITEM_SCHEMA = (
    "stock_item_name string, supplier_id int, unit_package_id int, outer_package_id int, brand string, "
    "lead_time_days int, quantity_per_outer int, tax_rate decimal(18,3), unit_price decimal(18,2), "
    "recommended_retail_price decimal(18,2), typical_weight_per_unit decimal(18,3), custom_fields string, "
    "is_chiller_stock boolean, last_edited_by int")
IMPORTED_PO_SCHEMA = ("supplier_id int, order_date date, delivery_method_id int, contact_person_id int, "
                      "is_order_finalized boolean, last_edited_by int")

# Feed fields read as text, then converted: (feed field, column, type).
_FEED_FIELDS = [
    ("StockItemName", "stock_item_name", "string"),
    ("Supplier", "supplier_id", "int"),
    ("UnitPackageId", "unit_package_id", "int"),
    ("Brand", "brand", "string"),
    ("LeadTimeDays", "lead_time_days", "int"),
    ("QuantityPerOuter", "quantity_per_outer", "int"),
    ("TaxRate", "tax_rate", "decimal(18,3)"),
    ("UnitPrice", "unit_price", "decimal(18,2)"),
    ("RecommendedRetailPrice", "recommended_retail_price", "decimal(18,2)"),
    ("TypicalWeightPerUnit", "typical_weight_per_unit", "decimal(18,3)"),
    ("CountryOfManufacture", "country_of_manufacture", "string"),
    ("Range", "range", "string"),
    ("OrderDate", "order_date", "date"),
    ("DeliveryMethod", "delivery_method", "string"),
    ("ExpectedDeliveryDate", "expected_delivery_date", "date"),
    ("SupplierReference", "supplier_reference", "string"),
]


def feed_purchase_orders(files: DataFrame) -> DataFrame:
    """One row per purchase-order element: its file, position, fields and array of outer packages.

    Files that are not valid JSON contribute nothing. Quoted numbers are converted to
    the column types; a missing or unconvertible value is NULL.
    """
    orders = jf.document("content", "PurchaseOrders array<string>")["PurchaseOrders"]
    el = files.select("file_id", "landed_at", F.posexplode(orders).alias("order_index", "text")) \
        .withColumn("e", jf.parse("text"))
    e = F.col("e")
    fields = [F.try_variant_get(e, f"$.{src}", "string").try_cast(typ).alias(col) for src, col, typ in _FEED_FIELDS]
    packages = F.coalesce(F.try_variant_get(e, "$.OuterPackageId", "array<string>"),
                          F.array(F.try_variant_get(e, "$.OuterPackageId", "string")))
    return el.select("file_id", "landed_at", "order_index", *fields, packages.alias("packages"))


def feed_packages(feed_orders: DataFrame) -> DataFrame:
    """One row per order and element of its ``OuterPackageId``; one row if that is no array."""
    return feed_orders.select("*", F.posexplode("packages").alias("package_index", "_pkg")) \
        .withColumn("outer_package_id", F.col("_pkg").try_cast("int")).drop("_pkg", "packages")


def shred_purchase_order_feed(files: DataFrame) -> DataFrame:
    """The feed's purchase orders, one row per outer package."""
    return feed_packages(feed_purchase_orders(files))


def with_item_columns(shredded: DataFrame) -> DataFrame:
    """Feed rows with the columns of a stock item: composed name, rebuilt JSON attributes, fixed flags."""
    name = concat_nulls_empty(F.col("stock_item_name"), F.lit(" By supplier "), F.col("supplier_id"),
                              F.lit(" Package "), F.col("outer_package_id"))
    attrs = F.to_json(F.array(F.struct(F.col("country_of_manufacture").alias("CountryOrigin"),
                                       F.col("range").alias("Range"))))
    return shredded.withColumns({"stock_item_name": name, "custom_fields": attrs,
                                 "is_chiller_stock": F.lit(False), "last_edited_by": F.lit(1)})


def with_order_columns(shredded: DataFrame) -> DataFrame:
    """Feed rows with the columns of a purchase order: fixed method, contact, flag and editor."""
    return shredded.withColumns({"delivery_method_id": F.lit(1), "contact_person_id": F.lit(1),
                                 "is_order_finalized": F.lit(True), "last_edited_by": F.lit(1)})


def purchase_order_files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landed_files(spark, folder).filter(F.col("feed") == "purchase_order_json")


def _po_feed(spark: SparkSession, folder: str) -> DataFrame:
    return shred_purchase_order_feed(purchase_order_files(spark, folder))


def import_stock_items(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's stock items to a stock item table; return the table."""
    target = LoadTable(spark, "ods_imported_stock_item",
                       f"{new_run_dir(spark, 'import_stock_items')}/stock_item", IMPORTED_ITEM_SCHEMA)
    return target.append(with_item_columns(_po_feed(spark, folder))).read()


def import_purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's purchase-order headers to a purchase order table; return the table."""
    target = LoadTable(spark, "ods_imported_purchase_order",
                       f"{new_run_dir(spark, 'import_purchase_orders')}/purchase_order", IMPORTED_PO_SCHEMA)
    return target.append(with_order_columns(_po_feed(spark, folder))).read()


# --------------------------------------------------------------------------- exports

def _xml_name(group: str) -> str:
    return group.replace(" ", "_x0020_")


def sales_pivot_json(spark: SparkSession, folder: str) -> DataFrame:
    """Year-by-group sold quantities as one JSON array of objects in year order.

    Members are named by group (spaces kept); NULL cells are omitted. The document is
    one row per year folded into one value: its size is bounded by the number of years.
    """
    cells = sales_by_year_group(spark, folder)
    obj = F.struct(F.col("stockyear"), *[F.col(c).alias(g) for g, c in SALES_VIEW_GROUPS])
    doc = cells.agg(F.sort_array(F.collect_list(F.struct(F.col("stockyear").alias("y"), obj.alias("o")))).alias("a"))
    return doc.select(F.to_json(F.transform("a", lambda x: x["o"])).alias("json"))


def sales_pivot_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Year-by-group sold quantities as one XML fragment, one element per year.

    ``<stockbygroup stockyear="2013" Novelty_x0020_Items="..." .../>``; attributes for
    NULL cells are omitted and decimals are written in plain notation.
    """
    cells = sales_by_year_group(spark, folder)
    attrs = [F.concat(F.lit(' stockyear="'), F.col("stockyear").cast("string"), F.lit('"'))]
    for g, c in SALES_VIEW_GROUPS:
        attrs.append(F.when(F.col(c).isNotNull(),
                            F.concat(F.lit(f' {_xml_name(g)}="'), F.col(c).cast("string"), F.lit('"'))))
    element = F.concat(F.lit("<stockbygroup"), F.concat_ws("", *attrs), F.lit("/>"))
    doc = cells.agg(F.sort_array(F.collect_list(F.struct(F.col("stockyear").alias("y"), element.alias("x")))).alias("a"))
    return doc.select(F.array_join(F.transform("a", lambda x: x["x"]), "").alias("xml"))


# --------------------------------------------------------------------------- invoice archive

ARCHIVE_SCHEMA = "id bigint, delivery_date date, delivery_value string"
INVOICE_FIELDS = [
    "invoice_id", "customer_id", "bill_to_customer_id", "order_id", "delivery_method_id", "contact_person_id",
    "accounts_person_id", "salesperson_person_id", "packed_by_person_id", "invoice_date",
    "customer_purchase_order_number", "is_credit_note", "credit_note_reason", "comments", "delivery_instructions",
    "internal_comments", "total_dry_items", "total_chiller_items", "delivery_run", "run_position",
    "returned_delivery_data", "confirmed_delivery_time", "confirmed_received_by",
]
LINE_FIELDS = ["invoice_line_id", "stock_item_id", "description", "package_type_id", "quantity", "unit_price",
               "tax_rate", "tax_amount", "line_profit", "extended_price"]


def invoice_line_documents(spark: SparkSession, folder: str, customer_id: int) -> DataFrame:
    """One JSON value per invoice line of a customer: invoice and line fields, NULLs omitted."""
    inv = tables.invoices(spark, folder, where=F.col("customer_id") == F.lit(customer_id)).select(*INVOICE_FIELDS)
    lines = tables.invoice_lines(spark, folder).select("invoice_id", *LINE_FIELDS)
    joined = inv.join(lines, "invoice_id")
    doc = F.to_json(F.array(F.struct(*[F.col(c) for c in INVOICE_FIELDS + LINE_FIELDS])))
    return joined.select("invoice_line_id", F.col("invoice_date").alias("delivery_date"), doc.alias("delivery_value"))


def invoice_archive_target(spark: SparkSession, job: str) -> LoadTable:
    return LoadTable(spark, "delivery_archive", f"{new_run_dir(spark, job)}/archive", ARCHIVE_SCHEMA)


def archive_invoice_lines(archive: LoadTable, docs: DataFrame) -> LoadTable:
    """Append documents with ids continuing from the archive's largest id, in (date, line) order."""
    start = current_max(archive.read(), "id")
    rows = with_identity(docs, start, [F.col("delivery_date"), F.col("invoice_line_id")])
    return archive.append(rows)


def invoice_json_load(spark: SparkSession, folder: str, customer_id: int = 4000000000000,
                      day: str | None = None) -> DataFrame:
    """Archive one day's invoice lines of a customer (default: its earliest invoiced day)."""
    docs = invoice_line_documents(spark, folder, customer_id)
    if day is None:
        first = docs.agg(F.min("delivery_date")).first()[0]
    else:
        first = dt.date.fromisoformat(day)
    archive = invoice_archive_target(spark, "invoice_json_load")
    if first is not None:
        archive_invoice_lines(archive, docs.filter(F.col("delivery_date") == F.lit(first)))
    return archive.read()


def invoice_json_backfill(spark: SparkSession, folder: str, customer_id: int = 4000000000000) -> DataFrame:
    """Archive every invoiced day of a customer in date order, as one load.

    Equivalent to running the daily load date by date: ids continue in (date, line)
    order. One distributed numbering replaces the per-date loop.
    """
    archive = invoice_archive_target(spark, "invoice_json_backfill")
    archive_invoice_lines(archive, invoice_line_documents(spark, folder, customer_id))
    return archive.read()


# --------------------------------------------------------------------------- order fact

STAGING_SCHEMA = (
    "order_staging_key bigint, city_id bigint, customer_id bigint, stock_item_id bigint, order_date date, "
    "picked_date date, salesperson_id bigint, picker_id bigint, order_id bigint, description string, "
    "package string, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
    "total_excluding_tax decimal(18,2), tax_amount decimal(18,2), total_including_tax decimal(18,2)")
KEYED_STAGING_SCHEMA = STAGING_SCHEMA + ", city_key bigint, stock_item_key bigint, salesperson_key bigint, picker_key bigint"
FACT_SCHEMA = (
    "city_key bigint, customer_key bigint, stock_item_key bigint, order_date_key date, picked_date_key date, "
    "salesperson_key bigint, picker_key bigint, business_order_id bigint, business_backorder_id bigint, "
    "description string, package string, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
    "total_excluding_tax decimal(18,2), tax_amount decimal(18,2), total_including_tax decimal(18,2), "
    "lineage_key int")


def staged_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One staging row per order line with business ids, dates, package and line amounts.

    Lines need an existing order, a catalog item, a customer version and a current
    delivery city. Staging keys run 1..n in order-id order (line id breaks ties).
    """
    lines = tables.order_lines(spark, folder).select(
        "order_line_id", "order_id", "stock_item_id", "description", "quantity", "unit_price", "tax_rate",
        F.to_date("picking_completed_when").alias("picked_date"))
    o = tables.orders(spark, folder).select(
        "order_id", "customer_id", "order_date", F.col("salesperson_person_id").alias("salesperson_id"),
        F.col("picked_by_person_id").alias("picker_id"))
    items = tables.stock_catalog(spark, folder).select("stock_item_id")
    cities = current_cities(spark, folder).select(F.col("city_id"))
    cust = current_customers(spark, folder).select("customer_id", F.col("delivery_city_id").alias("city_id")) \
        .join(F.broadcast(cities), "city_id", "left_semi")
    rows = lines.join(o, "order_id").join(items, "stock_item_id", "left_semi").join(cust, "customer_id")
    rows = rows.withColumns({
        "package": F.lit("Each"),
        "total_excluding_tax": (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)"),
        "tax_amount": round_x100(tax_x100("quantity", "unit_price", "tax_rate"), "decimal(18,2)"),
        "total_including_tax": round_x100(gross_x100("quantity", "unit_price", "tax_rate"), "decimal(18,2)"),
    })
    numbered = with_positions(rows, [F.col("order_id"), F.col("order_line_id")], name="order_staging_key")
    return conform(numbered, STAGING_SCHEMA)


def staging_target(spark: SparkSession, root: str) -> LoadTable:
    return LoadTable(spark, "order_staging", f"{root}/order_staging", KEYED_STAGING_SCHEMA)


def stage_orders(staging: LoadTable, rows: DataFrame) -> LoadTable:
    """Write the staging table (keys unresolved) and check that the staging key is unique."""
    unresolved = {k: F.lit(None).cast("bigint") for k in ("city_key", "stock_item_key", "salesperson_key", "picker_key")}
    staging.replace(rows.withColumns(unresolved))
    dupes = staging.read().groupBy("order_staging_key").count().filter(F.col("count") > 1)
    if not dupes.isEmpty():
        raise ValueError("order_staging_key is not unique")
    return staging


def resolve_keys(spark: SparkSession, folder: str, staged: DataFrame) -> DataFrame:
    """Add city, item, salesperson and picker surrogate keys (largest key per business id)."""
    dims = tables.dim_keys(spark, folder)
    city = lookup_largest(dims.filter(F.col("dimension") == "city"), "city_id", "dim_key", "city_key")
    item = lookup_largest(dims.filter(F.col("dimension") == "stock_item"), "stock_item_id", "dim_key", "stock_item_key")
    emp = dims.filter(F.col("dimension") == "employee")
    sales = lookup_largest(emp, "employee_id", "dim_key", "salesperson_key")
    picker = lookup_largest(emp, "employee_id", "dim_key", "picker_key")
    out = staged.drop("city_key", "stock_item_key", "salesperson_key", "picker_key")
    out = update_from(out, city, ("city_id", "city_id"), "city_key")
    out = update_from(out, item, ("stock_item_id", "stock_item_id"), "stock_item_key")
    out = update_from(out, sales, ("salesperson_id", "employee_id"), "salesperson_key")
    out = update_from(out, picker, ("picker_id", "employee_id"), "picker_key")
    return conform(out, KEYED_STAGING_SCHEMA)


def fact_rows(keyed: DataFrame) -> DataFrame:
    """Staging rows as order fact rows: customer and lineage keys 0, no backorder id."""
    return conform(keyed.select(
        "city_key", F.lit(0).alias("customer_key"), "stock_item_key", F.col("order_date").alias("order_date_key"),
        F.col("picked_date").alias("picked_date_key"), "salesperson_key", "picker_key",
        F.col("order_id").alias("business_order_id"), F.lit(None).alias("business_backorder_id"),
        "description", "package", "quantity", "unit_price", "tax_rate", "total_excluding_tax", "tax_amount",
        "total_including_tax", F.lit(0).alias("lineage_key")), FACT_SCHEMA)


def fact_target(spark: SparkSession, root: str) -> LoadTable:
    return LoadTable(spark, "order_fact", f"{root}/order_fact", FACT_SCHEMA, partition_by=["order_date_key"],
                     cluster_by=["order_date_key", "business_order_id"])


def load_order_fact(staging: LoadTable, fact: LoadTable) -> LoadTable:
    """Append staging to the fact (partitioned by order date), then empty staging."""
    rows = staging.read()
    if not rows.isEmpty():
        fact.append(fact_rows(rows))
    staging.truncate()
    return fact


def _staged_and_keyed(spark: SparkSession, folder: str, root: str) -> LoadTable:
    staging = stage_orders(staging_target(spark, root), staged_order_rows(spark, folder))
    # The resolved rows go to a new staging version folder; the old one is only read.
    return staging.replace(resolve_keys(spark, folder, staging.read()))


def stage_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The written staging table (business ids and amounts, keys not yet resolved)."""
    staging = stage_orders(staging_target(spark, new_run_dir(spark, "stage_orders")),
                           staged_order_rows(spark, folder))
    return conform(staging.read(), STAGING_SCHEMA)


def resolved_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table after the four key lookups replaced its previous state."""
    return _staged_and_keyed(spark, folder, new_run_dir(spark, "resolve_keys")).read()


def _keyed_staging(spark: SparkSession, folder: str, root: str) -> LoadTable:
    """The staging table written once, with its keys."""
    return staging_target(spark, root).replace(resolve_keys(spark, folder, staged_order_rows(spark, folder)))


def order_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage orders with their keys and load the order fact once; staging is left empty."""
    root = new_run_dir(spark, "load_order_fact")
    staging = _keyed_staging(spark, folder, root)
    return load_order_fact(staging, fact_target(spark, root)).read()


def order_fact_partition_reload(spark: SparkSession, folder: str, reload_year: int = 2016) -> DataFrame:
    """Load the fact for all dates, then reload one year replacing only its date partitions.

    The reload uses dynamic partition overwrite, so dates outside the reloaded rows keep
    their first-load files and every fact row appears exactly once.
    """
    root = new_run_dir(spark, "order_fact_partitioned_write")
    keyed = _keyed_staging(spark, folder, root).read()
    fact = fact_target(spark, root)
    fact.append(fact_rows(keyed))
    fact.overwrite_partitions(fact_rows(keyed.filter(in_year("order_date", reload_year))))
    return fact.read()


# --------------------------------------------------------------------------- upsert

ORDER_LINE_SCHEMA = (
    "order_line_id bigint, order_id bigint, stock_item_id bigint, description string, package_type_id int, "
    "quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), picked_quantity int, "
    "picking_completed_when timestamp_ntz, last_edited_when timestamp_ntz")
UPSERT_BUCKETS = 64


def line_target(spark: SparkSession, root: str) -> LoadTable:
    """Order-line target partitioned into hash buckets of ``order_line_id`` (see ``upsert_latest``)."""
    return LoadTable(spark, "order_line_target", f"{root}/order_lines",
                     ORDER_LINE_SCHEMA + ", id_bucket int", partition_by=["id_bucket"])


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def upsert_latest(target: LoadTable, batch: DataFrame, buckets: int = UPSERT_BUCKETS,
                  tasks_per_bucket: int = 4) -> LoadTable:
    """Merge ``batch`` into ``target`` by ``order_line_id``, keeping each line's latest edit.

    Only the hash buckets touched by the batch are read and rewritten (dynamic
    partition overwrite); the merged buckets are checkpointed first, so the write never
    reads the files it replaces. Order of batches and repeats do not change the result.
    ``buckets`` belongs to the table: choose it once, so that a bucket stays a few gigabytes.
    Up to ``tasks_per_bucket`` tasks write one bucket.
    """
    incoming = conform(batch, ORDER_LINE_SCHEMA).withColumn("id_bucket", _bucket("order_line_id", buckets))
    touched = incoming.select("id_bucket").distinct()
    existing = target.read().join(F.broadcast(touched), "id_bucket", "left_semi")
    merged = latest_per_key(existing.unionByName(incoming), "order_line_id", "last_edited_when")
    share = F.pmod(F.xxhash64("order_line_id", F.lit("share")), F.lit(tasks_per_bucket))
    merged = cut_lineage(merged.repartition("id_bucket", share))
    if target.version == 0:
        return target.replace(merged)
    return target.overwrite_partitions(merged)


def order_lines_upsert(spark: SparkSession, folder: str, split_at: str = "2015-01-01 00:00:00",
                       buckets: int = UPSERT_BUCKETS) -> DataFrame:
    """Upsert all order lines in two batches, later edits first.

    The batches split the table on ``last_edited_when`` and together hold every row.
    The final target holds one row per line id with its latest edit, whatever the batching.
    """
    lines = tables.read_table(spark, folder, "order_lines")
    cut = F.lit(split_at).cast("timestamp_ntz")
    later = lines.filter(F.col("last_edited_when") >= cut)
    earlier = lines.filter(~F.coalesce(F.col("last_edited_when") >= cut, F.lit(False)))
    target = line_target(spark, new_run_dir(spark, "order_lines_upsert"))
    for batch in (later, earlier):
        upsert_latest(target, batch, buckets)
    return conform(target.read(), ORDER_LINE_SCHEMA)

"""How customers order and how well orders are fulfilled.

Every job reduces the large tables to one row per order, customer month or item pair before
it joins or ranks anything, so hot customers and best sellers shrink before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.dates import month_start
from quayside.functions.money import round_x100
from quayside.plans.model import conform, customer_geography, order_line_totals
from quayside.sources import tables


def customer_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the customers of each first-order month who order again n months later."""
    active = tables.read_table(spark, folder, "customer_orders") \
        .select("customer_id", month_start("order_date").alias("month")).distinct()
    # A customer has at most one row per calendar month here.
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    counts = active.withColumn("cohort", cohort) \
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("n_active"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    out = counts.withColumn("n_customers", everyone).withColumn("share", F.col("n_active") / F.col("n_customers"))
    return conform(out, "cohort date, months_since int, n_customers bigint, n_active bigint, share double")


def items_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of items on common orders, with their lift over chance.

    An order's items meet in a self-join on the order, which can split a very large order over
    tasks; pairs are counted before they are shuffled.
    """
    held = tables.read_table(spark, folder, "order_lines").select("order_id", "stock_item_id") \
        .repartition("order_id").distinct()
    a, b = held.withColumnRenamed("stock_item_id", "item_a"), held.withColumnRenamed("stock_item_id", "item_b")
    pairs = a.join(b, "order_id").filter("item_a < item_b").groupBy("item_a", "item_b") \
        .agg(F.count(F.lit(1)).alias("n_together"))
    per_item = held.groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("n"))
    n_orders = held.agg(F.count_distinct("order_id").cast("double")).scalar()
    out = pairs.join(per_item.select(F.col("stock_item_id").alias("item_a"), F.col("n").alias("n_a")), "item_a") \
        .join(per_item.select(F.col("stock_item_id").alias("item_b"), F.col("n").alias("n_b")), "item_b") \
        .withColumn("lift", F.col("n_together") * n_orders / (F.col("n_a").cast("double") * F.col("n_b")))
    return conform(out, "item_a bigint, item_b bigint, n_together bigint, n_a bigint, n_b bigint, lift double")


def order_fulfilment_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered, on time and in full per customer state and order month.

    Ordered and billed quantities are stacked and summed per order and item, so no line is
    joined to another line. Credit notes don't count as invoices.
    """
    inv = tables.invoices(spark, folder, where=~F.col("is_credit_note") & F.col("order_id").isNotNull()) \
        .select("invoice_id", "order_id", "confirmed_delivery_time")
    ordered = tables.order_lines(spark, folder).select(
        "order_id", "stock_item_id", F.col("quantity").cast("bigint").alias("open"), F.lit(True).alias("is_order"))
    billed = tables.invoice_lines(spark, folder).select("invoice_id", "stock_item_id", "quantity") \
        .join(inv.select("invoice_id", "order_id"), "invoice_id") \
        .select("order_id", "stock_item_id", (-F.col("quantity").cast("bigint")).alias("open"), F.lit(False).alias("is_order"))
    filled = ordered.unionByName(billed).groupBy("order_id", "stock_item_id") \
        .agg(F.sum("open").alias("open"), F.bool_or("is_order").alias("is_order")) \
        .groupBy("order_id").agg(F.bool_and(F.col("open") <= 0).alias("in_full"), F.bool_or("is_order").alias("has_lines")) \
        .filter("has_lines")
    delivery = inv.groupBy("order_id").agg(
        F.when(F.bool_and(F.col("confirmed_delivery_time").isNotNull()),
               F.to_date(F.max("confirmed_delivery_time"))).alias("delivered_on"))
    per_order = tables.orders(spark, folder).select("order_id", "customer_id", "order_date", "expected_delivery_date") \
        .join(filled, "order_id").join(delivery, "order_id", "left")
    geo = customer_geography(spark, folder).select("customer_id", "country_name", "state_province_code")
    delivered = F.col("delivered_on").isNotNull()
    on_time = F.col("delivered_on") <= F.col("expected_delivery_date")
    out = per_order.join(geo, "customer_id") \
        .groupBy("country_name", "state_province_code", month_start("order_date").alias("month")).agg(
            F.count(F.lit(1)).alias("n_orders"), F.count_if(delivered).alias("n_delivered"),
            F.count_if(on_time).alias("n_on_time"), F.count_if(delivered & F.col("in_full")).alias("n_in_full"),
            F.count_if(on_time & F.col("in_full")).alias("n_perfect"),
            F.avg(F.datediff("delivered_on", "order_date")).alias("avg_days"))
    return conform(out, "country_name string, state_province_code string, month date, n_orders bigint, "
                        "n_delivered bigint, n_on_time bigint, n_in_full bigint, n_perfect bigint, avg_days double")


def last_price_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with the price the same customer last paid for that item on an earlier date.

    Lines are reduced to one row per customer, item and date before anything looks back, so a
    customer who orders one item all the time has as many rows there as days.
    """
    lines = tables.order_lines(spark, folder).select("order_line_id", "order_id", "stock_item_id", "unit_price") \
        .join(tables.orders(spark, folder).select("order_id", "customer_id", "order_date"), "order_id")
    key = ["customer_id", "stock_item_id", "order_date"]
    priced = F.when(F.col("unit_price").isNotNull(), F.struct("order_id", "order_line_id", "unit_price"))
    days = lines.groupBy(*key).agg(F.max(priced).alias("line"))
    earlier = Window.partitionBy("customer_id", "stock_item_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    dated = F.when(F.col("line").isNotNull(), F.struct(F.col("order_date").alias("day"), "line"))
    last = days.select(*key, F.last(dated, ignorenulls=True).over(earlier).alias("last"))
    out = lines.join(last, key).withColumns({
        "last_order_line_id": F.col("last.line.order_line_id"), "last_order_date": F.col("last.day"),
        "last_price": F.col("last.line.unit_price")})
    return conform(out, "order_line_id bigint, customer_id bigint, stock_item_id bigint, order_date date, "
                        "unit_price decimal(18,2), last_order_line_id bigint, last_order_date date, last_price decimal(18,2)")


def order_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Number and value of the orders that wait for their invoice at the end of each day.

    Each order counts up on its date and down when it is invoiced. Only the sums per day, one row
    for each day of the calendar, are added up in order.
    """
    invoiced = tables.invoices(spark, folder, where=~F.col("is_credit_note") & F.col("order_id").isNotNull()) \
        .groupBy("order_id").agg(F.min("invoice_date").alias("invoiced"))
    orders = tables.orders(spark, folder).select("order_id", "order_date").join(invoiced, "order_id", "left") \
        .join(order_line_totals(spark, folder).select("order_id", "gross_x100"), "order_id", "left") \
        .select(F.col("order_date").alias("opened"), F.greatest("order_date", "invoiced").alias("closed"), "invoiced",
                F.coalesce("gross_x100", F.lit(0)).alias("gross"))
    change = F.inline(F.array(
        F.struct(F.col("opened").alias("day"), F.lit(1).alias("opens"), F.lit(0).alias("closes"), F.col("gross")),
        F.struct(F.when(F.col("invoiced").isNotNull(), F.col("closed")).alias("day"), F.lit(0).alias("opens"),
                 F.lit(1).alias("closes"), (-F.col("gross")).alias("gross"))))
    changes = orders.select(change).filter("day is not null").groupBy("day").agg(
        F.sum("opens").alias("n_opened"), F.sum("closes").alias("n_closed"), F.sum("gross").cast("decimal(38,5)").alias("gross"))
    calendar = changes.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a is not null") \
        .select(F.explode(F.sequence("a", "b")).alias("day"))
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = calendar.join(changes, "day", "left").fillna(0, ["n_opened", "n_closed"]) \
        .withColumn("n_open", F.sum(F.col("n_opened") - F.col("n_closed")).over(until)) \
        .withColumn("open_gross", round_x100(F.coalesce(F.sum("gross").over(until), F.lit(0)))) \
        .withColumn("is_peak", F.col("n_open") == F.max("n_open").over(Window.partitionBy()))
    return conform(out, "day date, n_opened bigint, n_closed bigint, n_open bigint, open_gross decimal(38,2), is_peak boolean")


def invoiced_profit_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Invoiced value, profit and customers by place and period, with every subtotal.

    A customer has one city, so once the lines are reduced to customers and periods, counting
    rows counts distinct customers at every level.
    """
    invoices = tables.invoices(spark, folder, where=~F.col("is_credit_note")) \
        .select("invoice_id", "customer_id", month_start("invoice_date").alias("month"))
    months = tables.invoice_lines(spark, folder).select(
        "invoice_id", (F.col("extended_price") - F.col("tax_amount")).alias("net"), F.col("line_profit").alias("profit")) \
        .join(invoices, "invoice_id").groupBy("customer_id", F.year("month").alias("year"), "month").agg(
            F.sum("net").alias("net"), F.sum("profit").alias("profit"))
    periods = months.groupingSets(
        [["customer_id", "year", "month"], ["customer_id", "year"], ["customer_id"]], "customer_id", "year", "month") \
        .agg(F.sum("net").alias("net"), F.sum("profit").alias("profit"))
    place = ["country_name", "state_province_code", "delivery_city_id"]
    out = periods.join(customer_geography(spark, folder).select("customer_id", *place), "customer_id").groupingSets(
        [[*place[:k], "year", "month"] for k in range(4)], *place, "year", "month").agg(
            F.sum("net").alias("net"), F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("n_customers")) \
        .withColumnRenamed("delivery_city_id", "city_id").filter("n_customers > 0")
    return conform(out, "country_name string, state_province_code string, city_id bigint, year int, month date, "
                        "net decimal(38,2), profit decimal(38,2), n_customers bigint")

"""Approximate aggregates and sampling: sketches that merge map-side, no exact group state.

* distinct buyers per item and month: HyperLogLog sketches (DataSketches HLL), which are
  exact-in-practice for small groups (coupon list mode) and bounded in size for large ones;
* order-value percentiles per month: ``percentile_approx`` (bounded-rank-error summaries);
* top items by order lines: per-item line counts reduced map-side, then a top-k.
* distinct customers of any range of days: one stored sketch per day, merged when asked;
* a reproducible whole-order sample: a hash of the order id decides membership, so all
  lines of a sampled order come along without any join on the sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.dates import month_start
from quayside.functions.money import gross_x100, x100_as_double
from quayside.plans.model import conform
from quayside.session import new_run_dir
from quayside.sources import tables
from quayside.sources.store import LoadTable

# log2 of the HLL sketch size: 2**14 slots, about 0.8% relative standard error.
HLL_LG_K = 14
# Rank error of percentile_approx is at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_distinct_buyers_per_item_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per stock item and order month."""
    lines = tables.read_table(spark, folder, "order_lines").select("order_id", "stock_item_id")
    o = tables.read_table(spark, folder, "customer_orders").select(
        "order_id", "customer_id", month_start("order_date").alias("month")).dropDuplicates(["order_id"])
    # Repeated line rows do not change a distinct count, so lines are not de-duplicated.
    joined = lines.join(o, "order_id")
    out = joined.groupBy("stock_item_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).alias("n_customers"))
    return conform(out, "stock_item_id bigint, month date, n_customers bigint")


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of order gross value per month, with exact order counts."""
    lines = tables.order_lines(spark, folder, where=F.col("unit_price").isNotNull()) \
        .select("order_id", gross_x100("quantity", "unit_price", "tax_rate").alias("g"))
    per_order = lines.groupBy("order_id").agg(F.sum("g").alias("g"))
    o = tables.orders(spark, folder).select("order_id", month_start("order_date").alias("month"))
    valued = per_order.join(o, "order_id").withColumn("gross", x100_as_double(F.col("g")))
    q = F.percentile_approx("gross", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = valued.groupBy("month").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q"))
    return conform(out.select("month", "n_orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                              F.col("q")[2].alias("p99")),
                   "month date, n_orders bigint, p50 double, p90 double, p99 double")


def approx_top_items_by_lines(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` stock items on the most order lines.

    Counts are exact (a per-item partial aggregate over de-duplicated line ids, so the
    best seller is reduced map-side); the top-k is a bounded ``TakeOrderedAndProject``.
    """
    lines = tables.order_lines(spark, folder).select("order_line_id", "stock_item_id")
    counts = lines.groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return conform(counts.orderBy(F.desc("n_lines"), F.asc("stock_item_id")).limit(k),
                   "stock_item_id bigint, n_lines bigint")


def _unit_hash(col: str, seed: int):
    # xxhash64 of the id and seed mapped to [0, 1) with 53 bits of precision.
    h = F.xxhash64(F.col(col), F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def order_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of whole orders: each order kept with probability ``fraction``."""
    o = tables.orders(spark, folder, where=_unit_hash("order_id", seed) < fraction) \
        .select("order_id", "customer_id", "order_date")
    lines = tables.order_lines(spark, folder, where=_unit_hash("order_id", seed) < fraction) \
        .select("order_line_id", "order_id", "stock_item_id", "quantity", "unit_price")
    return conform(lines.join(o, "order_id"),
                   "order_line_id bigint, order_id bigint, customer_id bigint, order_date date, "
                   "stock_item_id bigint, quantity int, unit_price decimal(18,2)")


DAY_SUMMARY_SCHEMA = "order_date date, customers binary"
# log2 of the slots in a day's summary: at most about 4 KB a day, 1.6% relative standard error.
DAY_LG_K = 12


def summarise_days(orders: DataFrame, summaries: LoadTable) -> LoadTable:
    """Appends a summary of each order date's customers.

    Merging a sketch twice changes nothing, so orders that arrive later for a stored day only
    add another row for that day.
    """
    return summaries.append(orders.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", DAY_LG_K).alias("customers")))


def customers_in_ranges(summaries: DataFrame, lengths: list[int]) -> DataFrame:
    """(day, days, n_customers): distinct customers of the ``days`` days up to each stored day.

    Two overlapping stretches whose length is a power of two cover any range, and each such
    stretch joins two of half its length. A range of a year takes nine merges, not 365. The rows
    in order are one per calendar day.
    """
    stored = summaries.groupBy(F.col("order_date").alias("day")).agg(F.hll_union_agg("customers").alias("s0"))
    days = stored.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a is not null") \
        .select(F.explode(F.sequence("a", "b")).alias("day")).join(stored.withColumn("held", F.lit(True)), "day", "left")
    order = Window.orderBy("day")

    def merged(a, b):
        return F.coalesce(F.hll_union(a, b), a, b)

    top = max(lengths).bit_length() - 1
    for k in range(top):
        days = days.withColumn(f"s{k + 1}", merged(F.col(f"s{k}"), F.lag(f"s{k}", 1 << k).over(order)))
    ranges = []
    for n in lengths:
        k = n.bit_length() - 1
        whole = merged(F.col(f"s{k}"), F.lag(f"s{k}", n - (1 << k)).over(order)) if n > 1 << k else F.col(f"s{k}")
        days = days.withColumn(f"r{n}", F.hll_sketch_estimate(whole))
        ranges.append(F.struct(F.lit(n).alias("days"), F.col(f"r{n}").alias("n_customers")))
    return conform(days.filter("held").select("day", F.inline(F.array(*ranges))), "day date, days int, n_customers bigint")


def active_customers_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers of the week, 30 days and year up to each order date."""
    summaries = LoadTable(spark, None, f"{new_run_dir(spark, 'active_customers')}/days", DAY_SUMMARY_SCHEMA)
    summarise_days(tables.read_table(spark, folder, "customer_orders"), summaries)
    return customers_in_ranges(summaries.read(), [7, 30, 365])

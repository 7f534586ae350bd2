"""Loads, pipeline, file jobs, exports and estimates: laws and brute-force comparisons."""

import datetime as dt
import json
import math
import os
import xml.etree.ElementTree as ET
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.plans import estimates, refinement, reports, warehouse, wrangling
from quayside.session import new_run_dir
from quayside.sources.store import LoadRejected
from tests.helpers import landed, line, movie, movie_file, order, write_table

D = dt.date(2013, 1, 10)


@pytest.fixture
def order_folder(spark, scratch_dir):
    days = [D - dt.timedelta(days=1), D, D + dt.timedelta(days=7), D + dt.timedelta(days=8)]
    orders = [order(i + 1, d) for i, d in enumerate(days)] + [order(9, D)]          # order 9 has no lines
    orders.append(order(5, D + dt.timedelta(days=7)))                               # only an unpriced line
    orders.append(order(2, D))                                                      # a re-sent copy
    lines = [line(10 * (i + 1), i + 1, 1, "0.05") for i in range(4)] + [line(11, 1, 1, "0.05"), line(21, 2, 1, "0.05")]
    lines.append(line(21, 2, 1, "0.05"))                                            # a re-sent copy
    lines.append(line(31, 3, 2, None))                                              # no price
    lines.append(line(51, 5, 2, None))
    write_table(spark, scratch_dir, "customer_orders", orders)
    write_table(spark, scratch_dir, "order_lines", lines)
    return scratch_dir


def test_daily_load_guard(spark, order_folder):
    target = warehouse.order_totals_target(spark, new_run_dir(spark, "t"))
    warehouse.run_daily_order_loads(spark, order_folder, target, [D])
    before = sorted(tuple(r) for r in target.read().collect())
    assert before == [(2, D, Decimal("0.11"), 1)]                                   # two 0.055 lines, rounded once
    totals = warehouse.order_totals(spark, order_folder, D, D)
    with pytest.raises(LoadRejected):
        warehouse.daily_order_load(target, totals, D)
    assert sorted(tuple(r) for r in target.read().collect()) == before
    empty_day = D + dt.timedelta(days=3)
    warehouse.daily_order_load(target, warehouse.order_totals(spark, order_folder, empty_day, empty_day), empty_day)
    assert target.read().count() == 1


def test_rolling_load_window(spark, order_folder):
    target = warehouse.order_totals_target(spark, new_run_dir(spark, "t"))
    target.append(spark.createDataFrame([(99, None, Decimal("1.00"), 1), (98, dt.date(2000, 1, 1), Decimal("1"), 1)],
                                        warehouse.ORDER_TOTALS_SCHEMA))
    warehouse.rolling_order_load(target, spark, order_folder, D)
    got = sorted((r.order_id, r.order_total) for r in target.read().collect())
    # d-1 and d+8 stay out; the NULL-dated row stays; the row before d is deleted.
    assert got == [(2, Decimal("0.11")), (3, Decimal("0.06")), (5, None), (99, Decimal("1.00"))]


@pytest.fixture
def movie_folder(spark, scratch_dir):
    g = [{"id": 1, "name": "Drama"}, {"id": 2, "name": ""}]
    f1 = movie_file([movie(1, 90, g), movie(2, -90, [{"id": 3, "name": "Comedy"}]), movie(3, 0, []),
                     movie(4, None, None), movie(5, 95, None, budget=10.0), movie(5, 95, None, budget=10.0)])
    f2 = movie_file([movie(1, 100, [{"id": 4, "name": "Drama "}], title="T2"), movie(6, -5, [{"id": 7, "name": "X"}])])
    files = [landed(1, "movie_json", "a.json", f1, 0), landed(2, "movie_json", "b.json", f2, 1),
             landed(3, "movie_json", "bad.json", f1[:50], 2), landed(4, "movie_json", "a.json", f1, 3)]
    write_table(spark, scratch_dir, "landed_files", files)
    return scratch_dir


def _silver_rows(df):
    return sorted((r.Id, r.Title, r.RunTime, r.Budget, tuple(r.genres_id) if r.genres_id is not None else None)
                  for r in df.collect())


def test_pipeline_rules(spark, movie_folder):
    job = refinement.MovieRefinement(spark, new_run_dir(spark, "t"))
    silver = _silver_rows(job.run(spark.read.parquet(os.path.join(movie_folder, "landed_files.parquet"))))
    assert silver == [
        (1, "T", 90, 5.0e6, (1, 2, 4)), (1, "T2", 100, 5.0e6, (1, 2, 4)),  # union of ids; blank-named id kept
        (2, "T", 90, 5.0e6, (3,)),                                    # repaired: runtime negated
        (3, "T", 0, 5.0e6, None),                                     # runtime 0 is repaired to 0
        (5, "T", 95, 1.0e6, None),                                    # budget floored; repeat collapsed
        (6, "T", 5, 5.0e6, (7,)),
    ]
    statuses = Counter((r.col.Id, r.status) for r in job.bronze.read().collect())
    assert statuses[(4, "new")] == 2                                  # NULL runtime stays new (landed twice)
    assert statuses[(5, "loaded")] == 4                               # every repeated bronze row updated
    assert not [s for (i, s) in statuses if s == "quarantined"]
    lookup = sorted((r.id, r.name) for r in job.lookup.read().collect())
    assert lookup == [(1, "Drama"), (3, "Comedy"), (4, "Drama "), (7, "X")]


def test_bronze_holds_every_landed_record(spark, movie_folder):
    bronze = refinement.movie_bronze_ingest(spark, movie_folder).collect()
    assert len(bronze) == 6 + 2 + 6                               # a.json landed twice, b.json once
    assert {r.status for r in bronze} == {"new"} and {r.datasource for r in bronze} == {"a.json", "b.json"}


@pytest.mark.parametrize("stop", refinement.STEPS[:-1])
def test_pipeline_resume_equals_one_run(spark, movie_folder, stop):
    files = spark.read.parquet(os.path.join(movie_folder, "landed_files.parquet"))
    once = refinement.MovieRefinement(spark, new_run_dir(spark, "once"))
    want = _silver_rows(once.run(files))
    work = new_run_dir(spark, "resume")
    with pytest.raises(refinement.StopRequested):
        refinement.MovieRefinement(spark, work).run(files, stop_after=stop)
    again = refinement.MovieRefinement(spark, work)
    assert _silver_rows(again.run(files)) == want
    assert again.bronze.read().count() == once.bronze.read().count()
    assert sorted(tuple(r) for r in again.lookup.read().collect()) == sorted(tuple(r) for r in once.lookup.read().collect())


def test_shards_are_contiguous_disjoint_complete(spark, movie_folder):
    out = wrangling.json_shard_export(spark, movie_folder, n_shards=8).collect()
    n = 6 + 2 + 6                                                     # two readable copies of a.json, and b.json
    assert sorted(r.position for r in out) == list(range(n))
    size = math.ceil(n / 8)
    assert all(r.shard == r.position // size for r in out)
    first = min(out, key=lambda r: r.position)
    assert json.loads(first.record)["Id"] == 1 and "UpdatedBy" in json.loads(first.record)


def _clean_by_hand(content: str) -> list[tuple]:
    rows = []
    for raw in content.splitlines()[1:]:
        if not raw.strip():
            continue
        f = [x.strip() or None for x in raw.split("\t")] + [None] * 5
        first, last, email, phone, address = f[:5]
        phone = (phone.replace("-", "") or None) if phone else None
        rows.append((first.title() if first else None, last.title() if last else None, email, phone, address))
    return rows


def test_contacts_match_plain_python(spark, sf001):
    files = spark.read.parquet(os.path.join(sf001, "landed_files.parquet")).filter("feed = 'contact_tsv'").collect()
    want = Counter(row for f in files for row in _clean_by_hand(f.content))
    got = Counter(tuple(r) for r in wrangling.contacts_clean_merge(spark, sf001).collect())
    assert got == want


def test_positional_phone_copy(spark, scratch_dir):
    # Made-up contacts: the second file is longer than the first.
    head = "FirstName\tLastName\tEmail\tPhone\tAddress\n"
    f1 = head + "a\tb\tc\t111-1\td\n\n e \tf\tg\t222-2\th\n"
    f2 = head + "i\tj\tk\t333\tl\nm\tn\to\t444\tp\nq\tr\ts\t555\tt\n"
    write_table(spark, scratch_dir, "landed_files", [landed(2, "contact_tsv", "2.txt", f2, 5),
                                                     landed(1, "contact_tsv", "1.txt", f1, 1)])
    got = sorted((r.first_name, r.phone) for r in wrangling.contacts_positional_phone_copy(spark, scratch_dir).collect())
    assert got == [("A", "1111"), ("E", "2222"), ("I", "1111"), ("M", "2222"), ("Q", None)]


def test_landed_file_validation(spark, scratch_dir):
    ok_tsv = "FirstName\tLastName\tEmail\tPhone\tAddress\na\tb\tc\td\te\n\n"
    files = [landed(1, "movie_json", "m.json", movie_file([movie(1, 1)]), 0),
             landed(2, "movie_json", "m.json", movie_file([movie(1, 1)]), 1),        # repeated delivery
             landed(3, "movie_json", "t.json", '{"movie": [', 2),                     # truncated
             landed(4, "contact_tsv", "c.txt", ok_tsv, 3),
             landed(5, "contact_tsv", "d.txt", "Name\tEmail\nx\ty\n", 4),             # wrong header
             landed(6, "purchase_order_json", "p.json", '{"PurchaseOrders": [{}, {}]}', 5)]
    write_table(spark, scratch_dir, "landed_files", files)
    got = {r.file_id: (r.is_valid, r.n_records, r.is_repeat) for r in wrangling.landed_file_validation(spark, scratch_dir).collect()}
    assert got == {1: (True, 1, False), 2: (True, 1, True), 3: (False, None, False), 4: (True, 1, False),
                   5: (False, None, False), 6: (True, 2, False)}


def test_invoice_backfill_equals_daily_loads(spark, sf001):
    customer = 4000000000000
    docs = warehouse.invoice_line_documents(spark, sf001, customer)
    days = sorted(r[0] for r in docs.select("delivery_date").distinct().collect())
    archive = warehouse.invoice_archive_target(spark, "t")
    for d in days:
        warehouse.archive_invoice_lines(archive, docs.filter(F.col("delivery_date") == F.lit(d)))
    daily = sorted((r.id, r.delivery_date, json.loads(r.delivery_value)[0]["invoice_line_id"]) for r in archive.read().collect())
    backfill = sorted((r.id, r.delivery_date, json.loads(r.delivery_value)[0]["invoice_line_id"])
                      for r in warehouse.invoice_json_backfill(spark, sf001, customer).collect())
    assert daily == backfill and [r[0] for r in daily] == list(range(1, len(daily) + 1))


def test_invoice_documents_hold_all_fields(spark, sf001):
    row = warehouse.invoice_json_load(spark, sf001).orderBy("id").first()
    doc = json.loads(row.delivery_value)
    assert isinstance(doc, list) and len(doc) == 1
    assert set(doc[0]) <= set(warehouse.INVOICE_FIELDS + warehouse.LINE_FIELDS)
    assert {"invoice_id", "invoice_line_id", "extended_price"} <= set(doc[0])


def test_exports_hold_the_pivot_cells(spark, sf001):
    cells = {r.stockyear: r.asDict() for r in reports.sales_by_year_group(spark, sf001).collect()}
    doc = json.loads(warehouse.sales_pivot_json(spark, sf001).first().json)
    assert [o["stockyear"] for o in doc] == sorted(cells)
    xml = warehouse.sales_pivot_xml(spark, sf001).first().xml
    elements = list(ET.fromstring(f"<root>{xml}</root>"))
    assert [int(e.get("stockyear")) for e in elements] == sorted(cells)
    for obj, el in zip(doc, elements):
        for group, col in reports.SALES_VIEW_GROUPS:
            want = cells[obj["stockyear"]][col]
            assert (Decimal(str(obj[group])) if group in obj else None) == want
            attr = el.get(group.replace(" ", "_x0020_"))
            assert (Decimal(attr) if attr is not None else None) == want


def test_feed_import_matches_plain_python(spark, sf001):
    files = spark.read.parquet(os.path.join(sf001, "landed_files.parquet")).filter("feed = 'purchase_order_json'").collect()
    want = []
    for f in files:
        try:
            doc = json.loads(f.content)
        except ValueError:
            continue
        for po in doc.get("PurchaseOrders", []):
            pkgs = po.get("OuterPackageId")
            for p in (pkgs if isinstance(pkgs, list) else [pkgs]):
                sup = po.get("Supplier")
                want.append(f"{po.get('StockItemName') or ''} By supplier {int(sup) if sup else ''} Package "
                            f"{int(p) if p is not None else ''}")
    got = [r.stock_item_name for r in warehouse.import_stock_items(spark, sf001).collect()]
    assert Counter(got) == Counter(want)


def test_distinct_buyer_estimates(spark, sf001):
    est = {(r.stock_item_id, r.month): r.n_customers
           for r in estimates.approx_distinct_buyers_per_item_month(spark, sf001).collect()}
    exact_df = spark.read.parquet(os.path.join(sf001, "order_lines.parquet")).join(
        spark.read.parquet(os.path.join(sf001, "customer_orders.parquet")), "order_id") \
        .groupBy("stock_item_id", F.trunc("order_date", "month").alias("month")) \
        .agg(F.count_distinct("customer_id").alias("n"))
    exact = {(r.stock_item_id, r.month): r.n for r in exact_df.collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n
        assert abs(est[k] - n) <= 0.15 * n


def test_quantiles_are_close_in_rank(spark, sf001):
    got = {r.month: r for r in estimates.approx_order_value_quantiles(spark, sf001).collect()}
    lines = spark.read.parquet(os.path.join(sf001, "order_lines.parquet")).dropDuplicates(["order_line_id"]) \
        .filter("unit_price is not null")
    orders = spark.read.parquet(os.path.join(sf001, "customer_orders.parquet")).dropDuplicates(["order_id"])
    per = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price") * (100 + F.col("tax_rate")))
                                        .cast("double").alias("g")) \
        .join(orders, "order_id").groupBy(F.trunc("order_date", "month").alias("m")).agg(F.sort_array(F.collect_list("g")).alias("v"))
    for r in per.collect():
        values = [x / 100 for x in r.v]
        n = len(values)
        assert got[r.m].n_orders == n
        for q, v in ((0.5, got[r.m].p50), (0.9, got[r.m].p90), (0.99, got[r.m].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_order_sample_laws(spark, sf001):
    a = estimates.order_sample(spark, sf001, seed=11).collect()
    b = estimates.order_sample(spark, sf001, seed=11).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    lines = spark.read.parquet(os.path.join(sf001, "order_lines.parquet")).dropDuplicates(["order_line_id"])
    sampled = {r.order_id for r in a}
    per_order = Counter(r.order_id for r in lines.filter(F.col("order_id").isin(list(sampled))).collect())
    assert Counter(r.order_id for r in a) == per_order                            # whole orders only
    n = spark.read.parquet(os.path.join(sf001, "customer_orders.parquet")).select("order_id").distinct().count()
    assert abs(len(sampled) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n)


def test_top_items_include_the_best_seller(spark, sf001):
    got = estimates.approx_top_items_by_lines(spark, sf001).collect()
    exact = spark.read.parquet(os.path.join(sf001, "order_lines.parquet")).dropDuplicates(["order_line_id"]) \
        .groupBy("stock_item_id").count().orderBy(F.desc("count")).collect()
    assert len(got) == min(20, len(exact))
    assert got[0].stock_item_id == exact[0].stock_item_id and got[0].n_lines == exact[0]["count"]


def test_lead_time_mean_truncates_toward_zero(spark, scratch_dir):
    # Made-up suppliers and purchase orders: lead times (1, 2) and (-1, -2) in two states.
    day = dt.date(2014, 3, 1)
    write_table(spark, scratch_dir, "geo_cities", [
        {"city_id": c, "city_name": f"C{c}", "state_province_code": s, "state_province_name": s, "country_name": "X",
         "valid_from": dt.datetime(2010, 1, 1), "valid_to": dt.datetime(9999, 12, 31)} for c, s in [(1, "AA"), (2, "BB")]])
    write_table(spark, scratch_dir, "trade_suppliers", [
        {"supplier_id": s, "supplier_name": f"S{s}", "supplier_category": "x", "delivery_city_id": s,
         "phone_number": "1", "payment_days": 30} for s in (1, 2)])
    pos = [(1, 1, 1), (2, 1, 2), (3, 2, -1), (4, 2, -2), (5, 2, None)]
    write_table(spark, scratch_dir, "purchase_orders", [
        {"purchase_order_id": i, "supplier_id": s, "order_date": day, "delivery_method_id": 1, "contact_person_id": 1,
         "expected_delivery_date": day + dt.timedelta(days=d) if d is not None else None, "is_order_finalized": True,
         "last_edited_by": 1, "last_edited_when": dt.datetime(2014, 3, 1)} for i, s, d in pos])
    got = {r.state_province_code: r.days for r in reports.lead_time_by_state(spark, scratch_dir).collect()}
    assert got == {"AA": 1, "BB": -1}


def test_budget_floor_keeps_null(spark):
    recs = spark.createDataFrame(
        [(movie(i, 10, None, budget=b),) for i, b in enumerate([0.0, 1.0e6, 1.0e6 + 1, None])],
        "col " + refinement.MOVIE_RECORD.simpleString())
    got = {r.Id: r.Budget for r in refinement.silver_transform(recs).collect()}
    assert got == {0: 1.0e6, 1: 1.0e6, 2: 1.0e6 + 1, 3: None}


def test_invoice_page_past_the_end(spark, scratch_dir):
    # Made-up invoices: fewer rows than the page offset.
    write_table(spark, scratch_dir, "invoices", [
        {"invoice_id": i, "customer_id": 1, "bill_to_customer_id": 1, "order_id": i, "delivery_method_id": 1,
         "contact_person_id": 1, "accounts_person_id": 1, "salesperson_person_id": 1, "packed_by_person_id": 1,
         "invoice_date": dt.date(2013, 1, 1 + i % 20), "customer_purchase_order_number": "x", "is_credit_note": False,
         "delivery_instructions": "x", "total_dry_items": 1, "total_chiller_items": 0,
         "last_edited_when": dt.datetime(2013, 1, 1)} for i in range(30)])
    assert reports.invoice_page(spark, scratch_dir).count() == 0
    page = reports.invoice_page(spark, scratch_dir, offset=25, size=50).collect()
    assert [r.position for r in page] == [26, 27, 28, 29, 30]

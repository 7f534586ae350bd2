"""Plan shape: filters reach the scan, columns are pruned, no Python or global windows in report plans."""

import inspect
import re

import pytest

from quayside.plans import reports


@pytest.fixture
def plan_of(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")

    def plan(df) -> str:
        capsys.readouterr()
        df.explain(mode="formatted")
        return capsys.readouterr().out

    yield plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_year_filter_reaches_the_order_scan(spark, sf001, plan_of):
    plan = plan_of(reports.top_item_by_city(spark, sf001, year=2016))
    assert "GreaterThanOrEqual(order_date,2016-01-01)" in plan
    assert "LessThan(order_date,2017-01-01)" in plan


def test_ledger_filter_reaches_the_scan(spark, sf001, plan_of):
    plan = plan_of(reports.stock_on_hand_as_of(spark, sf001))
    assert "LessThan(transaction_occurred_when" in plan


def test_line_scan_reads_only_needed_columns(spark, sf001, plan_of):
    plan = plan_of(reports.item_monthly_sales(spark, sf001))
    schemas = [s for s in plan.split("\n") if s.startswith("ReadSchema:") and "order_line_id" in s]
    assert schemas and all("description" not in s for s in schemas)


@pytest.mark.parametrize("job", [reports.top_item_by_city, reports.monthly_sales_by_state, reports.delivery_events,
                                 reports.item_tags, reports.stock_balance, reports.customer_order_summary])
def test_reports_stay_in_the_jvm(spark, sf001, plan_of, job):
    plan = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\([^,()]*(ASC|DESC)")


@pytest.mark.parametrize("job", [j for name, j in inspect.getmembers(reports, inspect.isfunction)
                                 if not name.startswith("_") and j.__module__ == reports.__name__
                                 and name != "invoice_page"])
def test_no_report_windows_over_all_rows(spark, sf001, plan_of, job):
    # Only the page query numbers rows globally, and only the offset + size rows it keeps.
    assert not UNPARTITIONED_WINDOW.search(plan_of(job(spark, sf001)))


def test_window_check_detects_a_global_window(spark, sf001, plan_of):
    assert UNPARTITIONED_WINDOW.search(plan_of(reports.invoice_page(spark, sf001)))

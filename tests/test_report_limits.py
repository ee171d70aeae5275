"""Boundary tests for finance and delivery reports, using small synthetic inputs and hand-calculated results."""

import pytest

from tallyhouse.plans.assets.jobs import asset_post_build_tests
from tallyhouse.plans.assets.reports import fund_overview
from tallyhouse.plans.monitoring.capacity import aggregate_daily_scaling
from tallyhouse.plans.monitoring.reports import (
    error_hourly_spikes,
    platform_health_breakdown,
)
from tallyhouse.plans.o2c.reports import o2c_event_summary
from tallyhouse.plans.quality.reports import (
    enrichment_gaps,
    fund_source_freshness,
    missing_loads,
)
from tallyhouse.plans.receivables.reports import ar_aging_by_company
from tests.making import (
    make_df,
    invoice,
    order,
    payment,
    collect_sorted_rows,
    make_source_feeds,
    statement,
    make_transaction,
)


@pytest.fixture
def report(spark, tmp_path):
    return lambda report_fn, **feeds: report_fn(
        spark, make_source_feeds(tmp_path, **feeds).source_dir
    )


def make_load_rows(timestamp_col: str, **load_times: list[str]) -> list[dict]:
    return [
        {"source_system": system, timestamp_col: ts}
        for system in load_times
        for ts in load_times[system]
    ]


def lot(
    account_id: str, fund_id: str, quantity: str, holding_date: str = "2025-06-26"
) -> dict:
    return {
        "holding_date": holding_date,
        "account_id": account_id,
        "fund_id": fund_id,
        "quantity": quantity,
        "currency": "EUR",
    }


def test_event_summary_deduplicates_lines_and_counts_customers_only_for_orders(report):
    orders = [order("1"), order("1"), order("1", "2025-06-03", "50", order_line=2)]
    orders.append(order("2", amount="30", customer_id="D"))
    result_df = report(
        o2c_event_summary, sales_orders=orders, invoices=[invoice("1", "1")]
    )
    columns = (
        "event_type",
        "event_count",
        "unique_entities",
        "unique_customers",
        "total_amount",
        "last_event_date",
    )
    assert collect_sorted_rows(result_df, *columns, "active_days") == [
        ("INVOICE_CREATED", 1, 1, 0, "100.00", "2025-06-02", 1),
        ("ORDER_CREATED", 3, 2, 2, "180.00", "2025-06-03", 2),
    ]


def test_company_aging_buckets_open_items_by_days_past_due(report):
    def make_receivable(due_date: str | None, amount: str | None, **overrides) -> dict:
        defaults = {
            "source_system": "ERP01",
            "company_code": "1",
            "account_type": "D",
            "customer_num_sk": "C",
        }
        return defaults | {"net_due_date": due_date, "amt_usd_me": amount} | overrides

    items = [
        make_receivable("2025-06-26", "1"),
        make_receivable("2025-06-25", "2"),
        make_receivable("2025-05-27", "4"),
        make_receivable("2025-05-26", "8"),
    ]
    items += [
        make_receivable(None, None),
        make_receivable("2025-06-25", "16", clearing_date="2025-06-26"),
    ]
    result_df = report(ar_aging_by_company, receivables=items)
    assert collect_sorted_rows(
        result_df, "aging_bucket", "item_count", "customer_count", "total_amt"
    ) == [
        ("1-30", 2, 1, "6.000"),
        ("31-60", 1, 1, "8.000"),
        ("361+", 1, 1, "0.000"),
        ("CURRENT", 1, 1, "1.000"),
    ]


def test_fund_overview_values_latest_holdings_and_includes_unheld_and_unknown_funds(
    report,
):
    funds = [
        {
            "ref_kind": "FUND",
            "source_system": "GLOBAL",
            "ref_code": code,
            "ref_name": code,
        }
        for code in "FG"
    ]
    lots = [
        lot("A", "F", "1"),
        lot("A", "F", "2"),
        lot("B", "F", "4"),
        lot("B", "X", "1"),
    ]
    price = {
        "rate_date": "2025-06-26",
        "rate_type": "NAV",
        "instrument": "F",
        "rate": "2.5",
    }
    prior_day_lot = lot("C", "F", "8", "2025-06-25")
    result_df = report(
        fund_overview,
        reference_data=funds,
        holdings=[*lots, prior_day_lot],
        market_rates=[price],
    )
    assert collect_sorted_rows(
        result_df,
        "fund_id",
        "fund_name",
        "num_accounts",
        "num_positions",
        "current_aum_eur",
    ) == [
        ("F", "F", 2, 3, "17.50"),
        ("G", "G", 0, 0, "0.00"),
        ("X", None, 1, 1, "0.00"),
    ]


def test_asset_post_build_tests_warn_on_missing_client_names_and_unknown_accounts(
    report,
):
    account = {
        "extract_date": "2025-06-26",
        "account_id": "A",
        "account_name": "A",
        "client_id": "C",
    }
    result_df = report(
        asset_post_build_tests,
        account_master=[account | {"is_active": True, "client_is_active": True}],
        holdings=[lot("A", "F", "1"), lot("unknown", "F", "1")],
        fund_transactions=[make_transaction("1", "2025-06-26")],
    )
    assert result_df.count() == 9
    assert collect_sorted_rows(
        result_df.where("status != 'PASS'"), "test_name", "observed", "status"
    ) == [
        ("client_name_filled", 1, "WARN"),
        ("position_account_known", 1, "WARN"),
    ]


def test_fund_source_freshness_warns_after_one_day_and_is_stale_after_two(report):
    load_times = {
        "a": "2025-06-25 23:00",
        "b": "2025-06-25 22:59",
        "c": "2025-06-24 23:00",
        "d": "2025-06-24 22:59",
    }
    loads = [
        {"source_system": system, "created_ts": ts} for system, ts in load_times.items()
    ]
    result_df = report(fund_source_freshness, holdings=loads)
    assert collect_sorted_rows(result_df, "hours_since_load", "freshness_status") == [
        (24, "FRESH"),
        (25, "WARNING"),
        (48, "WARNING"),
        (49, "STALE"),
    ]


def test_load_days_are_counted_over_seven_calendar_days(report):
    loads = make_load_rows(
        "created_date",
        limit=[
            "2025-06-19 23:59",
            "2025-06-20 00:00",
            "2025-06-25 10:00",
            "2025-06-25 11:00",
        ],
        beyond=["2025-06-25 10:59"],
        silent=["2025-06-19 23:00"],
    )
    result_df = report(missing_loads, payments=loads)
    assert collect_sorted_rows(
        result_df,
        "source_system",
        "hours_since_load",
        "load_days_last_week",
        "severity",
    ) == [
        ("beyond", 37, 1, "HIGH"),
        ("limit", 36, 2, "MEDIUM"),
        ("silent", 168, 0, "CRITICAL"),
    ]


def test_master_data_from_another_source_system_counts_as_enrichment_gap(report):
    banks = [
        {
            "ref_kind": "BANK",
            "source_system": system,
            "ref_code": system,
            "ref_name": "Bank",
        }
        for system in "ST"
    ]
    payments = [
        payment(str(i), "1", bank_account_id=bank)
        for i, bank in enumerate(["S", "T", "?", None])
    ]
    result_df = report(
        enrichment_gaps,
        sales_orders=[order("1")] * 2,
        payments=payments,
        reference_data=banks,
    )
    assert collect_sorted_rows(result_df) == [
        ("bank_name", "S", 4, 3, 75.0),
        ("customer_name", "S", 1, 1, 100.0),
    ]


@pytest.mark.parametrize(
    "counts, z_score, status",
    [((1, 2, 3), 1.0, "NORMAL"), ((1, 1, 1, 5), 1.5, "ELEVATED")],
)
def test_hourly_error_count_is_elevated_above_one_standard_deviation(
    report, counts, z_score, status
):
    failed_queries = [
        statement(
            f"{hour}-{minute}",
            at=f"2025-06-26 0{hour}:0{minute}",
            execution_status="FAIL",
        )
        for hour, count in enumerate(counts)
        for minute in range(count)
    ]
    peak_hour = collect_sorted_rows(
        report(error_hourly_spikes, query_history=failed_queries),
        "error_count",
        "z_score",
        "spike_status",
    )[-1]
    assert peak_hour == (counts[-1], pytest.approx(z_score), status)


def test_platform_health_deducts_points_per_stale_source(report):
    loads = make_load_rows(
        "created_date",
        a=["2025-06-23 22:59"],
        b=["2025-06-01 00:00"],
        c=["2025-06-23 23:00"],
    )
    result_df = report(platform_health_breakdown, invoices=loads)
    assert (
        collect_sorted_rows(
            result_df.where("status = 'OK'"), "finding_count", "points_lost"
        )
        == [(0, 0)] * 4
    )
    assert collect_sorted_rows(result_df.where("status != 'OK'")) == [
        ("critical_stale_sources", 2, 20, "ACTION_NEEDED"),
        ("high_stale_sources", 1, 5, "ACTION_NEEDED"),
    ]


def test_scaling_events_are_counted_by_type_and_day():
    events_df = make_df(
        "warehouse_name string, event_time timestamp_ntz, event_name string, event_reason string",
        ("W", "2025-06-25 10:00", "RESUME", None),
        ("W", "2025-06-25 11:00", "SCALE_UP", "QUERY_QUEUED"),
        ("W", "2025-06-25 23:59", "SCALE_UP", "MANUAL"),
        ("W", "2025-06-26 00:00", "SCALE_DOWN", None),
        ("W", "2025-06-26 01:00", "SUSPEND", None),
    )
    assert collect_sorted_rows(aggregate_daily_scaling(events_df)) == [
        ("W", "2025-06-25", 2, 0, 0, 1, 1),
        ("W", "2025-06-26", 0, 1, 1, 0, 0),
    ]

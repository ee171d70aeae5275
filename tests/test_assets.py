from datetime import date

import pytest

from tallyhouse.plans.assets import jobs, loads, marts, valuation
from tallyhouse.sources.warehouse import Run
from tests.making import feed, collect_sorted_rows, make_source_feeds, make_transaction


def lot(day: str, quantity: str = "10", **overrides) -> dict:
    return {
        "holding_date": day,
        "account_id": "A",
        "fund_id": "F",
        "quantity": quantity,
    } | overrides


def price(day: str, rate: str, **overrides) -> dict:
    return {
        "rate_date": day,
        "rate_type": "NAV",
        "instrument": "F",
        "rate": rate,
    } | overrides


def test_lots_are_valued_with_latest_nav_and_fx_rate_for_holding_date():
    usd_fx_fields = {"rate_type": "FX", "instrument": "USD"}
    rates = feed(
        "market_rates",
        price("2025-06-02", "9"),
        price("2025-06-02", "5", created_ts="2025-06-02 18:00"),
        price("2025-06-02", "2", created_ts="2025-06-03 08:00"),
        price("2025-06-02", "3", created_ts="2025-06-03 08:00"),
        price("2025-06-02", "0.5", currency="EUR", **usd_fx_fields),
        price("2025-06-02", "7", currency="USD", **usd_fx_fields),
    )
    lots = feed(
        "holdings",
        lot("2025-06-02", currency="USD"),
        lot("2025-06-02"),
        lot("2025-06-03", currency="USD"),
    )
    assert collect_sorted_rows(
        valuation.value_lots(lots, rates), "market_value_eur"
    ) == [("0.00",), ("15.00",), ("30.00",)]


def test_as_of_lookup_uses_latest_snapshot_on_or_before_each_requested_date():
    holdings = feed("holdings", lot("2025-05-30"), lot("2025-05-30"), lot("2025-06-02"))
    lots = valuation.get_lots_as_of(
        holdings, [date(2025, 5, 1), date(2025, 5, 31), date(2025, 6, 1)]
    )
    expected = [("2025-05-31", "2025-05-30")] * 2 + [("2025-06-01", "2025-05-30")] * 2
    assert collect_sorted_rows(lots, "requested_date", "holding_date") == expected


@pytest.mark.parametrize(
    "second_return, growth", [("10", 1.21), ("-100", 0.0), ("-150", -0.55)]
)
def test_deposit_does_not_change_time_weighted_return(second_return, growth):
    rates = feed(
        "market_rates",
        price("2025-06-02", "1", daily_return_pct="10"),
        price("2025-06-03", "1", daily_return_pct=second_return),
        price("2025-06-04", "1", daily_return_pct="50"),
    )
    lots = feed(
        "holdings",
        lot("2025-06-02"),
        lot("2025-06-03", "1000000"),
        lot("2025-06-04", "-1"),
    )
    (account,) = marts.compute_time_weighted_returns(
        valuation.value_lots(lots, rates)
    ).collect()
    assert (account.priced_days, account.weighted_growth) == (2, pytest.approx(growth))


def test_aum_upsert_updates_measures_but_preserves_client_id(tmp_path, warehouse):
    loads.merge_aum(
        make_source_feeds(tmp_path, holdings=[lot("2025-06-02")]), warehouse
    )
    feeds = make_source_feeds(
        tmp_path,
        holdings=[lot("2025-06-02"), lot("2025-06-02"), lot("2025-06-03")],
        market_rates=[price("2025-06-02", "2")],
        account_master=[
            {"extract_date": "2025-06-03", "account_id": "A", "client_id": "C"}
        ],
    )
    summary = loads.merge_aum(feeds, warehouse.for_run(Run("second")))
    assert collect_sorted_rows(
        summary,
        "holding_date",
        "client_id",
        "total_market_value_eur",
        "created_run",
        "load_run_id",
    ) == [
        ("2025-06-02", None, "40.00", "first", "second"),
        ("2025-06-03", "C", "0.00", "second", "second"),
    ]


def test_build_detects_incremental_load_drift_and_full_refresh_fixes_it(
    spark, tmp_path, warehouse
):
    def run_build(holdings: list, transactions: list, **options) -> None:
        rates = [price("2025-06-02", "1"), price("2025-06-03", "1")]
        feeds = make_source_feeds(
            tmp_path,
            holdings=holdings,
            fund_transactions=transactions,
            market_rates=rates,
        )
        jobs.asset_daily_build(spark, feeds.source_dir, warehouse.folder, **options)

    def get_mismatches() -> tuple:
        mismatches_df = warehouse.read(jobs.KEY_CHECK).where("key_status = 'MISMATCH'")
        return collect_sorted_rows(mismatches_df, "subject"), collect_sorted_rows(
            warehouse.read(jobs.AUM_CHECK), "holding_date"
        )

    on_time_txn = make_transaction("on time", "2025-06-20")
    late_txn = make_transaction("late", "2025-06-01")
    run_build([lot("2025-06-02"), lot("2025-06-03")], [on_time_txn])
    run_build([lot("2025-06-03")], [on_time_txn, late_txn])
    assert get_mismatches() == ([("transactions",)], [("2025-06-02",)])
    run_build([lot("2025-06-03")], [on_time_txn, late_txn], full_refresh=True)
    assert (
        get_mismatches() == ([], [])
        and warehouse.read(loads.CASHFLOW_SUMMARY).count() == 2
    )

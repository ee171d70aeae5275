"""Jobs for the daily build of the fund reporting warehouse and for refreshing individual tables."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import builds
from tallyhouse.operators import expectations as expect
from tallyhouse.operators.builds import Model, full_refresh_model
from tallyhouse.operators.joins import filter_to_latest
from tallyhouse.operators.snapshots import update_history, apply_extracts
from tallyhouse.plans.assets import dimensions, flows, loads, marts, specs, valuation
from tallyhouse.plans.assets.loads import AUM_SUMMARY, CASHFLOW_SUMMARY, CLIENT_EVENTS
from tallyhouse.plans.quality.layers import compare_key_counts
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.feeds import Feeds, read_feed
from tallyhouse.sources.warehouse import Run, Warehouse

log = logging.getLogger(__name__)

PROJECT = "client_reporting"
CLIENT_HISTORY = "client_history_snapshot"
ACCOUNTS = "account_dimension"
AUM_CHECK = "aum_mismatches"
KEY_CHECK = "key_reconciliation"

# Maps each published table to the column summed for its control total.
CONTROL_AMOUNTS = {
    CLIENT_HISTORY: None,
    ACCOUNTS: None,
    AUM_SUMMARY: "total_market_value_eur",
    CASHFLOW_SUMMARY: "net_flows_eur",
    CLIENT_EVENTS: "event_amount_eur",
    "holdings_as_of": "market_value_eur",
    "account_performance": "closing_aum_eur",
    "aum_time_series": "daily_aum_eur",
    "client_overview": "current_aum_eur",
}


def daily_models(feeds: Feeds, as_of: date, full_refresh: bool) -> list[Model]:
    """Return the daily build's models. Valued positions are materialized once and reused by four marts and a check."""
    positions_table = "valued_positions"

    def snapshot_clients(warehouse: Warehouse) -> None:
        extracts = dimensions.build_client_extracts(feeds["account_master"])
        apply_extracts(
            warehouse, CLIENT_HISTORY, extracts, dimensions.CLIENT_HISTORY_STRATEGY
        )

    def merge_aum(warehouse: Warehouse) -> None:
        loads.upsert_positions(
            warehouse.read(positions_table), feeds, warehouse, full_refresh
        )

    def reload_cashflows(warehouse: Warehouse) -> None:
        loads.reload_cashflows(feeds, warehouse, as_of, full_refresh=full_refresh)

    def append_events(warehouse: Warehouse) -> None:
        loads.append_client_events(feeds, warehouse, full_refresh)

    def get_classified_flows() -> DataFrame:
        return flows.classify_transactions(
            feeds["fund_transactions"], feeds["market_rates"]
        )

    def build_accounts() -> DataFrame:
        return dimensions.build_account_dimension(
            feeds["account_master"], feeds["reference_data"], as_of
        )

    def build_statement(accounts: DataFrame) -> DataFrame:
        return _build_statement(feeds, accounts, valuation.get_reporting_dates(as_of))

    def build_performance(positions: DataFrame, accounts: DataFrame) -> DataFrame:
        return marts.account_performance(positions, get_classified_flows(), accounts)

    def build_time_series(positions: DataFrame, accounts: DataFrame) -> DataFrame:
        return marts.aum_time_series(positions, accounts, feeds["reference_data"])

    def build_overview(positions: DataFrame, accounts: DataFrame) -> DataFrame:
        latest_positions = filter_to_latest(positions, "holding_date")
        return marts.client_overview(
            latest_positions, get_classified_flows(), accounts, feeds["reference_data"]
        )

    history_deps = (CLIENT_HISTORY,)
    return [
        Model(CLIENT_HISTORY, snapshot_clients),
        full_refresh_model(ACCOUNTS, build_accounts, spec=specs.ACCOUNTS),
        full_refresh_model(positions_table, lambda: loads.valued_positions(feeds)),
        Model(CASHFLOW_SUMMARY, reload_cashflows, history_deps),
        Model(CLIENT_EVENTS, append_events, history_deps),
        Model(AUM_SUMMARY, merge_aum, (positions_table, *history_deps)),
        full_refresh_model(
            "holdings_as_of",
            build_statement,
            ACCOUNTS,
            spec=specs.STATEMENT,
            after=history_deps,
        ),
        full_refresh_model(
            "account_performance",
            build_performance,
            positions_table,
            ACCOUNTS,
            spec=specs.PERFORMANCE,
            after=history_deps,
        ),
        full_refresh_model(
            "aum_time_series",
            build_time_series,
            positions_table,
            ACCOUNTS,
            spec=specs.TIME_SERIES,
            after=history_deps,
        ),
        full_refresh_model(
            "client_overview",
            build_overview,
            positions_table,
            ACCOUNTS,
            spec=specs.OVERVIEW,
            after=history_deps,
        ),
        full_refresh_model(
            AUM_CHECK, marts.aum_mismatches, positions_table, AUM_SUMMARY
        ),
        full_refresh_model(
            KEY_CHECK,
            lambda *mart_dfs: reconcile_keys(feeds, *mart_dfs),
            AUM_SUMMARY,
            CLIENT_EVENTS,
            *history_deps,
        ),
    ]


def reconcile_keys(
    feeds: Feeds, aum: DataFrame, events: DataFrame, clients: DataFrame
) -> DataFrame:
    """Compare distinct position, transaction and client key counts between the sources and the marts."""
    position_key = ["account_id", "fund_id"]
    return compare_key_counts(
        {
            "positions": (
                feeds["holdings"].select(position_key),
                aum.select(position_key),
            ),
            "transactions": (
                feeds["fund_transactions"].select("transaction_id"),
                events.select("entity_id"),
            ),
            "clients": (
                feeds["account_master"].select("client_id"),
                clients.select("client_id"),
            ),
        }
    )


def build_test_suite(feeds: Feeds, warehouse: Warehouse) -> expect.Suite:
    accounts = warehouse.read(ACCOUNTS)
    clients = warehouse.read(CLIENT_HISTORY)
    transaction_types = [name for names in flows.DIRECTIONS.values() for name in names]
    transaction_ids = feeds["fund_transactions"].select("transaction_id").distinct()
    return {
        CLIENT_HISTORY: [
            expect.unique("version_id_unique", "version_id"),
            expect.unique("one_current_version", "client_id").where(
                F.col("is_current")
            ),
            expect.not_null("client_name_filled", "client_name")
            .where(F.col("is_current"))
            .warn(),
        ],
        ACCOUNTS: [
            expect.unique("account_key_unique", "account_key"),
            expect.relationship(
                "account_client_known", "client_id", clients, "client_id"
            ),
        ],
        AUM_SUMMARY: [
            expect.unique("aum_key_unique", "aum_key"),
            expect.relationship(
                "position_account_known", "account_id", accounts, "account_id"
            ).warn(),
        ],
        CLIENT_EVENTS: [
            expect.accepted_values(
                "event_type_accepted", "event_type", transaction_types
            ),
            expect.same_row_count("every_transaction_logged", transaction_ids).warn(),
        ],
    }


def asset_daily_build(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Build the fund reporting warehouse, and return each published table's row count and control total.

    The build ends with two reconciliation checks against the sources. Mismatches are stored and logged but do not fail
    the build. A full refresh preserves client history, since the extracts needed to rebuild it may no longer exist.
    """
    warehouse = Warehouse(spark, target_dir, run)
    builds.build(
        warehouse, PROJECT, daily_models(Feeds(spark, source_dir), as_of, full_refresh)
    )
    if mismatch_count := warehouse.read(AUM_CHECK).count():
        log.warning(
            "%d account days don't reconcile with the holdings; see %s",
            mismatch_count,
            AUM_CHECK,
        )
    for mismatch in (
        warehouse.read(KEY_CHECK).where(F.col("key_status") == "MISMATCH").collect()
    ):
        log.warning(
            "%s: %d in the source but %d in the mart",
            mismatch.subject,
            mismatch.source_keys,
            mismatch.mart_keys,
        )
    return builds.compute_control_totals(warehouse, CONTROL_AMOUNTS)


def asset_post_build_tests(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
) -> DataFrame:
    """Test keys, referential integrity and accepted values in the fund tables, building any missing tables first."""
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, target_dir, run)
    tables_to_test = (CLIENT_HISTORY, ACCOUNTS, AUM_SUMMARY, CLIENT_EVENTS)
    builds.build_missing(
        warehouse,
        PROJECT,
        daily_models(feeds, as_of, full_refresh=False),
        tables_to_test,
    )
    return expect.run_suite(
        warehouse, "asset_tests", build_test_suite(feeds, warehouse)
    ).drop("problem")


def client_history_snapshot(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Update the SCD Type 2 client history, marking each version as active, inactive, deleted or historical."""
    extracts = dimensions.build_client_extracts(
        read_feed(spark, source_dir, "account_master")
    )
    return update_history(
        Warehouse(spark, target_dir, run),
        CLIENT_HISTORY,
        extracts,
        dimensions.CLIENT_HISTORY_STRATEGY,
    ).select(
        "client_id",
        "valid_from",
        "valid_to",
        *dimensions.CLIENT_ATTRIBUTES,
        "is_current",
        "record_status",
        "deleted_at",
    )


def holdings_as_of(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    dates: Sequence[date] = tuple(valuation.get_reporting_dates(BUSINESS_DATE)),
    run: Run | None = None,
) -> DataFrame:
    """Overwrite the portfolio statement table with holdings as of ``dates``, including unrealized P&L per lot."""
    feeds = Feeds(spark, source_dir)
    statement = _build_statement(
        feeds, dimensions.get_current_accounts(feeds["account_master"]), dates
    )
    return Warehouse(spark, target_dir, run).publish(
        "holdings_as_of", statement, specs.STATEMENT
    )


def aum_time_series(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Rebuild and overwrite the daily AUM time series per client, mandate and asset class."""
    feeds = Feeds(spark, source_dir)
    lots = valuation.value_lots(feeds["holdings"], feeds["market_rates"])
    series = marts.aum_time_series(
        lots,
        dimensions.get_current_accounts(feeds["account_master"]),
        feeds["reference_data"],
    )
    return Warehouse(spark, target_dir, run).publish(
        "aum_time_series", series, specs.TIME_SERIES
    )


def _build_statement(
    feeds: Feeds, accounts: DataFrame, dates: Sequence[date]
) -> DataFrame:
    lots = valuation.get_lots_as_of(feeds["holdings"], dates)
    return valuation.statement(
        valuation.value_lots(lots, feeds["market_rates"]), accounts
    )

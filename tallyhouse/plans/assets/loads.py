"""Incremental loads for the fund reporting warehouse.

Each load performs one idempotent run against a warehouse and returns the persisted table. With ``full_refresh``, it
overwrites the table from the current feed data.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_before
from tallyhouse.operators import loads
from tallyhouse.plans.assets import flows, marts, valuation
from tallyhouse.plans.assets.dimensions import get_current_accounts
from tallyhouse.settings import BUSINESS_DATE, RELOAD_DAYS
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.warehouse import AUDIT_COLUMNS, Warehouse

AUM_SUMMARY = "aum_summary"
CASHFLOW_SUMMARY = "cashflow_summary"
CLIENT_EVENTS = "client_events"


def valued_positions(feeds: Feeds) -> DataFrame:
    return valuation.sum_values(
        valuation.value_lots(feeds["holdings"], feeds["market_rates"]),
        *marts.POSITION_KEY,
    )


def merge_aum(
    feeds: Feeds, warehouse: Warehouse, full_refresh: bool = False
) -> DataFrame:
    """Upsert daily AUM per account and fund, picking up late-arriving holdings and price corrections."""
    return upsert_positions(valued_positions(feeds), feeds, warehouse, full_refresh)


def upsert_positions(
    positions: DataFrame, feeds: Feeds, warehouse: Warehouse, full_refresh: bool
) -> DataFrame:
    """Upsert positions into the AUM summary. Matched rows get new measures but keep their client and mandate."""
    table = warehouse.table(
        AUM_SUMMARY, partition_by=loads.date_partitions("holding_date")
    )
    summary = marts.aum_summary(
        positions, get_current_accounts(feeds["account_master"])
    )
    batch = warehouse.stamp_created(summary, AUM_SUMMARY)
    if full_refresh:
        table.replace(batch)
    else:
        update_cols = [*marts.AUM_MEASURES, "row_hash", *AUDIT_COLUMNS]
        loads.merge(
            table,
            batch,
            marts.POSITION_KEY,
            update_cols,
            loads.WIDEN,
            origin=feeds["holdings"],
        )
    return table.read()


def reload_cashflows(
    feeds: Feeds,
    warehouse: Warehouse,
    as_of: date = BUSINESS_DATE,
    reload_days: int = RELOAD_DAYS,
    full_refresh: bool = False,
) -> DataFrame:
    """Reload cash flows within the ``reload_days`` lookback window. The first run backfills all dates."""
    window_start = days_before(as_of, reload_days)
    table = warehouse.table(
        CASHFLOW_SUMMARY,
        partition_by=loads.date_partitions("transaction_date", window_start),
    )

    def build_cashflows(transactions: DataFrame) -> DataFrame:
        classified_df = flows.classify_transactions(transactions, feeds["market_rates"])
        daily_cashflows = flows.aggregate_daily_cashflows(
            classified_df, get_current_accounts(feeds["account_master"])
        )
        return warehouse.stamp(daily_cashflows, CASHFLOW_SUMMARY)

    if full_refresh or not table.exists():
        table.replace(build_cashflows(feeds["fund_transactions"]))
    else:
        batch = build_cashflows(
            feeds["fund_transactions"].where(F.col("transaction_date") >= window_start)
        )
        loads.reload_window(
            table, batch, flows.CASHFLOW_KEY, "transaction_date", window_start
        )
    return table.read()


def append_client_events(
    feeds: Feeds, warehouse: Warehouse, full_refresh: bool = False
) -> DataFrame:
    """Append events for transactions dated after the table's high-water mark.

    Late-arriving transactions dated on or before the high-water mark are only loaded by a full refresh.
    """
    table = warehouse.table(
        CLIENT_EVENTS, partition_by=loads.date_partitions("event_date")
    )
    transactions = feeds["fund_transactions"]
    if not full_refresh and (
        high_water_mark := loads.get_high_water_mark(table, "event_date")
    ):
        transactions = transactions.where(F.col("transaction_date") > high_water_mark)
    classified_df = flows.classify_transactions(transactions, feeds["market_rates"])
    enriched_df = flows.enrich_transactions(
        classified_df,
        get_current_accounts(feeds["account_master"]),
        feeds["reference_data"],
    )
    batch = warehouse.stamp(flows.client_events(enriched_df), CLIENT_EVENTS)
    if full_refresh:
        table.replace(batch)
    else:
        loads.append(table, batch, loads.WIDEN)
    return table.read()

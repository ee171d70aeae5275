"""Cash flows in euros, derived from fund transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.numbers import MONEY, sum_or_zero
from tallyhouse.functions.tiers import first_match
from tallyhouse.plans.assets.dimensions import with_account, with_fund
from tallyhouse.plans.assets.valuation import with_euro_rate

# Maps each flow direction to its transaction types.
DIRECTIONS = {
    "INFLOW": ("BUY", "TRANSFER_IN"),
    "OUTFLOW": ("SELL", "TRANSFER_OUT"),
    "INCOME": ("DIVIDEND",),
    "COST": ("FEE",),
}
TRADES = ("BUY", "SELL")
CASHFLOW_KEY = ("transaction_date", "account_id", "fund_id")


def classify_transactions(
    fund_transactions: DataFrame, market_rates: DataFrame
) -> DataFrame:
    """Deduplicate transactions and add their flow direction and euro amount.

    Sign conventions differ between sources, so the transaction type determines the sign of ``net_flow_amount``.
    """
    direction_conditions = {
        direction: F.col("transaction_type").isin(*types)
        for direction, types in DIRECTIONS.items()
    }
    abs_amount = F.abs("net_amount")
    deduplicated_df = fund_transactions.dropDuplicates(["transaction_id"])
    return with_euro_rate(
        deduplicated_df, market_rates, "transaction_date"
    ).withColumns(
        {
            "flow_direction": first_match(direction_conditions, "OTHER"),
            "net_flow_amount": F.when(direction_conditions["INFLOW"], abs_amount)
            .when(direction_conditions["OUTFLOW"], -abs_amount)
            .otherwise(0),
            "net_amount_eur": (F.col("net_amount") * F.col("fx_rate_to_eur")).cast(
                MONEY
            ),
        }
    )


def enrich_transactions(
    flows: DataFrame, accounts: DataFrame, reference_data: DataFrame
) -> DataFrame:
    """Enrich classified transactions with client, account and fund attributes."""
    return with_fund(
        with_account(flows, accounts, "client_id", "account_name"),
        reference_data,
        "fund_name",
    ).select(
        "transaction_id",
        "transaction_date",
        "account_id",
        "client_id",
        "account_name",
        "fund_id",
        "fund_name",
        "transaction_type",
        "flow_direction",
        "currency",
        "net_amount",
        "net_flow_amount",
        "fx_rate_to_eur",
        "net_amount_eur",
    )


def is_flow(direction: str) -> Column:
    return F.col("flow_direction") == direction


def sum_gross_amount(direction: str) -> Column:
    """Sum the absolute euro amounts for one flow direction."""
    return sum_or_zero(F.when(is_flow(direction), F.abs("net_amount_eur")))


def sum_dividends() -> Column:
    """Sum signed income in euros, so that a reversal offsets the original dividend."""
    return sum_or_zero(F.when(is_flow("INCOME"), F.col("net_amount_eur")))


def count_trades() -> Column:
    return F.count_if(F.col("transaction_type").isin(*TRADES))


def aggregate_daily_cashflows(flows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate cash flows by date, account and fund."""
    measures = {
        "gross_inflows_eur": sum_gross_amount("INFLOW"),
        "inflow_count": F.count_if(is_flow("INFLOW")),
        "gross_outflows_eur": sum_gross_amount("OUTFLOW"),
        "outflow_count": F.count_if(is_flow("OUTFLOW")),
        "net_flows_eur": sum_gross_amount("INFLOW") - sum_gross_amount("OUTFLOW"),
        "dividends_eur": sum_dividends(),
        "fees_eur": sum_gross_amount("COST"),
        "total_transactions": F.count("*"),
    }
    daily_totals = flows.groupBy(*CASHFLOW_KEY).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return with_account(daily_totals, accounts, "client_id").select(
        *CASHFLOW_KEY, "client_id", *measures
    )


def client_events(enriched_transactions: DataFrame) -> DataFrame:
    """Convert enriched transactions to events. The description is null if the fund or account is unknown."""
    description = F.concat(
        "transaction_type",
        F.lit(": "),
        "fund_name",
        F.lit(" ("),
        "account_name",
        F.lit(")"),
    )
    return enriched_transactions.select(
        F.col("transaction_id").alias("entity_id"),
        surrogate_key("transaction_id", "transaction_type").alias("event_id"),
        F.col("transaction_type").alias("event_type"),
        F.col("transaction_date").alias("event_date"),
        "account_id",
        "client_id",
        "fund_id",
        "flow_direction",
        F.col("net_amount_eur").alias("event_amount_eur"),
        description.alias("event_description"),
    )

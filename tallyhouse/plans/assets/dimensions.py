"""Account, client and fund dimensions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import age_in_years
from tallyhouse.functions.keys import row_hash, surrogate_key
from tallyhouse.operators.joins import filter_to_latest, lookup
from tallyhouse.operators.snapshots import CheckColumnsStrategy
from tallyhouse.sources.feeds import get_global_reference

CLIENT_ATTRIBUTES = (
    "client_name",
    "client_type",
    "client_segment",
    "domicile_country",
    "risk_profile",
    "relationship_manager",
    "client_is_active",
)
CLIENT_HISTORY_STRATEGY = CheckColumnsStrategy(
    ("client_id",), CLIENT_ATTRIBUTES, active_flag="client_is_active"
)


def get_current_accounts(account_master: DataFrame) -> DataFrame:
    """Return the accounts in the latest extract, including inactive ones."""
    return filter_to_latest(account_master, "extract_date")


def with_account(df: DataFrame, accounts: DataFrame, *attributes: str) -> DataFrame:
    """Join account attributes onto each row. Holdings that arrive before their account get null attributes."""
    return lookup(df, accounts.select("account_id", *attributes), ["account_id"])


def with_fund(df: DataFrame, reference_data: DataFrame, *attributes: str) -> DataFrame:
    return lookup(
        df, _get_funds(reference_data).select("fund_id", *attributes), ["fund_id"]
    )


def build_account_dimension(
    account_master: DataFrame, reference_data: DataFrame, as_of: date
) -> DataFrame:
    """Build the account dimension from the latest extract."""
    return _with_benchmark(get_current_accounts(account_master), reference_data).select(
        "account_id",
        surrogate_key("account_id", "client_id").alias("account_key"),
        "client_id",
        "client_name",
        "client_type",
        "client_segment",
        "account_name",
        "account_type",
        "mandate_type",
        "base_currency",
        "benchmark_id",
        "benchmark_name",
        _basis_points_as_pct("management_fee_bps").alias("management_fee_pct"),
        age_in_years("inception_date", as_of).alias("account_age_years"),
        "is_active",
    )


def build_fund_dimension(reference_data: DataFrame, as_of: date) -> DataFrame:
    """Build the fund dimension from the reference data."""
    return _with_benchmark(_get_funds(reference_data), reference_data).select(
        "fund_id",
        "fund_name",
        "isin",
        "fund_type",
        "asset_class",
        _basis_points_as_pct("ter_bps").alias("ter_pct"),
        age_in_years("inception_date", as_of).alias("fund_age_years"),
        "benchmark_name",
        "fund_currency",
        "is_active",
        row_hash("fund_name", "fund_type", "asset_class", "ter_bps", "is_active").alias(
            "row_hash"
        ),
    )


def build_client_extracts(account_master: DataFrame) -> DataFrame:
    """Deduplicate to one row per client and extract date, taking attributes from the lowest ``account_id``."""
    client_attributes = F.min_by(F.struct(*CLIENT_ATTRIBUTES), "account_id").alias(
        "client"
    )
    clients = account_master.groupBy("extract_date", "client_id").agg(client_attributes)
    return clients.select("extract_date", "client_id", "client.*")


def _get_funds(reference_data: DataFrame) -> DataFrame:
    return get_global_reference(reference_data, "FUND").withColumnsRenamed(
        {"ref_code": "fund_id", "ref_name": "fund_name"}
    )


def _with_benchmark(df: DataFrame, reference_data: DataFrame) -> DataFrame:
    benchmarks = get_global_reference(reference_data, "BENCHMARK").select(
        F.col("ref_code").alias("benchmark_id"),
        F.col("ref_name").alias("benchmark_name"),
    )
    return lookup(df, benchmarks, ["benchmark_id"])


def _basis_points_as_pct(column: str) -> Column:
    return (F.col(column) / 100).cast("decimal(7,4)")

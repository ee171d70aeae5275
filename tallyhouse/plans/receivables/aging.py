"""Accounts receivable open items and aging. Rows are not deduplicated because the ledger key is unreliable."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY, or_zero, sum_or_zero
from tallyhouse.functions.payments import AGING_BUCKETS, OLDEST_BUCKET, aging_bucket
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.receivables.fiscal import with_fiscal_period
from tallyhouse.sources.specs import TableSpec

LEDGER_SYSTEMS = ("ERP01", "ERP02", "ERP03", "ERP04", "ERP05", "ERP06")
DEBTOR_ACCOUNT = "D"
# Special G/L postings that are not trade receivables: down payments, down payment requests and guarantees.
EXCLUDED_INDICATORS = ("A", "F", "G")
LEDGER_AMOUNT_TYPE = "decimal(38,3)"

MART_SPEC = TableSpec(
    """snapshot_date date, source_system string, company_code string, document_number string, document_line string,
    document_year string, customer_number string, customer_sk string, customer_name string, customer_type_flag string,
    amt_usd_me decimal(23,3), posting_date date, due_date date, days_late int, aging_bucket string,
    past_due_flag string, current_amt decimal(38,2), past_due_amt decimal(38,2), fiscal_year_period string""",
    required=(
        "source_system",
        "company_code",
        "document_number",
        "document_line",
        "document_year",
    ),
)


def filter_trade_receivables(
    receivables: DataFrame, source_systems: Sequence[str] = LEDGER_SYSTEMS
) -> DataFrame:
    """Filter the ledger to trade receivables, both open and cleared."""
    indicator = F.col("special_gl_indicator")
    return receivables.where(
        F.col("source_system").isin(*source_systems)
        & (F.col("account_type") == DEBTOR_ACCOUNT)
        & (indicator.isNull() | ~indicator.isin(*EXCLUDED_INDICATORS))
    )


def open_items(
    receivables: DataFrame, source_systems: Sequence[str] = LEDGER_SYSTEMS
) -> DataFrame:
    """Return uncleared trade receivables with warehouse column names."""
    return (
        filter_trade_receivables(receivables, source_systems)
        .where(F.col("clearing_date").isNull())
        .select(
            "source_system",
            "company_code",
            F.col("accounting_doc").alias("document_number"),
            F.col("account_doc_line_item").alias("document_line"),
            F.col("fiscal_year").alias("document_year"),
            F.col("sold_to").alias("customer_number"),
            F.col("customer_num_sk").alias("customer_sk"),
            "amt_doc",
            "amt_usd_me",
            F.col("doc_curr").alias("doc_currency"),
            "posting_date",
            F.col("net_due_date").alias("due_date"),
            "gl_account",
            "profit_center",
            "payment_terms",
            "credit_analyst_id",
        )
    )


def with_aging(items: DataFrame, as_of: date) -> DataFrame:
    """Add aging columns and split amounts into current and past due. Both amounts are 0 if the due date is null."""
    days_late = F.datediff(F.lit(as_of), "due_date")
    amount = F.col("amt_usd_me").cast(MONEY)
    return items.withColumns(
        {
            "snapshot_date": F.lit(as_of),
            "days_late": days_late,
            "aging_bucket": aging_bucket(days_late),
            "past_due_flag": F.when(days_late > 0, "YES").otherwise("NO"),
            "current_amt": F.when(days_late <= 0, amount).otherwise(0),
            "past_due_amt": F.when(days_late > 0, amount).otherwise(0),
        }
    )


def build_aging_mart(
    items: DataFrame, customers: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Enrich open items with aging, customer attributes and fiscal period."""
    customer_lookup = customers.select(
        "source_system",
        F.col("customer_num_sk").alias("customer_sk"),
        "customer_name",
        "is_internal",
    )
    enriched = lookup(
        with_aging(items, as_of), customer_lookup, ["source_system", "customer_sk"]
    )
    flagged = enriched.withColumn(
        "customer_type_flag",
        F.when(F.col("is_internal"), "INTERNAL").otherwise("EXTERNAL"),
    )
    return with_fiscal_period(flagged, calendar, "posting_date").select(
        MART_SPEC.names()
    )


def summarize_by_customer(aged_items: DataFrame) -> DataFrame:
    """Aggregate by customer, with one amount column per aging bucket. The buckets sum exactly to the total."""

    def to_column_name(bucket: str) -> str:
        return "amt_" + bucket.lower().replace("-", "_").replace("+", "_plus")

    amount = F.col("amt_usd_me")
    return aged_items.groupBy("source_system", "customer_sk").agg(
        F.count("*").alias("item_count"),
        sum_or_zero(amount, LEDGER_AMOUNT_TYPE).alias("total_amt"),
        *[
            sum_or_zero(
                F.when(F.col("aging_bucket") == bucket, amount), LEDGER_AMOUNT_TYPE
            ).alias(to_column_name(bucket))
            for bucket in (*AGING_BUCKETS, OLDEST_BUCKET)
        ],
        F.max("days_late").alias("max_days_late"),
    )


def summarize_by_bucket(aged_items: DataFrame) -> DataFrame:
    """Aggregate by company and aging bucket, as the basis for bad debt provisions."""
    return aged_items.groupBy("source_system", "company_code", "aging_bucket").agg(
        F.count("*").alias("item_count"),
        F.count_distinct("customer_sk").alias("customer_count"),
        sum_or_zero("amt_usd_me", LEDGER_AMOUNT_TYPE).alias("total_amt"),
    )


def postings_per_day(items: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the count and amount of open items posted on each calendar day, including days with no postings."""
    daily_postings = items.groupBy(F.col("posting_date").alias("fiscal_date")).agg(
        F.count("*").alias("open_items"), F.sum("amt_usd_me").alias("open_amt")
    )
    return calendar.join(daily_postings, "fiscal_date", "left").withColumns(
        {
            "open_items": or_zero("open_items"),
            "open_amt": or_zero("open_amt").cast(LEDGER_AMOUNT_TYPE),
        }
    )


def control_totals(items: DataFrame) -> DataFrame:
    """Return the row count and total amount, which must reconcile at every step from ledger to mart."""
    return items.agg(
        F.count("*").alias("row_count"),
        sum_or_zero("amt_usd_me", LEDGER_AMOUNT_TYPE).alias("amount_total"),
    )

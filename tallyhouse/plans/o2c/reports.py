"""Order-to-cash reports, computed directly from a source directory."""

from collections.abc import Mapping, Sequence
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.customers.master import CUSTOMER_ATTRIBUTES, with_customer
from tallyhouse.plans.o2c import events, reconciliation, semantic, staging, summaries
from tallyhouse.plans.o2c.reconciliation import reconcile_feeds
from tallyhouse.plans.o2c.staging import history_start
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.files import materialize

# Default filters and metrics for the collections and customer value dashboards.
EXTERNAL_CUSTOMERS = MappingProxyType({"customer_type": "E"})
COLLECTION_METRICS = (
    "total sales",
    "avg_order_value",
    "total receivables",
    "total_unbilled",
    "total_orders",
    "total_invoices",
    "total_payments",
    "DSO",
    "median_dso",
    "avg_days_to_invoice",
    "avg_days_to_payment",
    "record_count",
    "distinct_customers",
)
CUSTOMER_VALUE_METRICS = (
    "customer_records",
    "total_customers",
    "countries_served",
    "LTV",
    "avg_customer_lifetime_value",
    "median_customer_lifetime_value",
    "customer_current_ar",
    "avg_customer_dso",
    "median_customer_dso",
    "high_value_customers",
    "at_risk_customers",
    "high_value_at_risk",
    "high_risk_customers",
    "customers_with_ar",
    "excellent_payment_customers",
    "poor payers",
)


def staged_orders(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return two years of deduplicated order lines with their business key and current customer attributes."""
    feeds = Feeds(spark, source_dir)
    return staging.stage_orders(
        feeds["sales_orders"], feeds["customer_master"], history_start(as_of)
    )


def staged_invoices(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return two years of deduplicated invoice lines with their keys, payment terms and due date."""
    feeds = Feeds(spark, source_dir)
    return staging.stage_invoices(
        feeds["invoices"], feeds["reference_data"], history_start(as_of)
    )


def staged_payments(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return two years of deduplicated payments with their keys and bank attributes."""
    feeds = Feeds(spark, source_dir)
    return staging.stage_payments(
        feeds["payments"], feeds["reference_data"], history_start(as_of)
    )


def o2c_reconciliation(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Join each order line to its invoices and payments, with cycle times, open amounts and status."""
    return reconcile_feeds(Feeds(spark, source_dir), as_of, customers=True, banks=True)


def o2c_cycle_analysis(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return closed cycles with their cycle time rating and aging bucket."""
    return reconciliation.closed_cycles(
        reconcile_feeds(Feeds(spark, source_dir), as_of)
    )


def o2c_customer_summary(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Summarize volume, open amounts, days sales outstanding and payment behavior per customer."""
    feeds = Feeds(spark, source_dir)
    summary = summaries.summarize_by_customer(_materialize_mart(feeds, as_of))
    customer_key = ["source_system", "customer_id"]
    enriched = with_customer(summary, feeds["customer_master"])
    return enriched.select(
        *customer_key, *CUSTOMER_ATTRIBUTES, *summary.drop(*customer_key).columns
    )


def o2c_period_summary(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the monthly trend per source system, with collection rates and exact days-to-cash percentiles."""
    return summaries.summarize_by_month(
        _materialize_mart(Feeds(spark, source_dir), as_of)
    )


def o2c_kpi_snapshot(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute KPIs over all history and over the last twelve months."""
    return summaries.compute_kpis(
        _materialize_mart(Feeds(spark, source_dir), as_of), as_of
    )


def approx_collection_kpis(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute collection KPIs for dashboards, using approximate distinct counts and percentiles for speed."""
    documents = staging.deduplicate_documents(
        Feeds(spark, source_dir), history_start(as_of)
    )
    return summaries.compute_approx_kpis(
        reconciliation.join_order_documents(*documents)
    )


def o2c_payment_timing(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Summarize orders and open amounts by reconciliation status and payment timing bucket."""
    return summaries.summarize_by_timing(
        reconcile_feeds(Feeds(spark, source_dir), as_of)
    )


def o2c_collection_status(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Summarize row counts, open amounts and mean days past due by reconciliation status and payment timing."""
    return summaries.summarize_by_status(
        reconcile_feeds(Feeds(spark, source_dir), as_of)
    )


def o2c_open_aging(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Summarize distinct uncleared invoice lines by aging bucket."""
    return summaries.summarize_uncleared_by_age(
        reconcile_feeds(Feeds(spark, source_dir), as_of)
    )


def o2c_cycle_trend(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute the mean, median and 90th percentile of days to cash for closed cycles, per order month."""
    return summaries.closed_cycle_trend(
        reconcile_feeds(Feeds(spark, source_dir), as_of)
    )


def o2c_unbilled_backlog(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Summarize uninvoiced order lines by source system and order month."""
    feeds = Feeds(spark, source_dir)
    since = history_start(as_of)
    orders = staging.deduplicate_orders(feeds["sales_orders"], since)
    return summaries.unbilled_backlog(
        orders, staging.conform_invoices(feeds["invoices"], since)
    )


def o2c_top_debtors(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE, count: int = 15
) -> DataFrame:
    """Return the customers with the largest open receivables, including their risk tier."""
    return summaries.top_debtors(
        reconcile_feeds(Feeds(spark, source_dir), as_of, customers=True), count
    )


def o2c_metric_query(
    spark: SparkSession,
    source_dir: str,
    as_of: date = BUSINESS_DATE,
    metrics: Sequence[str] = COLLECTION_METRICS,
    by: Sequence[str] = ("customer_country", "payment_timing"),
    filters: Mapping[str, str] = EXTERNAL_CUSTOMERS,
) -> DataFrame:
    """Query the reconciliation mart's semantic view for the given metrics and dimensions."""
    mart = reconcile_feeds(Feeds(spark, source_dir), as_of, customers=True)
    return semantic.RECONCILIATION_VIEW.query(mart, metrics, by, filters)


def customer_metric_query(
    spark: SparkSession,
    source_dir: str,
    as_of: date = BUSINESS_DATE,
    metrics: Sequence[str] = CUSTOMER_VALUE_METRICS,
    by: Sequence[str] = ("source_system",),
    filters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Query the customer summary's semantic view for value and risk metrics by the given dimensions."""
    return semantic.CUSTOMER_VIEW.query(
        o2c_customer_summary(spark, source_dir, as_of), metrics, by, filters
    )


def o2c_event_timeline(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Summarize order, invoice and payment events per day, with running totals."""
    return events.daily_timeline(_events(spark, source_dir, as_of))


def o2c_event_summary(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Summarize order, invoice and payment events per source system, with their coverage and date range."""
    return events.summarize_by_source(_events(spark, source_dir, as_of))


def _events(spark: SparkSession, source_dir: str, as_of: date) -> DataFrame:
    return events.build_document_events(
        *staging.deduplicate_documents(Feeds(spark, source_dir), history_start(as_of))
    )


def _materialize_mart(feeds: Feeds, as_of: date) -> DataFrame:
    return materialize(
        reconcile_feeds(feeds, as_of).select(*summaries.SUMMARIZED_COLUMNS),
        "reconciliation",
    )

"""Summaries of the reconciliation mart. Days sales outstanding (DSO) is measured as the time from order to cash."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import years_before
from tallyhouse.functions.numbers import (
    mean,
    or_zero,
    pct,
    rounded_pct,
    pct_of_total_rows,
    total,
)
from tallyhouse.functions.payments import (
    cycle_rating,
    delinquency_bucket,
    is_at_risk,
    timing_bucket,
)
from tallyhouse.functions.tiers import above
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import get_top_n
from tallyhouse.plans.customers.master import CUSTOMER_ATTRIBUTES
from tallyhouse.plans.o2c.reconciliation import (
    AMOUNTS,
    CYCLE_DAYS,
    NOT_PAID,
    is_invoiced,
)
from tallyhouse.sources.files import materialize
from tallyhouse.sources.literals import literal_rows

# Mart columns required by the customer, period and KPI summaries.
SUMMARIZED_COLUMNS = (
    "order_key",
    "invoice_key",
    "source_system",
    "customer_id",
    "order_date",
    *AMOUNTS,
    "outstanding_amount",
    *CYCLE_DAYS,
    "payment_timing",
)
DOCUMENT_COUNTS = ("total_orders", "total_invoices", "total_payments")
AMOUNT_TOTALS = (
    "total_order_amount",
    "total_invoice_amount",
    "total_payment_amount",
    "total_outstanding",
)
DEBTOR_RISK_DAYS = {"HIGH_RISK": 90, "MEDIUM_RISK": 60, "LOW_RISK": 30}

# 2**15 HyperLogLog registers give a distinct count error of about 0.6%; percentile rank error is at most 0.1%.
SKETCH_LOG2_REGISTERS = 15
PERCENTILE_ACCURACY = 1000


def cycle_totals(
    mart: DataFrame, group_keys: Sequence[str], attributes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts, amounts and cycle times by ``group_keys``, which must be non-null and determine ``attributes``.

    This runs three column-pruned scans, so pass a materialized mart. In a single aggregation, Spark would keep every
    sum and a percentile buffer for each distinct order and invoice.
    """
    dso = F.col("days_order_to_cash")
    timing = F.col("payment_timing")
    totals = mart.groupBy(*group_keys, *attributes).agg(
        F.count(dso).alias("total_payments"),
        total("order_amount").alias("total_order_amount"),
        total("invoice_amount").alias("total_invoice_amount"),
        total("payment_amount").alias("total_payment_amount"),
        total("outstanding_amount").alias("total_outstanding"),
        F.avg("days_order_to_invoice").alias("avg_days_to_invoice"),
        F.avg("days_invoice_to_payment").alias("avg_days_to_payment"),
        F.avg(dso).alias("avg_dso"),
        F.max(dso).alias("max_dso"),
        F.count_if(timing == "ON_TIME").alias("on_time_payments"),
        F.count_if(timing == "LATE").alias("late_payments"),
        F.count_if(timing == "OVERDUE").alias("overdue_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    counts = mart.groupBy(*group_keys).agg(
        F.count_distinct("order_key").alias("total_orders"),
        F.count_distinct(F.when(is_invoiced(), F.col("invoice_key"))).alias(
            "total_invoices"
        ),
    )
    return totals.join(counts, list(group_keys)).join(
        dso_percentiles(mart, group_keys), list(group_keys), "left"
    )


def dso_percentiles(mart: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute exact DSO percentiles from a histogram with one row per distinct value, regardless of group size."""
    dso = F.col("days_order_to_cash")
    return (
        mart.where(dso.isNotNull())
        .groupBy(*group_keys, dso)
        .count()
        .groupBy(*group_keys)
        .agg(
            F.percentile(dso, 0.5, F.col("count")).alias("median_dso"),
            F.percentile(dso, 0.9, F.col("count")).alias("p90_dso"),
        )
    )


def summarize_by_customer(mart: DataFrame) -> DataFrame:
    """Summarize volume, open amounts and payment behavior per customer, keeping any customer attributes in the mart."""
    customer_key = ["source_system", "customer_id"]
    attributes = [name for name in CUSTOMER_ATTRIBUTES if name in mart.columns]
    return cycle_totals(mart, customer_key, attributes).select(
        *customer_key,
        *attributes,
        *DOCUMENT_COUNTS,
        *AMOUNT_TOTALS,
        "avg_dso",
        "median_dso",
        "max_dso",
        "on_time_payments",
        "late_payments",
        "overdue_count",
        "first_order_date",
        "last_order_date",
        *_conversion_rates(),
        cycle_rating("avg_dso").alias("payment_behavior"),
    )


def summarize_by_month(mart: DataFrame) -> DataFrame:
    """Summarize the mart by source system and order month."""
    group_keys = ["source_system", "order_month"]
    return cycle_totals(
        mart.withColumn("order_month", _order_month()), group_keys
    ).select(
        *group_keys,
        *DOCUMENT_COUNTS,
        *AMOUNT_TOTALS,
        "avg_days_to_invoice",
        "avg_days_to_payment",
        "avg_dso",
        "median_dso",
        "p90_dso",
        *_conversion_rates(),
    )


def compute_kpis(mart: DataFrame, as_of: date) -> DataFrame:
    """Return one KPI row for all history and one for the last twelve months, even if there are no orders."""
    periods = ["ALL", "LAST_12_MONTHS"]
    is_recent = F.col("order_date") >= years_before(as_of, 1)
    exploded = mart.withColumn(
        "period",
        F.explode(F.when(is_recent, F.lit(periods)).otherwise(F.lit(periods[:1]))),
    )
    period_spine = literal_rows(
        mart.sparkSession, [(period,) for period in periods], "period string"
    )
    return lookup(period_spine, cycle_totals(exploded, ["period"]), ["period"]).select(
        "period",
        *[or_zero(name).alias(name) for name in DOCUMENT_COUNTS],
        "total_order_amount",
        "total_payment_amount",
        "total_outstanding",
        "avg_dso",
        "max_dso",
        "median_dso",
        "p90_dso",
        pct("on_time_payments", "total_payments").alias("on_time_payment_pct"),
    )


def compute_approx_kpis(cycles: DataFrame) -> DataFrame:
    """Estimate collection KPIs per source system and overall (null), using fixed-size sketches in one aggregation."""

    def estimate_distinct_count(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_LOG2_REGISTERS)
        )

    percentiles = F.percentile_approx(
        "days_order_to_cash", [0.5, 0.9], PERCENTILE_ACCURACY
    )
    return (
        cycles.withColumn("_customer", F.xxhash64("source_system", "customer_id"))
        .rollup("source_system")
        .agg(
            F.count("*").alias("row_count"),
            total("outstanding_amount").alias("total_outstanding"),
            estimate_distinct_count("_customer").alias("approx_customers"),
            estimate_distinct_count("order_key").alias("approx_orders"),
            percentiles[0].alias("approx_median_dso"),
            percentiles[1].alias("approx_p90_dso"),
        )
    )


def summarize_by_timing(mart: DataFrame) -> DataFrame:
    """Summarize the mart by reconciliation status and timing bucket, producing a few dozen groups at most."""
    bucket = timing_bucket("payment_date", "days_past_due").alias("timing_bucket")
    return mart.groupBy("reconciliation_status", bucket).agg(
        F.count("*").alias("row_count"),
        pct_of_total_rows().alias("share_pct"),
        total("order_amount").alias("total_order_amount"),
        total("outstanding_amount").alias("total_outstanding"),
        F.count_if(is_at_risk("payment_date", "days_past_due")).alias("at_risk_count"),
    )


def summarize_by_status(mart: DataFrame) -> DataFrame:
    """Summarize row counts and open amounts by reconciliation status and payment timing."""
    return mart.groupBy("reconciliation_status", "payment_timing").agg(
        F.count("*").alias("row_count"),
        pct_of_total_rows().alias("share_pct"),
        total("order_amount").alias("total_order_amount"),
        total("outstanding_amount").alias("total_outstanding"),
        F.avg("days_past_due").alias("avg_days_past_due"),
    )


def closed_cycle_trend(mart: DataFrame) -> DataFrame:
    """Compute DSO per order month across all systems. Uncleared payments are excluded, as they may still bounce."""
    closed = mart.where(F.col("reconciliation_status") == "CLOSED")
    closed = closed.select(
        _order_month().alias("order_month"), "order_key", "days_order_to_cash"
    )
    closed = materialize(closed, "closed-cycles")
    monthly_stats = closed.groupBy("order_month").agg(
        F.count_distinct("order_key").alias("total_orders"),
        F.avg("days_order_to_cash").alias("avg_dso"),
    )
    return monthly_stats.join(dso_percentiles(closed, ["order_month"]), "order_month")


def unbilled_backlog(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Summarize order lines with no matching invoice by source system and order month."""
    unbilled = orders.join(
        invoices.select("order_key").distinct(), "order_key", "left_anti"
    )
    return unbilled.groupBy("source_system", _order_month().alias("order_month")).agg(
        F.count("*").alias("orders_without_invoice"),
        total("order_amount").alias("unbilled_amount"),
    )


def filter_uncleared(mart: DataFrame) -> DataFrame:
    """Return invoiced rows whose payment is missing or hasn't cleared."""
    return mart.where(F.col("reconciliation_status").isin(NOT_PAID, "OPEN"))


def summarize_uncleared_by_age(mart: DataFrame) -> DataFrame:
    """Summarize distinct unpaid or uncleared invoice lines by aging bucket, with balances net of all their payments."""
    is_uncleared = F.col("reconciliation_status").isin(NOT_PAID, "OPEN")
    invoices = (
        mart.where(is_invoiced())
        .groupBy("invoice_key")
        .agg(
            F.bool_or(is_uncleared).alias("is_uncleared"),
            F.max(F.when(is_uncleared, F.col("days_past_due"))).alias("days_past_due"),
            (
                F.max("invoice_amount") - F.coalesce(F.sum("payment_amount"), F.lit(0))
            ).alias("outstanding_amount"),
        )
    )
    return (
        invoices.where("is_uncleared")
        .groupBy(delinquency_bucket("days_past_due").alias("aging_bucket"))
        .agg(
            F.count("*").alias("row_count"),
            total("outstanding_amount").alias("total_outstanding"),
            mean("outstanding_amount").alias("avg_outstanding"),
        )
    )


def top_debtors(mart: DataFrame, count: int) -> DataFrame:
    """Return the top customers by open balance, grouped by name, type and country. Unknown customers form one group."""
    debtors = (
        filter_uncleared(mart)
        .where(F.col("outstanding_amount") > 0)
        .groupBy(*CUSTOMER_ATTRIBUTES)
        .agg(
            F.count_distinct("order_key").alias("open_orders"),
            total("outstanding_amount").alias("total_outstanding"),
            F.avg("days_past_due").alias("avg_days_past_due"),
            F.max("days_past_due").alias("max_days_past_due"),
        )
    )
    sort_order = [
        F.desc("total_outstanding"),
        *map(F.asc_nulls_last, CUSTOMER_ATTRIBUTES),
    ]
    ranked = get_top_n(debtors, sort_order, count, "debtor_rank")
    return ranked.withColumn(
        "risk_status", above("max_days_past_due", DEBTOR_RISK_DAYS, "CURRENT")
    )


def _order_month() -> Column:
    return F.trunc("order_date", "month")


def _conversion_rates() -> list[Column]:
    rates = {
        "billing_rate_pct": ("total_invoices", "total_orders"),
        "collection_rate_pct": ("total_payments", "total_invoices"),
        "on_time_payment_pct": ("on_time_payments", "total_payments"),
    }
    return [
        rounded_pct(num, denom, digits=2, precision=18).alias(name)
        for name, (num, denom) in rates.items()
    ]

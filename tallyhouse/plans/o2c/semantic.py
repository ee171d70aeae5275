"""Semantic layer: dimensions and metrics for the reconciliation mart and the customer summary."""

from pyspark.sql.functions import avg, count, count_distinct, count_if, median
from pyspark.sql.functions import sum as sum_of

from tallyhouse.functions.numbers import mean, total
from tallyhouse.operators.metrics import Dimension, Metric, SemanticView

# The synonyms are the terms that analysts use in their queries.
_CUSTOMER_DIMENSIONS = (
    Dimension("source_system", ("system", "ERP", "source")),
    Dimension("customer_id"),
    Dimension("customer_name", ("customer", "company", "account", "client")),
    Dimension("customer_type", ("account type", "customer category")),
    Dimension("customer_country", ("country", "location", "geography", "nation")),
)

RECONCILIATION_VIEW = SemanticView(
    dimensions=(
        *_CUSTOMER_DIMENSIONS,
        Dimension("reconciliation_status", ("status", "state", "reconciliation state")),
        Dimension("payment_timing", ("payment status", "timeliness", "on time status")),
        Dimension("order_date"),
        Dimension("invoice_date", ("billing date",)),
        Dimension("payment_date", ("collection date", "cash date")),
        Dimension("due_date", ("payment due date",)),
    ),
    metrics=(
        Metric(
            "total_revenue",
            total,
            "order_amount",
            ("total sales", "total order value", "revenue"),
        ),
        Metric(
            "avg_order_value",
            mean,
            "order_amount",
            ("average order", "mean order value"),
        ),
        Metric(
            "total_billed", total, "invoice_amount", ("billed amount", "invoice value")
        ),
        Metric(
            "total_collected",
            total,
            "payment_amount",
            ("cash collected", "cash received"),
        ),
        Metric(
            "total_ar_outstanding",
            total,
            "outstanding_amount",
            ("total receivables", "total AR", "AR outstanding"),
        ),
        Metric(
            "total_unbilled",
            total,
            "unbilled_amount",
            ("total backlog", "pending billing"),
        ),
        # These distinct counts include placeholder keys, so NOT_INVOICED and NOT_PAID each count as one value.
        Metric(
            "total_orders",
            count_distinct,
            "order_key",
            ("order count", "number of orders"),
        ),
        Metric(
            "total_invoices",
            count_distinct,
            "invoice_key",
            ("invoice count", "number of invoices"),
        ),
        Metric(
            "total_payments",
            count_distinct,
            "payment_key",
            ("payment count", "number of payments"),
        ),
        Metric(
            "avg_dso",
            avg,
            "days_order_to_cash",
            ("average days sales outstanding", "mean DSO", "DSO"),
        ),
        Metric(
            "median_dso", median, "days_order_to_cash", ("median collection period",)
        ),
        Metric(
            "avg_days_to_invoice",
            avg,
            "days_order_to_invoice",
            ("average billing time",),
        ),
        Metric(
            "avg_days_to_payment",
            avg,
            "days_invoice_to_payment",
            ("average collection time",),
        ),
        Metric(
            "avg_days_past_due", avg, "days_past_due", ("overdue days", "late days")
        ),
        Metric("record_count", count, "1", ("row count", "total records")),
        Metric(
            "distinct_customers",
            count_distinct,
            "customer_name",
            ("customer count", "unique customers"),
        ),
        Metric(
            "distinct_countries", count_distinct, "customer_country", ("country count",)
        ),
    ),
)

_HIGH_VALUE = "total_order_amount > 100000"
_AT_RISK = "avg_dso > 60"

CUSTOMER_VIEW = SemanticView(
    dimensions=(*_CUSTOMER_DIMENSIONS, Dimension("payment_behavior")),
    metrics=(
        Metric(
            "customer_lifetime_revenue",
            total,
            "total_order_amount",
            ("total revenue", "total customer value", "LTV", "lifetime value"),
        ),
        Metric(
            "avg_customer_lifetime_value",
            mean,
            "total_order_amount",
            ("average LTV", "mean customer value"),
        ),
        Metric(
            "median_customer_lifetime_value",
            median,
            "total_order_amount",
            ("median LTV",),
        ),
        Metric(
            "customer_current_ar",
            total,
            "total_outstanding",
            ("total AR", "total receivables", "outstanding AR"),
        ),
        Metric(
            "avg_customer_ar",
            mean,
            "total_outstanding",
            ("average AR", "mean customer AR"),
        ),
        Metric(
            "avg_customer_dso",
            avg,
            "avg_dso",
            ("average DSO", "mean DSO", "days sales outstanding"),
        ),
        Metric("median_customer_dso", median, "median_dso", ("median DSO",)),
        Metric(
            "total_customers",
            count_distinct,
            "customer_name",
            ("customer count", "number of customers"),
        ),
        Metric(
            "total_order_count", sum_of, "total_orders", ("total orders", "order count")
        ),
        Metric(
            "total_invoice_count",
            sum_of,
            "total_invoices",
            ("total invoices", "invoice count"),
        ),
        Metric(
            "total_payment_count",
            sum_of,
            "total_payments",
            ("total payments", "payment count"),
        ),
        Metric(
            "high_value_customers",
            count_if,
            _HIGH_VALUE,
            ("high value count", "premium customers"),
        ),
        Metric(
            "at_risk_customers",
            count_if,
            _AT_RISK,
            ("high DSO customers", "slow pay customers"),
        ),
        Metric(
            "customers_with_ar",
            count_if,
            "total_outstanding > 0",
            ("AR customers", "open balance customers"),
        ),
        Metric(
            "high_risk_customers",
            count_if,
            "avg_dso > 90",
            ("very slow pay customers", "high risk count"),
        ),
        Metric(
            "high_value_at_risk",
            count_if,
            f"{_HIGH_VALUE} and {_AT_RISK}",
            ("premium customers at risk",),
        ),
        Metric(
            "excellent_payment_customers",
            count_if,
            "payment_behavior = 'EXCELLENT'",
            ("excellent payers", "top customers"),
        ),
        Metric(
            "poor_payment_customers",
            count_if,
            "payment_behavior = 'POOR'",
            ("poor payers", "problem customers"),
        ),
        Metric(
            "countries_served",
            count_distinct,
            "customer_country",
            ("country count", "geographic coverage"),
        ),
        Metric("customer_records", count, "1", ("record count", "row count")),
    ),
)

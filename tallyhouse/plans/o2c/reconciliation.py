"""The reconciliation mart: one row per combination of an order line, an invoice line and a payment.

The joins fan out, so amounts repeat across the rows of an order. An invoice belongs to one order and a payment to one
invoice, so each payment appears at most once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import row_hash, surrogate_key
from tallyhouse.functions.numbers import MONEY, or_zero
from tallyhouse.functions.payments import (
    cycle_rating,
    days_past_due,
    delinquency_bucket,
    payment_timing,
)
from tallyhouse.functions.tiers import first_match
from tallyhouse.operators.joins import salted_left_join
from tallyhouse.operators.skew import crowded_keys, fits_one_task
from tallyhouse.plans.customers.master import CUSTOMER_ATTRIBUTES
from tallyhouse.plans.o2c import staging
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.files import materialize

NOT_INVOICED = "NOT_INVOICED"
NOT_PAID = "NOT_PAID"
MART_KEY = ("order_key", "invoice_key", "payment_key")
AMOUNTS = ("order_amount", "invoice_amount", "payment_amount")
CYCLE_DAYS = ("days_order_to_invoice", "days_invoice_to_payment", "days_order_to_cash")
MART_COLUMNS = (
    *MART_KEY,
    "source_system",
    "customer_id",
    *CUSTOMER_ATTRIBUTES,
    "order_date",
    "invoice_date",
    "due_date",
    "payment_date",
    *AMOUNTS,
    "bank_name",
    *CYCLE_DAYS,
    "days_past_due",
    "unbilled_amount",
    "outstanding_amount",
    "reconciliation_status",
    "payment_timing",
)


def is_invoiced() -> Column:
    return F.col("invoice_key") != NOT_INVOICED


def is_paid() -> Column:
    return F.col("payment_key") != NOT_PAID


def join_order_documents(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Left join staged orders to invoices and payments, and add cycle metrics. Orphaned documents are dropped.

    Payments are joined to invoices first, so that orders and invoices both join on their existing partitioning keys.
    """
    hot_invoices, hot_orders = _find_skewed_keys(invoices, payments)
    billing = salted_left_join(
        invoices,
        payments.drop("source_system"),
        "invoice_key",
        ["payment_key"],
        hot_invoices,
    )
    joined = salted_left_join(
        orders, billing.drop("source_system"), "order_key", MART_KEY[1:], hot_orders
    )
    return with_cycle_metrics(joined)


def with_cycle_metrics(joined: DataFrame) -> DataFrame:
    """Add cycle times, open amounts and status, and fill null invoice and payment keys with placeholders."""
    status_conditions = {
        NOT_INVOICED: F.col("invoice_key").isNull(),
        NOT_PAID: F.col("payment_key").isNull(),
        "CLOSED": F.col("cleared_flag"),
    }
    return joined.withColumns(
        {
            "invoice_key": F.coalesce("invoice_key", F.lit(NOT_INVOICED)),
            "payment_key": F.coalesce("payment_key", F.lit(NOT_PAID)),
            "days_order_to_invoice": F.datediff("invoice_date", "order_date"),
            "days_invoice_to_payment": F.datediff("payment_date", "invoice_date"),
            "days_order_to_cash": F.datediff("payment_date", "order_date"),
            "unbilled_amount": (F.col("order_amount") - or_zero("invoice_amount")).cast(
                MONEY
            ),
            "outstanding_amount": (
                F.col("invoice_amount") - or_zero("payment_amount")
            ).cast(MONEY),
            "reconciliation_status": first_match(status_conditions, "OPEN"),
        }
    )


def with_payment_timing(cycles: DataFrame, as_of: date) -> DataFrame:
    return cycles.withColumns(
        {
            "days_past_due": days_past_due("payment_date", "due_date", as_of),
            "payment_timing": payment_timing("payment_date", "due_date", as_of),
        }
    )


def reconcile(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Build the mart from staged documents, including customer and bank attributes if the inputs have them."""
    cycles = with_payment_timing(
        join_order_documents(orders, invoices, payments), as_of
    )
    return cycles.select([name for name in MART_COLUMNS if name in cycles.columns])


def reconcile_feeds(
    feeds: Feeds, as_of: date, customers: bool = False, banks: bool = False
) -> DataFrame:
    """Build the mart directly from the feeds, joining customer and bank attributes only when requested."""
    since = staging.history_start(as_of)
    if customers:
        orders = staging.stage_orders(
            feeds["sales_orders"], feeds["customer_master"], since
        )
    else:
        orders = staging.deduplicate_orders(feeds["sales_orders"], since)
    if banks:
        payments = staging.stage_payments(
            feeds["payments"], feeds["reference_data"], since
        )
    else:
        payments = staging.deduplicate_payments(feeds["payments"], since)
    return reconcile(
        orders,
        staging.stage_invoices(feeds["invoices"], feeds["reference_data"], since),
        payments,
        as_of,
    )


def prepare_for_merge(mart: DataFrame) -> DataFrame:
    """Add a surrogate key and a change hash, and set ``outstanding_amount`` to 0 instead of null on uninvoiced rows."""
    return mart.withColumns(
        {
            "reconciliation_key": surrogate_key(*MART_KEY),
            "outstanding_amount": (
                or_zero("invoice_amount") - or_zero("payment_amount")
            ).cast(MONEY),
            "row_hash": row_hash(
                "invoice_key",
                "payment_key",
                "invoice_amount",
                "payment_amount",
                null_text="",
            ),
        }
    )


def closed_cycles(mart: DataFrame) -> DataFrame:
    """Return closed cycles with their cycle time rating and aging bucket."""
    return mart.where(F.col("reconciliation_status") == "CLOSED").select(
        *MART_KEY,
        "source_system",
        "customer_id",
        *AMOUNTS,
        *CYCLE_DAYS,
        "days_past_due",
        "payment_timing",
        cycle_rating("days_order_to_cash").alias("cycle_time_rating"),
        delinquency_bucket("days_past_due").alias("aging_bucket"),
    )


def build_daily_fact(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the daily fact at the mart's grain, with amounts, invoice status and payment status."""
    return join_order_documents(orders, invoices, payments).select(
        "order_date",
        "source_system",
        *MART_KEY,
        "customer_id",
        *AMOUNTS,
        F.when(is_invoiced(), "INVOICED")
        .otherwise(NOT_INVOICED)
        .alias("invoice_status"),
        F.when(is_paid(), "PAID").otherwise("UNPAID").alias("payment_status"),
    )


def _find_skewed_keys(
    invoices: DataFrame, payments: DataFrame
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the hot invoice and order keys to salt, or (None, None). A hot invoice makes its order a hot key too.

    The results are materialized so that Spark knows their size when deciding whether to broadcast them.
    """
    if fits_one_task(invoices) and fits_one_task(payments):
        return None, None
    hot_invoices = crowded_keys(payments, "invoice_key", "payment_key")
    hot_orders = crowded_keys(invoices, "order_key", "invoice_key")
    if hot_invoices.union(hot_orders).isEmpty():
        return None, None
    hot_invoices = materialize(hot_invoices, "crowded-invoices")
    parent_orders = invoices.join(hot_invoices, "invoice_key").select(
        "order_key", "salts"
    )
    hot_orders = (
        hot_orders.union(parent_orders)
        .groupBy("order_key")
        .agg(F.sum("salts").alias("salts"))
    )
    return hot_invoices, materialize(hot_orders, "crowded-orders")

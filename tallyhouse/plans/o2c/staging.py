"""Staging of order lines, invoice lines and payments.

Each feed has three staging steps, and a model uses only those it needs. ``conform_*`` filters by date and adds the
business keys; it also supports streaming DataFrames and passes through any ``extra_columns``. ``deduplicate_*`` drops
redelivered records. ``stage_*`` enriches the records with master data.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import years_before
from tallyhouse.functions.keys import composite_key
from tallyhouse.functions.numbers import or_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.customers.master import CUSTOMER_ATTRIBUTES, with_customer
from tallyhouse.sources.feeds import Feeds, get_system_reference

HISTORY_YEARS = 2
DEFAULT_TERMS_DAYS = 30


def history_start(as_of: date) -> date:
    """Return the first business date of the warehouse's retention window."""
    return years_before(as_of, HISTORY_YEARS)


def conform_orders(
    sales_orders: DataFrame, since: date, *extra_columns: str
) -> DataFrame:
    return sales_orders.where(F.col("order_date") >= since).select(
        "source_system",
        "order_id",
        "order_line",
        composite_key("source_system", "order_id", "order_line").alias("order_key"),
        "company_code",
        "order_date",
        "order_quantity",
        F.col("order_amount_lcl").alias("order_amount"),
        F.col("currency_code").alias("order_currency"),
        "order_status",
        "customer_id",
        "sales_org",
        "profit_center",
        *extra_columns,
    )


def conform_invoices(
    invoices: DataFrame, since: date, *extra_columns: str
) -> DataFrame:
    return invoices.where(F.col("invoice_date") >= since).select(
        "source_system",
        "invoice_id",
        "invoice_line",
        composite_key("source_system", "invoice_id", "invoice_line").alias(
            "invoice_key"
        ),
        composite_key("source_system", "order_id", "order_line").alias("order_key"),
        "invoice_date",
        "posting_date",
        F.col("invoice_amount_lcl").alias("invoice_amount"),
        "invoice_status",
        "payment_terms_code",
        *extra_columns,
    )


def conform_payments(
    payments: DataFrame, since: date, *extra_columns: str
) -> DataFrame:
    """Filter payments by date and add business keys. A null invoice line defaults to 0."""
    return payments.where(F.col("payment_date") >= since).select(
        "source_system",
        "payment_id",
        composite_key("source_system", "payment_id").alias("payment_key"),
        composite_key("source_system", "invoice_id", or_zero("invoice_line")).alias(
            "invoice_key"
        ),
        "payment_date",
        "clearing_date",
        F.col("payment_amount_lcl").alias("payment_amount"),
        "payment_status",
        "cleared_flag",
        "bank_account_id",
        *extra_columns,
    )


# Rows with the same key are exact duplicates, so it doesn't matter which one is kept. Partial aggregation drops
# duplicates before the shuffle, and downstream joins reuse the resulting partitioning.
def deduplicate_orders(sales_orders: DataFrame, since: date) -> DataFrame:
    return conform_orders(sales_orders, since).dropDuplicates(["order_key"])


def deduplicate_invoices(invoices: DataFrame, since: date) -> DataFrame:
    return conform_invoices(invoices, since).dropDuplicates(["invoice_key"])


def deduplicate_payments(payments: DataFrame, since: date) -> DataFrame:
    return conform_payments(payments, since).dropDuplicates(["payment_key"])


def deduplicate_documents(
    feeds: Feeds, since: date
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return deduplicated orders, invoices and payments dated ``since`` or later, without master data."""
    return (
        deduplicate_orders(feeds["sales_orders"], since),
        deduplicate_invoices(feeds["invoices"], since),
        deduplicate_payments(feeds["payments"], since),
    )


def stage_orders(
    sales_orders: DataFrame, customer_master: DataFrame, since: date
) -> DataFrame:
    """Enrich order lines with current customer attributes, deduplicating last so the result is partitioned by key."""
    orders = conform_orders(sales_orders, since)
    org_columns = ("sales_org", "profit_center")
    columns = [*orders.drop(*org_columns).columns, *CUSTOMER_ATTRIBUTES, *org_columns]
    return (
        with_customer(orders, customer_master)
        .dropDuplicates(["order_key"])
        .select(columns)
    )


def stage_invoices(
    invoices: DataFrame, reference_data: DataFrame, since: date
) -> DataFrame:
    """Enrich deduplicated invoice lines with payment terms and derive the due date."""
    terms = get_system_reference(reference_data, "TERMS").select(
        "source_system",
        F.col("ref_code").alias("payment_terms_code"),
        F.col("ref_name").alias("payment_terms_name"),
        "payment_terms_days",
    )
    due_date = F.date_add(
        "invoice_date", F.coalesce("payment_terms_days", F.lit(DEFAULT_TERMS_DAYS))
    )
    invoice_lines = lookup(
        deduplicate_invoices(invoices, since),
        terms,
        ["source_system", "payment_terms_code"],
    )
    return invoice_lines.withColumn("due_date", due_date)


def stage_payments(
    payments: DataFrame, reference_data: DataFrame, since: date
) -> DataFrame:
    """Enrich deduplicated payments, including reversed ones, with the receiving bank's attributes."""
    banks = get_system_reference(reference_data, "BANK").select(
        "source_system",
        F.col("ref_code").alias("bank_account_id"),
        F.col("ref_name").alias("bank_name"),
        "bank_country",
        "bank_account_type",
    )
    return lookup(
        deduplicate_payments(payments, since),
        banks,
        ["source_system", "bank_account_id"],
    )

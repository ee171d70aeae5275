"""Predicts the number of days until an invoice line is paid.

The prediction is the invoice's payment terms plus the customer's median delay beyond terms. Medians minimize absolute
error and are robust to outliers such as long-running disputes. Each customer's median is shrunk towards the overall
median using a small pseudo-count, so short histories carry little weight. Medians of integer days are exact and use
little memory, and no randomness is involved, so the results are deterministic.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.files import materialize

PRIOR_INVOICES = 3


def invoice_outcomes(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return staged invoices with their customer, payment terms and days to first payment (null if unpaid)."""
    first_payments = payments.groupBy("invoice_key").agg(
        F.min("payment_date").alias("paid_on")
    )
    invoice_payments = invoices.join(first_payments, "invoice_key", "left")
    return lookup(
        invoice_payments, orders.select("order_key", "customer_id"), ["order_key"]
    ).select(
        "invoice_key",
        "invoice_date",
        "source_system",
        "customer_id",
        "paid_on",
        F.datediff("due_date", "invoice_date").alias("terms_days"),
        F.datediff("paid_on", "invoice_date").alias("actual_days"),
    )


def predict_days_to_pay(outcomes: DataFrame, cutoff: date) -> DataFrame:
    """Train on invoices issued and paid before ``cutoff``, and predict days to pay for those issued on or after it."""
    outcomes = materialize(outcomes, "outcomes")
    delay = F.col("actual_days") - F.col("terms_days")
    training_data = outcomes.where(
        (F.col("invoice_date") < cutoff) & (F.col("paid_on") < cutoff)
    )
    overall_delay = training_data.agg(F.median(delay)).first()[0] or 0.0

    customer_key = ["source_system", "customer_id"]
    smoothed_delay = (
        F.median(delay) * F.count("*") + overall_delay * PRIOR_INVOICES
    ) / (F.count("*") + PRIOR_INVOICES)
    customer_delays = training_data.groupBy(*customer_key).agg(
        smoothed_delay.alias("usual_delay")
    )

    predicted_days = F.col("terms_days") + F.coalesce(
        "usual_delay", F.lit(overall_delay)
    )
    return lookup(
        outcomes.where(F.col("invoice_date") >= cutoff), customer_delays, customer_key
    ).select(
        "invoice_key",
        "invoice_date",
        "terms_days",
        "actual_days",
        F.greatest(predicted_days, F.lit(0.0)).alias("predicted_days"),
    )


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error in days on paid invoices, for the model and for a payment-terms baseline."""
    return predictions.agg(
        F.count("*").alias("predicted_invoices"),
        F.count("actual_days").alias("paid_invoices"),
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias(
            "prediction_error_days"
        ),
        F.avg(F.abs(F.col("terms_days") - F.col("actual_days"))).alias(
            "terms_error_days"
        ),
    )

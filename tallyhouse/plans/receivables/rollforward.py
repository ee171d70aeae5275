"""Month-end receivables balance history per customer, rebuilt from open and cleared ledger items.

Each item produces up to three movements: posting, becoming overdue and clearing. Movements are pre-aggregated by
customer and month, so the cost of the roll-forward does not grow with the number or age of a customer's items.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import or_zero
from tallyhouse.plans.receivables.aging import (
    LEDGER_AMOUNT_TYPE,
    LEDGER_SYSTEMS,
    filter_trade_receivables,
)
from tallyhouse.sources.specs import TableSpec

HISTORY_SPEC = TableSpec(
    f"""month_end date, source_system string, customer_sk string, opening_amt {LEDGER_AMOUNT_TYPE},
    posted_amt {LEDGER_AMOUNT_TYPE}, cleared_amt {LEDGER_AMOUNT_TYPE}, closing_amt {LEDGER_AMOUNT_TYPE}, open_items bigint,
    past_due_amt {LEDGER_AMOUNT_TYPE}""",
    required=("month_end", "source_system"),
)
_CUSTOMER_KEY = ("source_system", "customer_sk")
# Spark reduces the scale of a subtraction whose precision could exceed 38, so keep the operands below that limit.
_AGGREGATION_AMOUNT_TYPE = "decimal(36,3)"


def monthly_balances(
    receivables: DataFrame,
    last_month: date,
    source_systems: Sequence[str] = LEDGER_SYSTEMS,
) -> DataFrame:
    """Return balances through ``last_month`` for each customer and month with a clearing or an open item at month end.

    Closing = opening + posted - cleared. Items with no posting date are dropped, null amounts count as 0, and items
    with a null customer are grouped together. An item cleared before its posting date counts as cleared on that date.
    """
    cutoff_date = F.last_day(F.lit(last_month))
    movements = _monthly_movements(
        filter_trade_receivables(receivables, source_systems), cutoff_date
    )
    customer_window = Window.partitionBy(*_CUSTOMER_KEY).orderBy("month")
    running_balances = movements.select(
        "*",
        F.sum(F.col("posted") - F.col("cleared"))
        .over(customer_window)
        .cast(_AGGREGATION_AMOUNT_TYPE)
        .alias("closing"),
        F.sum("item_change").over(customer_window).alias("open_items"),
        F.sum("past_due_change")
        .over(customer_window)
        .cast(LEDGER_AMOUNT_TYPE)
        .alias("past_due_amt"),
        F.coalesce(
            F.add_months(F.lead("month").over(customer_window), -1), cutoff_date
        ).alias("unchanged_through"),
    )
    # Forward-fill the balance across months with no movements while any item remains open.
    fill_end = F.when(F.col("open_items") > 0, F.col("unchanged_through")).otherwise(
        F.col("month")
    )
    months_to_fill = F.months_between(F.trunc(fill_end, "month"), "month").cast("int")
    posted, cleared = (
        or_zero(F.when(F.col("age") == 0, F.col(name)))
        for name in ("posted", "cleared")
    )
    closing = F.col("closing")
    amounts = {
        "opening": closing - posted + cleared,
        "posted": posted,
        "cleared": cleared,
        "closing": closing,
    }
    return running_balances.withColumn(
        "age", F.explode(F.sequence(F.lit(0), months_to_fill))
    ).select(
        F.last_day(F.add_months("month", "age")).alias("month_end"),
        *_CUSTOMER_KEY,
        *[
            amount.cast(LEDGER_AMOUNT_TYPE).alias(f"{name}_amt")
            for name, amount in amounts.items()
        ],
        "open_items",
        "past_due_amt",
    )


def _monthly_movements(items: DataFrame, cutoff_date: Column) -> DataFrame:
    """Aggregate ledger movements by customer and ``month`` (the first day of the month)."""

    def get_effective_month(event_date: Column) -> Column:
        return F.when(
            event_date.isNotNull(),
            F.trunc(F.greatest("posting_date", event_date), "month"),
        )

    posting_month = F.trunc("posting_date", "month")
    clearing_month = get_effective_month(F.col("clearing_date"))
    overdue_month = get_effective_month(F.date_add("net_due_date", 1))
    is_overdue_at_month_end = overdue_month.isNotNull() & (
        clearing_month.isNull() | (overdue_month < clearing_month)
    )

    def build_movement(month: Column, open_delta: int, overdue_delta: Column) -> Column:
        return F.struct(
            month.alias("month"),
            F.lit(open_delta).alias("opened"),
            overdue_delta.alias("overdue"),
        )

    overdue_flag = is_overdue_at_month_end.cast("int")
    movements = F.array(
        build_movement(posting_month, 1, F.lit(0)),
        build_movement(F.when(is_overdue_at_month_end, overdue_month), 0, overdue_flag),
        build_movement(clearing_month, -1, -overdue_flag),
    )
    amount = F.col("amount")
    open_item_delta = F.col("opened")
    return (
        items.where(F.col("posting_date") <= cutoff_date)
        .withColumns(
            {"customer_sk": F.col("customer_num_sk"), "amount": or_zero("amt_usd_me")}
        )
        .select(*_CUSTOMER_KEY, "amount", F.inline(movements))
        .where(F.col("month") <= cutoff_date)
        .groupBy(*_CUSTOMER_KEY, "month")
        .agg(
            or_zero(F.sum(F.when(open_item_delta > 0, amount)))
            .cast(_AGGREGATION_AMOUNT_TYPE)
            .alias("posted"),
            or_zero(F.sum(F.when(open_item_delta < 0, amount)))
            .cast(_AGGREGATION_AMOUNT_TYPE)
            .alias("cleared"),
            F.sum(open_item_delta).alias("item_change"),
            F.sum(amount * F.col("overdue")).alias("past_due_change"),
        )
    )

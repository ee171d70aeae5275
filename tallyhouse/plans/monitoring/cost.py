"""Estimate compute cost from statement elapsed time and warehouse size."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MS_PER_HOUR
from tallyhouse.functions.numbers import pct_change, round_float_noise
from tallyhouse.functions.tiers import above, first_match
from tallyhouse.operators.series import trailing_days_window, trailing_rows_window
from tallyhouse.plans.monitoring.statements import start_date, succeeded

USD_PER_CREDIT = 3
CREDITS_PER_HOUR = {
    "X-Small": 1,
    "Small": 2,
    "Medium": 4,
    "Large": 8,
    "X-Large": 16,
    "2X-Large": 32,
    "3X-Large": 64,
    "4X-Large": 128,
}
COST_RISE_PCT = {"CRITICAL": 100, "HIGH": 50, "MEDIUM": 25}
COST_DROP_PCT = -25
MONTHLY_BUDGET_USD = {"OVER_BUDGET": 200, "NEAR_BUDGET": 100}


def sum_credits_used() -> Column:
    """Return an aggregate expression for total credits used. Unknown warehouse sizes default to the lowest rate."""
    hourly_rate = first_match(
        {
            rate: F.col("warehouse_size") == size
            for size, rate in CREDITS_PER_HOUR.items()
        },
        1,
    )
    return F.sum(F.col("total_elapsed_time") * hourly_rate) / MS_PER_HOUR


def daily_cost(statements: DataFrame) -> DataFrame:
    """Compute daily cost per warehouse and compare it with the rolling average of its last seven active days."""
    daily_usage = (
        statements.where(succeeded())
        .groupBy(start_date("usage_date"), "warehouse_name")
        .agg(F.count("*").alias("query_count"), sum_credits_used().alias("credits"))
    )
    rolling_avg = F.avg("credits").over(
        trailing_rows_window(7, "usage_date", "warehouse_name")
    )
    variance = pct_change("credits", "credits_7day_avg")
    return daily_usage.withColumns(
        {"cost_usd": F.col("credits") * USD_PER_CREDIT, "credits_7day_avg": rolling_avg}
    ).withColumns(
        {
            "variance_pct": variance,
            "severity": above(
                round_float_noise(variance),
                COST_RISE_PCT,
                F.when(round_float_noise(variance) < COST_DROP_PCT, "LOW"),
            ),
        }
    )


def compute_platform_cost(daily: DataFrame) -> DataFrame:
    """Compute daily and month-to-date cost across all warehouses.

    A day is a spike if its cost is more than two standard deviations above the mean of the preceding two weeks.
    """
    daily_totals = daily.groupBy("usage_date").agg(F.sum("cost_usd").alias("cost_usd"))
    cost = F.col("cost_usd")
    baseline_window = trailing_days_window(14, "usage_date", skip=1)
    month_to_date_window = Window.partitionBy(F.trunc("usage_date", "month")).orderBy(
        "usage_date"
    )
    threshold = (
        F.avg(cost).over(baseline_window) + F.stddev(cost).over(baseline_window) * 2
    )
    return daily_totals.withColumns(
        {
            "month_to_date_usd": F.sum(cost).over(month_to_date_window),
            "spike_threshold_usd": threshold,
            "is_spike": F.coalesce(cost > threshold, F.lit(False)),
        }
    )


def monthly_cost(daily: DataFrame, as_of: date) -> DataFrame:
    """Compare monthly cost across all warehouses with the budget, projecting month-end cost for the ``as_of`` month."""
    monthly_totals = daily.groupBy(
        F.trunc("usage_date", "month").alias("usage_month")
    ).agg(
        F.sum("query_count").alias("total_queries"),
        F.sum("credits").alias("total_credits"),
        F.sum("cost_usd").alias("total_cost_usd"),
        F.count_distinct("usage_date").alias("active_days"),
    )
    cost = F.col("total_cost_usd")
    _, days_in_month = monthrange(as_of.year, as_of.month)
    is_current_month = F.col("usage_month") == as_of.replace(day=1)
    return monthly_totals.withColumns(
        {
            "avg_daily_cost_usd": cost / F.col("active_days"),
            "mom_change_pct": pct_change(
                cost, F.lag(cost).over(Window.orderBy("usage_month"))
            ),
            "budget_status": above(
                round_float_noise(cost), MONTHLY_BUDGET_USD, "UNDER_BUDGET"
            ),
            "projected_cost_usd": F.when(
                is_current_month, cost * days_in_month / as_of.day
            ),
        }
    )

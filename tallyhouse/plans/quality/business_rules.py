"""Business rule checks for master data and sales. Rows that need review have ``highlight_flag`` set."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY, or_zero, rounded_pct, total
from tallyhouse.operators.frames import union_labelled
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.series import trailing_rows_window
from tallyhouse.operators.snapshots import get_extract_dates
from tallyhouse.plans.customers.master import with_customer
from tallyhouse.sources.feeds import get_system_reference

# LIKE patterns for technical nodes that are intentionally outside the organization hierarchy.
TECHNICAL_NODES = ("Total_Organization", "No_Organization", "Suspense_Organization")
MAX_GROWTH_PCT = 5
# Sales are reported in millions with two decimals, so amounts below this threshold round to 0.00.
ZERO_SALES_USD = 5_000
STREAK_DAYS = 5
_ORDER_LINE_KEY = ("source_system", "order_id", "order_line")


def compare_row_counts(
    current: DataFrame, previous: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Compare row counts of two table versions per source system, flagging zero counts, drops and spikes.

    Source systems in ``expected`` are included even if they are absent from both versions.
    """
    versions = {"current": current, "previous": previous} | (
        {} if expected is None else {"expected": expected}
    )
    combined_df = union_labelled(
        "version", {name: df.select("source_system") for name, df in versions.items()}
    )
    counts = combined_df.groupBy("source_system").agg(
        F.count_if(F.col("version") == "current").alias("curr_row_count"),
        F.count_if(F.col("version") == "previous").alias("prev_row_count"),
    )
    count_diff = F.col("curr_row_count") - F.col("prev_row_count")
    variance_pct = rounded_pct(count_diff, "prev_row_count", digits=2, precision=18)
    is_anomaly = (
        (F.col("curr_row_count") == 0)
        | (count_diff < 0)
        | (or_zero(variance_pct) > MAX_GROWTH_PCT)
    )
    return counts.withColumns(
        {
            "count_diff": count_diff,
            "variance_pct": variance_pct,
            "highlight_flag": is_anomaly,
        }
    )


def compare_latest_extracts(extracts: DataFrame) -> DataFrame:
    """Run ``compare_row_counts`` on the two latest full extracts, covering every source system in any extract."""
    extract_date = F.col("extract_date")
    previous_date, current_date = [None, None, *get_extract_dates(extracts)][-2:]
    return compare_row_counts(
        extracts.where(extract_date == current_date),
        extracts.where(extract_date == previous_date),
        extracts,
    )


def find_hierarchy_gaps(
    reference_data: DataFrame,
    sales_orders: DataFrame,
    technical_nodes: Sequence[str] = TECHNICAL_NODES,
) -> DataFrame:
    """Return profit centers with no business group or unit, with the order totals that management reports omit."""
    join_keys = ["source_system", "org_code"]
    is_technical = reduce(
        or_,
        [F.col("ref_code").like(pattern) for pattern in technical_nodes],
        F.lit(False),
    )
    gaps = (
        get_system_reference(reference_data, "ORG")
        .where(
            F.col("business_group").isNull()
            & F.col("business_unit").isNull()
            & ~is_technical
        )
        .select(
            "source_system",
            F.col("ref_code").alias("org_code"),
            F.col("ref_name").alias("org_name"),
        )
    )
    orders = sales_orders.select(
        *_ORDER_LINE_KEY, F.col("profit_center").alias("org_code"), "order_amount_usd"
    )
    order_totals = (
        orders.join(gaps, join_keys, "left_semi")
        .distinct()
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("order_lines"),
            total("order_amount_usd").alias("order_amount_usd"),
        )
    )
    return lookup(gaps, order_totals, join_keys).withColumns(
        {
            "order_lines": or_zero("order_lines"),
            "order_amount_usd": or_zero("order_amount_usd"),
            "highlight_flag": F.lit(True),
        }
    )


def zero_sales_streaks(
    sales_orders: DataFrame,
    customer_master: DataFrame,
    reference_data: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return month-to-date workdays that end a ``STREAK_DAYS`` streak with no external sales in a business unit."""
    month_start = as_of.replace(day=1)
    profit_centers = get_system_reference(reference_data, "ORG").dropna(
        subset=["business_unit"]
    )
    profit_centers = profit_centers.select(
        "source_system", F.col("ref_code").alias("profit_center"), "business_unit"
    )

    orders = sales_orders.where(F.col("order_date").between(month_start, as_of))
    orders = orders.select(
        *_ORDER_LINE_KEY,
        "customer_id",
        "profit_center",
        "order_date",
        "order_amount_usd",
    ).distinct()
    external_orders = with_customer(orders, customer_master).where(
        F.col("customer_type") == "E"
    )
    sales = (
        lookup(external_orders, profit_centers, ["source_system", "profit_center"])
        .groupBy("business_unit", F.col("order_date").alias("work_date"))
        .agg(F.sum("order_amount_usd").alias("sales_usd"))
    )

    work_days = F.filter(
        F.sequence(F.lit(month_start), F.lit(as_of)), lambda day: F.weekday(day) < 5
    )
    calendar = (
        profit_centers.select("business_unit")
        .distinct()
        .withColumn("work_date", F.explode(work_days))
    )
    daily_sales = lookup(calendar, sales, ["business_unit", "work_date"]).select(
        "business_unit",
        "work_date",
        F.row_number()
        .over(Window.partitionBy("business_unit").orderBy("work_date"))
        .alias("work_day"),
        or_zero("sales_usd").cast(MONEY).alias("sales_usd"),
    )
    streak_window = trailing_rows_window(STREAK_DAYS, "work_date", "business_unit")
    zero_sales_days = F.count_if(F.abs("sales_usd") < ZERO_SALES_USD).over(
        streak_window
    )
    return daily_sales.withColumn(
        "highlight_flag", zero_sales_days == STREAK_DAYS
    ).where("highlight_flag")

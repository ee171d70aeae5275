"""The fiscal calendar. Fiscal periods are calendar months."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.keys import date_key
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.literals import date_spine
from tallyhouse.sources.specs import TableSpec

CALENDAR_DAYS = 730
CALENDAR_SPEC = TableSpec(
    """fiscal_date date, fiscal_day_key string, fiscal_year_period string, fiscal_year_period_int int,
    fiscal_year_quarter string, day_of_week string"""
)


def fiscal_calendar(
    spark: SparkSession, as_of: date, num_days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build a calendar with one row per day, starting on January 1 of the year before ``as_of``."""
    start_date = date(as_of.year - 1, 1, 1)
    fiscal_date = F.col("fiscal_date")
    return date_spine(
        spark, start_date, start_date + timedelta(days=num_days - 1), "fiscal_date"
    ).select(
        fiscal_date,
        date_key(fiscal_date).alias("fiscal_day_key"),
        F.date_format(fiscal_date, "yyyy.MM").alias("fiscal_year_period"),
        (F.year(fiscal_date) * 100 + F.month(fiscal_date)).alias(
            "fiscal_year_period_int"
        ),
        F.date_format(fiscal_date, "yyyy.QQQ").alias("fiscal_year_quarter"),
        F.date_format(fiscal_date, "E").alias("day_of_week"),
    )


def with_fiscal_period(
    df: DataFrame,
    calendar: DataFrame,
    date_col: str,
    attribute: str = "fiscal_year_period",
) -> DataFrame:
    """Add a calendar attribute by joining on ``date_col``. Dates outside the calendar get null."""
    return lookup(
        df, calendar.select(F.col("fiscal_date").alias(date_col), attribute), [date_col]
    )

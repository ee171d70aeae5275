"""Receivables jobs: the aging mart build, its data tests and the month-end close."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import close_of_day, days_before
from tallyhouse.operators import builds
from tallyhouse.operators import expectations as expect
from tallyhouse.operators.builds import Model, full_refresh_model
from tallyhouse.operators.frames import union_labelled
from tallyhouse.plans.customers.master import DIMENSION_SPEC, get_current_customers
from tallyhouse.plans.quality.freshness import check_feed_freshness
from tallyhouse.plans.receivables import aging, fiscal, rollforward
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.warehouse import AUDIT_COLUMNS, Run, Warehouse

log = logging.getLogger(__name__)

PROJECT = "receivables"
MART, HISTORY = "ar_aging", "ar_balance_history"
_LOG_LEVELS = {"PASS": logging.INFO, "WARN": logging.WARNING, "ERROR": logging.ERROR}


class LedgerMismatch(RuntimeError):
    """Raised when the mart's control totals do not reconcile with the source open items."""


def aging_models(
    feeds: Feeds, as_of: date, source_systems: Sequence[str] = aging.LEDGER_SYSTEMS
) -> list[Model]:
    def get_open_items() -> DataFrame:
        return aging.open_items(feeds["receivables"], source_systems)

    def report_freshness(warehouse: Warehouse) -> None:
        freshness_df = check_feed_freshness(
            feeds["receivables"], "load_ts", close_of_day(as_of)
        )
        freshness = warehouse.publish("ar_ledger_freshness", freshness_df).first()
        log.log(
            _LOG_LEVELS[freshness.status],
            "the ledger was last loaded %s hours ago",
            freshness.hours_since_load,
        )

    def reconcile_totals(warehouse: Warehouse) -> None:
        layers = {
            "open_items": aging.control_totals(get_open_items()),
            MART: aging.control_totals(warehouse.read(MART)),
        }
        totals = warehouse.publish(
            "ar_control_totals", union_labelled("layer", layers)
        ).collect()
        if len({(layer.row_count, layer.amount_total) for layer in totals}) > 1:
            raise LedgerMismatch(f"control totals differ: {totals}")

    return [
        Model("ar_ledger_freshness", report_freshness),
        full_refresh_model(
            "customer_dimension",
            lambda: get_current_customers(feeds["customer_master"]),
            spec=DIMENSION_SPEC,
        ),
        full_refresh_model(
            "fiscal_calendar",
            lambda: fiscal.fiscal_calendar(feeds.spark, as_of),
            spec=fiscal.CALENDAR_SPEC,
        ),
        full_refresh_model(
            MART,
            lambda customers, calendar: aging.build_aging_mart(
                get_open_items(), customers, calendar, as_of
            ),
            "customer_dimension",
            "fiscal_calendar",
            spec=aging.MART_SPEC,
        ),
        Model("ar_control_totals", reconcile_totals, needs=(MART,)),
    ]


def content_tests() -> expect.Suite:
    # Current and past due amounts are rounded to cents, while ledger amounts have three decimal places.
    split_error = F.abs(
        (F.col("current_amt") + F.col("past_due_amt")).cast("decimal(30,3)")
        - F.col("amt_usd_me")
    )
    return {
        MART: [
            expect.not_null("customer_filled", "customer_number"),
            expect.not_null("amount_filled", "amt_usd_me"),
            expect.not_null("due_date_filled", "due_date"),
            expect.between("amount_range", "amt_usd_me", 0, 10_000_000),
            expect.unique_combination(
                "key_unique",
                "source_system",
                "company_code",
                "document_number",
                "document_line",
            ),
            expect.between("days_late_range", "days_late", -365, 1_825).warn(),
            expect.holds("split_adds_up", split_error <= Decimal("0.005")).warn(),
            expect.mean_between("amount_mean", "amt_usd_me", 100, 100_000).warn(),
            expect.row_count_between("row_count", 1_000, 10_000_000).warn(),
        ],
        "customer_dimension": [
            expect.not_null("customer_name_filled", "customer_name").tolerate(5).warn(),
            expect.distinct_count("customer_type_count", "customer_type", 2),
        ],
    }


def delivery_tests(now: datetime) -> expect.Suite:
    return {
        MART: [
            expect.columns_in_order(
                "columns_in_order", [*aging.MART_SPEC.names(), *AUDIT_COLUMNS]
            ),
            expect.recent("recently_loaded", "loaded_at", now, hours=24).warn(),
        ]
    }


def ar_aging_build(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
    source_systems: Sequence[str] = aging.LEDGER_SYSTEMS,
) -> DataFrame:
    """Build the aging mart and its two dimensions for a snapshot date, and return the published mart.

    A stale ledger is reported but still processed. The build fails if the mart does not reconcile with the open items.
    """
    warehouse = Warehouse(spark, target_dir, run)
    builds.build(
        warehouse,
        PROJECT,
        aging_models(Feeds(spark, source_dir), as_of, source_systems),
    )
    return warehouse.read(MART)


def ar_expectation_suite(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
) -> DataFrame:
    """Run data tests on the aging mart and customer dimension, building them first if they are missing.

    Returns only the content test results. The mart's column order and freshness results are persisted with them.
    """
    warehouse = Warehouse(spark, target_dir, run)
    content_suite = content_tests()
    delivery_suite = delivery_tests(warehouse.run.started_at)
    builds.build_missing(
        warehouse, PROJECT, aging_models(Feeds(spark, source_dir), as_of), content_suite
    )
    results = expect.run_suite(
        warehouse,
        "ar_tests",
        {**content_suite, MART: [*content_suite[MART], *delivery_suite[MART]]},
    )
    is_content_test = ~F.col("test_name").isin(
        [test.name for test in delivery_suite[MART]]
    )
    return results.where(is_content_test).select(
        "test_name", "severity", "observed", "status"
    )


def ar_balance_rollforward(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    last_month: date = days_before(BUSINESS_DATE, BUSINESS_DATE.day),
    run: Run | None = None,
    source_systems: Sequence[str] = aging.LEDGER_SYSTEMS,
) -> DataFrame:
    """Run the month-end close: roll each customer's balance forward by month and return the published history.

    ``last_month`` is any date in the last month to close. All prior months are rebuilt to pick up late postings.
    """
    history = rollforward.monthly_balances(
        Feeds(spark, source_dir)["receivables"], last_month, source_systems
    )
    return Warehouse(spark, target_dir, run).publish(
        HISTORY, history, rollforward.HISTORY_SPEC
    )

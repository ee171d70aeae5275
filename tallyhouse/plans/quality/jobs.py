"""Validation jobs and checks on stored tables: audit columns, latency, content and schema drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.builds import build_missing
from tallyhouse.plans.o2c import jobs as o2c
from tallyhouse.plans.o2c.loads import MERGED_MART, get_merged_mart_table
from tallyhouse.plans.o2c.reconciliation import (
    MART_KEY,
    prepare_for_merge,
    reconcile_feeds,
)
from tallyhouse.plans.o2c.staging import history_start
from tallyhouse.plans.quality import contents, layers, rule_table, stored, validation
from tallyhouse.settings import BUSINESS_DATE
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import FEED_SCHEMAS
from tallyhouse.sources.warehouse import Run, Warehouse


def validation_run(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
    modules: Sequence[str] = tuple(validation.VALIDATION_MODULES),
    stop_on_error: Sequence[str] = (),
) -> DataFrame:
    """Run the business validations, store their result rows as JSON, and return the outcome of each run that day."""
    warehouse = Warehouse(spark, target_dir, run)
    stop_on_error_by_module = dict.fromkeys(modules, False) | dict.fromkeys(
        stop_on_error, True
    )
    validation.run_validations(
        Feeds(spark, source_dir), warehouse, as_of, stop_on_error_by_module
    )
    return validation.outcomes(warehouse, as_of)


def define_validation_rules(warehouse: Warehouse, rules_file: str) -> DataFrame:
    """Upsert rules from a JSON Lines file and return all stored rules.

    A rule has ``rule_id``, ``table_name`` and ``condition``, and optionally ``row_filter``, ``group_by``,
    ``related``, ``is_active``, ``keeps_evidence`` and ``stop_on_error``.
    """
    rules = warehouse.spark.read.json(
        rules_file, rule_table.RULE_SPEC.columns, mode="FAILFAST"
    )
    return rule_table.upsert_rules(warehouse, rules)


def rule_table_validation(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
) -> DataFrame:
    """Run the active rules in the rule table with one scan per checked table, then append and return the outcomes."""
    return rule_table.run_active_rules(
        Feeds(spark, source_dir), Warehouse(spark, target_dir, run), as_of
    )


def column_schema_drift(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run: Run | None = None,
    tables: Sequence[str] = tuple(FEED_SCHEMAS),
) -> DataFrame:
    """Snapshot the source schemas and report added, dropped, retyped or reordered columns, including nested fields."""
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, target_dir, run)
    snapshot_id = stored.snapshot_columns(
        warehouse, {name: feeds.as_delivered(name) for name in tables}
    )
    return stored.detect_column_drift(warehouse, snapshot_id)


def o2c_content_reconciliation(
    spark: SparkSession, source_dir: str, target_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report missing, extra and changed rows in the stored merged mart without modifying it."""
    mart = Warehouse(spark, target_dir).read(MERGED_MART)
    return contents.diff_mart(
        mart, prepare_for_merge(reconcile_feeds(Feeds(spark, source_dir), as_of))
    )


def o2c_mart_repair(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
) -> DataFrame:
    """Repair the stored merged mart to match the feeds, log each changed row, and return the mart.

    Unlike a merge, this deletes outdated rows and applies order corrections. Orders older than the staged history
    window are left unchanged.
    """
    warehouse = Warehouse(spark, target_dir, run)
    fresh_df = prepare_for_merge(reconcile_feeds(Feeds(spark, source_dir), as_of))
    mart = get_merged_mart_table(warehouse, as_of)
    contents.repair_table(
        mart,
        warehouse.stamp_created(fresh_df, MERGED_MART),
        MART_KEY,
        "order_date",
        history_start(as_of),
    )
    return mart.read()


def o2c_mart_repairs(warehouse: Warehouse) -> DataFrame:
    """Return the rows inserted, deleted or updated by repairs to the merged mart, with before and after values."""
    return contents.read_applied_repairs(warehouse.table(MERGED_MART))


def layer_latency(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
) -> DataFrame:
    """Report the row count, latest record date and lag behind the source for each entity and stored layer.

    Missing warehouse tables are built first.
    """
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, target_dir, run)
    build_missing(
        warehouse, o2c.PROJECT, o2c.daily_models(feeds, as_of), layers.STORED_LAYERS
    )
    return layers.compute_layer_lag(feeds, warehouse)


def o2c_table_audit(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    run: Run | None = None,
) -> DataFrame:
    """Check the audit columns, age and schema of the staged tables and reconciliation mart as of the run's start.

    Missing warehouse tables are built first.
    """
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, target_dir, run)
    tables = (*o2c.STAGED, "o2c_reconciliation")
    build_missing(warehouse, o2c.PROJECT, o2c.daily_models(feeds, as_of), tables)
    source_load_times = feeds["sales_orders"].select("created_date")
    return stored.audit_tables(
        warehouse, tables, source_load_times, warehouse.run.started_at
    )

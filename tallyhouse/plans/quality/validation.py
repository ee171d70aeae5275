"""Run the configured business validations and persist all result rows as an audit trail."""

from collections.abc import Callable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_as_json
from tallyhouse.functions.tiers import first_match
from tallyhouse.operators import loads
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.quality import business_rules as rules
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.literals import literal_rows
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

RESULTS_TABLE = "validation_results"


class ValidationFailed(RuntimeError):
    """Raised when a module configured to stop on errors does not succeed. Its results are still persisted."""


class ValidationModule(NamedTuple):
    """A validation check. Set ``needs_rows`` if it also returns passing rows, so an empty result is an error."""

    check: Callable[[Feeds, date], DataFrame]
    needs_rows: bool = False


VALIDATION_MODULES = {
    "master_count_variance": ValidationModule(
        lambda feeds, _: rules.compare_latest_extracts(feeds["customer_master"]),
        needs_rows=True,
    ),
    "org_hierarchy_gaps": ValidationModule(
        lambda feeds, _: rules.find_hierarchy_gaps(
            feeds["reference_data"], feeds["sales_orders"]
        )
    ),
    "zero_sales_streaks": ValidationModule(
        lambda feeds, validation_date: rules.zero_sales_streaks(
            feeds["sales_orders"],
            feeds["customer_master"],
            feeds["reference_data"],
            validation_date,
        )
    ),
}


def run_validations(
    feeds: Feeds,
    warehouse: Warehouse,
    validation_date: date,
    config: Mapping[str, bool],
) -> None:
    """Run each configured module once, assigning it its next validation ID for the date.

    ``config`` maps each module name to whether a FAIL or ERROR outcome should raise ``ValidationFailed``.
    """
    if unknown := sorted(config.keys() - VALIDATION_MODULES.keys()):
        raise ValueError(
            f"unknown validation module {', '.join(unknown)}; choose from {', '.join(VALIDATION_MODULES)}"
        )
    table = _results_table(warehouse)
    last_ids = {}
    if table.exists():
        last_ids = dict(
            table.read([validation_date.isoformat()])
            .groupBy("module_name")
            .max("validation_id")
            .collect()
        )
    validation_ids = {name: last_ids.get(name, 0) + 1 for name in config}

    # A marker row with a null result records each module run, in the same atomic write as its results.
    run_markers = literal_rows(
        warehouse.spark, validation_ids.items(), "module_name string, validation_id int"
    )
    results = [
        VALIDATION_MODULES[name]
        .check(feeds, validation_date)
        .select(
            F.lit(name).alias("module_name"),
            F.lit(validation_id).alias("validation_id"),
            "highlight_flag",
            row_as_json().alias("result"),
        )
        for name, validation_id in validation_ids.items()
    ]
    loads.append(
        table,
        warehouse.stamp(
            union_all([run_markers, *results]).withColumn(
                "validation_date", F.lit(validation_date)
            ),
            RESULTS_TABLE,
        ),
    )

    if any(config.values()):
        for run in (
            outcomes(warehouse, validation_date)
            .where(F.col("outcome") != "SUCCESS")
            .collect()
        ):
            if (
                config.get(run.module_name)
                and run.validation_id == validation_ids[run.module_name]
            ):
                raise ValidationFailed(
                    f"{run.module_name} ended in {run.outcome} (validation {run.validation_id})"
                )


def outcomes(warehouse: Warehouse, validation_date: date) -> DataFrame:
    """Return the outcome of each module run for the date, using stored results without rerunning the checks."""
    results = _results_table(warehouse).read([validation_date.isoformat()])
    runs = results.groupBy("module_name", "validation_date", "validation_id").agg(
        F.count("result").alias("result_rows"),
        F.count_if("highlight_flag").alias("highlighted_rows"),
    )
    needs_rows = F.col("module_name").isin(
        [name for name, module in VALIDATION_MODULES.items() if module.needs_rows]
    )
    failure_conditions = {
        "FAIL": F.col("highlighted_rows") > 0,
        "ERROR": needs_rows & (F.col("result_rows") == 0),
    }
    return runs.withColumn("outcome", first_match(failure_conditions, "SUCCESS"))


def _results_table(warehouse: Warehouse) -> Table:
    return warehouse.table(RESULTS_TABLE, partition_by=F.col("validation_date"))

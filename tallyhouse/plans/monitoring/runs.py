"""Metrics for build runs and the scheduled tasks that trigger them. Each run stores its model log as an array."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_time_units, instant, count_time_boundaries
from tallyhouse.functions.numbers import mean, pct
from tallyhouse.functions.text import qualify_name
from tallyhouse.functions.tiers import above, first_match
from tallyhouse.operators.graph import find_chain_roots
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import rank_rows, with_next_time
from tallyhouse.sources.feeds import get_global_reference
from tallyhouse.sources.files import materialize

MODEL_FAILURE_STATUSES = ("FAIL", "ERROR")
RUN_FAILURE_STATUSES = ("FAILED", "ERROR")
TASK_FAILURES = {"UNHEALTHY": 5, "DEGRADED": 0}
FULL_BUILD_MODELS = 10
STREAM_WARNING_HOURS = 24
DEFAULT_SCOPE = "DEFAULT"
FALLBACK_WAREHOUSE = "WH_FALLBACK"


def run_status() -> Column:
    """Return RUNNING for an unfinished run, otherwise the worst status among its models."""
    statuses = {
        "RUNNING": F.col("run_ended_at").isNull(),
        "FAILED": F.array_contains("models.status", "FAIL"),
        "ERROR": F.array_contains("models.status", "ERROR"),
    }
    return first_match(statuses, "SUCCESS")


def summarize_runs(build_runs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return each run's status, duration, model counts and ``extra_columns``. Duplicate log entries count once."""
    outcomes = F.transform(
        _model_entries(),
        lambda entry: F.struct(entry["model_name"], entry["status"].alias("status")),
    )

    def count_models(*statuses: str) -> Column:
        return F.size(
            F.filter("outcomes.status", lambda status: status.isin(*statuses))
        ).cast("bigint")

    return build_runs.withColumn("outcomes", F.array_distinct(outcomes)).select(
        "run_id",
        "project_name",
        "run_started_at",
        run_status().alias("run_status"),
        F.size("outcomes").cast("bigint").alias("models_run"),
        count_models("SUCCESS").alias("models_success"),
        count_models(*MODEL_FAILURE_STATUSES).alias("models_failed"),
        count_models("SKIPPED").alias("models_skipped"),
        count_time_boundaries("second", "run_started_at", "run_ended_at").alias(
            "duration_seconds"
        ),
        *extra_columns,
    )


def audit(runs: DataFrame, archive: DataFrame) -> DataFrame:
    """Full outer join finalized runs to their archived logs, keeping unmatched runs from either side."""
    variance = F.col("duration_seconds") - runs.agg(F.avg("duration_seconds")).scalar()
    logs = archive.select("run_id", "error_count", "warning_count").toDF(
        "run_id", "log_errors", "log_warnings"
    )
    return runs.withColumn("variance_from_avg_seconds", variance).join(
        logs, "run_id", "full"
    )


def summarize_by_day(runs: DataFrame) -> DataFrame:
    """Aggregate finalized runs by start date."""
    return runs.groupBy(F.to_date("run_started_at").alias("run_date")).agg(
        F.count("*").alias("total_runs"),
        F.count_if(F.col("run_status") == "SUCCESS").alias("successful_runs"),
        F.count_if(F.col("run_status").isin(*RUN_FAILURE_STATUSES)).alias(
            "failed_runs"
        ),
        F.sum("models_run").alias("models_run"),
        F.sum("models_failed").alias("models_failed"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
    )


def compute_recovery_times(runs: DataFrame) -> DataFrame:
    """Return each failed run with the time until its project's next successful run."""
    is_success = F.col("run_status") == "SUCCESS"
    with_recovery = with_next_time(
        runs, ["project_name"], "run_started_at", is_success, "recovered_at"
    )
    return with_recovery.where(F.col("run_status").isin(*RUN_FAILURE_STATUSES)).select(
        "run_id",
        "project_name",
        "run_started_at",
        "run_status",
        "models_failed",
        "recovered_at",
        count_time_boundaries("minute", "run_started_at", "recovered_at").alias(
            "minutes_to_recover"
        ),
    )


def classify_restarts(build_runs: DataFrame, full_build_models: int) -> DataFrame:
    """Classify runs as FULL_BUILD or SELECTIVE_RETRY by model count, and number the retries within each project."""
    entry_lists = {
        "models_executed": _model_entries(),
        "failed_models": _failed_model_entries(),
    }
    name_columns = [
        F.when(
            F.size(_distinct_model_names(e)) > 0,
            F.array_join(_distinct_model_names(e), ", "),
        ).alias(name)
        for name, e in entry_lists.items()
    ]
    run_type = F.when(
        F.col("models_run") < full_build_models, "SELECTIVE_RETRY"
    ).otherwise("FULL_BUILD")
    columns = [
        "run_id",
        "project_name",
        "run_started_at",
        "run_status",
        "models_run",
        "models_failed",
    ]
    classified = materialize(
        summarize_runs(build_runs, *name_columns).select(
            *columns, run_type.alias("run_type"), *entry_lists
        ),
        "runs",
    )
    retries = classified.where(F.col("run_type") == "SELECTIVE_RETRY")
    hour = to_time_units("hour", "run_started_at")
    ranked = rank_rows(
        retries, "run_started_at", hour, within=["project_name"], ties_by=["run_id"]
    )
    full_builds = classified.where(F.col("run_type") == "FULL_BUILD").withColumn(
        "retry_sequence", F.lit(1)
    )
    return ranked.select(
        *classified.columns, F.col("row_position").alias("retry_sequence")
    ).union(full_builds)


def get_first_model_entries(build_runs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the first logged ``entry`` for each ``run_id`` and ``model_name``."""
    entries = build_runs.select("run_id", *extra_columns, F.posexplode("models"))
    first_entries = entries.groupBy(
        "run_id", F.col("col.model_name").alias("model_name"), *extra_columns
    ).agg(F.min_by("col", "pos").alias("entry"))
    return first_entries.dropna(subset=["model_name"])


def get_model_batches(build_runs: DataFrame) -> DataFrame:
    """Return the batch ID that each run wrote to each model's rows, with the model's first logged outcome."""
    run_columns = ["project_name", "environment", "run_started_at", "run_status"]
    seconds = (F.col("entry.ended_at") - F.col("entry.started_at")).cast(
        "decimal(18,6)"
    )
    return get_first_model_entries(
        build_runs.withColumn("run_status", run_status()), *run_columns
    ).select(
        "run_id",
        "model_name",
        F.md5(F.concat("run_id", "model_name")).alias("batch_id"),
        *run_columns,
        F.col("entry.status").alias("model_status"),
        "entry.materialization",
        "entry.rows_affected",
        seconds.cast("double").alias("execution_seconds"),
    )


def model_log(build_runs: DataFrame) -> DataFrame:
    """Explode each run's model log into one row per entry, dropping exact duplicates."""
    return build_runs.select(
        "run_id",
        "project_name",
        "environment",
        F.inline(F.array_distinct(_model_entries())),
    )


def aggregate_model_log(entries: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate outcomes, duration and throughput per group. Duration and throughput use successful builds only."""
    is_success = F.col("status") == "SUCCESS"
    seconds = F.when(
        is_success, (F.col("ended_at") - F.col("started_at")).cast("decimal(18,6)")
    )
    total_rows = F.sum(F.when(is_success, F.col("rows_affected")))
    return entries.groupBy(*group_keys).agg(
        F.count("*").alias("total_builds"),
        F.count_if(F.col("status").isin(*MODEL_FAILURE_STATUSES)).alias(
            "failed_builds"
        ),
        pct(F.count_if(is_success), F.count("*")).alias("success_rate_pct"),
        mean(seconds).alias("avg_seconds"),
        F.max(seconds).cast("double").alias("max_seconds"),
        total_rows.alias("total_rows"),
        F.try_divide(total_rows, F.sum(seconds).cast("double")).alias(
            "rows_per_second"
        ),
        F.max("started_at").alias("last_build"),
    )


def get_latest_runs(build_runs: DataFrame, as_of: date) -> DataFrame:
    """Return each project's latest run, its models, and whether to RETRY the failed ones or run a FULL_BUILD.

    A retry is only safe on the day of the failure. After that, the successfully built tables are stale too.
    """
    run = F.struct(
        "run_started_at",
        F.col("run_id").alias("last_run_id"),
        run_status().alias("last_run_status"),
        _distinct_model_names(_failed_model_entries()).alias("failed_models"),
        _distinct_model_names(_model_entries()).alias("run_models"),
    )
    latest_runs = (
        build_runs.groupBy("project_name")
        .agg(F.max(run).alias("run"))
        .select("project_name", "run.*")
    )
    can_retry = (
        (F.col("last_run_status") == "FAILED")
        & (F.size("failed_models") > 0)
        & (F.col("run_started_at") >= instant(as_of))
    )
    return latest_runs.withColumn(
        "decision", F.when(can_retry, "RETRY").otherwise("FULL_BUILD")
    )


def plan_next_builds(latest_runs: DataFrame) -> DataFrame:
    """Return the ``get_latest_runs`` decisions with a retry selector, where 'model+' includes downstream models."""
    selector = F.concat(F.array_join("failed_models", "+ "), F.lit("+"))
    return latest_runs.select(
        "project_name",
        "last_run_id",
        "last_run_status",
        "decision",
        F.when(F.col("decision") == "RETRY", selector).alias("selector"),
    )


def get_task_runs(build_runs: DataFrame) -> DataFrame:
    """Return task-triggered runs, with duration and lag measured from their scheduled time."""
    return build_runs.where(F.col("task_name").isNotNull()).select(
        "run_id",
        "task_name",
        "after_task",
        "scheduled_time",
        "run_started_at",
        run_status().alias("run_status"),
        count_time_boundaries("second", "scheduled_time", "run_ended_at").alias(
            "duration_seconds"
        ),
        count_time_boundaries("second", "scheduled_time", "run_started_at").alias(
            "lag_seconds"
        ),
    )


def summarize_by_task(runs: DataFrame) -> DataFrame:
    """Summarize reliability and duration per task in ``get_task_runs``, with the predecessor from its latest run."""
    successes = F.count_if(F.col("run_status") == "SUCCESS")
    failures = F.count_if(F.col("run_status").isin(*RUN_FAILURE_STATUSES))
    predecessor = F.max_by("after_task", F.struct("run_started_at", "run_id"))
    return runs.groupBy("task_name").agg(
        F.count("*").alias("total_runs"),
        successes.alias("successful_runs"),
        failures.alias("failed_runs"),
        pct(successes, F.count("*")).alias("success_rate_pct"),
        F.avg("duration_seconds").alias("avg_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
        F.stddev("duration_seconds").alias("stddev_seconds"),
        F.avg("lag_seconds").alias("avg_lag_seconds"),
        above(failures, TASK_FAILURES, "HEALTHY").alias("health_status"),
        predecessor.alias("predecessor_task"),
        F.when(predecessor.isNull(), "ROOT").otherwise("CHILD").alias("task_type"),
    )


def resolve_task_chains(tasks: DataFrame) -> DataFrame:
    """Resolve the root task and dependency depth of each task in ``summarize_by_task``.

    A task whose predecessors lead into a cycle has a null root and depth, and is flagged as cyclic.
    """
    edges = materialize(tasks.select("task_name", "predecessor_task"), "tasks")
    roots = find_chain_roots(edges.toDF("node", "parent")).toDF(
        "task_name", "root_task", "depth"
    )
    return edges.join(roots, "task_name").withColumn(
        "is_cyclic", F.col("root_task").isNull()
    )


def compute_stream_staleness(change_streams: DataFrame, now: datetime) -> DataFrame:
    """Return the hours until each existing change stream goes stale if unread. A STALE stream may have lost changes."""
    hours_left = count_time_boundaries("hour", instant(now), "stale_after")
    statuses = {
        "STALE": F.col("is_stale") | (F.col("stale_after") <= instant(now)),
        "EXPIRING": hours_left < STREAM_WARNING_HOURS,
        "UNKNOWN": hours_left.isNull(),
    }
    return change_streams.where(F.col("deleted_at").isNull()).select(
        "stream_id",
        qualify_name("stream_name").alias("stream_name"),
        "is_stale",
        "stale_after",
        hours_left.alias("hours_until_stale"),
        first_match(statuses, "HEALTHY").alias("stream_status"),
    )


def assign_warehouses(
    build_runs: DataFrame, reference_data: DataFrame, as_of: date
) -> DataFrame:
    """Assign a compute warehouse to each model.

    A rule is scoped to a model, layer, project or environment, or is the default. The matching active rule with the
    lowest priority value takes precedence.
    """
    scopes = ["project_name", "environment", "layer_name", "model_name"]
    is_effective = F.col("is_active") & (
        F.col("effective_to").isNull() | (F.col("effective_to") >= as_of)
    )
    rule = F.struct(
        F.col("priority").isNull().alias("unranked"),
        "priority",
        "ref_code",
        "warehouse_name",
    )
    rules = (
        get_global_reference(reference_data, "COMPUTE_RULE")
        .where(is_effective)
        .select("ref_code", rule.alias("rule"))
    )

    entries = build_runs.select(
        "project_name", "environment", F.explode("models").alias("entry")
    )
    models = entries.select(
        "project_name", "environment", "entry.layer_name", "entry.model_name"
    )
    models = models.dropna(subset=["model_name"]).distinct()
    candidates = models.withColumn(
        "ref_code", F.explode(F.array(*scopes, F.lit(DEFAULT_SCOPE)))
    )
    return (
        lookup(candidates, rules, ["ref_code"])
        .groupBy(scopes)
        .agg(F.min("rule").alias("rule"))
        .select(
            *scopes,
            F.col("rule.ref_code").alias("rule_code"),
            "rule.priority",
            F.coalesce("rule.warehouse_name", F.lit(FALLBACK_WAREHOUSE)).alias(
                "warehouse_name"
            ),
        )
    )


def _model_entries() -> Column:
    return F.coalesce(F.array_compact("models"), F.array())


def _failed_model_entries() -> Column:
    return F.filter(
        _model_entries(), lambda entry: entry["status"].isin(*MODEL_FAILURE_STATUSES)
    )


def _distinct_model_names(entries: Column) -> Column:
    return F.sort_array(F.array_distinct(F.array_compact(entries["model_name"])))

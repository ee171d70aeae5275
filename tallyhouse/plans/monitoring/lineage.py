"""Model lineage derived from build statements, with downstream impact and critical path analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_SECOND, to_micros
from tallyhouse.functions.numbers import pct
from tallyhouse.functions.text import ascii_lower, unqualified
from tallyhouse.functions.tiers import above
from tallyhouse.operators.graph import find_reachable_nodes, transitive_closure
from tallyhouse.operators.joins import skew_aware_join, semi_join, lookup
from tallyhouse.operators.schedules import compute_critical_paths
from tallyhouse.plans.monitoring.performance import filter_successful_builds
from tallyhouse.plans.monitoring.runs import get_first_model_entries
from tallyhouse.sources.files import materialize

COMPLEXITY_SOURCES = {"HIGH": 5, "MODERATE": 3, "LOW": 1}


def direct_sources(builds: DataFrame) -> DataFrame:
    """Return one row per model and source table it reads, excluding self-references."""
    sources = F.array_distinct(F.transform("names_read", unqualified))
    dependencies = (
        filter_successful_builds(builds)
        .select("model_name", "start_time", F.explode(sources).alias("source_name"))
        .where(F.col("source_name") != F.col("model_name"))
        .groupBy("model_name", "source_name")
        .agg(
            F.count("*").alias("statement_count"),
            F.max("start_time").alias("last_seen"),
        )
    )
    source_count = F.count("*").over(Window.partitionBy("model_name"))
    complexity = above(source_count, COMPLEXITY_SOURCES, "SIMPLE")
    return dependencies.withColumns(
        {"source_count": source_count, "complexity": complexity}
    )


def find_upstream_sources(dependencies: DataFrame) -> DataFrame:
    """Return each model's direct and transitive sources. ``is_root`` marks sources with no dependencies."""
    edges = dependencies.select(
        F.col("model_name").alias("source"), F.col("source_name").alias("target")
    )
    paths = transitive_closure(edges).toDF("model_name", "upstream_name", "distance")
    non_roots = (
        paths.where(F.col("distance") == 1)
        .select(F.col("model_name").alias("upstream_name"))
        .distinct()
    )
    flagged_paths = lookup(
        paths, non_roots.withColumn("is_root", F.lit(False)), ["upstream_name"]
    )
    return flagged_paths.fillna({"is_root": True})


def find_models_to_retry(retries: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return the failed models of each project in ``retries`` and their downstream models across all projects."""

    def explode_model_names(array_col: str) -> DataFrame:
        exploded = retries.select(
            "project_name", F.explode(array_col).alias("model_name")
        )
        return exploded.withColumn("model_name", ascii_lower("model_name")).distinct()

    edges = dependencies.select(
        F.col("source_name").alias("source"), F.col("model_name").alias("target")
    )
    affected_models = find_reachable_nodes(
        explode_model_names("failed_models").toDF("origin", "node"), edges
    )
    join_keys = ["project_name", "model_name"]
    flagged_models = lookup(
        affected_models.toDF(*join_keys, "distance"),
        explode_model_names("run_models").withColumn("in_last_run", F.lit(True)),
        join_keys,
    )
    return flagged_models.fillna({"in_last_run": False})


def compute_run_schedules(build_runs: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Compute each model's earliest start time and slack relative to the critical path, per run.

    Only dependencies between models in the same run are used, with names matched case-insensitively. Duration comes
    from the model's first entry, and is 0 if null or negative. Times are in microseconds.
    """
    duration = F.greatest(
        to_micros("entry.ended_at") - to_micros("entry.started_at"), F.lit(0)
    )
    tasks = get_first_model_entries(build_runs).select(
        "run_id", "model_name", duration, ascii_lower("model_name")
    )
    tasks = materialize(
        tasks.toDF("graph", "task", "duration", "model_name"), "run-models"
    )
    sources = tasks.select(
        "graph", F.col("task").alias("needs"), F.col("model_name").alias("source_name")
    )
    model_dependencies = semi_join(
        dependencies.select("model_name", "source_name"), sources.select("source_name")
    )
    task_dependencies = skew_aware_join(
        tasks, model_dependencies, ["model_name"], "left"
    ).join(sources, ["graph", "source_name"])
    output_cols = (
        "run_id",
        "model_name",
        "duration_us",
        "on_cycle",
        "earliest_start_us",
        "critical_path_us",
        "slack_us",
    )
    return (
        compute_critical_paths(tasks, task_dependencies)
        .toDF(*output_cols)
        .withColumn("is_critical", F.col("slack_us") == 0)
    )


def find_bottlenecks(schedules: DataFrame) -> DataFrame:
    """Count the runs in which each model was on the critical path, and sum the time it added to them.

    Tuning models off the critical path doesn't shorten a run.
    """
    is_critical = F.col("is_critical") & (F.col("critical_path_us") > 0)
    critical_duration_us = F.sum(F.when(is_critical, F.col("duration_us")).otherwise(0))
    return schedules.groupBy("model_name").agg(
        F.count("*").alias("run_count"),
        F.count_if(is_critical).alias("critical_runs"),
        F.count_if("on_cycle").alias("cyclic_runs"),
        (critical_duration_us / MICROS_PER_SECOND).alias("critical_seconds"),
        pct(critical_duration_us, F.sum("critical_path_us")).alias("path_share_pct"),
        (F.avg("slack_us") / MICROS_PER_SECOND).alias("avg_slack_seconds"),
    )

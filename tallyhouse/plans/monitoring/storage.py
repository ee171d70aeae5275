"""Storage usage, cost and growth metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_before, in_date_range
from tallyhouse.functions.numbers import GIB, pct
from tallyhouse.functions.text import ascii_lower
from tallyhouse.functions.tiers import above
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.graph import find_chain_roots
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import magnitude_band, rank_rows, with_next_time
from tallyhouse.operators.series import trailing_rows_window
from tallyhouse.plans.monitoring.performance import filter_successful_model_builds
from tallyhouse.plans.monitoring.statements import filter_by_start_date, succeeded
from tallyhouse.sources.files import materialize

USD_PER_TIB_MONTH = 23
SIZE_TIERS_BYTES = {"LARGE": 10 * GIB, "MEDIUM": GIB, "SMALL": 100 * 2**20}
INACTIVE_DAYS = {"STALE": 30, "AGING": 14, "MODERATE": 7}
GROWTH_GB_PER_DAY = {"RAPID": 1, "MODERATE": 0.1, "SLOW": 0.01}
TREND_DAYS = 30
FORECAST_DAYS = (30, 90, 365)


def monthly_cost(size_gb: Column) -> Column:
    return size_gb * USD_PER_TIB_MONTH / 1024


def size_pareto(inventory: DataFrame, as_of: date) -> DataFrame:
    """Rank tables by descending size, with their cumulative share of storage and days since their last build."""
    size = F.col("size_bytes")
    sort_key = -F.col("size_bytes")
    sized_tables = inventory.where(size.isNotNull())
    ranked = rank_rows(
        sized_tables,
        sort_key,
        magnitude_band(sort_key),
        ties_by=["table_name"],
        weight=size,
    )
    days_inactive = F.datediff(F.lit(as_of), "last_built")
    return ranked.select(
        "table_name",
        size,
        "last_built",
        F.col("row_rank").alias("size_rank"),
        pct(size, "group_weight").alias("pct_of_total"),
        pct("running_weight", "group_weight").alias("cumulative_pct"),
        monthly_cost(size / GIB).alias("monthly_cost_usd"),
        days_inactive.alias("days_inactive"),
        above(days_inactive, INACTIVE_DAYS, "ACTIVE").alias("activity_status"),
    )


def summarize_by_size_tier(inventory: DataFrame) -> DataFrame:
    """Aggregate table count, size, monthly cost and row density by size tier."""
    size_gb = F.sum("size_bytes") / GIB
    return inventory.groupBy(
        above("size_bytes", SIZE_TIERS_BYTES, "TINY").alias("size_tier")
    ).agg(
        F.count("*").alias("table_count"),
        size_gb.alias("size_gb"),
        monthly_cost(size_gb).alias("monthly_cost_usd"),
        F.try_divide(F.sum("row_count"), size_gb * 1024).alias("rows_per_mb"),
    )


def table_activity(
    schema_changes: DataFrame, builds: DataFrame, as_of: date
) -> DataFrame:
    """Return activity, by qualified name, for tables created, altered or renamed in the log that exist on ``as_of``.

    Build history is preserved across renames and reset by a drop. A table that has never been built is marked ORPHAN
    once it passes the staleness threshold.
    """
    events = materialize(
        _table_events(schema_changes, builds).where(in_date_range("time", None, as_of)),
        "table-events",
    )
    # An interval is the period during which a table has one name. A rename closes one interval and links to the next.
    with_end_time = with_next_time(events, ["name"], "time", F.col("ends"), "until")
    intervals = (
        with_end_time.where(~F.col("ends"))
        .groupBy(F.struct("name", "until").alias("node"), "renamed_from")
        .agg(F.max("altered").alias("altered"), F.max("built").alias("built"))
    )
    intervals = materialize(intervals, "table-stints")
    renames = (
        intervals.where(F.isnotnull("renamed_from"))
        .groupBy("renamed_from")
        .agg(F.min("node"))
    )
    lineage = lookup(
        intervals,
        find_chain_roots(renames.toDF("node", "parent")),
        ["node"],
        nulls_match=True,
    )
    last_interval = F.coalesce("root", "node")
    tables = (
        lineage.where(last_interval["until"].isNull())
        .groupBy(last_interval["name"].alias("table_name"))
        .agg(F.max("altered").alias("last_altered"), F.max("built").alias("last_built"))
    )
    days_inactive = F.datediff(F.lit(as_of), F.coalesce("last_built", "last_altered"))
    status = above(days_inactive, INACTIVE_DAYS, "ACTIVE")
    status = F.when(F.isnull("last_built") & (status == "STALE"), "ORPHAN").otherwise(
        status
    )
    tables_with_ddl = tables.dropna(subset=["last_altered"])
    return tables_with_ddl.withColumns(
        {"days_inactive": days_inactive, "activity_status": status}
    )


def find_orphan_tables(
    inventory: DataFrame, builds: DataFrame, as_of: date
) -> DataFrame:
    """Return catalog base tables not built or altered for a month. Tables with the same name share build history."""
    last_builds = (
        filter_by_start_date(builds, None, as_of)
        .groupBy("model_name")
        .agg(F.max("start_time").alias("last_build"))
    )
    tables = filter_base_tables(inventory).withColumn(
        "model_name", ascii_lower("table_name")
    )
    last_activity = F.greatest("last_build", "last_altered")
    never_built = F.isnull("last_build")
    return (
        lookup(tables, last_builds, ["model_name"])
        .select(
            "table_id",
            "database_name",
            "schema_name",
            "table_name",
            "size_bytes",
            "last_build",
            last_activity.alias("last_activity"),
            F.datediff(F.lit(as_of), last_activity).alias("days_inactive"),
            F.when(never_built, "ORPHAN").otherwise("STALE").alias("activity_status"),
            F.when(never_built, "MEDIUM").otherwise("LOW").alias("severity"),
        )
        .where(F.col("days_inactive") > INACTIVE_DAYS["STALE"])
    )


def filter_base_tables(inventory: DataFrame) -> DataFrame:
    return inventory.where(F.col("table_type") == "BASE TABLE")


def database_sizes(volume_readings: DataFrame) -> DataFrame:
    """Deduplicate volume readings and sum their bytes by database and usage date."""
    readings = volume_readings.dropna(subset=["size_bytes"]).distinct()
    return readings.groupBy("database_name", "usage_date").agg(
        F.sum("size_bytes").alias("size_bytes")
    )


def daily_growth(readings: DataFrame) -> DataFrame:
    """Return each database's daily size and the change since its previous reading."""
    sizes = readings.groupBy("database_name", "usage_date").agg(
        (F.sum("size_bytes") / GIB).alias("size_gb")
    )
    previous_size = F.lag("size_gb").over(
        Window.partitionBy("database_name").orderBy("usage_date")
    )
    return sizes.withColumn("growth_gb", F.col("size_gb") - previous_size).withColumns(
        {
            "growth_7day_avg_gb": F.avg("growth_gb").over(
                trailing_rows_window(7, "usage_date", "database_name")
            ),
            "monthly_cost_usd": monthly_cost(F.col("size_gb")),
        }
    )


def forecast_storage(readings: DataFrame, as_of: date) -> DataFrame:
    """Forecast each database's size by linearly extrapolating its mean daily growth over the last month."""
    recent = daily_growth(readings).where(
        F.col("usage_date").between(days_before(as_of, TREND_DAYS), as_of)
    )
    size = F.max_by("size_gb", "usage_date")
    growth = F.avg("growth_gb")
    horizon = max(FORECAST_DAYS)
    return recent.groupBy("database_name").agg(
        size.alias("current_gb"),
        growth.alias("avg_daily_growth_gb"),
        *[
            (size + growth * days).alias(f"forecast_{days}d_gb")
            for days in FORECAST_DAYS
        ],
        monthly_cost(size + growth * horizon).alias(f"forecast_{horizon}d_cost_usd"),
        above(growth, GROWTH_GB_PER_DAY, "MINIMAL").alias("growth_status"),
    )


def _table_events(schema_changes: DataFrame, builds: DataFrame) -> DataFrame:
    """Return DDL and build events by table name.

    A rename closes the old name's interval and counts as an alter event for the new name.
    """
    is_known_table = (F.col("object_type") == "TABLE") & (
        F.col("affected_object") != "UNKNOWN"
    )
    changes = schema_changes.where(succeeded() & is_known_table).withColumnRenamed(
        "change_time", "time"
    )
    name = ascii_lower("affected_object")
    new_name = ascii_lower("new_name")
    time = F.col("time")
    qualified_new_name = F.concat(F.regexp_extract(name, r"^(.*\.)", 1), new_name)
    ends_interval = (F.col("ddl_operation") == "DROP") | new_name.isNotNull()
    ddl_events = changes.select(
        name.alias("name"), time, ends_interval.alias("ends"), time.alias("altered")
    )
    rename_events = changes.where(new_name.isNotNull()).select(
        F.when(new_name.contains("."), new_name)
        .otherwise(qualified_new_name)
        .alias("name"),
        time,
        time.alias("altered"),
        F.struct(name.alias("name"), time.alias("until")).alias("renamed_from"),
    )
    build_events = filter_successful_model_builds(builds).select(
        ascii_lower("node_id").alias("name"), F.col("start_time").alias("time")
    )
    return union_all(
        [ddl_events, rename_events, build_events.withColumn("built", time)]
    ).fillna(False, ["ends"])

"""Alert rules and persistent alert history."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.dates import instant, count_time_boundaries
from tallyhouse.functions.keys import row_hash, surrogate_key
from tallyhouse.functions.numbers import pct
from tallyhouse.functions.tiers import above, first_match, priority, max_severity
from tallyhouse.operators import loads
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import semi_join, lookup
from tallyhouse.sources.files import materialize
from tallyhouse.sources.literals import literal_rows
from tallyhouse.sources.warehouse import Warehouse

HISTORY = "alert_history"
SUBJECTS = "alert_subjects"


@dataclass(frozen=True, eq=False)
class AlertRule:
    """A rule that fires when ``hits`` is non-empty. Each hit has a subject, a severity and a ``measure`` value."""

    name: str
    category: str
    message: str
    measure: str | None
    threshold: Mapping[str, object]
    hits: DataFrame


@dataclass(frozen=True, eq=False)
class Watch:
    """Builds alert rules of one category over a DataFrame. The ``subject`` column identifies the affected object."""

    category: str
    rows: DataFrame
    subject: str | None = None

    def where(self, condition: Column) -> "Watch":
        return replace(self, rows=self.rows.where(condition))

    def above(
        self, name: str, measure: str, thresholds: Mapping[str, float], message: str
    ) -> AlertRule:
        """Create a rule matching rows whose ``measure`` exceeds the lowest of the per-severity ``thresholds``."""
        exceeding = self.where(F.col(measure) > min(thresholds.values()))
        return exceeding.each(
            name, above(measure, thresholds), message, measure, **thresholds
        )

    def each(
        self,
        name: str,
        severity: ColumnOrName,
        message: str,
        measure: str | None,
        **threshold,
    ) -> AlertRule:
        """Create a rule matching every row. ``threshold`` records the limits used to filter the rows."""
        hits_df = self.rows.select(
            F.lit(name).alias("alert_name"),
            (F.col(self.subject) if self.subject else F.lit(None))
            .cast("string")
            .alias("subject"),
            as_column(severity).alias("severity"),
            (F.col(measure) if measure else F.lit(None)).cast("double").alias("value"),
        )
        return AlertRule(name, self.category, message, measure, threshold, hits_df)


def aggregate_by_subject(rules: Sequence[AlertRule]) -> DataFrame:
    """Aggregate hits by rule and subject into a count, highest severity and value range."""
    return (
        union_all(rule.hits for rule in rules)
        .groupBy("alert_name", "subject")
        .agg(
            max_severity("severity").alias("severity"),
            F.count("*").alias("hit_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def add_rule_metadata(alerts_df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Add the rule's category, message, measure and threshold to each alert."""
    metadata = [
        (r.name, r.category, r.message, r.measure, json.dumps(r.threshold))
        for r in rules
    ]
    schema = "alert_name string, category string, message string, measure string, threshold_value string"
    return lookup(
        alerts_df,
        literal_rows(alerts_df.sparkSession, metadata, schema),
        ["alert_name"],
    )


def get_fired_alerts(subjects_df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Roll up the output of ``aggregate_by_subject`` to one alert per fired rule."""
    alerts_df = subjects_df.groupBy("alert_name").agg(
        max_severity("severity").alias("severity"),
        F.sum("hit_count").alias("hit_count"),
        F.count("subject").alias("subject_count"),
        F.min("min_value").alias("min"),
        F.max("max_value").alias("max"),
    )
    return add_rule_metadata(alerts_df, rules).select(
        "alert_name",
        "category",
        "severity",
        "hit_count",
        "subject_count",
        F.format_string("%s (%d found)", "message", "hit_count").alias("message"),
        F.to_json(F.struct("hit_count", "measure", "min", "max")).alias(
            "condition_value"
        ),
        "threshold_value",
    )


def alert_status() -> Column:
    conditions = {
        "RESOLVED": F.col("resolved_at").isNotNull(),
        "ACKNOWLEDGED": F.col("acknowledged_at").isNotNull(),
    }
    return first_match(conditions, "OPEN")


def summarize_resolutions(alerts_df: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Return alert counts, resolution rate and resolution time in minutes for each group."""
    resolution_minutes = count_time_boundaries("minute", "triggered_at", "resolved_at")
    return alerts_df.groupBy(*by).agg(
        F.count("*").alias("total_alerts"),
        F.count("resolved_at").alias("resolved_alerts"),
        F.count_if(F.col("resolved_at").isNull()).alias("open_alerts"),
        pct(F.count("resolved_at"), F.count("*")).alias("resolution_rate_pct"),
        F.avg(resolution_minutes).alias("avg_resolution_minutes"),
        F.max(resolution_minutes).alias("max_resolution_minutes"),
    )


class AlertHistory:
    """Stores alerts, with their subjects in a separate table. Alerts stay OPEN until acknowledged or resolved."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(
            HISTORY, partition_by=loads.date_partitions("triggered_at")
        )
        self.subjects = warehouse.table(
            SUBJECTS, partition_by=loads.date_partitions("triggered_at")
        )

    def record(self, rules: Sequence[AlertRule], now: datetime) -> DataFrame:
        """Evaluate the rules and insert the fired alerts, writing their subjects first. Idempotent per run.

        Returns the current run's ``unresolved`` alerts for these rules.
        """
        run_id = self.warehouse.run.run_id
        null_ts = F.lit(None).cast("timestamp_ntz")
        id_cols = {
            "alert_id": surrogate_key(F.lit(run_id), "alert_name"),
            "triggered_at": instant(now),
        }
        subjects_df = materialize(aggregate_by_subject(rules), "subjects")
        keyed_df = subjects_df.withColumns(id_cols).withColumn(
            "subject_id", row_hash("alert_id", "subject")
        )
        loads.insert_missing(
            self.subjects, self.warehouse.stamp(keyed_df, SUBJECTS), ["subject_id"]
        )

        state_cols = {
            "acknowledged_at": null_ts,
            "acknowledged_by": F.lit(None).cast("string"),
            "resolved_at": null_ts,
        }
        alerts_df = get_fired_alerts(subjects_df, rules).withColumns(
            id_cols | state_cols | {"status": F.lit("OPEN")}
        )
        loads.insert_missing(
            self.table, self.warehouse.stamp(alerts_df, HISTORY), ["alert_id"]
        )
        matches_run_and_rules = (F.col("load_run_id") == run_id) & F.col(
            "alert_name"
        ).isin([rule.name for rule in rules])
        return self.unresolved().where(matches_run_and_rules)

    def with_affected_objects(self, alerts_df: DataFrame) -> DataFrame:
        """Add each alert's subjects as an array for display. Read ``subjects`` directly if there may be millions."""
        grouped_subjects = semi_join(
            self.subjects.read(), alerts_df.select("alert_id")
        ).groupBy("alert_id")
        affected_objects = F.sort_array(F.collect_list("subject")).alias(
            "affected_objects"
        )
        return lookup(alerts_df, grouped_subjects.agg(affected_objects), ["alert_id"])

    def unresolved(self) -> DataFrame:
        """Return unresolved alerts, most severe first and then most recent first."""
        return (
            self.table.read()
            .where(F.isnull("resolved_at"))
            .orderBy(priority("severity"), F.desc("triggered_at"))
        )

    def acknowledge(self, alert_id: str, user: str, now: datetime) -> None:
        self._update(
            alert_id, acknowledged_at=instant(now), acknowledged_by=F.lit(user)
        )

    def resolve(self, alert_id: str, now: datetime) -> None:
        self._update(alert_id, resolved_at=instant(now))

    def _update(self, alert_id: str, **updates: Column) -> None:
        alert_df = self.table.read().where(F.col("alert_id") == alert_id)
        if alert_df.isEmpty():
            raise KeyError(f"there is no alert {alert_id}")
        loads.merge(
            self.table,
            alert_df.withColumns(updates).withColumn("status", alert_status()),
            ["alert_id"],
        )

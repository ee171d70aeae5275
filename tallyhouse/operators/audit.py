"""Run-level and model-level audit logs for a warehouse.

Each entry is a small JSON file, so logging needs no Spark job and still works when Spark jobs are failing.
"""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_now
from tallyhouse.sources import files
from tallyhouse.sources.literals import literal_rows
from tallyhouse.sources.warehouse import Warehouse

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
FAIL, SKIPPED = "FAIL", "SKIPPED"

_RUN_LOG_SCHEMA = """
    project_name string, run_id string, environment string, run_status string, run_started_at timestamp_ntz,
    run_ended_at timestamp_ntz, models_success int, models_failed int, models_skipped int, logged_at timestamp_ntz"""
_MODEL_LOG_SCHEMA = """
    project_name string, run_id string, model_name string, batch_id string, status string, error_message string,
    started_at timestamp_ntz, row_count bigint, logged_at timestamp_ntz"""


class AuditLog:
    """Writes audit entries for a project's current run and reads the project's run history."""

    def __init__(self, warehouse: Warehouse, project: str):
        self.spark = warehouse.spark
        self.run = warehouse.run
        self.project = project
        self.folder = f"{warehouse.folder}/audit"

    def run_started(self) -> None:
        self._record_run(RUNNING)

    def run_ended(self, model_statuses: Iterable[str]) -> None:
        counts = Counter(model_statuses)
        self._record_run(
            FAILED if counts[FAIL] else SUCCESS,
            run_ended_at=utc_now(),
            models_success=counts[SUCCESS],
            models_failed=counts[FAIL],
            models_skipped=counts[SKIPPED],
        )

    def model_ended(
        self,
        model: str,
        status: str,
        started_at: datetime,
        row_count: int | None = None,
        error: str | None = None,
    ) -> None:
        self._record(
            "model_log",
            model_name=model,
            batch_id=self.run.batch_id(model),
            status=status,
            error_message=error,
            started_at=started_at,
            row_count=row_count,
        )

    def runs(self) -> DataFrame:
        """Return the latest log entry for each run."""
        return self._latest("run_log", _RUN_LOG_SCHEMA, "run_id")

    def models(self) -> DataFrame:
        """Return the latest log entry for each run and model, deduplicating if a run ID was reused."""
        return self._latest("model_log", _MODEL_LOG_SCHEMA, "run_id", "model_name")

    def history(self) -> DataFrame:
        """Return the model log joined with each run's status."""
        return self.models().join(self.runs().select("run_id", "run_status"), "run_id")

    def _record_run(self, status: str, **fields) -> None:
        run = self.run
        self._record(
            "run_log",
            environment=run.environment,
            run_status=status,
            run_started_at=run.started_at,
            **fields,
        )

    def _record(self, log_name: str, **fields) -> None:
        entry = {
            "project_name": self.project,
            "run_id": self.run.run_id,
            "logged_at": utc_now(),
            **fields,
        }
        text = json.dumps(entry, default=datetime.isoformat)
        files.create_text_file(
            self.spark, f"{self.folder}/{log_name}", f"{uuid4().hex}.json", text
        )

    def _latest(self, log_name: str, schema: str, *key_cols: str) -> DataFrame:
        if not files.exists(self.spark, f"{self.folder}/{log_name}"):
            return literal_rows(self.spark, [], schema)
        entries_df = self.spark.read.schema(schema).json(f"{self.folder}/{log_name}")
        project_df = entries_df.where(F.col("project_name") == self.project)
        return (
            project_df.groupBy(*key_cols)
            .agg(F.max_by(F.struct(*project_df.columns), "logged_at").alias("entry"))
            .select("entry.*")
        )

"""A directory of versioned tables, and the audit columns that each run adds to the rows it writes."""

import re
from dataclasses import dataclass, field
from datetime import datetime
from hashlib import md5
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import instant, utc_now
from tallyhouse.sources.files import list_names, create_temp_dir
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import Table

AUDIT_TYPES = {
    "load_run_id": "string",
    "load_batch_id": "string",
    "loaded_at": "timestamp_ntz",
    "load_model": "string",
    "load_environment": "string",
}
AUDIT_COLUMNS = tuple(AUDIT_TYPES)
CREATION_COLUMNS = ("created_run", "created_at")


@dataclass(frozen=True)
class Run:
    """One execution of a job."""

    run_id: str = field(default_factory=lambda: str(uuid4()))
    environment: str = "dev"
    started_at: datetime = field(default_factory=utc_now)

    def batch_id(self, model: str) -> str:
        """Return a deterministic ID for this run's writes to one table."""
        return md5(f"{self.run_id}{model}".encode(), usedforsecurity=False).hexdigest()


class Warehouse:
    """Reads and writes the tables in ``target_dir`` for a single run.

    Without ``target_dir`` this is a trial run, which uses a temporary directory that lasts until the application exits.
    """

    def __init__(
        self, spark: SparkSession, target_dir: str | None = None, run: Run | None = None
    ):
        self.spark = spark
        self.folder = str(target_dir or create_temp_dir(spark, "trial"))
        self.run = run or Run()

    def for_run(self, run: Run) -> "Warehouse":
        return Warehouse(self.spark, self.folder, run)

    def table(
        self,
        name: str,
        spec: TableSpec | None = None,
        partition_by: Column | None = None,
    ) -> Table:
        """Return the named table, extending its ``spec``, if any, with the audit columns."""
        audit_schema = ", ".join(
            f"{column} {data_type}" for column, data_type in AUDIT_TYPES.items()
        )
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            spec and spec.extended(audit_schema),
            partition_by,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table without its audit columns."""
        return self.table(name).read().drop(*AUDIT_COLUMNS)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query, registering the tables it references as temp views with their audit columns."""
        tokens = set(re.findall(r"\w+", query.lower()))
        for name in tokens.intersection(list_names(self.spark, self.folder)):
            if self.table(name).exists():
                self.table(name).read().createOrReplaceTempView(name)
        return self.spark.sql(query)

    def stamp(self, rows: DataFrame, model: str) -> DataFrame:
        """Add the audit columns, which trace a stored row to the run that wrote it.

        The values are expanded from a constant array. Spark embeds a plain timestamp literal in its generated code,
        which would force recompilation for every run and every micro-batch.
        """
        run = self.run
        values = (
            run.run_id,
            run.batch_id(model),
            instant(run.started_at),
            model,
            run.environment,
        )
        return rows.select(
            "*", F.inline(F.array(F.struct(*map(F.lit, values)))).alias(*AUDIT_COLUMNS)
        )

    def stamp_created(self, rows: DataFrame, model: str) -> DataFrame:
        """Add the audit columns plus ``created_run`` and ``created_at``. A merge preserves these two and updates the rest."""
        creation_columns = {
            "created_run": F.col("load_run_id"),
            "created_at": F.col("loaded_at"),
        }
        return self.stamp(rows, model).withColumns(creation_columns)

    def publish(
        self, name: str, rows: DataFrame, spec: TableSpec | None = None
    ) -> DataFrame:
        """Run a full refresh: add audit columns, overwrite the table, and read it back without them."""
        self.table(name, spec).replace(self.stamp(rows, name))
        return self.read(name)

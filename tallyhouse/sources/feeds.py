"""Readers for the feeds in a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import exists
from tallyhouse.sources.literals import literal_rows
from tallyhouse.sources.schemas import FEED_SCHEMAS


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` (a file or directory) with the feed's declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")


class Feeds(dict[str, DataFrame]):
    """Lazily loaded feeds, keyed by name. Keyword arguments supply feeds from other sources, such as a catalog."""

    def __init__(
        self, spark: SparkSession, source_dir: str | None = None, **supplied: DataFrame
    ):
        super().__init__(supplied)
        self.supplied = set(supplied)
        self.spark = spark
        self.source_dir = source_dir

    def or_empty(self, name: str) -> DataFrame:
        """Return an optional feed, or an empty DataFrame if it is neither supplied nor in the source directory."""
        if (
            name in self
            or self.source_dir
            and exists(self.spark, f"{self.source_dir}/{name}.parquet")
        ):
            return self[name]
        return literal_rows(self.spark, [], FEED_SCHEMAS[name])

    def as_delivered(self, name: str) -> DataFrame:
        """Read any table in the source directory with its merged Parquet schema instead of the declared schema."""
        if name in self.supplied or self.source_dir is None:
            return self[name]
        return self.spark.read.option("mergeSchema", True).parquet(
            f"{self.source_dir}/{name}.parquet"
        )

    def __missing__(self, name: str) -> DataFrame:
        if self.source_dir is None:
            raise KeyError(
                f"feed {name} was not supplied, and there is no source folder to read it from"
            )
        return self.setdefault(name, read_feed(self.spark, self.source_dir, name))


def get_system_reference(reference_data: DataFrame, kind: str) -> DataFrame:
    """Return reference data maintained per source system: TERMS, BANK or ORG."""
    return reference_data.where(F.col("ref_kind") == kind)


def get_global_reference(reference_data: DataFrame, kind: str) -> DataFrame:
    """Return reference data shared by all source systems: FUND, BENCHMARK or COMPUTE_RULE."""
    return get_system_reference(reference_data, kind).where(
        F.col("source_system") == "GLOBAL"
    )

"""Parse and archive build logs. A file may contain several runs, and a run may appear in several files."""

from string import whitespace
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import extract_first_group
from tallyhouse.functions.tiers import first_match
from tallyhouse.operators import loads
from tallyhouse.sources.warehouse import Warehouse

ArchiveMode = Literal["ALL", "LATEST"]
ARCHIVE = "run_log_archive"
UNREADABLE = "run_logs_unreadable"

# Matches the header line of a run's section. The flags enable multiline mode with LF as the only line terminator.
_MULTILINE_FLAGS = "(?dm)"
HEADER_PATTERN = r"^={30} [0-9:.]+ \| ([0-9a-f-]{36}) ={30}$"
ERROR_MARK = r"(?i)\[error\s?\]"
WARNING_MARK = r"(?i)\[warn\s?\]"
SETTING_PATTERNS = {
    "tool_version": r"Running with builder=(\d+\.\d+\.\d+)",
    "run_command": r"Command `cli (\w+)`",
    "environment": r"target='(\w+)'",
}


def read_log_folder(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read each log file in a directory as one row of ``log_name`` and ``log_text``."""
    return spark.read.text(log_dir, wholetext=True).select(
        F.col("_metadata.file_path").alias("log_name"), F.col("value").alias("log_text")
    )


def extract_logs(build_runs: DataFrame) -> DataFrame:
    """Extract the logs from the run feed, using the run ID as ``log_name``."""
    return build_runs.select(F.col("run_id").alias("log_name"), "log_text")


def split_log_sections(logs: DataFrame, mode: ArchiveMode = "ALL") -> DataFrame:
    """Split logs at header lines into ``run_id`` and ``section``. LATEST mode keeps only each file's last section."""
    if mode not in get_args(ArchiveMode):
        raise ValueError(f"mode must be ALL or LATEST, not {mode!r}")
    sections = F.split("log_text", f"{_MULTILINE_FLAGS}\n(?={HEADER_PATTERN})")
    selected_sections = logs.select(
        F.explode(sections if mode == "ALL" else F.slice(sections, -1, 1)).alias(
            "piece"
        )
    )
    return selected_sections.select(
        extract_first_group("piece", rf"{_MULTILINE_FLAGS}\A{HEADER_PATTERN}").alias(
            "run_id"
        ),
        F.rtrim("piece", F.lit(whitespace)).alias("section"),
    ).dropna(subset=["run_id"])


def parse_runs(sections: DataFrame) -> DataFrame:
    """Parse each run's longest section into one row. Shorter duplicates were truncated or copied mid-run."""
    longest_section = F.min(
        F.struct((-F.length("section")).alias("shortness"), "section")
    )["section"]
    error_count, warning_count = (
        F.regexp_count("section", F.lit(pattern)).cast("bigint")
        for pattern in (ERROR_MARK, WARNING_MARK)
    )
    parsed_runs = (
        sections.groupBy("run_id")
        .agg(longest_section.alias("section"))
        .select(
            "run_id",
            F.length("section").cast("bigint").alias("log_size"),
            (F.regexp_count("section", F.lit("\n")) + 1)
            .cast("bigint")
            .alias("line_count"),
            error_count.alias("error_count"),
            warning_count.alias("warning_count"),
            extract_first_group("section", f"({ERROR_MARK}[^\n]*)").alias(
                "first_error"
            ),
            *[
                F.coalesce(
                    extract_first_group("section", pattern), F.lit("unknown")
                ).alias(name)
                for name, pattern in SETTING_PATTERNS.items()
            ],
            "section",
        )
    )
    status_conditions = {
        "FAILED": F.col("error_count") > 0,
        "WARNING": F.col("warning_count") > 0,
    }
    return parsed_runs.withColumn(
        "log_status", first_match(status_conditions, "SUCCESS")
    )


def parse_runs_from_feed(build_runs: DataFrame) -> DataFrame:
    """Parse all logs in the run feed into archive records without writing them."""
    return parse_runs(split_log_sections(extract_logs(build_runs)))


def find_unparseable_logs(logs: DataFrame) -> DataFrame:
    """Return the log files with no run header, along with the reason: EMPTY or NO_HEADER."""
    log_text = F.coalesce("log_text", F.lit(""))
    reason = F.when(log_text.rlike(r"\S"), "NO_HEADER").otherwise("EMPTY")
    return logs.where(~log_text.rlike(_MULTILINE_FLAGS + HEADER_PATTERN)).select(
        "log_name", reason.alias("problem")
    )


def archive(
    logs: DataFrame, warehouse: Warehouse, mode: ArchiveMode = "ALL"
) -> DataFrame:
    """Append new runs to the archive, publish the list of unparseable logs, and return the stored archive."""
    table = warehouse.table(ARCHIVE)
    sections = split_log_sections(logs, mode)
    if table.exists():
        sections = sections.join(table.read(), "run_id", "left_anti")
    loads.append(table, warehouse.stamp(parse_runs(sections), ARCHIVE))
    warehouse.publish(UNREADABLE, find_unparseable_logs(logs))
    return warehouse.read(ARCHIVE)

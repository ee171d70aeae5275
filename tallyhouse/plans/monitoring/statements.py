"""Extracts model builds, data tests, errors and schema changes from the raw statement log.

These are the only models that search statement text, which is the expensive part of monitoring. Each needs one scan
and no shuffle, and ``classify_statements`` computes all of them in a single scan.
"""

from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import prevent_filter_pushdown
from tallyhouse.functions.dates import instant, in_date_range
from tallyhouse.functions.text import (
    OBJECT_NAME,
    ascii_lower,
    extract_first_group,
    contains_any_phrase,
    extract_name_after,
    unqualified,
)
from tallyhouse.functions.tiers import first_match

# In the phrases below, a tuple matches its words in order, with any text between them.
BUILD_PHRASES = (
    ("create", "or", "replace", "table"),
    ("create", "or", "replace", "view"),
    ("insert", "into"),
    ("merge", "into"),
    ("delete", "from"),
)
TEST_TYPES = {
    "not_null": [("not", "null")],
    "unique": ["unique"],
    "relationships": ["relationships"],
    "accepted_values": ["accepted_values"],
}
ERROR_CATEGORIES = {
    "SYNTAX_ERROR": ["syntax error"],
    "OBJECT_NOT_FOUND": ["object does not exist"],
    "ACCESS_DENIED": ["access denied", "insufficient privileges"],
    "INVALID_IDENTIFIER": ["invalid identifier"],
    "TIMEOUT": ["timeout", ("exceeded", "time")],
    "RESOURCE_LIMIT": ["resource", "memory"],
    "CONSTRAINT_VIOLATION": ["duplicate", ("unique", "constraint")],
    "NULL_CONSTRAINT": ["not null"],
    "DIVISION_BY_ZERO": ["division by zero"],
    "TYPE_CONVERSION": ["conversion", "cast"],
}
DDL_TYPES = (
    *[
        f"{verb}_{noun}"
        for verb in ("CREATE", "ALTER", "DROP")
        for noun in ("TABLE", "VIEW", "SCHEMA")
    ],
    "CREATE_TABLE_AS_SELECT",
    "RENAME_TABLE",
    "RENAME_COLUMN",
)
MESSAGE_PREVIEW_LENGTH = 200


class _StatementKind(NamedTuple):
    """The filter condition and output columns for one kind of statement."""

    condition: Column
    columns: list[Column | str]

    def of(self, statements: DataFrame) -> DataFrame:
        return statements.where(self.condition).select(self.columns)


def succeeded() -> Column:
    return F.col("execution_status") == "SUCCESS"


def failed() -> Column:
    return F.col("execution_status") == "FAIL"


def start_date(name: str) -> Column:
    return F.to_date("start_time").alias(name)


def filter_started_since(statements: DataFrame, since: date | datetime) -> DataFrame:
    return statements.where(F.col("start_time") >= instant(since))


def filter_by_start_date(
    statements: DataFrame, from_date: date | None, to_date: date | None
) -> DataFrame:
    return statements.where(in_date_range("start_time", from_date, to_date))


def extract_model_builds(statements: DataFrame) -> DataFrame:
    """Return statements that write a table or view, with the target model and the qualified names they read."""
    is_build, columns = _build_kind()
    return (
        statements.where(is_build)
        .withColumn("node_id", prevent_filter_pushdown(_target_name()))
        .select(columns)
    )


def extract_data_tests(statements: DataFrame) -> DataFrame:
    """Return data test queries. A test is PASSED if it finds no failing rows, and ERRORED if it could not run."""
    return _data_test_kind().of(statements)


def errors(
    statements: DataFrame,
    code_patterns: Mapping[str, str] | None = None,
    categories: dict = ERROR_CATEGORIES,
) -> DataFrame:
    """Return failed statements with their error category and affected object.

    The category is derived from the message, unless the error code matches a LIKE pattern in ``code_patterns``.
    """
    return _error_kind(code_patterns or {}, categories).of(statements)


def schema_changes(statements: DataFrame) -> DataFrame:
    """Return CREATE, ALTER, RENAME and DROP attempts, with severity based on the risk of breaking consumers."""
    return _schema_change_kind().of(statements)


def dml_target_table() -> Column:
    """Return the first target table of an UPDATE, DELETE, MERGE or INSERT, or null if there is none."""
    return extract_name_after(
        "query_text", r"update|delete\s+from|(?:merge|insert)\s+into"
    )


def with_locked_table(statements: DataFrame) -> DataFrame:
    """Add ``locked_table``, the DML target of each statement that was blocked by a lock."""
    table = F.coalesce(dml_target_table(), F.lit("Unknown"))
    return statements.withColumn(
        "locked_table", F.when(F.col("transaction_blocked_time") > 0, table)
    )


def classify_statements(statements: DataFrame) -> DataFrame:
    """Add ``locked_table`` and one struct column per statement kind for ``of_kind``, then drop the raw text columns."""
    kinds = {
        "build": _build_kind(),
        "test": _data_test_kind(),
        "error": _error_kind({}, ERROR_CATEGORIES),
        "change": _schema_change_kind(),
    }
    enriched = with_locked_table(statements).withColumn(
        "node_id", F.when(kinds["build"].condition, _target_name())
    )
    kind_columns = {
        name: F.when(kind.condition, F.struct(*kind.columns))
        for name, kind in kinds.items()
    }
    return enriched.withColumns(kind_columns).drop(
        "node_id", "query_text", "error_message", "query_tag"
    )


def of_kind(log: DataFrame, kind: str) -> DataFrame:
    """Select one kind of statement from the output of ``classify_statements``.

    The result matches ``extract_model_builds``, ``extract_data_tests``, ``errors`` or ``schema_changes``.
    """
    return log.where(F.col(kind).isNotNull()).select(f"{kind}.*")


def _target_name() -> Column:
    return extract_name_after("query_text", "table", "view", "into")


def _build_kind() -> _StatementKind:
    # Capture the name in a lookahead so that a keyword that is itself part of a name still matches.
    names_read = F.regexp_extract_all(
        "query_text", F.lit(rf"(?i)(?<!\w)(?:from|join)\s+(?=({OBJECT_NAME}))")
    )
    columns = [
        "query_id",
        "start_time",
        "schema_name",
        "warehouse_name",
        "node_id",
        unqualified("node_id").alias("model_name"),
        F.col("execution_status").alias("status"),
        (F.col("total_elapsed_time") / 1000).alias("runtime_seconds"),
        F.col("rows_produced").alias("rows_affected"),
        "bytes_written",
        F.col("total_elapsed_time").alias("elapsed_ms"),
        F.filter(F.array_distinct(names_read), lambda name: name.contains(".")).alias(
            "names_read"
        ),
    ]
    return _StatementKind(
        (succeeded() | failed()) & contains_any_phrase("query_text", *BUILD_PHRASES),
        columns,
    )


def _data_test_kind() -> _StatementKind:
    text = "query_text"
    row_count = F.col("rows_produced")
    is_test = contains_any_phrase(text, "data_test") | (
        contains_any_phrase(text, "count(*)")
        & contains_any_phrase(text, ("where", "not"))
    )
    outcomes = {
        "PASSED": succeeded() & (row_count == 0),
        "FAILED": succeeded() & (row_count > 0),
        "ERRORED": failed(),
    }
    columns = [
        "query_id",
        "start_time",
        _classify(text, TEST_TYPES, "generic").alias("test_type"),
        ascii_lower(extract_first_group(text, r"(?i)from\s+(\w+\.\w+)")).alias(
            "tested_table"
        ),
        first_match(outcomes).alias("outcome"),
        F.when(outcomes["FAILED"], row_count).alias("failing_rows"),
        F.col("total_elapsed_time").alias("elapsed_ms"),
    ]
    return _StatementKind((F.col("query_type") == "SELECT") & is_test, columns)


def _error_kind(code_patterns: Mapping[str, str], categories: dict) -> _StatementKind:
    code_categories = [
        F.when(F.col("error_code").like(pattern), name)
        for pattern, name in code_patterns.items()
    ]
    affected_object = F.coalesce(
        extract_name_after("query_text", "table", "view"),
        extract_first_group("error_message", r"(?i)object\s+'([^']+)'"),
        F.lit("Unknown"),
    )
    columns = [
        "query_id",
        F.col("start_time").alias("error_time"),
        "user_name",
        "warehouse_name",
        "schema_name",
        "query_type",
        "error_code",
        F.coalesce(
            *code_categories, _classify("error_message", categories, "OTHER")
        ).alias("error_category"),
        affected_object.alias("affected_object"),
        F.substring("error_message", 1, MESSAGE_PREVIEW_LENGTH).alias(
            "message_preview"
        ),
        contains_any_phrase("error_message", "insufficient privileges").alias(
            "lacks_privileges"
        ),
        "role_name",
        "warehouse_size",
        "total_elapsed_time",
    ]
    return _StatementKind(failed(), columns)


def _schema_change_kind() -> _StatementKind:
    tokens = F.split("query_type", "_")
    operation = F.get(tokens, 0)
    object_type = F.get(tokens, 1)
    is_alter = operation == "ALTER"
    severities = {
        "CRITICAL": operation == "DROP",
        "HIGH": is_alter
        & contains_any_phrase("query_text", ("drop", "column"), ("modify", "type")),
        "MEDIUM": is_alter,
    }
    object_name = extract_name_after(
        "query_text", r"(?:table|view|schema)(?:\s+if\s+(?:not\s+)?exists)?"
    )
    columns = [
        "query_id",
        F.col("start_time").alias("change_time"),
        "user_name",
        "execution_status",
        operation.alias("ddl_operation"),
        F.when(object_type == "COLUMN", "OTHER")
        .otherwise(object_type)
        .alias("object_type"),
        F.coalesce(object_name, F.lit("UNKNOWN")).alias("affected_object"),
        first_match(severities, "LOW").alias("severity"),
        F.when(operation == "RENAME", extract_name_after("query_text", r"\bto")).alias(
            "new_name"
        ),
    ]
    return _StatementKind(F.col("query_type").isin(*DDL_TYPES), columns)


def _classify(column: str, phrases_by_label: dict, default: str) -> Column:
    return first_match(
        {
            label: contains_any_phrase(column, *phrases)
            for label, phrases in phrases_by_label.items()
        },
        default,
    )

"""Tests for failure reports. All error messages and SQL statements are synthetic."""

import random
import re

from tallyhouse.functions.text import message_template
from tallyhouse.plans.monitoring import coverage, failures, statements
from tallyhouse.settings import BUSINESS_DATE
from tests.making import feed, make_df, collect_sorted_rows, statement


def reference_template(message: str) -> str:
    unquoted = ""
    while message:
        closing_index = message.find(message[0], 1) if message[0] in "'\"" else -1
        unquoted += "<*>" if closing_index > 0 else message[0]
        message = message[max(closing_index, 0) + 1 :]

    def mask_token(match: re.Match) -> str:
        token = match[0].strip(".")
        return (
            match[0].replace(token, "<*>")
            if token and not token.isalpha()
            else match[0]
        )

    return b" ".join(
        re.sub(r"[A-Za-z0-9_.]+", mask_token, unquoted).encode().split()
    ).decode()


def test_message_template_matches_reference_implementation():
    rng = random.Random(8)
    fragments = [*"ab7_..'\" \n\x0b é:", "Table", "..."]
    messages = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2_000)
    ]
    messages.append(
        "'" + "." * 20_000 + "a" * 20_000 + "." * 20_000 + " " + "a." * 20_000
    )
    templates_df = make_df("message string", *zip(messages)).select(
        "message", message_template("message")
    )
    assert collect_sorted_rows(templates_df) == sorted(
        (message, reference_template(message)) for message in messages
    )


def test_errors_are_grouped_by_template_regardless_of_partitioning():
    long_prefix = "x" * 300
    errors = [
        ("Object 'B' is  gone at line 3.", "ada"),
        ("Object db.a is gone at line 12.", "ada"),
        ("Object db.a is gone at line 12.", None),
        (' Object "z\n" is gone at line 1. ', "bob"),
        (f"{long_prefix} 2 failed", None),
        (f"{long_prefix} 1 failed", None),
        (f"{long_prefix} 1 stopped", None),
        (None, "ada"),
    ]
    failed_queries = [
        statement(
            str(n),
            at=f"2025-06-0{n}",
            execution_status="FAIL",
            error_message=message,
            user_name=user,
        )
        for n, (message, user) in enumerate(errors, 1)
    ]
    query_history_df = feed(
        "query_history", *failed_queries, statement("fine", error_message="ignored")
    )
    for df in query_history_df.coalesce(1), query_history_df.repartition(5):
        summary_df = failures.summarize_by_template(df).selectExpr(
            "*", "day(first_seen)", "day(last_seen)"
        )
        assert collect_sorted_rows(summary_df.drop("first_seen", "last_seen")) == [
            (
                "Object <*> is gone at line <*>.",
                4,
                3,
                2,
                "Object db.a is gone at line 12.",
                1,
                4,
            ),
            (f"{long_prefix} <*> failed", 2, 2, 0, f"{long_prefix} 1 failed", 5, 6),
            (f"{long_prefix} <*> stopped", 1, 1, 0, f"{long_prefix} 1 stopped", 7, 7),
            (None, 1, 0, 1, None, 8, 8),
        ]


def test_data_test_failure_severity_depends_on_test_type():
    def make_data_test(
        test_type: str,
        row_count: int | None,
        at: str = "2025-06-26 22:59:59",
        **overrides,
    ) -> dict:
        query_text = f"/* data_test {test_type} */ select 1 from Mart.T"
        return statement(
            f"{test_type} {row_count}",
            query_text,
            at,
            rows_produced=row_count,
            **overrides,
        )

    query_history_df = feed(
        "query_history",
        make_data_test("unique", 2, at="2025-06-26 23:00"),
        make_data_test("unique", 0),
        make_data_test("unique", None),
        make_data_test("not_null", 5, execution_status="FAIL"),
        make_data_test("not_null", 6, execution_status="INCIDENT"),
        make_data_test("relationships", 1),
        make_data_test("accepted_values", 3),
        statement("own rule", "select 'data_test'", rows_produced=4),
    )
    failures_df = coverage.classify_test_failures(
        statements.extract_data_tests(query_history_df), BUSINESS_DATE
    )
    assert collect_sorted_rows(
        failures_df,
        "test_type",
        "tested_table",
        "outcome",
        "failing_rows",
        "severity",
        "is_active",
    ) == [
        ("accepted_values", "mart.t", "FAILED", 3, "MEDIUM", False),
        ("generic", None, "FAILED", 4, "MEDIUM", False),
        ("not_null", "mart.t", "ERRORED", None, "CRITICAL", False),
        ("relationships", "mart.t", "FAILED", 1, "HIGH", False),
        ("unique", "mart.t", "FAILED", 2, "CRITICAL", True),
    ]

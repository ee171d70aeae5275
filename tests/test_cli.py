from datetime import date
from pathlib import Path

import pytest

from tallyhouse.cli import build_parser, commands, main
from tallyhouse.streaming.monitor import WINDOWS_TABLE
from tests.making import (
    write_feed_file,
    order,
    collect_sorted_rows,
    make_source_feeds,
    statement,
)


@pytest.mark.parametrize(
    "arguments, expected",
    [
        (
            "o2c_top_debtors --as-of 2025-01-31 --count 3",
            {"as_of": date(2025, 1, 31), "count": 3},
        ),
        (
            "o2c_metric_query --by --filters country=DE",
            {"by": [], "filters": {"country": "DE"}},
        ),
        ("customer_metric_query --filters system=S", {"filters": {"system": "S"}}),
        (
            "holdings_as_of --target t --dates 2025-03-31",
            {"dates": [date(2025, 3, 31)]},
        ),
        ("asset_daily_build --target t --full-refresh", {"full_refresh": True}),
        ("warehouse_suspend_trade_off --choices 5 90", {"choices": [5, 90]}),
        ("run_log_archive --target t --mode LATEST", {"mode": "LATEST"}),
    ],
)
def test_parameters_are_parsed_as_typed_options(arguments, expected):
    options = vars(build_parser().parse_args([*arguments.split(), "--source", "s"]))
    assert {name: options[name] for name in expected} == expected


def test_report_is_written_in_requested_format(spark, tmp_path):
    feeds = make_source_feeds(
        tmp_path,
        sales_orders=[order("kept", "2024-01-01"), order("too old", "2023-12-31")],
    )
    output = str(tmp_path / "output")
    main(
        [
            "staged_orders",
            "--source",
            feeds.source_dir,
            "--as-of=2026-01-01",
            "--output",
            output,
            "--format=csv",
        ]
    )
    assert collect_sorted_rows(spark.read.csv(output, header=True), "order_key") == [
        ("S|kept|1",)
    ]


def test_load_populates_audit_columns_from_run_options(tmp_path, warehouse):
    path_args = [
        "--source",
        make_source_feeds(tmp_path, sales_orders=[order("a")]).source_dir,
        "--target",
        warehouse.folder,
    ]
    main(["append_events", *path_args, "--run-id", "nightly", "--environment", "prod"])
    assert collect_sorted_rows(
        warehouse.table("o2c_event_log").read(), "load_run_id", "load_environment"
    ) == [("nightly", "prod")]


def test_sql_command_queries_warehouse_tables(warehouse, capsys):
    warehouse.publish("numbers", warehouse.spark.range(100))
    main(
        ["sql", "--target", warehouse.folder, "--query", "SELECT sum(id) FROM Numbers"]
    )
    assert "4950" in capsys.readouterr().out


def test_stream_processes_available_data_then_stops(tmp_path, warehouse):
    write_feed_file(tmp_path / "query_history", "query_history", statement("1"))
    main(
        [
            "stream_warehouse_load",
            "--landing",
            str(tmp_path),
            "--target",
            warehouse.folder,
        ]
    )
    assert warehouse.read(WINDOWS_TABLE).count() == 1


def test_every_command_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "commands.md").read_text()
    assert [name for name in commands() if f"`{name}`" not in docs_text] == []

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.snapshots import (
    CheckColumnsStrategy,
    TimestampStrategy,
    apply_extracts,
    join_version_as_of,
)
from tests.comparing import assert_same_rows
from tests.making import make_df, collect_sorted_rows

SCHEMA = "extract_date date, id int, name string, update_ts timestamp_ntz"
DAYS = [date(2025, 1, day) for day in (1, 2, 5, 9, 10)]
LOAD_BATCHES = {
    "at once": [DAYS],
    "in steps": [DAYS[:1], DAYS[1:3], DAYS[3:4], DAYS[4:]],
}
STRATEGIES = {
    "columns": CheckColumnsStrategy(("id",), ("name",)),
    "timestamp": TimestampStrategy(("id",), "update_ts"),
}


def random_extracts() -> list[tuple]:
    """Generate extracts in which values change, revert or become null, and keys are deleted and reinserted."""
    rng = random.Random(7)
    timestamps = [None, *[datetime(2024, 1, day) for day in (1, 2, 3)]]
    rows = [
        (day, key, rng.choice(["a", "a", "A", None]), rng.choice(timestamps))
        for day in DAYS
        for key in range(80)
    ]
    return [row for row in rows if rng.random() < 0.75]


def apply(warehouse, strategy, batches):
    for extract_dates in batches:
        apply_extracts(
            warehouse,
            "history",
            make_df(
                SCHEMA, *[row for row in random_extracts() if row[0] in extract_dates]
            ),
            strategy,
        )
    return warehouse.read("history")


@pytest.mark.parametrize("steps", LOAD_BATCHES.values(), ids=LOAD_BATCHES)
def test_check_columns_strategy_matches_reference_implementation(warehouse, steps):
    versions, current = [], {}
    for day in DAYS:
        names = {
            key: name
            for extract_date, key, name, _ in random_extracts()
            if extract_date == day
        }
        for key in [
            key
            for key, version in current.items()
            if key not in names or names[key] != version["name"]
        ]:
            current.pop(key).update(valid_to=day, status="HISTORICAL")
        for key in names.keys() - current.keys():
            current[key] = {
                "id": key,
                "name": names[key],
                "valid_from": day,
                "valid_to": None,
                "status": "ACTIVE",
            }
            versions.append(current[key])
    for key, latest_version in {version["id"]: version for version in versions}.items():
        if key not in current:
            latest_version["status"] = "DELETED"

    history_df = apply(warehouse, CheckColumnsStrategy(("id",), ("name",)), steps)
    actual = history_df.select(
        "id", "name", "valid_from", "valid_to", "record_status"
    ).collect()
    assert_same_rows(actual, [tuple(version.values()) for version in versions])


@pytest.mark.parametrize("steps", LOAD_BATCHES.values(), ids=LOAD_BATCHES)
def test_timestamp_strategy_matches_reference_implementation(warehouse, steps):
    versions, current = [], {}
    for day, key, name, update_ts in random_extracts():
        if update_ts and (key not in current or update_ts > current[key]["valid_from"]):
            current.get(key, {})["valid_to"] = update_ts
            current[key] = {
                "id": key,
                "name": name,
                "valid_from": update_ts,
                "valid_to": None,
                "captured_on": day,
            }
            versions.append(current[key])

    history_df = apply(warehouse, TimestampStrategy(("id",), "update_ts"), steps)
    assert_same_rows(
        history_df.select(*versions[0]).collect(),
        [tuple(version.values()) for version in versions],
    )


def test_reapplying_extract_is_idempotent_and_version_ids_are_stable(warehouse):
    strategy = CheckColumnsStrategy(("id",), ("name",))
    initial_ids = set(
        collect_sorted_rows(apply(warehouse, strategy, [DAYS[:2]]), "version_id")
    )
    all_ids = collect_sorted_rows(
        apply(warehouse, strategy, [DAYS, DAYS[-1:]]), "version_id"
    )
    assert warehouse.table("history").last_version() == 2
    assert initial_ids < set(all_ids) and len(set(all_ids)) == len(all_ids)


def test_as_of_join_matches_version_valid_on_row_date():
    history_df = make_df(
        "id int, name string, valid_from date, valid_to date",
        (1, "first", "2025-01-02", "2025-01-04"),
        (1, "second", "2025-01-04", "2025-01-05"),
        (1, "returned", "2025-01-06", None),
    )
    dates_df = make_df(
        "id int, day date", *[(1, date(2025, 1, day)) for day in range(1, 7)], (1, None)
    )
    result_df = join_version_as_of(dates_df, history_df, ["id"], "day").orderBy(
        F.asc_nulls_last("day")
    )
    assert [row.name for row in result_df.collect()] == [
        None,
        "first",
        "first",
        "second",
        None,
        "returned",
        None,
    ]


def test_initially_empty_history_accepts_later_extracts(warehouse):
    history_df = apply(
        warehouse, CheckColumnsStrategy(("id",), ("name",)), [[], DAYS[:1]]
    )
    assert history_df.count() == sum(row[0] == DAYS[0] for row in random_extracts())


@pytest.mark.parametrize("strategy", STRATEGIES.values(), ids=STRATEGIES)
def test_new_extract_does_not_rewrite_superseded_version_files(warehouse, strategy):
    table = warehouse.table("history")
    apply(warehouse, strategy, [DAYS[:3]])
    superseded_files = set(table.read(["superseded"]).inputFiles())
    history_df = apply(warehouse, strategy, [DAYS[3:]])
    assert superseded_files and superseded_files < set(history_df.inputFiles())
    assert collect_sorted_rows(table.read(["latest"]), "id") == sorted(
        set(collect_sorted_rows(history_df, "id"))
    )


def test_unpartitioned_history_accepts_later_extracts(warehouse):
    extracts_df = make_df(SCHEMA, *[(day, 1, name) for day, name in zip(DAYS, "abc")])
    apply_extracts(
        warehouse, "history", extracts_df, STRATEGIES["columns"], dates=DAYS[:2]
    )
    table = warehouse.table("history")
    table.replace(table.read())
    apply_extracts(warehouse, "history", extracts_df, STRATEGIES["columns"])
    assert collect_sorted_rows(table.read(), "name", "valid_to") == [
        ("a", "2025-01-02"),
        ("b", "2025-01-05"),
        ("c", None),
    ]

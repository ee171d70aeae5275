from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import loads
from tallyhouse.sources.specs import SchemaMismatch
from tests.making import make_df, collect_sorted_rows

SCHEMA = "id int, day date, value string"


@pytest.fixture(params=["whole", "partitioned"])
def table(request, warehouse):
    return warehouse.table(
        "t",
        partition_by=(
            loads.date_partitions("day") if request.param == "partitioned" else None
        ),
    )


def test_merge_is_idempotent_and_updates_only_selected_columns_including_nulls(table):
    schema = f"{SCHEMA}, owner string"
    loads.merge(
        table,
        make_df(schema, (1, "2025-01-01", "old", None), (2, "2025-02-01", "kept", "x")),
        ["id"],
    )
    batch = make_df(
        schema, (1, "2025-01-01", None, "late"), (3, "2025-03-01", "new", "y")
    )
    for _ in range(2):
        loads.merge(table, batch, ["id"], update=["value"])
        assert collect_sorted_rows(table.read(), "id", "value", "owner") == [
            (1, None, None),
            (2, "kept", "x"),
            (3, "new", "y"),
        ]


def test_merge_supports_schema_evolution(table):
    loads.merge(
        table, make_df(SCHEMA, (1, "2025-01-01", "a"), (2, "2025-02-01", "b")), ["id"]
    )
    loads.merge(
        table,
        make_df(f"{SCHEMA}, extra int", (1, "2025-01-01", "c", 7)),
        ["id"],
        [],
        loads.WIDEN,
    )
    assert collect_sorted_rows(table.read(), "id", "value", "extra") == [
        (1, "a", 7),
        (2, "b", None),
    ]


def test_delete_insert_replaces_all_rows_with_matching_key(table):
    loads.append(
        table,
        make_df(
            SCHEMA,
            (1, "2025-01-01", "a"),
            (1, "2025-01-01", "b"),
            (2, "2025-01-01", "c"),
        ),
    )
    loads.delete_insert(table, make_df(SCHEMA, (1, "2025-01-01", "d")), ["id"])
    assert collect_sorted_rows(table.read(), "id", "value") == [(1, "d"), (2, "c")]


def test_insert_missing_preserves_existing_rows_and_files(table):
    loads.insert_missing(table, make_df(SCHEMA, (1, "2025-01-01", "a")), ["id"])
    existing_files = set(table.read().inputFiles())
    loads.insert_missing(
        table,
        make_df(SCHEMA, (1, "2025-01-01", "changed"), (2, "2025-01-02", "b")),
        ["id"],
    )
    assert collect_sorted_rows(table.read(), "id", "value") == [(1, "a"), (2, "b")]
    assert existing_files < set(table.read().inputFiles())


def test_reload_window_skips_older_partitions(warehouse):
    since = date(2025, 6, 23)
    table = warehouse.table(
        "t", partition_by=loads.date_partitions("day", daily_from=since)
    )
    table.replace(
        make_df(
            SCHEMA,
            (1, "2025-06-22", "old"),
            (2, "2025-06-23", "old"),
            (3, "2025-06-24", "old"),
        )
    )
    older_files = set(table.read(["2025-06-22"]).inputFiles())
    loads.reload_window(
        table,
        make_df(SCHEMA, (1, "2025-06-25", "new"), (2, "2025-06-23", "new")),
        ["id"],
        "day",
        since,
    )
    assert collect_sorted_rows(table.read(), "id", "value") == [
        (1, "new"),
        (1, "old"),
        (2, "new"),
        (3, "old"),
    ]
    assert older_files and older_files < set(table.read().inputFiles())


def test_reload_window_can_start_inside_monthly_partition(warehouse):
    warehouse.table("t", partition_by=loads.date_partitions("day")).replace(
        make_df(SCHEMA, (1, "2025-05-01", "old"), (1, "2025-05-20", "old"))
    )
    since = date(2025, 5, 15)
    table = warehouse.table(
        "t", partition_by=loads.date_partitions("day", daily_from=since)
    )
    loads.reload_window(
        table, make_df(SCHEMA, (1, "2025-05-20", "new")), ["id"], "day", since
    )
    assert collect_sorted_rows(table.read(), "day", "value") == [
        ("2025-05-01", "old"),
        ("2025-05-20", "new"),
    ]


def test_high_water_mark_is_max_non_null_date(table):
    assert loads.get_high_water_mark(table, "day") is None
    loads.append(table, make_df(SCHEMA))
    assert loads.get_high_water_mark(table, "day") is None
    loads.append(
        table,
        make_df(SCHEMA, (1, "2024-12-31", "a"), (2, "2025-01-02", "b"), (3, None, "c")),
    )
    assert loads.get_high_water_mark(table, "day") == date(2025, 1, 2)


def test_schema_drift_is_reported_and_handled_per_policy(table):
    loads.append(table, make_df(SCHEMA, (1, "2025-01-01", "a")))
    drifted_batch = make_df("day date, id int, extra int", ("2025-01-01", 2, 7))
    with pytest.raises(SchemaMismatch):
        loads.append(table, drifted_batch, "fail")
    with pytest.raises(SchemaMismatch):
        loads.append(
            table, table.read().withColumn("id", F.lit("text")), "append_new_columns"
        )
    assert table.last_version() == 1

    loads.append(table, drifted_batch, "append_new_columns")
    assert collect_sorted_rows(table.read(), "id", "value", "extra") == [
        (1, "a", None),
        (2, None, 7),
    ]
    assert collect_sorted_rows(
        loads.get_drift_report_table(table).read(), "column_name", "change", "accepted"
    ) == [
        ("extra", "ADDED", False),
        ("extra", "ADDED", True),
        ("id", "RETYPED", False),
        ("value", "REMOVED", False),
        ("value", "REMOVED", True),
    ]


def test_unknown_schema_change_policy_is_rejected(warehouse):
    with pytest.raises(ValueError, match="policy"):
        loads.append(warehouse.table("t"), make_df(SCHEMA), "ignore")


def test_merge_recovers_from_lost_cache_and_shuffle_output(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("t", partition_by=F.col("part"))
    table.append(make_df("part bigint, count bigint", (0, 0), (7, 1)))
    original_partitions_of = table.partitions_of

    def get_partitions_and_simulate_executor_loss(batch):
        partitions = original_partitions_of(batch)
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return partitions

    monkeypatch.setattr(
        table, "partitions_of", get_partitions_and_simulate_executor_loss
    )
    loads.merge(
        table,
        spark.range(10).groupBy(F.floor(F.col("id") / 5).alias("part")).count(),
        ["part"],
    )
    assert collect_sorted_rows(table.read()) == [(0, 5), (1, 5), (7, 1)]

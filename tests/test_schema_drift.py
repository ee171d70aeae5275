from tallyhouse.operators.schema_drift import diff_column_snapshots, column_snapshot
from tallyhouse.plans.quality.jobs import column_schema_drift
from tallyhouse.plans.quality.stored import COLUMN_SNAPSHOTS
from tallyhouse.sources.literals import literal_rows
from tests.making import collect_sorted_rows


def test_column_snapshot_traverses_nested_arrays_and_maps_and_counts_non_null_values(
    spark,
):
    schema = """`a.b` decimal(9,2), a struct<b: int, `c.d`: struct<e: date>>,
        grid array<array<struct<tags: map<string, struct<n: bigint>>>>>"""
    populated_row = (
        None,
        (1, (None,)),
        [
            [({"x": (1,), "y": (None,), "z": None},), None, (None,)],
            None,
            [({"x": (1,)},)],
        ],
    )
    df = spark.createDataFrame(
        [populated_row, (None, (None, None), []), (None, None, None)], schema
    )
    assert collect_sorted_rows(
        column_snapshot({"t": df}),
        "column_path",
        "data_type",
        "position",
        "filled_values",
    ) == [
        ("`a.b`", "decimal(9,2)", 1, 0),
        ("a", "struct", 2, 2),
        ("a.`c.d`", "struct", 2, 1),
        ("a.`c.d`.e", "date", 1, 0),
        ("a.b", "int", 1, 1),
        ("grid", "array", 3, 2),
        ("grid.tags", "map", 1, 2),
        ("grid.tags.key", "string", 1, 4),
        ("grid.tags.value", "struct", 2, 3),
        ("grid.tags.value.n", "bigint", 1, 2),
    ]


def test_column_is_flagged_moved_only_when_order_among_shared_siblings_changes(spark):
    old_schema = "gone struct<x: int>, id int, items array<struct<a: int, b: int, c: int, d: int>>, flat int"
    new_schema = "id int NOT NULL, fresh int, items array<struct<b: int, a: bigint, e: int, c: int>>, flat struct<x: int>"
    changes_df = diff_column_snapshots(
        *[
            column_snapshot({"t": literal_rows(spark, [], schema)})
            for schema in (old_schema, new_schema)
        ]
    )
    assert collect_sorted_rows(
        changes_df,
        "column_path",
        "old_position",
        "new_position",
        "change_type",
        "filled_values",
    ) == [
        ("flat", 4, 4, "RETYPED", 0),
        ("flat.x", None, 1, "ADDED", 0),
        ("fresh", None, 2, "ADDED", 0),
        ("gone", 1, None, "DROPPED", None),
        ("gone.x", 1, None, "DROPPED", None),
        ("id", 2, 1, "UNCHANGED", 0),
        ("items", 3, 3, "UNCHANGED", 0),
        ("items.a", 1, 2, "RETYPED", 0),
        ("items.b", 2, 1, "MOVED", 0),
        ("items.c", 3, 4, "UNCHANGED", 0),
        ("items.d", 4, None, "DROPPED", None),
        ("items.e", None, 3, "ADDED", 0),
    ]


def test_each_table_is_compared_with_its_latest_stored_snapshot(
    spark, tmp_path, warehouse
):
    def detect_drift(day: str, **tables: str) -> list[tuple]:
        for table_name, select_list in tables.items():
            spark.sql(f"SELECT {select_list}").write.parquet(
                str(tmp_path / day / f"{table_name}.parquet")
            )
        changes_df = column_schema_drift(
            spark, str(tmp_path / day), warehouse.folder, tables=list(tables)
        )
        return collect_sorted_rows(changes_df, "table_name", "old_type", "change_type")

    assert detect_drift("monday", payments="1 AS x", other="1 AS y") == [
        ("other", None, "ADDED"),
        ("payments", None, "ADDED"),
    ]
    assert detect_drift("tuesday", payments="1L AS x") == [
        ("payments", "int", "RETYPED")
    ]
    unchanged = [("other", "int", "UNCHANGED"), ("payments", "bigint", "UNCHANGED")]
    assert detect_drift("wednesday", payments="1L AS x", other="1 AS y") == unchanged
    snapshots = collect_sorted_rows(
        warehouse.read(COLUMN_SNAPSHOTS).where("table_name = 'payments'"),
        "snapshot_id",
        "signature",
    )
    assert [snapshot_id for snapshot_id, _ in snapshots] == [1, 2, 3] and snapshots[0][
        1
    ] != snapshots[1][1] == snapshots[2][1]

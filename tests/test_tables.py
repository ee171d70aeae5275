from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import files
from tallyhouse.sources.specs import SchemaMismatch, TableSpec
from tallyhouse.sources.tables import Table
from tests.making import make_df, collect_sorted_rows

SCHEMA = "id int, part string"


def test_read_snapshot_is_isolated_from_self_overwrite(warehouse):
    table = warehouse.table("t")
    table.replace(make_df(SCHEMA, (1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 1))
    assert collect_sorted_rows(table.read()) == [(2, "a")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a")]


def test_failed_write_is_not_committed(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(100).select(
                F.expr("if(id = 99, raise_error('broken row'), id)").alias("id")
            )
        )
    assert table.last_version() == 1 and collect_sorted_rows(table.read()) == [(0,)]


def test_partition_overwrite_preserves_other_partition_files(warehouse):
    table = warehouse.table("t", partition_by=F.col("part"))
    table.replace(make_df(SCHEMA, (1, "a"), (2, "b")))
    partition_b_files = set(table.read(["b"]).inputFiles())
    table.replace(make_df(SCHEMA, (3, "a")), ["a"])
    assert collect_sorted_rows(table.read()) == [(2, "b"), (3, "a")]
    assert partition_b_files < set(table.read().inputFiles())


def test_last_version_handles_any_version_count(spark, tmp_path):
    (tmp_path / "versions").mkdir()
    for version in range(20):
        assert Table(spark, str(tmp_path)).last_version() == version
        (tmp_path / "versions" / f"{version + 1}.json").touch()


def test_append_to_partitioned_table_requires_partitioning(warehouse):
    warehouse.table("t", partition_by=F.col("part")).append(make_df(SCHEMA, (1, "a")))
    with pytest.raises(ValueError, match="partitioning"):
        warehouse.table("t").append(make_df(SCHEMA, (2, "a")))


def test_special_partition_values_round_trip(warehouse):
    rows = list(enumerate([None, "", "a/b", "a*b", "ø", "x=1", "..", "A", "a"]))
    table = warehouse.table("t", partition_by=F.col("part"))
    table.replace(make_df(SCHEMA, *rows))
    assert (
        collect_sorted_rows(table.read(table.partitions_of(make_df(SCHEMA, *rows))))
        == rows
    )


def test_empty_partitioned_table_preserves_schema(warehouse):
    table = warehouse.table("t", partition_by=F.col("part"))
    table.replace(make_df(SCHEMA))
    assert (
        table.read().dtypes == [("id", "int"), ("part", "string")]
        and table.read().isEmpty()
    )


@pytest.mark.parametrize(
    "columns, row, complaint",
    [
        ("id bigint, part string", (1, "a"), "retyped"),
        ("id int", (1,), "removed"),
        (SCHEMA, (None, "a"), "nulls"),
    ],
)
def test_write_violating_table_spec_is_rejected(
    spark, tmp_path, columns, row, complaint
):
    table = Table(spark, str(tmp_path), TableSpec(SCHEMA, required=("id",)))
    with pytest.raises(SchemaMismatch, match=complaint):
        table.replace(make_df(columns, row))
    assert not table.exists()


def test_version_file_is_never_overwritten(spark, tmp_path):
    files.create_text_file(spark, str(tmp_path), "1.json", "first")
    with pytest.raises(FileExistsError):
        files.create_text_file(spark, str(tmp_path), "1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first"


def test_publish_adds_audit_columns(warehouse):
    warehouse.publish("t", make_df(SCHEMA, (1, "a")))
    audit_values = (
        "first",
        warehouse.run.batch_id("t"),
        str(warehouse.run.started_at),
        "t",
        "dev",
    )
    assert collect_sorted_rows(warehouse.table("t").read()) == [(1, "a", *audit_values)]


def test_temp_dir_is_created_under_checkpoint_dir(spark, tmp_path):
    session = Mock(
        wraps=spark,
        conf={"spark.checkpoint.dir": str(tmp_path)},
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    assert Path(files.create_temp_dir(session, "step")).parent == tmp_path


def test_temp_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.create_temp_dir(cluster_session, "step")

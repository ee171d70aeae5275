from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.audit import AuditLog
from tallyhouse.operators.builds import (
    BuildFailed,
    build,
    build_missing,
    full_refresh_model,
    restart,
)
from tallyhouse.sources.warehouse import Run
from tests.making import make_df, collect_sorted_rows

MODEL_NAMES = ("staged", "mart", "summary", "aside")


def models(broken: bool = False):
    doubled = F.raise_error(F.lit("bad day")).cast("int") if broken else F.col("n") * 2
    return [
        full_refresh_model("staged", lambda: make_df("n int", (1,), (2,))),
        full_refresh_model(
            "mart", lambda staged: staged.select(doubled.alias("n")), "staged"
        ),
        full_refresh_model(
            "summary", lambda mart: mart.agg(F.sum("n").alias("n")), "mart"
        ),
        full_refresh_model("aside", lambda staged: staged, "staged"),
    ]


def get_table_versions(warehouse) -> list[int]:
    return [warehouse.table(name).last_version() for name in MODEL_NAMES]


def with_later_run(warehouse, hours: int):
    return warehouse.for_run(
        Run(
            f"after {hours}",
            started_at=warehouse.run.started_at + timedelta(hours=hours),
        )
    )


@pytest.fixture
def failed(warehouse):
    with pytest.raises(BuildFailed, match="mart"):
        build(warehouse, "p", models(broken=True))
    return warehouse


def test_failure_is_logged_and_skips_only_downstream_models(failed):
    audit_log = AuditLog(failed, "p")
    assert collect_sorted_rows(
        audit_log.history(), "model_name", "status", "run_status", "row_count"
    ) == [
        ("aside", "SUCCESS", "FAILED", 2),
        ("mart", "FAIL", "FAILED", None),
        ("staged", "SUCCESS", "FAILED", 2),
        ("summary", "SKIPPED", "FAILED", None),
    ]
    assert (
        "bad day" in audit_log.models().where("status = 'FAIL'").first().error_message
    )
    assert AuditLog(failed, "another project").runs().isEmpty()


def test_restart_builds_only_failed_branch_and_next_restart_builds_all_models(failed):
    restart(with_later_run(failed, 1), "p", models())
    assert get_table_versions(failed) == [1, 1, 1, 1] and collect_sorted_rows(
        failed.read("summary")
    ) == [(6,)]
    restart(with_later_run(failed, 2), "p", models())
    assert get_table_versions(failed) == [2, 2, 2, 2]


def test_restart_after_24_hours_builds_all_models(failed):
    restart(with_later_run(failed, 24), "p", models())
    assert get_table_versions(failed) == [2, 1, 1, 2]


def test_restart_without_audit_log_builds_all_models_and_rerun_is_logged_once(
    warehouse,
):
    restart(warehouse, "p", models())
    build(warehouse, "p", models()[:1])
    assert collect_sorted_rows(
        AuditLog(warehouse, "p").history(), "model_name"
    ) == sorted(zip(MODEL_NAMES))


def test_builds_only_missing_tables_and_their_dependencies(warehouse):
    for _ in range(2):
        build_missing(warehouse, "p", models(), ["mart"])
    assert get_table_versions(warehouse) == [1, 1, 0, 0]


def test_models_must_be_in_topological_order(warehouse):
    with pytest.raises(ValueError, match="listed before"):
        build(warehouse, "p", models()[::-1])

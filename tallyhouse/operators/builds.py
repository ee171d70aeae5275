"""Build tables in dependency order and record each result in the audit log."""

from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_now
from tallyhouse.functions.numbers import MONEY, total
from tallyhouse.operators.audit import FAIL, FAILED, SKIPPED, SUCCESS, AuditLog
from tallyhouse.operators.frames import union_with_placeholders
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.warehouse import Warehouse

MAX_CONCURRENT_MODELS = 8
RESTART_WINDOW = timedelta(hours=24)


class BuildFailed(RuntimeError):
    """Raised when one or more models fail. Models that don't depend on them are still built."""


@dataclass(frozen=True)
class Model:
    """A warehouse table, its write function and its upstream dependencies."""

    name: str
    write: Callable[[Warehouse], object]
    needs: tuple[str, ...] = ()


def full_refresh_model(
    name: str,
    transform: Callable[..., DataFrame],
    *input_tables: str,
    spec: TableSpec | None = None,
    after: Sequence[str] = (),
) -> Model:
    """Create a model that overwrites its table with the result of applying ``transform`` to ``input_tables``."""

    def write(warehouse: Warehouse) -> None:
        warehouse.publish(name, transform(*map(warehouse.read, input_tables)), spec)

    return Model(name, write, (*input_tables, *after))


def build(warehouse: Warehouse, project: str, models: Sequence[Model]) -> None:
    """Build ``models``, which must be in dependency order. Independent models run concurrently.

    A failed model leaves its table unchanged, and its downstream models are skipped.
    """
    _validate_dependency_order(models)
    audit_log = AuditLog(warehouse, project)
    futures: dict[str, Future] = {}
    errors: dict[str, Exception] = {}

    def build_model(model: Model) -> str:
        upstream_succeeded = all(
            futures[name].result() == SUCCESS for name in model.needs if name in futures
        )
        started_at = utc_now()
        if not upstream_succeeded:
            audit_log.model_ended(model.name, SKIPPED, started_at)
            return SKIPPED
        try:
            model.write(warehouse)
            row_count = warehouse.table(model.name).read().count()
        except Exception as error:
            errors[model.name] = error
            audit_log.model_ended(model.name, FAIL, started_at, error=str(error))
            return FAIL
        audit_log.model_ended(model.name, SUCCESS, started_at, row_count)
        return SUCCESS

    audit_log.run_started()
    with ThreadPoolExecutor(MAX_CONCURRENT_MODELS) as pool:
        for model in models:
            futures[model.name] = pool.submit(
                inheritable_thread_target(warehouse.spark)(build_model), model
            )
    audit_log.run_ended(future.result() for future in futures.values())
    if errors:
        raise BuildFailed(f"{project} could not build {', '.join(errors)}") from next(
            iter(errors.values())
        )


def restart(warehouse: Warehouse, project: str, models: Sequence[Model]) -> None:
    """Rebuild the models that failed in the project's last run, along with their downstream models.

    Runs a full build if the last run didn't fail, or if it is outside ``RESTART_WINDOW`` and its tables are stale.
    """
    audit_log = AuditLog(warehouse, project)
    last_run = (
        audit_log.runs().orderBy(F.desc("run_started_at"), F.desc("logged_at")).first()
    )
    if (
        last_run
        and last_run.run_status == FAILED
        and warehouse.run.started_at - last_run.run_started_at < RESTART_WINDOW
    ):
        failures_df = audit_log.models().where(
            (F.col("run_id") == last_run.run_id) & (F.col("status") == FAIL)
        )
        models = select_with_downstream(
            models, [entry.model_name for entry in failures_df.collect()]
        )
    build(warehouse, project, models)


def build_missing(
    warehouse: Warehouse, project: str, models: Sequence[Model], names: Collection[str]
) -> None:
    """Build the named models and their upstream dependencies, skipping tables that already exist."""
    required = set(names)
    for model in reversed(models):
        if model.name in required:
            required.update(model.needs)
    if missing := [
        model
        for model in models
        if model.name in required and not warehouse.table(model.name).exists()
    ]:
        build(warehouse, project, missing)


def select_with_downstream(
    models: Sequence[Model], names: Collection[str]
) -> list[Model]:
    """Return the named models and their direct and transitive dependents."""
    selected = set(names)
    for model in models:
        if selected.intersection(model.needs):
            selected.add(model.name)
    return [model for model in models if model.name in selected]


def compute_control_totals(
    warehouse: Warehouse, amount_cols: Mapping[str, str | None]
) -> DataFrame:
    """Return each table's row count and the sum of its amount column, if it has one."""
    tables = {
        name: warehouse.read(name).select(
            (F.col(column) if column else F.lit(None)).cast(MONEY).alias("amount")
        )
        for name, column in amount_cols.items()
    }
    return (
        union_with_placeholders("model_name", tables)
        .groupBy("model_name")
        .agg(
            F.sum("row_count").alias("row_count"), total("amount").alias("amount_total")
        )
    )


def _validate_dependency_order(models: Sequence[Model]) -> None:
    pending = {model.name for model in models}
    for model in models:
        if unmet_deps := pending.intersection(model.needs):
            raise ValueError(
                f"{model.name} is listed before {', '.join(sorted(unmet_deps))}, which it needs"
            )
        pending.discard(model.name)

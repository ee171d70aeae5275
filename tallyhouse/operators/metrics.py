"""Semantic views: dimensions and metrics that are declared once and requested by name or synonym."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import combine_summaries
from tallyhouse.operators.ranking import exact_percentiles
from tallyhouse.sources.files import materialize


@dataclass(frozen=True)
class Dimension:
    name: str
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Metric:
    """An ``aggregate`` function of a ``fact``, which is a column or an SQL expression over one row."""

    name: str
    aggregate: Callable[[str], Column]
    fact: str
    synonyms: tuple[str, ...] = ()


Declared = TypeVar("Declared", Dimension, Metric)


@dataclass(frozen=True)
class SemanticView:
    dimensions: tuple[Dimension, ...]
    metrics: tuple[Metric, ...]

    def query(
        self,
        rows: DataFrame,
        metrics: Sequence[str],
        by: Sequence[str] = (),
        filters: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """The metrics per combination of dimensions, or in one overall row. Columns have their declared names.

        ``filters`` maps a dimension to a value, a list of values, or a function from its column to a condition.
        """
        keys = [
            dimension.name for dimension in _resolve(self.dimensions, by, "dimension")
        ]
        chosen = _resolve(self.metrics, metrics, "metric")
        if not chosen:
            raise ValueError("a request needs at least one metric")
        for name, wanted in (filters or {}).items():
            (dimension,) = _resolve(self.dimensions, [name], "dimension")
            rows = rows.where(_build_filter_condition(F.col(dimension.name), wanted))

        inputs = {
            fact: f"_fact_{n}"
            for n, fact in enumerate(dict.fromkeys(metric.fact for metric in chosen))
        }
        facts = rows.select(
            *keys, *[F.expr(fact).alias(name) for fact, name in inputs.items()]
        )
        if any(metric.aggregate is F.median for metric in chosen):
            answer = _aggregate_in_passes(
                materialize(facts, "facts"), keys, chosen, inputs
            )
        else:
            answer = _aggregate(facts, keys, chosen, inputs)
        return answer.select(*keys, *[metric.name for metric in chosen])


def _aggregate(
    facts: DataFrame, keys: list[str], metrics: list[Metric], inputs: dict[str, str]
) -> DataFrame:
    return facts.groupBy(*keys).agg(
        *[
            metric.aggregate(inputs[metric.fact]).alias(metric.name)
            for metric in metrics
        ]
    )


def _aggregate_in_passes(
    facts: DataFrame, keys: list[str], metrics: list[Metric], inputs: dict[str, str]
) -> DataFrame:
    """Each median takes a pass of its own, so that no group's values have to fit in memory.

    So do the distinct counts, which would otherwise carry every other metric along with each distinct value.
    """
    medians = [metric for metric in metrics if metric.aggregate is F.median]
    counts = [metric for metric in metrics if metric.aggregate is F.count_distinct]
    # Counting rows keeps the groups that have no value to take a median of.
    others = [
        Metric("_rows", F.count, medians[0].fact),
        *[m for m in metrics if m not in medians + counts],
    ]
    return combine_summaries(
        *[
            exact_percentiles(facts, keys, inputs[metric.fact], {metric.name: 0.5})
            for metric in medians
        ],
        *[_aggregate(facts, keys, part, inputs) for part in (counts, others) if part],
        by=keys,
    )


def _resolve(
    declared: Sequence[Declared], requested: Sequence[str], kind: str
) -> list[Declared]:
    known = {
        name.casefold(): item
        for item in declared
        for name in (item.name, *item.synonyms)
    }
    if unknown := [name for name in requested if name.casefold() not in known]:
        raise ValueError(
            f"unknown {kind} {', '.join(unknown)}; choose from {', '.join(d.name for d in declared)}"
        )
    return list(dict.fromkeys(known[name.casefold()] for name in requested))


def _build_filter_condition(column: Column, wanted: Any) -> Column:
    if callable(wanted):
        return wanted(column)
    return (
        column.isin(*wanted)
        if isinstance(wanted, (list, tuple, set))
        else column.eqNullSafe(wanted)
    )

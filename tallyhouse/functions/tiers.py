"""Threshold-based classification. A ``scale`` maps labels to thresholds, evaluated in order. Nulls never match."""

import operator
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
URGENT_SEVERITIES = ("CRITICAL", "HIGH")


def first_match(conditions: Mapping[Any, Column], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the first label whose condition is true."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def _label_by_threshold(
    value: ColumnOrName, compare: Callable, scale: Mapping, otherwise: Any
) -> Column:
    value = as_column(value)
    return first_match(
        {label: compare(value, threshold) for label, threshold in scale.items()},
        otherwise,
    )


def up_to(value: ColumnOrName, scale: Mapping, otherwise: Any = None) -> Column:
    """Return the first label where ``value <= threshold``."""
    return _label_by_threshold(value, operator.le, scale, otherwise)


def below(value: ColumnOrName, scale: Mapping, otherwise: Any = None) -> Column:
    """Return the first label where ``value < threshold``."""
    return _label_by_threshold(value, operator.lt, scale, otherwise)


def above(value: ColumnOrName, scale: Mapping, otherwise: Any = None) -> Column:
    """Return the first label where ``value > threshold``."""
    return _label_by_threshold(value, operator.gt, scale, otherwise)


def at_least(value: ColumnOrName, scale: Mapping, otherwise: Any = None) -> Column:
    """Return the first label where ``value >= threshold``."""
    return _label_by_threshold(value, operator.ge, scale, otherwise)


def get_urgent_thresholds(scale: Mapping) -> dict:
    """Return the CRITICAL and HIGH thresholds from ``scale``."""
    return {severity: scale[severity] for severity in URGENT_SEVERITIES}


def priority(severity: ColumnOrName) -> Column:
    """Map a severity to its priority, from 1 (CRITICAL) to 4 (LOW)."""
    return F.array_position(F.lit(list(SEVERITIES)), as_column(severity)).cast("int")


def max_severity(severity: ColumnOrName) -> Column:
    """Aggregate: return the highest severity in a group. A plain ``max`` would compare the labels alphabetically."""
    return F.get(F.lit(list(SEVERITIES)), F.min(priority(severity)) - 1)

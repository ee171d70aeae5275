"""Count the rows or groups that violate data quality rules written as SQL expressions.

All row-level rules on a table share one scan, as do all rules with the same grouping. Spark's analyzer validates each
rule first, so syntax errors, unknown columns and non-boolean conditions are caught before the scan. Rules that fail
only at runtime, such as on division by zero, are isolated by bisecting the rule set.

Cross-table rules are ordinary rules evaluated on rows enriched by ``join_related``.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_as_json
from tallyhouse.functions.numbers import or_zero
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup

SPARK_ERRORS = (PySparkException, Py4JJavaError)


class Rule(NamedTuple):
    """A ``condition`` that must not be false for any row matching the optional ``row_filter``.

    If ``group_by`` (comma-separated expressions) is set, matching rows are grouped and the condition applies to each
    group's aggregates. Null is a valid grouping key, and a constant puts all rows in a single group.
    """

    condition: str | None
    row_filter: str | None = None
    group_by: str | None = None

    @property
    def grouping(self) -> tuple[str | None, str] | None:
        """The ``(row_filter, group_by)`` pair that defines the groups, or None for a row-level rule."""
        return (
            (self.row_filter, self.group_by) if (self.group_by or "").strip() else None
        )

    def applies(self) -> Column:
        return _parse_filter(self.row_filter)

    def is_broken(self) -> Column:
        """Flag violations. The condition runs only where the filter is true, so it can be guarded against errors.

        For example, a filter can exclude rows on which a division or cast would fail.
        """
        return (
            ~F.expr(self.condition)
            if self.grouping
            else F.when(self.applies(), ~F.expr(self.condition))
        )

    def groups(self, df: DataFrame) -> GroupedData:
        return df.where(self.applies()).groupBy(
            F.expr(f"struct({self.group_by})").alias("group")
        )


class Relation(NamedTuple):
    """The join keys and aggregates used to look up related rows in another table.

    ``keys`` pairs left-side and right-side join expressions, and ``row_filter`` filters the right side.
    ``figures`` pairs output names with aggregate expressions over the matching rows.
    """

    keys: tuple[tuple[str, str], ...]
    figures: tuple[tuple[str, str], ...] = ()
    row_filter: str | None = None


class Tally(NamedTuple):
    """A rule's tested and failed counts, or the error that prevented its evaluation."""

    tested_rows: int | None
    failures: int | None
    error_message: str | None = None

    @classmethod
    def of_error(cls, error: Exception) -> "Tally":
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        return cls(None, None, message.strip().partition("\n")[0])


def join_related(df: DataFrame, other_df: DataFrame, relation: Relation) -> DataFrame:
    """Add a ``related`` struct with each row's number of ``matches`` in ``other_df`` and the relation's aggregates.

    Null keys never match, and unmatched rows get null aggregates. ``other_df`` is aggregated by key before the join,
    which avoids fan-out and keeps a skewed key in either table from overloading a task.
    """
    if not relation.keys or not all(
        text for pair in (*relation.keys, *relation.figures) for text in pair
    ):
        raise ValueError(
            "a relation needs at least one key, and an expression for each key and figure"
        )
    key_cols = [f"_key_{i}" for i in range(len(relation.keys))]
    left_keys, right_keys = (
        [F.expr(sql).alias(name) for name, sql in zip(key_cols, side)]
        for side in zip(*relation.keys)
    )
    aggregates = F.struct(
        F.count("*").alias("matches"),
        *[F.expr(sql).alias(name) for name, sql in relation.figures],
    )
    summary_df = (
        other_df.where(_parse_filter(relation.row_filter))
        .groupBy(*right_keys)
        .agg(aggregates.alias("_found"))
    )
    matched = F.col("_found")
    related = F.struct(
        or_zero(matched.matches).alias("matches"),
        *[matched[n].alias(n) for n, _ in relation.figures],
    )
    return (
        lookup(df.select("*", *left_keys), summary_df, key_cols)
        .withColumn("related", related)
        .drop("_found", *key_cols)
    )


def evaluate_rules(
    df: DataFrame, rules: Mapping[Hashable, Rule]
) -> dict[Hashable, Tally]:
    """Return a ``Tally`` per rule, counting groups for group-level rules. An error in one rule doesn't affect others."""
    valid_rules, results = {}, {}
    for name, rule in rules.items():
        try:
            _analyze_rule(df, rule)
            valid_rules[name] = rule
        except (*SPARK_ERRORS, ValueError) as error:
            results[name] = Tally.of_error(error)
    for rule_group in _group_rules(valid_rules):
        results |= _evaluate_rule_group(df, rule_group)
    return results


def find_violations(df: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    """Return one row per violation, with the ``rule_id`` and the ``failing_row`` (the row or group key as JSON)."""

    def select_violations(rule_group: dict[int, Rule]) -> DataFrame:
        violated_ids = F.array_compact(
            F.array(
                *[
                    F.when(rule.is_broken(), rule_id)
                    for rule_id, rule in rule_group.items()
                ]
            )
        )
        if (first_rule := next(iter(rule_group.values()))).grouping:
            tested_df = first_rule.groups(df).agg(violated_ids.alias("ids"))
            violated_ids = F.col("ids")
            row_json = F.to_json("group", {"ignoreNullFields": "false"})
        else:
            tested_df, row_json = df, row_as_json()
        return tested_df.where(F.size(violated_ids) > 0).select(
            F.explode(violated_ids).alias("rule_id"), row_json.alias("failing_row")
        )

    return union_all(map(select_violations, _group_rules(rules)))


def _parse_filter(sql: str | None) -> Column:
    return F.expr((sql or "").strip() or "true")


def _group_rules(rules: Mapping[Hashable, Rule]) -> Iterable[dict[Hashable, Rule]]:
    by_grouping = defaultdict(dict)
    for name, rule in rules.items():
        by_grouping[rule.grouping][name] = rule
    return by_grouping.values()


def _analyze_rule(df: DataFrame, rule: Rule) -> None:
    if not (rule.condition or "").strip():
        raise ValueError("the rule has no condition")
    # Spark requires filter expressions to be boolean and free of aggregate or window functions.
    if rule.grouping:
        rule.groups(df).agg(F.expr(rule.condition).alias("holds")).where("holds")
    else:
        df.where(rule.applies()).where(rule.condition)


def _evaluate_rule_group(
    df: DataFrame, rules: dict[Hashable, Rule]
) -> dict[Hashable, Tally]:
    try:
        counts = _count_tested_and_failed(df, list(rules.values()))
    except SPARK_ERRORS as error:
        if len(rules) == 1:
            return dict.fromkeys(rules, Tally.of_error(error))
        rule_items = list(rules.items())
        mid = len(rules) // 2
        return _evaluate_rule_group(df, dict(rule_items[:mid])) | _evaluate_rule_group(
            df, dict(rule_items[mid:])
        )
    return {name: Tally(*pair) for name, pair in zip(rules, counts)}


def _count_tested_and_failed(df: DataFrame, rules: Sequence[Rule]) -> list[list[int]]:
    """Return ``[tested, failed]`` counts for each rule. All rules must have the same grouping."""
    if rules[0].grouping:
        df = (
            rules[0]
            .groups(df)
            .agg(F.array(*[rule.is_broken() for rule in rules]).alias("broken"))
        )
        count_exprs = [
            F.array(F.count("*"), F.count_if(F.col("broken")[i]))
            for i in range(len(rules))
        ]
    else:
        count_exprs = [
            F.array(F.count_if(rule.applies()), F.count_if(rule.is_broken()))
            for rule in rules
        ]
    return df.agg(F.array(*count_exprs).alias("counts")).first().counts

"""Validation rules stored in a table, so checks can be added without code changes.

A rule's filter, condition, grouping and relation are Spark SQL executed with the job's privileges. Anyone with write
access to the rule table can therefore read any data the job can.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import or_zero
from tallyhouse.functions.tiers import first_match
from tallyhouse.operators import loads
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.row_rules import (
    SPARK_ERRORS,
    Relation,
    Rule,
    Tally,
    find_violations,
    evaluate_rules,
    join_related,
)
from tallyhouse.plans.quality.validation import ValidationFailed
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.literals import literal_rows
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.warehouse import AUDIT_COLUMNS, Warehouse

RULES = "validation_rules"
RESULTS = "validation_rule_results"
EVIDENCE = "validation_rule_evidence"
# A rule is disabled only when is_active is false. The other two flags apply only when true.
RULE_SPEC = TableSpec(
    """rule_id int, table_name string, row_filter string, condition string, is_active boolean,
    keeps_evidence boolean, stop_on_error boolean, group_by string,
    related struct<table_name: string, keys: map<string, string>, figures: map<string, string>, row_filter: string>""",
    required=("rule_id",),
)
_RULE_COUNTS_SCHEMA = "rule_id int, table_name string, tested_rows bigint, failures bigint, error_message string"


class _Subject(NamedTuple):
    """The table a rule validates, optionally joined to a related table. Rules with the same subject share one scan."""

    table_name: str | None
    related_name: str | None = None
    relation: Relation | None = None

    @classmethod
    def of(cls, rule: Row) -> "_Subject":
        if (related := rule.related) is None:
            return cls(rule.table_name)
        join_keys, aggregates = (
            tuple(sorted((related[name] or {}).items())) for name in ("keys", "figures")
        )
        return cls(
            rule.table_name,
            related.table_name,
            Relation(join_keys, aggregates, related.row_filter),
        )

    def rows(self, feeds: Feeds) -> DataFrame:
        base_df = _read_source_table(feeds, self.table_name)
        return (
            join_related(
                base_df, _read_source_table(feeds, self.related_name), self.relation
            )
            if self.relation
            else base_df
        )


def upsert_rules(warehouse: Warehouse, rules: DataFrame) -> DataFrame:
    """Upsert rules by ``rule_id`` and return all stored rules."""
    if duplicate := rules.groupBy("rule_id").count().where(F.col("count") > 1).first():
        raise ValueError(
            f"rule {duplicate.rule_id} is given {duplicate['count']} times"
        )
    loads.merge(
        warehouse.table(RULES, RULE_SPEC), warehouse.stamp(rules, RULES), ["rule_id"]
    )
    return warehouse.read(RULES)


def run_active_rules(
    feeds: Feeds, warehouse: Warehouse, validation_date: date
) -> DataFrame:
    """Run the active rules, append their outcomes under the next validation ID, and return the stored outcomes.

    The outcome is ERROR if a rule can't be evaluated or tests no rows, FAIL if it has violations, and SUCCESS otherwise.
    Violating rows are stored as JSON for rules with ``keeps_evidence`` set. If a rule with ``stop_on_error`` set
    doesn't succeed, ``ValidationFailed`` is raised after all results are written.
    """
    active_rules = {
        rule.rule_id: rule
        for rule in warehouse.read(RULES).collect()
        if rule.is_active is not False
    }
    rule_counts = [
        (rule_id, subject.table_name, *counts)
        for subject, rules in _group_rules_by_subject(active_rules.values()).items()
        for rule_id, counts in _evaluate_subject_rules(feeds, subject, rules).items()
    ]

    results_table = warehouse.table(RESULTS, partition_by=F.col("validation_date"))
    validation_id = results_table.last_version() + 1
    outcome_conditions = {
        "ERROR": or_zero("tested_rows") == 0,
        "FAIL": F.col("failures") > 0,
    }
    outcomes = literal_rows(
        warehouse.spark, rule_counts, _RULE_COUNTS_SCHEMA
    ).withColumns(
        {
            "outcome": first_match(outcome_conditions, "SUCCESS"),
            "validation_date": F.lit(validation_date),
            "validation_id": F.lit(validation_id),
        }
    )
    loads.append(results_table, warehouse.stamp(outcomes, RESULTS))

    failed_rules = [
        active_rules[rule_id] for rule_id, _, _, failures, _ in rule_counts if failures
    ]
    if evidence_rules := [rule for rule in failed_rules if rule.keeps_evidence]:
        violations = _find_violations(feeds, evidence_rules).withColumn(
            "validation_id", F.lit(validation_id)
        )
        loads.append(warehouse.table(EVIDENCE), warehouse.stamp(violations, EVIDENCE))
    stored_outcomes = (
        results_table.read([validation_date.isoformat()])
        .where(F.col("validation_id") == validation_id)
        .drop(*AUDIT_COLUMNS)
    )
    is_blocking = F.col("rule_id").isin(
        [rule.rule_id for rule in active_rules.values() if rule.stop_on_error]
    )
    if (
        first_failure := stored_outcomes.where(
            is_blocking & (F.col("outcome") != "SUCCESS")
        )
        .orderBy("rule_id")
        .first()
    ):
        raise ValidationFailed(
            f"rule {first_failure.rule_id} ended in {first_failure.outcome} (validation {validation_id})"
        )
    return stored_outcomes


def _group_rules_by_subject(
    rule_rows: Iterable[Row],
) -> dict[_Subject, dict[int, Rule]]:
    rules_by_subject = defaultdict(dict)
    for rule in rule_rows:
        rules_by_subject[_Subject.of(rule)][rule.rule_id] = Rule(
            rule.condition, rule.row_filter, rule.group_by
        )
    return rules_by_subject


def _find_violations(feeds: Feeds, rule_rows: Iterable[Row]) -> DataFrame:
    """Return one row per rule and violating row or group. This rescans the source tables."""
    return union_all(
        find_violations(subject.rows(feeds), rules)
        for subject, rules in _group_rules_by_subject(rule_rows).items()
    )


def _evaluate_subject_rules(
    feeds: Feeds, subject: _Subject, rules: dict[int, Rule]
) -> dict[int, Tally]:
    try:
        df = subject.rows(feeds)
    except (*SPARK_ERRORS, KeyError, ValueError) as error:
        return dict.fromkeys(rules, Tally.of_error(error))
    return evaluate_rules(df, rules)


def _read_source_table(feeds: Feeds, name: str | None) -> DataFrame:
    if not re.fullmatch(r"\w+", name or ""):
        raise ValueError(f"{name!r} is not the name of a table")
    return feeds.as_delivered(name)

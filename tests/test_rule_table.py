import json
import random
from datetime import date

import pytest

from tallyhouse.operators.row_rules import (
    Relation,
    Rule,
    Tally,
    evaluate_rules,
    join_related,
)
from tallyhouse.plans.quality import jobs, rule_table
from tallyhouse.plans.quality.validation import ValidationFailed
from tests.making import (
    make_df,
    invoice,
    payment,
    collect_sorted_rows,
    make_source_feeds,
)


@pytest.fixture
def numbers():
    return make_df(
        "n int, word string", (4, "7"), (4, "7"), (0, "zero"), (-1, None), (None, "8")
    )


@pytest.fixture
def define(tmp_path, warehouse):
    def define_rules(*rules: dict):
        (tmp_path / "rules.json").write_text("\n".join(map(json.dumps, rules)))
        return jobs.define_validation_rules(warehouse, str(tmp_path / "rules.json"))

    return define_rules


def rule(
    rule_id: int, condition: str, table_name: str | None = "payments", **overrides
) -> dict:
    return {
        "rule_id": rule_id,
        "table_name": table_name,
        "condition": condition,
    } | overrides


def test_valid_rules_share_one_scan(numbers, monkeypatch):
    scans, original_agg = [], type(numbers).agg
    monkeypatch.setattr(
        type(numbers), "agg", lambda *args: scans.append(1) or original_agg(*args)
    )
    invalid_conditions = [
        "n >",
        "missing > 0",
        "n + 1",
        "sum(n) > 0",
        "row_number() OVER (ORDER BY n) > 0",
        " ",
        None,
    ]
    rules = {
        "positive": Rule("n > 0"),
        "guarded": Rule("8 / n = 2", "n <> 0"),
        "no rows": Rule("false", "n > 9"),
    }
    results = evaluate_rules(
        numbers,
        rules
        | {condition: Rule(condition) for condition in invalid_conditions}
        | {"filter": Rule("true", "word")},
    )
    assert [results.pop(name) for name in rules] == [
        Tally(5, 2),
        Tally(3, 1),
        Tally(0, 0),
    ]
    assert len(results) == 8 and all(
        result[:2] == (None, None) and result.error_message
        for result in results.values()
    )
    assert len(scans) == 1


def test_rule_runtime_error_does_not_affect_other_rules(numbers):
    conditions = ["n < 4", "1 / n > 0", "word IS NOT NULL", "int(word) > 0", "true"]
    results = evaluate_rules(
        numbers.repartition(2), dict(enumerate(map(Rule, conditions)))
    )
    assert [results[i].failures for i in range(5)] == [2, None, 1, None, 0]
    assert (
        "DIVIDE_BY_ZERO" in results[1].error_message
        and "CAST_INVALID_INPUT" in results[3].error_message
    )


def test_rules_with_same_group_by_share_one_scan(numbers, monkeypatch):
    scans, original_agg = [], type(numbers).agg
    monkeypatch.setattr(
        type(numbers), "agg", lambda *args: scans.append(1) or original_agg(*args)
    )
    rules = {
        "unique": Rule("count(*) = 1", group_by="n, word"),
        "null passes": Rule("sum(n) > 0", group_by="n, word"),
        "whole table": Rule("sum(8 / n) = -4", "n <> 0", "true"),
        "no groups": Rule("false", "n > 9", "true"),
    }
    invalid_rules = [
        Rule("word > ''", group_by="n"),
        Rule("sum(n)", group_by="n"),
        Rule("true", group_by="missing"),
    ]
    results = evaluate_rules(numbers, rules | dict(enumerate(invalid_rules)))
    assert [results.pop(name) for name in rules] == [
        Tally(4, 1),
        Tally(4, 2),
        Tally(1, 0),
        Tally(0, 0),
    ]
    assert len(results) == 3 and all(
        result[:2] == (None, None) and result.error_message
        for result in results.values()
    )
    assert len(scans) == 3


def test_grouped_rule_runtime_error_does_not_affect_other_rules(numbers):
    rules = [
        Rule(condition, group_by="n % 2 = 0")
        for condition in ("count(DISTINCT n) = 1", "sum(1 / n) > 0")
    ]
    results = evaluate_rules(numbers, dict(enumerate(rules)))
    assert results[0] == Tally(3, 2) and "DIVIDE_BY_ZERO" in results[1].error_message


def test_grouped_rule_stores_group_keys_as_evidence(spark, tmp_path, warehouse, define):
    payments = [
        payment("1", "i"),
        payment("2", None),
        payment("3", None, amount="-101"),
    ]
    source_dir = make_source_feeds(tmp_path, payments=payments).source_dir
    evidence_options = {"keeps_evidence": True}
    grouped_options = {"group_by": "source_system, invoice_id", **evidence_options}
    define(
        rule(1, "sum(payment_amount_lcl) >= 0", **grouped_options),
        rule(2, "payment_amount_lcl >= 0", **evidence_options),
    )
    outcomes_df = jobs.rule_table_validation(spark, source_dir, warehouse.folder)
    assert collect_sorted_rows(outcomes_df, "rule_id", "tested_rows", "failures") == [
        (1, 2, 1),
        (2, 3, 1),
    ]
    group_evidence, row_evidence = (
        json.loads(row_json)
        for _, row_json, _ in collect_sorted_rows(warehouse.read(rule_table.EVIDENCE))
    )
    assert (
        group_evidence == {"source_system": "S", "invoice_id": None}
        and row_evidence["payment_id"] == "3"
    )


def test_rules_are_upserted_and_run_history_is_retained(
    spark, tmp_path, warehouse, define
):
    source_dir = make_source_feeds(
        tmp_path, payments=[payment("1", "i"), payment("2", None)]
    ).source_dir
    spark.range(3).write.parquet(f"{source_dir}/budgets.parquet")
    invalid_table_rules = [
        rule(3, "true", "absent"),
        rule(4, "true", "../payments"),
        rule(5, "true", None),
    ]
    define(
        rule(1, "invoice_id IS NOT NULL"),
        rule(2, "true", "invoices"),
        *invalid_table_rules,
    )
    first_run_df = jobs.rule_table_validation(
        spark, source_dir, warehouse.folder, date(2025, 6, 25)
    )
    assert collect_sorted_rows(
        first_run_df.selectExpr(
            "rule_id", "tested_rows", "failures", "outcome", "error_message IS NOT NULL"
        )
    ) == [
        (1, 2, 1, "FAIL", False),
        (2, 0, 0, "ERROR", False),
        *[(rule_id, None, None, "ERROR", True) for rule_id in (3, 4, 5)],
    ]

    inactive_rules = [
        rule(rule_id, "true", is_active=False) for rule_id in (2, 3, 4, 5)
    ]
    define(
        rule(1, "invoice_id IS NOT NULL", row_filter="payment_id = '1'"),
        rule(6, "id > 0", "budgets"),
        *inactive_rules,
    )
    second_run_df = jobs.rule_table_validation(spark, source_dir, warehouse.folder)
    assert collect_sorted_rows(second_run_df, "rule_id", "outcome") == [
        (1, "SUCCESS"),
        (6, "FAIL"),
    ]
    runs_df = (
        warehouse.read(rule_table.RESULTS)
        .groupBy("validation_id", "validation_date")
        .count()
    )
    assert collect_sorted_rows(runs_df) == [(1, "2025-06-25", 5), (2, "2025-06-26", 2)]


def test_stop_on_error_rule_raises_after_storing_results_and_evidence(
    spark, tmp_path, warehouse, define
):
    spark.range(4).write.parquet(str(tmp_path / "budgets.parquet"))
    evidence_options = {"table_name": "budgets", "keeps_evidence": True}
    define(
        rule(1, "id > 0", **evidence_options),
        rule(2, "id > 1", stop_on_error=True, **evidence_options),
        rule(3, "false", "budgets"),
    )
    with pytest.raises(ValidationFailed, match="rule 2 ended in FAIL"):
        jobs.rule_table_validation(spark, str(tmp_path), warehouse.folder)
    assert collect_sorted_rows(
        warehouse.read(rule_table.RESULTS), "rule_id", "failures"
    ) == [(1, 1), (2, 2), (3, 4)]
    evidence = collect_sorted_rows(
        warehouse.read(rule_table.EVIDENCE), "rule_id", "failing_row"
    )
    assert evidence == [(1, '{"id":0}'), (2, '{"id":0}'), (2, '{"id":1}')]


def test_duplicate_rule_id_is_rejected(warehouse, define):
    with pytest.raises(ValueError, match="rule 1 is given 2 times"):
        define(rule(1, "true"), rule(1, "false"))
    assert not warehouse.table(rule_table.RULES).exists()


def test_join_related_matches_brute_force_aggregates_without_fan_out():
    rng = random.Random(3)
    keys = [None, 0, 0, 0, 1, 2, 3]
    rows = [
        (i % 50, rng.choice([*keys, 4]), rng.choice([None, "a", "A"]))
        for i in range(60)
    ]
    related_rows = [
        (rng.choice(keys), rng.choice([None, "a"]), rng.choice([None, -5, 1, 2]))
        for _ in range(80)
    ]

    def aggregate_matches(key: int | None, word: str | None) -> tuple:
        matches = [
            n
            for k, w, n in related_rows
            if key is not None and word and (k, w) == (key, word.lower()) and n != -5
        ]
        return len(matches), sum(filter(None, matches)) or None

    relation = Relation(
        (("key", "k"), ("lower(word)", "word")),
        (("total", "sum(n)"),),
        "n IS DISTINCT FROM -5",
    )
    join_inputs = make_df("n int, key int, word string", *rows), make_df(
        "k bigint, word string, n int", *related_rows
    )
    actual = (
        join_related(*join_inputs, relation)
        .select("n", "key", "word", "related.*")
        .collect()
    )
    assert sorted(map(tuple, actual), key=repr) == sorted(
        [(*row, *aggregate_matches(*row[1:])) for row in rows], key=repr
    )


def test_cross_table_rules_detect_orphan_payments_and_overpaid_invoices(
    spark, tmp_path, warehouse, define
):
    invoices = [invoice("once", "o"), invoice("once", "o"), invoice("twice", "o")]
    payments = [
        payment(str(i), invoice_id)
        for i, invoice_id in enumerate(["once", "twice", "twice", "unknown", None])
    ]
    source_dir = make_source_feeds(
        tmp_path, invoices=invoices, payments=payments
    ).source_dir
    join_keys = {"invoice_id": "invoice_id"}
    invoice_relation = {
        "table_name": "invoices",
        "keys": join_keys,
        "figures": {"billed": "max(invoice_amount_lcl)"},
    }
    invalid_overrides = [
        {"table_name": "absent"},
        {"keys": {}},
        {"keys": {"invoice_id": None}},
        {"figures": {"x": "order_id"}},
    ]
    define(
        rule(
            1,
            "related.matches > 0",
            related=invoice_relation,
            row_filter="invoice_id IS NOT NULL",
            keeps_evidence=True,
        ),
        rule(
            2,
            "sum(payment_amount_lcl) <= max(related.billed)",
            related=invoice_relation,
            group_by="invoice_id",
        ),
        rule(3, "related.matches > 0"),
        *[
            rule(rule_id, "true", related=invoice_relation | override)
            for rule_id, override in enumerate(invalid_overrides, 4)
        ],
    )
    actual = collect_sorted_rows(
        jobs.rule_table_validation(spark, source_dir, warehouse.folder),
        "rule_id",
        "tested_rows",
        "failures",
    )
    assert actual == [
        (1, 4, 1),
        (2, 4, 1),
        *[(rule_id, None, None) for rule_id in range(3, 8)],
    ]
    ((evidence,),) = collect_sorted_rows(
        warehouse.read(rule_table.EVIDENCE), "failing_row"
    )
    assert (
        json.loads(evidence).items()
        >= {"invoice_id": "unknown", "related": {"matches": 0, "billed": None}}.items()
    )

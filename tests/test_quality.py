import json
from datetime import date, datetime

import pytest

from tallyhouse.plans.customers.master import get_current_customers
from tallyhouse.operators.builds import build
from tallyhouse.plans.quality import business_rules, validation
from tallyhouse.plans.quality.freshness import check_feed_freshness
from tallyhouse.plans.quality.jobs import layer_latency, o2c_table_audit
from tallyhouse.sources.warehouse import Run
from tests.making import (
    feed,
    make_df,
    invoice,
    order,
    payment,
    collect_sorted_rows,
    make_source_feeds,
)

TODAY = date(2025, 6, 26)


def customer(customer_num: str, extract_date: str = "2025-06-26", **overrides) -> dict:
    return {
        "extract_date": extract_date,
        "source_system": "S",
        "customer_num_sk": customer_num,
    } | overrides


def profit_center(code: str, **overrides) -> dict:
    return {"ref_kind": "ORG", "source_system": "S", "ref_code": code} | overrides


@pytest.mark.parametrize(
    "loaded, status",
    [
        ("2025-06-25 23:59", "PASS"),
        ("2025-06-25 22:59", "WARN"),
        ("2025-06-24 22:59", "ERROR"),
        (None, "ERROR"),
    ],
)
def test_feed_freshness_warns_after_one_day_and_errors_after_two(loaded, status):
    assert (
        check_feed_freshness(
            make_df("at timestamp_ntz", (loaded,)), "at", datetime(2025, 6, 26, 23)
        )
        .first()
        .status
        == status
    )


def test_internal_customers_are_flagged_by_type_or_name():
    master_df = feed(
        "customer_master",
        customer("1", customer_name="The acme (EU) Ltd"),
        customer("2", customer_type="I"),
        customer("3", customer_type="i"),
        customer("gone", "2025-06-25", customer_type="I"),
    )
    flags = collect_sorted_rows(
        get_current_customers(master_df, ["ACME (EU)"]),
        "customer_num_sk",
        "is_internal",
    )
    assert flags == [("1", True), ("2", True), ("3", False)]


def test_table_audit_reports_freshness_and_source_latency(spark, tmp_path, warehouse):
    orders = [order("a", created_date="2025-06-24 04:30")]
    feeds = make_source_feeds(
        tmp_path,
        sales_orders=orders,
        invoices=[invoice("i", "a")],
        payments=[payment("p", "i")],
    )

    def run_audit(started_at: datetime) -> set[tuple]:
        audit_df = o2c_table_audit(
            spark, feeds.source_dir, warehouse.folder, run=Run(started_at=started_at)
        )
        return set(collect_sorted_rows(audit_df, "latency_minutes", "freshness_status"))

    assert run_audit(datetime(2025, 6, 24, 6)) == {(90, "FRESH")}
    assert run_audit(datetime(2025, 6, 25, 7)) == {(90, "WARNING")}


def test_layer_latency_reports_row_count_and_lag_per_layer(spark, tmp_path):
    invoices = [
        invoice("i", "a"),
        invoice("i", "a"),
        invoice("j", "a"),
        invoice("orphan", None, "2025-06-05"),
    ]
    latency_df = layer_latency(
        spark,
        make_source_feeds(
            tmp_path, sales_orders=[order("a")], invoices=invoices
        ).source_dir,
    )
    actual = collect_sorted_rows(
        latency_df.where("entity = 'invoices'"), "layer", "row_count", "lag_days"
    )
    assert actual == [
        ("mart", 2, 3),
        ("source", 4, 0),
        ("staging", 3, 0),
        ("summary", 1, None),
    ]


def test_zero_sales_streak_resets_on_sale_and_excludes_weekends():
    sales = [
        order("a", "2025-06-04", order_amount_usd="5000", profit_center="P"),
        *[
            order(
                "repeated", "2025-06-09", order_amount_usd="4999.99", profit_center="P"
            )
        ]
        * 2,
        order("saturday", "2025-06-07", order_amount_usd="9000", profit_center="P"),
        order(
            "stranger",
            "2025-06-10",
            order_amount_usd="9000",
            profit_center="P",
            customer_id="unknown",
        ),
    ]
    streaks_df = business_rules.zero_sales_streaks(
        feed("sales_orders", *sales),
        feed("customer_master", customer("C", customer_type="E")),
        feed("reference_data", profit_center("P", business_unit="U")),
        date(2025, 6, 12),
    )
    assert collect_sorted_rows(streaks_df, "work_date", "work_day") == [
        ("2025-06-11", 8),
        ("2025-06-12", 9),
    ]


def test_validation_ids_increment_per_module_and_day_and_results_are_stored_as_json(
    tmp_path, warehouse
):
    feeds = make_source_feeds(
        tmp_path,
        reference_data=[profit_center("lost"), profit_center("No-Organization")],
    )
    validation.run_validations(
        feeds, warehouse, date(2025, 6, 25), {"org_hierarchy_gaps": False}
    )
    validation.run_validations(feeds, warehouse, TODAY, {"zero_sales_streaks": True})
    validation.run_validations(
        feeds, warehouse, TODAY, dict.fromkeys(validation.VALIDATION_MODULES, False)
    )
    assert collect_sorted_rows(
        validation.outcomes(warehouse, TODAY),
        "module_name",
        "validation_id",
        "result_rows",
        "outcome",
    ) == [
        ("master_count_variance", 1, 0, "ERROR"),
        ("org_hierarchy_gaps", 1, 1, "FAIL"),
        ("zero_sales_streaks", 1, 0, "SUCCESS"),
        ("zero_sales_streaks", 2, 0, "SUCCESS"),
    ]
    stored_row = (
        warehouse.read(validation.RESULTS_TABLE).dropna(subset=["result"]).first()
    )
    assert (
        json.loads(stored_row.result).items()
        >= {"org_code": "lost", "org_name": None}.items()
    )


def test_stop_on_error_module_raises_after_storing_results(tmp_path, warehouse):
    with pytest.raises(validation.ValidationFailed, match="ERROR"):
        validation.run_validations(
            make_source_feeds(tmp_path),
            warehouse,
            TODAY,
            {"master_count_variance": True},
        )
    assert validation.outcomes(warehouse, TODAY).count() == 1


def test_unknown_module_is_rejected(tmp_path, warehouse):
    with pytest.raises(ValueError, match="unknown validation module"):
        validation.run_validations(
            make_source_feeds(tmp_path), warehouse, TODAY, {"typo": False}
        )

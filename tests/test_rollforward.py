from datetime import date

from tallyhouse.plans.receivables.jobs import HISTORY, ar_balance_rollforward
from tallyhouse.plans.receivables.rollforward import monthly_balances
from tests.making import feed, collect_sorted_rows, make_source_feeds


def make_ledger_item(
    amount: str | None,
    posted: str | None,
    due: str | None = None,
    cleared: str | None = None,
    **overrides,
) -> dict:
    dates = {"posting_date": posted, "net_due_date": due, "clearing_date": cleared}
    base_row = {
        "source_system": "ERP01",
        "account_type": "D",
        "customer_num_sk": "C",
        "amt_usd_me": amount,
    }
    return (
        base_row
        | {
            column: month_day and f"2024-{month_day}"
            for column, month_day in dates.items()
        }
        | overrides
    )


def test_balances_roll_forward_through_inactive_months_only_while_items_are_open():
    ledger_df = feed(
        "receivables",
        make_ledger_item("100.001", "01-31", due="02-29", cleared="04-01"),
        make_ledger_item("7", "01-10", due="01-11", cleared="01-05"),
        make_ledger_item("-20", "06-30", due="01-01"),
        make_ledger_item(None, "06-01", cleared="09-01"),
        make_ledger_item("9", None),
        make_ledger_item("9", "01-01", account_type="C"),
        make_ledger_item("9", "08-01"),
    )
    assert collect_sorted_rows(
        monthly_balances(ledger_df, date(2024, 7, 2)).drop(
            "source_system", "customer_sk"
        )
    ) == [
        ("2024-01-31", "0.000", "107.001", "7.000", "100.001", 1, "0.000"),
        ("2024-02-29", "100.001", "0.000", "0.000", "100.001", 1, "0.000"),
        ("2024-03-31", "100.001", "0.000", "0.000", "100.001", 1, "100.001"),
        ("2024-04-30", "100.001", "0.000", "100.001", "0.000", 0, "0.000"),
        ("2024-06-30", "0.000", "-20.000", "0.000", "-20.000", 2, "-20.000"),
        ("2024-07-31", "-20.000", "0.000", "0.000", "-20.000", 2, "-20.000"),
    ]


def test_later_close_includes_late_postings_and_groups_null_customer_keys(
    spark, tmp_path, warehouse
):
    items = [make_ledger_item("1", "01-05", customer_num_sk=None)]
    for ledger, close_month in (items, date(2024, 1, 31)), (
        items * 2,
        date(2024, 2, 1),
    ):
        ar_balance_rollforward(
            spark,
            make_source_feeds(tmp_path, receivables=ledger).source_dir,
            warehouse.folder,
            close_month,
        )
    assert collect_sorted_rows(
        warehouse.read(HISTORY), "month_end", "customer_sk", "closing_amt"
    ) == [
        ("2024-01-31", None, "2.000"),
        ("2024-02-29", None, "2.000"),
    ]

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, keys, numbers, payments, text, tiers
from tests.making import make_df, collect_sorted_rows


def values(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_aging_bucket_has_inclusive_upper_bounds_and_maps_null_to_last_bucket():
    expected = {
        -5: "CURRENT",
        0: "CURRENT",
        1: "1-30",
        30: "1-30",
        31: "31-60",
        90: "61-90",
        91: "91-120",
    }
    expected |= {
        150: "121-150",
        180: "151-180",
        181: "181-360",
        360: "181-360",
        361: "361+",
        None: "361+",
    }
    assert values(
        make_df("days int", *zip(expected)), payments.aging_bucket("days")
    ) == list(expected.values())


@pytest.mark.parametrize(
    "paid, due, timing, bucket, at_risk",
    [
        ("2025-06-01", "2025-06-08", "ON_TIME", "EARLY", False),
        ("2025-06-08", "2025-06-08", "ON_TIME", "ON_TIME", False),
        ("2025-06-09", "2025-01-01", "LATE", "LATE_90_PLUS", False),
        (None, "2025-06-26", "CURRENT", "UNPAID_CURRENT", False),
        (None, "2025-04-27", "OVERDUE", "UNPAID_31_60", False),
        (None, "2025-04-26", "OVERDUE", "UNPAID_61_90", True),
        (None, None, "CURRENT", "NOT_INVOICED", None),
    ],
)
def test_payment_timing(paid, due, timing, bucket, at_risk):
    as_of = date(2025, 6, 26)
    days_past_due = payments.days_past_due("paid", "due", as_of)
    result = make_df("paid date, due date", (paid, due)).select(
        payments.payment_timing("paid", "due", as_of),
        payments.timing_bucket("paid", days_past_due),
        payments.is_at_risk("paid", days_past_due),
    )
    assert collect_sorted_rows(result) == [(timing, bucket, at_risk)]


def test_value_in_cents_rounds_exact_product_once():
    rng = random.Random(1)
    rows = [
        ("0.000001", "4999.99999999", "1"),
        ("-0.000001", "4999.99999999", "1"),
        ("0.5", "0.01", "1"),
        ("-0.5", "0.01", "1"),
        ("999999999999.999999", "9999999999.99999999", "99999.99999999"),
    ]
    rows += [
        [str(Decimal(rng.randrange(-(10**12), 10**12)).scaleb(-s)) for s in (6, 8, 8)]
        for _ in range(300)
    ]
    lots = make_df(
        "quantity decimal(18,6), price decimal(18,8), rate decimal(18,8)", *rows
    )
    with localcontext(prec=80):
        expected = [
            (Decimal(q) * Decimal(p) * Decimal(r)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            for q, p, r in rows
        ]
    assert values(lots, numbers.value_in_cents("quantity", "price", "rate")) == expected


@pytest.mark.parametrize("digits", [2, 4])
def test_rounded_pct_rounds_half_up_without_double_rounding(digits):
    rows = [
        (1, 800),
        (-1, 800),
        (1, 80_000),
        (49_999_999, 10**12),
        (49_999_999, 10**14),
        (2, 3),
        (7, 0),
    ]
    unit = Decimal(1).scaleb(-digits)
    expected = [
        (Decimal(100 * a) / b).quantize(unit, ROUND_HALF_UP) if b else None
        for a, b in rows
    ]
    assert (
        values(
            make_df("a bigint, b bigint", *rows), numbers.rounded_pct("a", "b", digits)
        )
        == expected
    )


def test_unrounded_difference_preserves_ten_decimal_places():
    amounts = make_df(
        "value decimal(38,2), cost decimal(38,10)", ("1.00", "0.0000000001")
    )
    assert values(amounts, numbers.unrounded_difference("value", "cost")) == [
        Decimal("0.9999999999")
    ]


def test_keys_and_hashes_treat_null_as_documented():
    df = make_df("a string, b int, c decimal(18,2)", ("ø", None, "1.5"))
    result = df.select(
        keys.composite_key("a", "c"),
        keys.composite_key("a", "b"),
        keys.surrogate_key("a", "b"),
        keys.row_hash("b", "c"),
    )
    assert collect_sorted_rows(result) == [
        (
            "ø|1.50",
            None,
            md5("ø|".encode()).hexdigest(),
            md5(b"__NULL__||1.50").hexdigest(),
        )
    ]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu"])
def test_time_boundaries_are_independent_of_session_time_zone(configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    # This interval starts in the hour skipped by Berlin's DST transition.
    df = make_df(
        "a timestamp_ntz, b timestamp_ntz",
        ("2025-03-30 02:59:59.9", "2025-03-30 03:00:00.1"),
    )
    boundary_counts = [
        dates.count_time_boundaries(unit, "a", "b")
        for unit in ("second", "minute", "hour")
    ]
    result = df.select(*boundary_counts, dates.hour_start("a"))
    assert collect_sorted_rows(result) == [(1, 1, 1, "2025-03-30 02:00:00")]


def test_years_before_handles_leap_day():
    assert dates.years_before(date(2024, 2, 29), 2) == date(2022, 2, 28)


def test_contains_any_phrase_matches_in_order_across_lines_with_ascii_only_case_folding():
    cases = {
        "MERGE\nx\nInto": True,
        "into merge": False,
        "merginto": False,
        "\N{KELVIN SIGN}ey": False,
        "KEY": True,
    }
    cases |= {"count(*)": True, "count()": False, "": False, None: None}
    has_phrase = text.contains_any_phrase("text", ("merge", "into"), "key", "count(*)")
    assert values(make_df("text string", *zip(cases)), has_phrase) == list(
        cases.values()
    )


def test_contains_any_phrase_matches_at_end_of_long_repetitive_text():
    long_text = "create or replace " * 20_000
    has_phrase = text.contains_any_phrase("text", ("create", "or", "replace", "table"))
    assert values(
        make_df("text string", (long_text,), (long_text + "table",)), has_phrase
    ) == [False, True]


def test_max_severity_uses_rank_not_alphabetical_order():
    assert (
        make_df("severity string", ("LOW",), ("MEDIUM",))
        .agg(tiers.max_severity("severity"))
        .first()[0]
        == "MEDIUM"
    )


def test_null_falls_back_to_default_tier():
    thresholds = {"hit": 0}
    tier_cols = [
        tier_fn(F.col("x"), thresholds, "other")
        for tier_fn in (tiers.up_to, tiers.below, tiers.above, tiers.at_least)
    ]
    assert collect_sorted_rows(make_df("x int", (0,), (None,)).select(tier_cols)) == [
        ("hit", "other", "other", "hit"),
        ("other",) * 4,
    ]

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import (
    exact_percentiles,
    magnitude_band,
    rank_rows,
    with_next_time,
)
from tallyhouse.operators.series import fill_missing_days
from tests.comparing import assert_same_rows
from tests.making import make_df, collect_sorted_rows


def generate_ranking_values() -> list[tuple]:
    """Generate values of mixed magnitude and sign, about a third tied, in two groups (one with a null key)."""
    rng = random.Random(3)
    values = [
        rng.choice([512, rng.randrange(-9, 9), rng.randrange(10**6, 10**6 + 3000)])
        for _ in range(400)
    ]
    return [(rng.choice(["g", None]), n, value) for n, value in enumerate(values)]


@pytest.fixture(params=["whole bands", "cut bands"])
def either_way(request, shrink_tasks):
    if request.param == "cut bands":
        shrink_tasks(10)


def test_ranking_spreads_tied_rows_across_partitions(spark, shrink_tasks, configure):
    shrink_tasks(50)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    tied_df = spark.range(2000).withColumn("value", F.col("id") * 0)
    ranked_df = rank_rows(tied_df, "value", magnitude_band("value"), ties_by=["id"])
    rows = collect_sorted_rows(
        ranked_df.select("id", "row_position", "row_rank", F.spark_partition_id())
    )
    assert [row[:3] for row in rows] == [(n, n + 1, 1) for n in range(2000)]
    assert len({row[3] for row in rows}) > 8


def test_ranks_and_running_sums_match_per_group_sort(either_way):
    rows = generate_ranking_values()
    expected = []
    for group in ("g", None):
        sorted_rows = sorted((value, n) for key, n, value in rows if key == group)
        values = [value for value, _ in sorted_rows]
        for position, (value, n) in enumerate(sorted_rows, start=1):
            expected.append(
                (
                    n,
                    position,
                    values.index(value) + 1,
                    sum(values[:position]),
                    len(values),
                    sum(values),
                )
            )

    input_df = make_df("g string, n int, value bigint", *rows)
    ranked_df = rank_rows(
        input_df,
        "value",
        magnitude_band("value"),
        within=["g"],
        ties_by=["n"],
        weight="value",
    )
    columns = (
        "n",
        "row_position",
        "row_rank",
        "running_weight",
        "group_rows",
        "group_weight",
    )
    assert_same_rows(ranked_df.select(*columns).collect(), expected)


def test_exact_percentiles_match_numpy(either_way):
    rows = [
        *generate_ranking_values(),
        ("single", 0, 5),
        ("single", 1, None),
        ("none", 0, None),
    ]
    quantiles = {"least": 0.0, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    result_df = exact_percentiles(
        make_df("g string, n int, value bigint", *rows), ["g"], "value", quantiles
    )
    expected = [
        (
            group,
            *np.quantile(
                [v for key, _, v in rows if key == group and v is not None],
                list(quantiles.values()),
            ),
        )
        for group in ("g", None, "single")
    ]
    assert_same_rows(result_df.collect(), expected)


def test_next_time_is_strictly_later_within_and_across_minutes():
    rng = random.Random(5)
    offsets = [
        timedelta(seconds=20 * rng.randrange(90), microseconds=rng.randrange(2))
        for _ in range(200)
    ]
    start = datetime(2025, 1, 1, 23, 45)
    rows = [
        (n, rng.choice("ab"), start + offset, rng.random() < 0.3)
        for n, offset in enumerate(offsets)
    ]
    events_df = make_df("n int, g string, at timestamp_ntz, wanted boolean", *rows)
    expected = [
        (
            n,
            min(
                (
                    other_ts
                    for _, key, other_ts, is_target in rows
                    if is_target and key == group and other_ts > ts
                ),
                default=None,
            ),
        )
        for n, group, ts, _ in rows
    ]
    result_df = with_next_time(events_df, ["g"], "at", F.col("wanted"), "next")
    assert_same_rows(result_df.select("n", "next").collect(), expected)


def test_missing_days_are_filled_with_zeros():
    filled_df = fill_missing_days(
        make_df("day date, n bigint", ("2025-02-27", 4), ("2025-03-02", 1)), "day"
    )
    assert collect_sorted_rows(filled_df) == [
        ("2025-02-27", 4),
        ("2025-02-28", 0),
        ("2025-03-01", 0),
        ("2025-03-02", 1),
    ]

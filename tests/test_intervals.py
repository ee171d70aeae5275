"""Compare sweep-line operators with brute-force results, using many ties and bands far narrower than the intervals."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import intervals
from tallyhouse.operators.sweeps import Running, with_running_aggregates
from tests.comparing import assert_same_rows
from tests.making import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[tuple[int, int, int]]]:
    """Return (start, name, end) intervals for one hot key and many sparse keys."""
    rng = random.Random(5)
    intervals_by_key = defaultdict(list)
    for name in rng.sample(range(900), 900):
        key = rng.choice(["hot"] * 20 + [None, *map(str, range(40))])
        start = rng.randrange(-40, 60)
        intervals_by_key[key].append(
            (start, name, start + rng.choice([0, 1, 1, 2, 3, 5, 5, 8, 13, 40]))
        )
    return intervals_by_key


@pytest.fixture(scope="module")
def table(spark, groups):
    rows = [(key, *interval) for key, members in groups.items() for interval in members]
    return make_df("key string, start long, name int, end long", *rows)


def test_running_aggregates_propagate_across_empty_bands_in_both_directions():
    points = make_df(
        "key string, time long, value int",
        ("a", 0, 5),
        ("a", 1, None),
        ("a", 95, 2),
        (None, 50, 7),
    )
    aggregates = {
        "sum": Running("sum", "value"),
        "max": Running("max", "value"),
        "next": Running("min", "time", True),
    }
    assert collect_sorted_rows(
        with_running_aggregates(points, ["key"], "time", band=10, **aggregates).drop(
            "value"
        )
    ) == [
        ("a", 0, 0, None, 1),
        ("a", 1, 5, 5, 95),
        ("a", 95, 5, 5, None),
        (None, 50, 0, None, None),
    ]


def test_running_aggregates_distribute_skewed_key_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = with_running_aggregates(
        spark.range(20_000).withColumn("key", F.lit("hot")),
        ["key"],
        "id",
        band=50,
        n=Running("sum", "id"),
    )
    partition_counts = (
        result.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.expr("2 * n = id * (id - 1)")))
        .collect()
    )
    assert (
        sum(num_correct for _, num_correct in partition_counts) == 20_000
        and max(num_correct for _, num_correct in partition_counts) < 7_000
    )


@pytest.mark.parametrize("max_gap, band", [(0, 1), (3, 7), (10, 1_000)])
def test_sessionize_matches_brute_force(groups, table, max_gap, band):
    expected = []
    for key, members in groups.items():
        sessions = []
        for start, _, end in sorted(members):
            if (
                not sessions
                or start > max(prev_end for _, prev_end in sessions[-1]) + max_gap
            ):
                sessions.append([])
            sessions[-1].append((start, end))
        for session in sessions:
            covered_times = {t for start, end in session for t in range(start, end)}
            expected.append(
                (
                    key,
                    session[0][0],
                    max(end for _, end in session),
                    len(session),
                    len(covered_times),
                )
            )
    assert_same_rows(
        intervals.sessionize(table, ["key"], max_gap, band).collect(), expected
    )


@pytest.mark.parametrize("period, band", [(10, 3), (4, 1_000)])
def test_concurrency_matches_brute_force(groups, table, period, band):
    expected = []
    for key, members in groups.items():
        for period_start in range(-40, 100, period):
            active_sets = [
                {
                    name
                    for start, name, end in members
                    if start <= period_start + t < end
                }
                for t in range(period)
            ]
            if any(counts := [len(names) for names in active_sets]):
                peak_at = period_start + counts.index(max(counts))
                expected.append(
                    (
                        key,
                        period_start,
                        len(set().union(*active_sets)),
                        max(counts),
                        peak_at,
                        sum(counts) / period,
                    )
                )
    assert_same_rows(
        intervals.compute_concurrency(table, ["key"], period, band).collect(), expected
    )


@pytest.mark.parametrize("band", [2, 1_000])
def test_longest_overlaps_match_brute_force(groups, table, band):
    expected = []
    for members in groups.values():
        for start, name, end in members:
            candidates = [
                (max(start, other_start) - min(end, other_end), other_start, n)
                for other_start, n, other_end in members
                if n != name
            ]
            overlaps = sorted(candidate for candidate in candidates if candidate[0] < 0)
            if name % 5 and end > start:
                expected.append(
                    (
                        name,
                        len(overlaps),
                        *(
                            (overlaps[0][2], -overlaps[0][0])
                            if overlaps
                            else (None, None)
                        ),
                    )
                )
    result = intervals.find_longest_overlaps(
        table, ["key"], "name", F.col("name") % 5 > 0, band
    )
    assert_same_rows(result.collect(), expected)


def test_longest_overlaps_avoid_pairwise_join_when_all_intervals_overlap(spark):
    size = 40_000
    staggered = spark.range(size).selectExpr(
        "0 AS key", "id AS start", f"id + {size} AS end", "id AS name"
    )
    result = intervals.find_longest_overlaps(
        staggered, ["key"], "name", F.lit(True), band=1_000
    )
    is_correct = (
        f"count = {size - 1} AND overlap = {size - 1} AND partner = abs(name - 1)"
    )
    assert result.where(is_correct).count() == size


@pytest.mark.parametrize("band", [3, 1_000])
def test_time_shares_match_brute_force(groups, table, band):
    expected = defaultdict(lambda: [0, 0, 0.0])
    for key, members in groups.items():
        for start, name, end in members:
            share = sum(
                1
                / sum(
                    other_start <= t < other_end
                    for other_start, _, other_end in members
                )
                for t in range(start, end)
            )
            owner = key, name % 3 or None
            expected[owner] = [
                total + increment
                for total, increment in zip(expected[owner], (1, end - start, share))
            ]
    df = table.withColumn("owner", F.expr("nullif(name % 3, 0)"))
    result = {
        row[:2]: list(row[2:])
        for row in intervals.allocate_time_shares(
            df, ["key"], ["owner"], band
        ).collect()
    }
    assert result == {
        owner: pytest.approx(totals, abs=1e-3) for owner, totals in expected.items()
    }

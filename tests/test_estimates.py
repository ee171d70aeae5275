"""Test results with no SQL equivalent: sketches against exact values, and the forecast against held-out invoices."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.plans.monitoring.reports import approx_compile_percentiles
from tallyhouse.plans.o2c.reports import approx_collection_kpis
from tests.comparing import run_sql
from tests.making import order, make_source_feeds


def assert_near_rank(
    estimate, values: list, quantile: float, relative_error: float
) -> None:
    values = sorted(value for value in values if value is not None)
    if not values:
        assert estimate is None
        return
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    rank_tolerance = relative_error * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(values)
        <= max_rank + rank_tolerance
    )


def test_approx_collection_kpis_are_empty_without_orders(spark, tmp_path):
    assert (
        approx_collection_kpis(spark, make_source_feeds(tmp_path).source_dir).collect()
        == []
    )


def test_approx_compile_percentiles_are_within_rank_tolerance(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    _, daily_compile_times = run_sql(
        """SELECT start_time::DATE, list(compilation_time) FROM query_history
           WHERE execution_status = 'SUCCESS' AND compilation_time IS NOT NULL GROUP BY 1""",
        source_dir,
    )
    estimates = {
        row.query_date: row
        for row in approx_compile_percentiles(spark, source_dir).collect()
    }
    assert len(estimates) == len(daily_compile_times)
    for query_date, times in daily_compile_times:
        estimate = estimates[query_date]
        assert (estimate.query_count, estimate.slow_compiles) == (
            len(times),
            sum(time > 5000 for time in times),
        )
        assert estimate.avg_compile_ms == pytest.approx(sum(times) / len(times))
        for value, quantile in (
            (estimate.p50_ms, 0.5),
            (estimate.p95_ms, 0.95),
            (estimate.p99_ms, 0.99),
        ):
            assert_near_rank(value, times, quantile, 0.001)

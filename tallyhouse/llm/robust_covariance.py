"""Minimum covariance determinant (MCD) estimation for all groups at once, using only built-in Spark functions.

A concentration step (C-step) refits each estimate on the fraction of its group closest to it, which lowers the
determinant. Each step is implemented as an aggregation: moments are summed per narrow distance band, then combined over
the nearest bands, with a fractional weight for the last. No rows are sampled, and only per-band sums are shuffled.

Points are stored in the array column ``point``, scaled so that a difference of 1 is negligible. Adding this unit
variance keeps every covariance invertible when a coordinate is constant or most rows in a group are duplicates.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.files import materialize

_BANDS_PER_LOG_UNIT = 16


def fit_mcd(
    points: DataFrame,
    group_cols: Sequence[str],
    n_dims: int,
    support: float,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return each group's ``n_rows`` and the MCD ``center`` and flattened ``covariance`` at the ``support`` fraction.

    ``n_dims`` is the length of a point. Iteration starts from both the sample mean and covariance and the median, and
    the result with the lower determinant is kept. An estimate converges once a step lowers its log determinant by less
    than ``tolerance``. Convergence is guaranteed because the added unit variance keeps that log non-negative.
    """
    estimates = materialize(_init_estimates(points, group_cols, n_dims), "estimates")
    while not estimates.where("moving").isEmpty():
        updated = _run_concentration_step(
            points, estimates.where("moving"), group_cols, n_dims, support, tolerance
        )
        estimates = materialize(
            updated.unionByName(estimates.where("NOT moving")), "estimates"
        )
    best = estimates.groupBy(*group_cols).agg(
        F.expr(
            "min_by(struct(n_rows, center, covariance), struct(log_det, start))"
        ).alias("best")
    )
    # Trimming a normal distribution underestimates its covariance, so apply the standard consistency correction.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )
    covariance = F.transform("covariance", lambda value: value * consistency_factor)
    return best.select(*group_cols, "best.*").withColumn("covariance", covariance)


def shrink_estimates(
    estimates: DataFrame, pooled: DataFrame, n_dims: int, half_weight_rows: int
) -> DataFrame:
    """Shrink each estimate toward the single ``pooled`` estimate and add its flattened ``precision`` matrix.

    A group of n rows has weight n^2 / (n^2 + half_weight_rows^2). This is near 0 for very small groups, whose own
    estimates would mask their outliers, and near 1 for a few hundred rows. The covariance is that of the mixture, so
    it widens along the line between the two centers.
    """
    with_pooled = estimates.withColumn(
        "pooled", pooled.select(F.struct("center", "covariance")).scalar()
    ).selectExpr(
        "*",
        f"1 / (1 + pow({half_weight_rows} / n_rows, 2)) AS own",
        "zip_with(center, pooled.center, (mine, theirs) -> mine - theirs) AS apart",
    )
    shrunk = with_pooled.selectExpr(
        "* EXCEPT (center, covariance, pooled, own, apart)",
        "transform(apart, (gap, i) -> pooled.center[i] + own * gap) AS center",
        f"""transform(covariance, (value, n) -> own * value + (1 - own) * (
            pooled.covariance[n] + own * apart[int(n div {n_dims})] * apart[n % {n_dims}])) AS covariance""",
    )
    return _add_precision_matrix(shrunk, n_dims).drop("covariance", "log_det")


def squared_mahalanobis_sql(
    n_dims: int,
    point: str = "point",
    center: str = "center",
    precision: str = "precision",
) -> str:
    """Return a SQL expression for the squared Mahalanobis distance."""
    offsets = [f"({point}[{i}] - {center}[{i}])" for i in range(n_dims)]
    terms = (
        f"{1 if i == j else 2} * {precision}[{i * n_dims + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return f"abs({' + '.join(terms)})"


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        for n in range(int(value) + 100)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _init_estimates(
    points: DataFrame, group_cols: Sequence[str], n_dims: int
) -> DataFrame:
    # Rounding reduces cardinality, so the exact median needs little memory.
    medians = ", ".join(f"median(rint(point[{i}] * 4) / 4)" for i in range(n_dims))
    moments = points.groupBy(*group_cols).agg(
        *_moment_aggregates(n_dims), F.expr(f"array({medians}) AS medians")
    )
    initial_estimates = _add_center_and_covariance(moments, n_dims).selectExpr(
        *group_cols,
        "bigint(weight) AS n_rows",
        f"""inline(array(
            struct(0 AS start, center, covariance),
            struct(1 AS start, medians AS center, array_repeat(0D, {n_dims * n_dims}) AS covariance)))""",
    )
    return _add_precision_matrix(initial_estimates, n_dims).withColumns(
        {"log_det": F.lit(math.inf), "moving": F.lit(True)}
    )


def _run_concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    group_cols: Sequence[str],
    n_dims: int,
    support: float,
    tolerance: float,
) -> DataFrame:
    keys = [*group_cols, "start", "n_rows", "earlier"]
    band = F.expr(
        f"floor(log1p({squared_mahalanobis_sql(n_dims)}) * {_BANDS_PER_LOG_UNIT})"
    ).alias("band")
    joined = lookup(
        points,
        estimates.withColumnRenamed("log_det", "earlier"),
        group_cols,
        nulls_match=True,
    )
    bands = joined.where("moving").groupBy(*keys, band).agg(*_moment_aggregates(n_dims))
    preceding_weight = (
        f"sum(weight) OVER (PARTITION BY {', '.join(keys)} ORDER BY band) - weight"
    )
    bands = bands.selectExpr(
        "*",
        f"greatest(0, least(1, (ceil({support}D * n_rows) - ({preceding_weight})) / weight)) AS share",
    )
    support_moments = bands.groupBy(*keys).agg(
        *(F.expr(f"sum(share * {name}) AS {name}") for name in _moment_terms(n_dims))
    )
    not_converged = f"nanvl(earlier - log_det, 0D) >= {tolerance}D AS moving"
    return _add_precision_matrix(
        _add_center_and_covariance(support_moments, n_dims), n_dims
    ).selectExpr(
        *keys[:-1], "center", "covariance", "precision", "log_det", not_converged
    )


def _moment_terms(n_dims: int) -> dict[str, str]:
    products = {
        f"sum_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    }
    return {
        "weight": "1D",
        **{f"sum_{i}": f"point[{i}]" for i in range(n_dims)},
        **products,
    }


def _moment_aggregates(n_dims: int) -> list:
    return [
        F.expr(f"sum({term}) AS {name}") for name, term in _moment_terms(n_dims).items()
    ]


def _add_center_and_covariance(moments: DataFrame, n_dims: int) -> DataFrame:
    center = ", ".join(f"sum_{i} / weight" for i in range(n_dims))
    covariance = ", ".join(
        f"(sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / weight) / weight"
        for i, j in product(range(n_dims), repeat=2)
    )
    return moments.selectExpr(
        "*", f"array({center}) AS center", f"array({covariance}) AS covariance"
    )


def _add_precision_matrix(estimates: DataFrame, n_dims: int) -> DataFrame:
    """Invert covariance + identity by Gauss-Jordan elimination, accumulating ``log_det`` in an extra last element."""
    n_elements = n_dims * n_dims
    row = f"int(n div {n_dims})"
    column = f"(n % {n_dims})"
    inverse_sql = f"""aggregate(
        sequence(0, {n_dims - 1}),
        array_append(transform(covariance, (value, n) -> value + if({row} = {column}, 1, 0)), 0D),
        (m, k) -> transform(m, (value, n) -> CASE
            WHEN n = {n_elements} THEN value + ln(m[k * {n_dims + 1}])
            WHEN n = k * {n_dims + 1} THEN 1 / value
            WHEN {row} = k THEN value / m[k * {n_dims + 1}]
            WHEN {column} = k THEN -value / m[k * {n_dims + 1}]
            ELSE value - m[{row} * {n_dims} + k] * m[k * {n_dims} + {column}] / m[k * {n_dims + 1}] END))"""
    with_inverse = estimates.selectExpr("*", f"{inverse_sql} AS solved")
    output_exprs = (
        f"slice(solved, 1, {n_elements}) AS precision",
        f"solved[{n_elements}] AS log_det",
    )
    return with_inverse.selectExpr("* EXCEPT (solved)", *output_exprs)

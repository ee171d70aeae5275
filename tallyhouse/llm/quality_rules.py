"""Filter out documents that fail basic quality rules or are statistical outliers for their language and source.

Outliers are detected by Mahalanobis distance from a minimum covariance determinant (MCD) estimate, which is robust to
the outliers themselves. Only built-in Spark functions are used, so no row passes through Python.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    shrink_estimates,
    squared_mahalanobis_sql,
)
from tallyhouse.llm.text_statistics import text_statistics
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.files import materialize

# Maps each statistic, transformed to be roughly normal, to its scale: a difference small enough to be negligible.
# Most texts have no repetition, so the last two scales alone determine how much is tolerated. They are about twice the
# spread of clean prose, which is long-tailed: a short clean text may repeat a third of its lines.
_COORDINATES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / n_words)": 0.05,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.16,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
}
_GROUP_COLUMNS = ("whole_corpus", "lang", "source")


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, the MCD support fraction, and the allowed false positive rate (``false_alarms``).

    Every group's estimate is shrunk towards the corpus-wide estimate: by half if it has ``half_weight_rows`` documents,
    more for smaller groups, and negligibly for large ones.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    false_alarms: float = 1e-6
    half_weight_rows: int = 50


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics``, ``base_failed``, ``kept`` and ``distance`` for each row of ``docs``.

    Documents with no words, including null texts, fail the base rules. Failing documents are excluded from the
    estimates and have a null distance. A null language or source forms its own group. Texts are never truncated,
    duplicate rows are each counted, and empty input yields no rows.
    """
    return _evaluate_rules(docs, rules, "doc_id")


def filter_by_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass, with all columns. Rows that share an id are evaluated independently.

    Each row is materialized with its statistics to avoid recomputing them or joining back to the input.
    """
    return (
        _evaluate_rules(docs, rules, "struct(*) AS row").where("kept").select("row.*")
    )


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, passthrough_expr: str
) -> DataFrame:
    stats = text_statistics(
        docs, passthrough_expr, "string(lang) AS lang", "string(source) AS source"
    )
    failed_sql = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features_sql = ", ".join(
        f"{expr} / {scale}D" for expr, scale in _COORDINATES.items()
    )
    features = materialize(stats, "text-statistics").selectExpr(
        "*",
        f"{failed_sql} AS base_failed",
        f"if({failed_sql}, NULL, array({features_sql})) AS point",
    )

    valid_points = features.where("NOT base_failed")
    by_group = valid_points.selectExpr(
        "point", "false AS whole_corpus", "lang", "source"
    )
    pooled = valid_points.selectExpr("point", "true AS whole_corpus")
    estimates = fit_mcd(
        union_all([by_group, pooled]), _GROUP_COLUMNS, len(_COORDINATES), rules.support
    )
    groups = estimates.where("NOT whole_corpus")
    corpus = estimates.where("whole_corpus")
    shrunk = shrink_estimates(
        groups, corpus, len(_COORDINATES), rules.half_weight_rows
    ).drop("whole_corpus", "n_rows")

    sq_distance_sql = squared_mahalanobis_sql(len(_COORDINATES))
    max_distance = chi_square_quantile(1 - rules.false_alarms, len(_COORDINATES)) ** 0.5
    return (
        lookup(
            features,
            materialize(shrunk, "estimates"),
            ["lang", "source"],
            nulls_match=True,
        )
        .selectExpr(
            "* EXCEPT (lang, source, point, center, precision)",
            f"sqrt({sq_distance_sql}) AS distance",
        )
        .selectExpr(
            "* EXCEPT (distance)",
            f"NOT base_failed AND distance <= {max_distance}D AS kept",
            "distance",
        )
    )

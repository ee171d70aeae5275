"""Data quality score and issue list, built from the primary key, foreign key, null and layer checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import pct
from tallyhouse.functions.tiers import at_least, first_match, priority
from tallyhouse.operators.frames import combine_summaries, union_labelled

# Maps each completeness metric to the mart column that must be populated and the metric's weight.
COMPLETENESS = {
    "customer_pct": ("customer_name", 0.4),
    "invoiced_pct": ("invoice_key", 0.3),
    "paid_pct": ("payment_key", 0.2),
    "dso_pct": ("days_order_to_cash", 0.1),
}
SCORE_WEIGHTS = {
    "completeness_score": 0.3,
    "reconciliation_score": 0.3,
    "null_score": 0.2,
    "key_score": 0.2,
}
GRADES = {"A": 95, "B": 90, "C": 80}


def score(keys: DataFrame, nulls: DataFrame, layers: DataFrame) -> DataFrame:
    """Return a single row with data quality scores from 0 to 100 and an overall grade."""

    def compute_pass_rate(is_passing: Column) -> Column:
        return pct(F.count_if(is_passing), F.count("*"))

    non_null_pct = pct(F.col("total_rows") - F.col("null_count"), "total_rows")
    completeness_metrics = [
        F.max(F.when(F.col("column_name") == column, non_null_pct)).alias(name)
        for name, (column, _) in COMPLETENESS.items()
    ]
    component_scores = combine_summaries(
        nulls.agg(
            *completeness_metrics,
            compute_pass_rate(~F.col("quality_status").isin("HIGH", "CRITICAL")).alias(
                "null_score"
            )
        ),
        layers.agg(
            compute_pass_rate(F.col("consistency_status") == "MATCHED").alias(
                "reconciliation_score"
            )
        ),
        keys.agg(compute_pass_rate(F.col("key_status") == "VALID").alias("key_score")),
    )
    return (
        component_scores.withColumn(
            "completeness_score",
            sum(F.col(name) * weight for name, (_, weight) in COMPLETENESS.items()),
        )
        .withColumn(
            "overall_score",
            sum(F.col(name) * weight for name, weight in SCORE_WEIGHTS.items()),
        )
        .withColumn("grade", at_least(F.round("overall_score", 1), GRADES, "D"))
        .select(*COMPLETENESS, *SCORE_WEIGHTS, "overall_score", "grade")
    )


def issue_list(
    keys: DataFrame, links: DataFrame, nulls: DataFrame, layers: DataFrame
) -> DataFrame:
    """Return one row per issue of MEDIUM severity or higher. Priority 1 is the most urgent."""

    def classify_issues(
        results: DataFrame,
        subject_column: str,
        affected_rows: Column,
        **severity_conditions: Column
    ) -> DataFrame:
        return results.select(
            F.col(subject_column).alias("subject"),
            affected_rows.alias("affected_rows"),
            first_match(severity_conditions).alias("severity"),
        )

    orphans = links.groupBy("relationship").agg(
        F.sum("orphan_rows").alias("orphan_rows")
    )
    key_status, null_status, layer_status = map(
        F.col, ("key_status", "quality_status", "consistency_status")
    )
    issues_by_type = {
        "PK_VIOLATION": classify_issues(
            keys,
            "table_name",
            F.col("null_key_rows") + F.col("duplicate_rows"),
            CRITICAL=key_status == "NULL_KEYS",
            HIGH=key_status == "DUPLICATES",
        ),
        "FK_VIOLATION": classify_issues(
            orphans, "relationship", F.col("orphan_rows"), HIGH=F.col("orphan_rows") > 0
        ),
        "HIGH_NULL_RATE": classify_issues(
            nulls,
            "column_name",
            F.col("null_count"),
            HIGH=null_status == "CRITICAL",
            MEDIUM=null_status == "HIGH",
        ),
        "CONSISTENCY_ISSUE": classify_issues(
            layers,
            "entity",
            F.abs("row_variance"),
            HIGH=layer_status == "SIGNIFICANT",
            MEDIUM=layer_status == "MODERATE",
        ),
    }
    return (
        union_labelled("issue_type", issues_by_type)
        .dropna(subset=["severity"])
        .withColumn("priority", priority("severity"))
    )

import random

import duckdb
import numpy as np
import pytest

from tallyhouse.llm.quality_rules import evaluate_documents, filter_by_quality_rules
from tallyhouse.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_mcd,
)
from tallyhouse.llm.text_statistics import TEXT_STATISTICS_SQL, text_statistics
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose


def test_text_statistics_match_reference_sql(spark):
    rng = random.Random(16)
    fragments = ["a ", "b ", "A\n", "#", "é\t", "\n", "\r"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(150)
    ]
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *random_texts, "a a", "a a a", "a a a a"]
    )
    with duckdb.connect() as conn:
        expected = (
            conn.register("documents", docs.toArrow())
            .sql(TEXT_STATISTICS_SQL)
            .fetchall()
        )
    assert sorted(text_statistics(docs, "doc_id").collect()) == sorted(expected)


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct n-grams, several collisions are expected in the 33 hash bits used as the sort key.
    words = [f"w{i}" for i in range(300_000)]
    counts = text_statistics(
        documents(spark, [" ".join([*words, *words[10:14]])]), "doc_id"
    ).first()
    assert (counts.n_words, counts.n_repeat_words) == (300_004, 8)


def test_chi_square_quantiles_match_tabulated_values():
    quantiles = [chi_square_quantile(0.975, dof) for dof in (1, 2, 6)]
    assert quantiles == pytest.approx([5.024, 7.378, 14.449], abs=1e-3)


def test_mcd_handles_20_percent_outliers_and_group_of_identical_points(spark):
    rng = np.random.default_rng(17)
    covariance = np.array([[400.0, 300.0], [300.0, 900.0]])
    mixed = np.vstack(
        [
            rng.multivariate_normal([50, -20], covariance, 2_400),
            rng.normal(400, 5, (600, 2)),
        ]
    )
    rows = [*(("mixed", point) for point in mixed.tolist()), *[(None, [3.0, 4.0])] * 50]
    points_df = spark.createDataFrame(
        rows, "name string, point array<double>"
    ).coalesce(2)
    estimates = {
        row.name: row for row in fit_mcd(points_df, ["name"], 2, 0.75).collect()
    }

    subset = mixed[:2_250]
    for _ in range(20):
        deviations = mixed - subset.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(np.cov(subset.T)), deviations
        )
        subset = mixed[np.argsort(distances)[:2_250]]
    consistency_factor = 0.75 / (1 - 0.25 * (1 + np.log(4)))
    assert estimates["mixed"].center == pytest.approx(subset.mean(axis=0), abs=1.5)
    estimated_cov = np.reshape(estimates["mixed"].covariance, (2, 2))
    assert estimated_cov == pytest.approx(
        consistency_factor * np.cov(subset.T), rel=0.1
    )
    assert estimates[None][1:] == (
        50,
        pytest.approx([3, 4]),
        pytest.approx([0, 0, 0, 0], abs=1e-9),
    )


def reference_mcd(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit MCD with C-steps on exactly the nearest 75% of points, starting from both the mean and the median."""
    candidates, identity = [], np.eye(6)
    for center, covariance in (points.mean(axis=0), np.cov(points.T, bias=True)), (
        np.median(points, axis=0),
        0,
    ):
        prev_log_det, log_det = np.inf, 1e9
        while prev_log_det - log_det >= 0.01:
            order = np.argsort(reference_mahalanobis(points, center, covariance))
            nearest = points[order[: -(-3 * len(points) // 4)]]
            center = nearest.mean(axis=0)
            covariance = np.cov(nearest.T, bias=True)
            prev_log_det = log_det
            log_det = np.linalg.slogdet(covariance + identity)[1]
        candidates.append(
            (
                log_det,
                center,
                covariance * 0.75 / chi_square_cdf(chi_square_quantile(0.75, 6), 8),
            )
        )
    return min(candidates, key=lambda candidate: candidate[0])[1:]


def reference_mahalanobis(
    points: np.ndarray, center: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    return np.sqrt(
        np.einsum(
            "ij,jk,ik->i",
            points - center,
            np.linalg.inv(covariance + np.eye(6)),
            points - center,
        )
    )


def test_distances_and_kept_flags_match_shrinkage_formula_for_all_group_sizes(spark):
    rng = random.Random(20)
    sizes = (1, 5, 49, 50, 5_000)
    sources = np.repeat(sizes, sizes)
    # The symbol count varies by source, and every ninth text is uppercased to make it an outlier.
    texts = [
        generate_prose(rng, rng.randint(6, 14)).replace(" ", " # ", size % 7)
        for size in sources
    ]
    texts = [text.upper() if i % 9 == 0 else text for i, text in enumerate(texts)]
    pdf = (
        evaluate_documents(documents(spark, texts, source=list(map(str, sources))))
        .orderBy("doc_id")
        .toPandas()
    )
    words, chars = pdf.n_words, pdf.word_chars
    sqrt_ratios = np.sqrt(
        [
            pdf.n_capitals / chars,
            pdf.n_dup_lines / pdf.n_lines,
            pdf.n_repeat_words / words,
        ]
    )
    points = np.column_stack(
        [
            *np.log([words, chars / words]),
            np.sqrt(pdf.n_symbols / words),
            *np.arcsin(sqrt_ratios),
        ]
    )
    points /= [0.5, 0.06, 0.05, 0.06, 0.16, 0.12]

    pooled_fit, expected = reference_mcd(points), []
    for size in sizes:
        group_fit, weight = reference_mcd(points[sources == size]), size**2 / (
            size**2 + 50**2
        )
        center, covariance = (
            weight * group + (1 - weight) * pooled
            for group, pooled in zip(group_fit, pooled_fit)
        )
        between_cov = (
            weight
            * (1 - weight)
            * np.outer(group_fit[0] - pooled_fit[0], group_fit[0] - pooled_fit[0])
        )
        expected.extend(
            reference_mahalanobis(
                points[sources == size], center, covariance + between_cov
            )
        )
    assert pdf.distance.tolist() == pytest.approx(expected, rel=0.02, abs=0.05)
    assert (
        pdf.kept.tolist()
        == [distance <= 6.19 for distance in expected]
        == (pdf.doc_id % 9 > 0).tolist()
    )


def test_outliers_are_detected_per_source(spark):
    rng = random.Random(18)
    # Simulate tables by inserting pipe separators into prose.
    texts = [
        (
            generate_prose(rng, 8)
            if i < 200
            else generate_prose(rng, 8).replace(" ", " | ")
        )
        for i in range(265)
    ]
    sources = ["rare"] + ["news"] * 203 + ["rare"] + [None] * 60
    evaluated_df = evaluate_documents(documents(spark, texts, source=sources))
    assert sorted(row.doc_id for row in evaluated_df.collect() if not row.kept) == [
        200,
        201,
        202,
        203,
        204,
    ]


def test_rejects_only_document_with_mostly_duplicate_short_lines(spark):
    rng = random.Random(19)
    # The repeated lines are synthetic test data.
    clean_texts = [
        *(generate_prose(rng) for _ in range(100)),
        generate_prose(rng) + "\nmiso kendor" * 2,
    ]
    evaluated_df = evaluate_documents(
        documents(spark, [*clean_texts, generate_prose(rng) + "\nmiso kendor" * 18])
    )
    assert [row.doc_id for row in evaluated_df.collect() if not row.kept] == [
        len(clean_texts)
    ]


def test_base_rule_thresholds_are_inclusive_and_duplicate_ids_are_evaluated_independently(
    spark,
):
    words = [f"w{i}" for i in range(60)]
    at_limit = words[:15] * 2 + words[30:]
    over_limit = words[:15] * 2 + words[31:]
    texts = [
        None,
        *(
            " ".join(doc_words)
            for doc_words in (words[:49], words[:50], at_limit, over_limit, at_limit)
        ),
    ]
    docs = documents(spark, texts, [0, 1, 1, 2, None, 2])
    filtered_df = filter_by_quality_rules(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(
        (row.doc_id, len(row.text.split())) for row in filtered_df.collect()
    ) == [(1, 50), (2, 60), (2, 60)]


def test_empty_input_returns_no_rows(no_docs):
    assert filter_by_quality_rules(no_docs).collect() == []

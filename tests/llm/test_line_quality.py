import math
import random
import string
from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm.line_quality import (
    fit_line_model,
    forward_backward,
    filter_by_quality,
    label_lines,
    score_quality,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_prose(rng: random.Random, n_lines: int = 6) -> str:
    """Generate deliberately low-quality prose by uppercasing it and inserting symbols between words."""
    return generate_prose(rng, n_lines).upper().replace(" ", rng.choice([" | ", "$$ "]))


def non_blank_lines(text: str) -> list[str]:
    return [
        trimmed
        for line in text.split("\n")
        if (trimmed := line.strip(string.whitespace))
    ]


def reference_features(line: str, lines: list[str]) -> list[float]:
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#$%&*+<=>@^_~",
        "|/\\[]{}",
        string.whitespace,
    )
    n_bytes = len(line.encode())
    words = line.encode().lower().split()
    return [
        *(
            math.sqrt(sum(char in char_class for char in line) / n_bytes)
            for char_class in char_classes
        ),
        math.log(len(words)),
        1 / len(words),
        math.log(n_bytes / len(words)),
        sum(len(word) <= 3 for word in words) / len(words),
        sum(a == b for a, b in pairwise(words)) / len(words),
        len(set(words)) / len(words),
        math.log(lines.count(line)),
        line[0].isupper(),
        line[-1] in '.!?"',
    ]


def reference_probabilities(
    features: np.ndarray, weights: np.ndarray, agreement: float
) -> dict[tuple[int, ...], float]:
    """Return the probability of every label sequence for one chain of lines, given its standardised features."""
    padded = [features[0], *features, features[-1]]
    log_odds = [
        2 + weights @ [1, *curr, *prev, *next_]
        for prev, curr, next_ in zip(padded, padded[1:], padded[2:])
    ]
    potentials = {
        labels: np.dot(labels, log_odds)
        + agreement * sum(a == b for a, b in pairwise(labels))
        for labels in product([0, 1], repeat=len(log_odds))
    }
    log_partition = np.logaddexp.reduce(list(potentials.values()))
    return {
        labels: math.exp(potential - log_partition)
        for labels, potential in potentials.items()
    }


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    texts = [
        generate_prose(rng) if doc_id % 3 else generate_corrupted_prose(rng)
        for doc_id in range(150)
    ]
    labels = [
        (doc_id, None if doc_id == 7 else int(doc_id % 3 > 0)) for doc_id in range(160)
    ]
    return fit_line_model(
        documents(spark, [*texts, None, ""]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize("agreement", [-1.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force_enumeration(agreement):
    log_odds = np.random.default_rng(5).normal(0, 2, 9)
    bounds = np.array([0, 1, 6, 9])
    labellings = np.array(list(product([0, 1], repeat=9)))
    n_agreements = sum(
        (np.diff(labellings[:, start:end]) == 0).sum(axis=1)
        for start, end in pairwise(bounds)
    )
    weights = np.exp(labellings @ log_odds + agreement * n_agreements)
    marginals, mean_agreements, log_partition = forward_backward(
        log_odds, agreement, bounds
    )
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert mean_agreements == pytest.approx(weights @ n_agreements / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(8)
    edge_case = "É 12 go go Go!\n\n\t[a|b] ~x\r\nÉ 12 go go Go!\n中文?"
    texts = [
        f"{generate_prose(rng, 3)}\n{generate_corrupted_prose(rng, 3)}",
        edge_case,
        "x",
        generate_prose(rng, 2),
    ]
    for text, row in zip(
        texts,
        sorted(score_quality(documents(spark, texts), model).collect()),
        strict=True,
    ):
        lines = non_blank_lines(text)
        features = (
            np.array([reference_features(line, lines) for line in lines]) - model.centre
        ) / model.scale
        probabilities = reference_probabilities(
            features, model.weights, model.agreement
        )
        p_good = sum(
            np.array(labels) * probability
            for labels, probability in probabilities.items()
        )
        assert row.score == pytest.approx(
            np.average(p_good, weights=list(map(len, lines)))
        )


def test_training_minimises_reference_regularised_loss(spark):
    rng = random.Random(9)
    texts = [
        generate_prose(rng, 2),
        generate_corrupted_prose(rng, 3),
        generate_prose(rng, 1),
    ]
    doc_labels = [1, 0, 1]
    docs = documents(spark, texts)
    fitted = fit_line_model(
        docs, spark.createDataFrame(list(enumerate(doc_labels)), LABEL_SCHEMA)
    )

    # Training concatenates the three short documents into one chain, ordered by doc_id hash.
    doc_ids = [
        row.doc_id
        for row in docs.selectExpr("doc_id", "xxhash64(0L, doc_id) lot")
        .orderBy("lot")
        .collect()
    ]
    chain = [
        (line, doc_id) for doc_id in doc_ids for line in non_blank_lines(texts[doc_id])
    ]
    features = np.array(
        [
            reference_features(line, non_blank_lines(texts[doc_id]))
            for line, doc_id in chain
        ]
    )
    features = (features - features.mean(axis=0)) / np.sqrt(features.var(axis=0) + 0.01)
    labels = tuple(doc_labels[doc_id] for _, doc_id in chain)

    def loss(params: np.ndarray) -> float:
        return params @ params / 2 - math.log(
            reference_probabilities(features, params[:-1], params[-1])[labels]
        )

    solution = np.append(fitted.weights, fitted.agreement)
    gradient = [
        (loss(solution + step) - loss(solution - step)) / 2e-5
        for step in 1e-5 * np.eye(len(solution))
    ]
    assert np.abs(gradient).max() < 0.01 and loss(solution) < loss(0 * solution) / 2


def test_filter_keeps_only_clean_held_out_documents(spark, model):
    rng = random.Random(6)
    docs = documents(
        spark,
        [
            generate_prose(rng) if i % 2 else generate_corrupted_prose(rng)
            for i in range(40)
        ],
    )
    filtered_df = filter_by_quality(docs, model, 0.7)
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.collect()) == sorted(
        docs.where("doc_id % 2 = 1").collect()
    )


def test_mixed_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(7)
    docs = documents(
        spark, [f"{generate_prose(rng, 5)}\n\n{generate_corrupted_prose(rng, 4)}"]
    )
    lines, (row,) = (
        sorted(label_lines(docs, model).collect()),
        score_quality(docs, model).collect(),
    )
    assert [line.line_number for line in lines if line.p_good < 0.5] == [6, 7, 8, 9]
    weighted_mean = np.average(
        [line.p_good for line in lines], weights=[len(line.line) for line in lines]
    )
    assert row[1:] == (pytest.approx(weighted_mean), 9, 4)


def test_edge_case_texts_are_scored_and_blank_texts_score_zero(
    odd_docs, no_docs, model
):
    scores = [row.score for row in sorted(score_quality(odd_docs, model).collect())]
    assert (
        len(scores) == len(EDGE_CASE_TEXTS)
        and scores[:3] == [0, 0, 0]
        and scores[4] == scores[5]
    )
    assert all(0 <= score <= 1 for score in scores)
    assert filter_by_quality(odd_docs.where("doc_id < 3"), model, 0.7).collect() == []
    assert filter_by_quality(no_docs, model, 0.7).collect() == []


def test_model_fitted_without_labels_keeps_all_non_blank_documents(spark, odd_docs):
    untrained_model = fit_line_model(odd_docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert (
        filter_by_quality(odd_docs, untrained_model, 0.7).count()
        == len(EDGE_CASE_TEXTS) - 3
    )


def test_model_fitted_on_empty_corpus_keeps_all_non_blank_documents(
    spark, odd_docs, no_docs
):
    untrained_model = fit_line_model(
        no_docs, spark.createDataFrame([(1, 0), (2, 1)], LABEL_SCHEMA)
    )
    assert (
        filter_by_quality(odd_docs, untrained_model, 0.7).count()
        == len(EDGE_CASE_TEXTS) - 3
    )


def test_rows_at_threshold_are_kept_unchanged(spark, model):
    # The last text is deliberately malformed: its second byte is invalid UTF-8.
    docs = spark.sql(
        "VALUES (1L, NULL), (2L, ''), (3L, string(X'61FF')) AS docs(doc_id, text)"
    )
    filtered_df = filter_by_quality(docs, model, threshold=0)
    assert sorted(filtered_df.selectExpr("doc_id", "hex(text)").collect()) == [
        (1, None),
        (2, ""),
        (3, "61FF"),
    ]

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.fitting import sample_labelled_docs, minimize
from tallyhouse.llm.toxicity import (
    TERM_BITS,
    _Features,
    _predict_out_of_fold,
    fit_chain,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    generate_prose,
)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return synthetic documents and labels. Rude words start with ``grumb`` and menacing words with ``zork``."""
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(600):
        rude = rng.random() < 0.2
        menacing = rng.random() < 0.1
        stems = ["grumb"] * 3 * rude + ["zork"] * 3 * menacing
        texts.append(
            " ".join(
                [
                    generate_prose(rng, 2),
                    *(f"{stem}{rng.randrange(10**6)}" for stem in stems),
                ]
            )
        )
        labels.append(
            (
                doc_id,
                int(rude),
                None if doc_id % 9 == 0 else int(menacing),
                int(rude or menacing),
            )
        )
    return documents(spark, texts), spark.createDataFrame(
        labels, "doc_id long, rude int, menacing int, toxic int"
    )


@pytest.fixture(scope="module")
def chain(corpus):
    docs, labels = corpus
    return fit_chain(docs, labels.where("doc_id < 400"), ["rude", "menacing", "toxic"])


def test_per_category_accuracy_on_held_out_documents(corpus, chain):
    docs, labels = corpus
    rows = (
        score_toxicity(docs, chain)
        .join(labels, "doc_id")
        .where("doc_id >= 400")
        .dropna()
        .collect()
    )
    for category in (classifier.category for classifier in chain.links):
        assert (
            np.mean([(row[f"p_{category}"] >= 0.5) == row[category] for row in rows])
            > 0.98
        )


def test_final_classifier_uses_earlier_predictions_as_features(chain):
    assert [
        len(classifier.weights) - len(chain.terms) for classifier in chain.links
    ] == [2, 3, 4]
    assert (chain.links[-1].weights[-2:] > 0).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    unique_terms = pa.array([[row] for row in range(80)])
    target = np.arange(80) // 4 % 2
    probs = _predict_out_of_fold(
        _Features.of(unique_terms, pa.array([[50]] * 80), np.full(80, 50)),
        80,
        target,
        np.arange(80) % 4,
    )
    assert probs[target == 1].mean() == pytest.approx(probs[target == 0].mean())


def test_edge_case_texts_score_as_non_toxic(odd_docs, no_docs, chain):
    scores = [row.p_toxic for row in score_toxicity(odd_docs, chain).collect()]
    assert (
        len(scores) == len(EDGE_CASE_TEXTS)
        and max(scores) < 0.5
        and scores[0] == scores[1]
    )
    assert score_toxicity(no_docs, chain).collect() == []


def test_chain_matches_dense_reference_fitted_by_newtons_method(corpus, chain):
    def extract_features(text: str) -> list[float]:
        words = reference_tokenize(text, "[a-z0-9]+")
        terms = [f"{word} " for word in words] + [
            word[:n] for word in words for n in range(3, min(len(word), 8) + 1)
        ]
        counts = Counter(
            xxh3_64_intdigest(term.encode()) >> 64 - TERM_BITS for term in terms
        )
        return [
            *np.log1p([counts[term] for term in chain.terms.to_pylist()]),
            1,
            np.log1p(len(words) / 100),
        ]

    def fit_weights(x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> np.ndarray:
        weights, x_fit = np.zeros(x.shape[1]), x[mask]
        for step in np.linspace(0.1, 1, 25):
            p = 1 / (1 + np.exp(3 - x_fit @ weights))
            hessian = x_fit.T * (p * (1 - p)) @ x_fit + np.eye(len(weights))
            weights -= step * np.linalg.solve(
                hessian, x_fit.T @ (p - y[mask]) + weights
            )
        return weights

    docs, labels = corpus
    x_all = np.array([extract_features(row.text) for row in sorted(docs.collect())])
    x_train, folds = x_all[:400], np.arange(400) % 4
    for y in np.array([row[1:] for row in sorted(labels.collect())[:400]], float).T:
        has_label = ~np.isnan(y)
        oof_scores = np.zeros(400)
        for fold in range(4):
            oof_scores[folds == fold] = x_train[folds == fold] @ fit_weights(
                x_train, y, has_label & (folds != fold)
            )
        x_all = np.column_stack(
            [x_all, 1 / (1 + np.exp(3 - x_all @ fit_weights(x_train, y, has_label)))]
        )
        x_train = np.column_stack([x_train, 1 / (1 + np.exp(3 - oof_scores))])
    actual = np.array(
        [row[1:] for row in sorted(score_toxicity(docs, chain).collect())]
    )
    assert actual == pytest.approx(x_all[:, -3:], abs=0.01)


def test_toxicity_clusters_are_learned_from_overall_label_only(corpus):
    docs, labels = corpus
    chain = fit_chain(
        docs, labels.where("doc_id < 400").select("doc_id", "toxic"), ["toxic"], kinds=2
    )
    assert [classifier.keywords[0] for classifier in chain.links[:2]] == [
        "grumb",
        "zork",
    ]
    assert chain.links[0].examples + chain.links[1].examples == chain.links[2].examples
    rows = (
        score_toxicity(docs, chain)
        .join(labels, "doc_id")
        .where("doc_id >= 400 AND rude + menacing < 2")
        .collect()
    )
    assert all(
        (row.p_kind_1 > 0.5, row.p_kind_2 > 0.5) == (row.rude, row.menacing)
        for row in rows
    )


def test_category_without_examples_returns_null_probability(corpus, odd_docs, no_docs):
    for docs, labels in (odd_docs, corpus[1].where(F.lit(False))), (no_docs, corpus[1]):
        untrained = fit_chain(docs, labels, ["toxic"], kinds=2)
        assert [
            probs.to_pylist()
            for probs in untrained.probabilities(pa.array(["", "any text"]))
        ] == [[None] * 2] * 3


def test_training_sample_is_capped_at_max_rows(corpus):
    assert sample_labelled_docs(*corpus, max_rows=25).count() == 25


def test_optimizer_converges_on_ill_conditioned_quadratic():
    coeffs = np.array([1.0, 30.0, 900.0])
    solution = minimize(
        lambda x: (coeffs @ (x - 2) ** 2, 2 * coeffs * (x - 2)),
        np.zeros(3),
        tolerance=1e-12,
    )
    assert solution == pytest.approx(2, abs=1e-4)

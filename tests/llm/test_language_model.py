import random
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language_model import score_corpus
from tallyhouse.llm.ngram_counts import plan_range_levels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    generate_prose,
)


def ngrams(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [" start", " start", *reference_tokenize(text), " end"]
    return [
        [tuple(tokens[end - order : end]) for order in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


@pytest.mark.parametrize(
    "fan_out", [100, 3], ids=["direct", "through two levels of relays"]
)
def test_scores_match_reference_across_many_blocks_and_ranges(spark, fan_out):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(rng) for _ in range(60))]
    partition_options = {"block_bytes": 5_000, "range_keys": 2_000, "fan_out": fan_out}
    result = score_corpus(
        documents(spark, texts), F.col("doc_id") % 4 > 0, 3, 0.5, **partition_options
    )
    counts = Counter(
        gram
        for n, text in enumerate(texts)
        if n % 4
        for grams in ngrams(text)
        for gram in grams
    )
    context_counts = Counter()
    vocab_size = sum(len(gram) == 1 for gram in counts)
    for gram, count in counts.items():
        context_counts[gram[:-1]] += count

    def interpolate_probability(grams: list[tuple]) -> float:
        seen = [gram for gram in grams if context_counts[gram[:-1]]]
        weights = result.weights[
            len(seen),
            context_counts[seen[-1][:-1]].bit_length() - 1 if len(seen) > 1 else 0,
        ]
        estimates = [
            1 / (vocab_size + 1),
            *(counts[gram] / context_counts[gram[:-1]] for gram in seen),
        ]
        return weights[: len(estimates)] @ estimates

    for row, text in zip(sorted(result.scores.collect()), texts, strict=True):
        unigram_counts = [counts[grams[0]] for grams in ngrams(text)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            context_counts[()],
        )
        assert row.unigram_score == pytest.approx(
            sum(
                log10((count + 1) / (context_counts[()] + vocab_size + 1))
                for count in unigram_counts
            )
        )
        assert row.score == pytest.approx(
            sum(log10(interpolate_probability(grams)) for grams in ngrams(text))
        )
    assert result.weights.sum(axis=-1) == pytest.approx(1)
    assert not result.weights[1, :, 2:].any() and not result.weights[2, :, 3].any()


@pytest.mark.parametrize("n_ranges", [134, 13_400, 1_340_000, 134_000_000])
def test_fan_out_stays_bounded_as_corpus_grows(n_ranges):
    levels = plan_range_levels(n_ranges, 2_048)
    assert levels[-1] == n_ranges and len(levels) <= 3
    assert all(finer <= 2_048 * coarser for coarser, finer in pairwise([1, *levels]))


def test_weights_match_reference_leave_one_out_em(spark):
    rng = random.Random(5)
    texts = [
        " ".join(str(int(rng.paretovariate(0.7))) for _ in range(80))
        + " a b c" * (n % 3)
        for n in range(40)
    ]
    vocab_size = len({grams[0] for text in texts for grams in ngrams(text)})
    held_out = []
    for i, text in enumerate(texts):
        train_ngrams = [
            gram
            for other in texts[:i] + texts[i + 1 :]
            for grams in ngrams(other)
            for gram in grams
        ]
        counts, context_counts = Counter(train_ngrams), Counter(
            gram[:-1] for gram in train_ngrams
        )
        for grams in ngrams(text):
            seen = [
                context_counts[gram[:-1]] for gram in grams if context_counts[gram[:-1]]
            ]
            estimates = [
                counts[gram] / max(context_counts[gram[:-1]], 1) for gram in grams
            ]
            held_out.append(
                (
                    len(seen),
                    seen[-1].bit_length() - 1 if seen[1:] else 0,
                    [1 / (vocab_size + 1), *estimates],
                )
            )

    max_order, count_bucket, estimates = map(np.array, zip(*held_out))
    weights = np.repeat(np.tri(4)[:, None], 64, axis=1)
    for _ in range(200):
        weighted_probs = weights[max_order, count_bucket] * estimates
        expected_counts = np.zeros_like(weights)
        np.add.at(
            expected_counts,
            (max_order, count_bucket),
            weighted_probs / weighted_probs.sum(axis=1, keepdims=True),
        )
        pooled = expected_counts.sum(axis=1, keepdims=True) + np.tri(4)[:, None]
        expected_counts += 5 * pooled / pooled.sum(axis=2, keepdims=True)
        weights = expected_counts / expected_counts.sum(axis=2, keepdims=True)
    actual = score_corpus(documents(spark, texts), F.lit(True)).weights[
        max_order, count_bucket
    ]
    log_likelihoods = [
        np.log((mixture * estimates).sum(axis=1)).mean()
        for mixture in (actual, weights[max_order, count_bucket])
    ]
    assert np.abs(actual - weights[max_order, count_bucket]).mean() < 0.02
    assert log_likelihoods[0] == pytest.approx(log_likelihoods[1], rel=1e-3)


def test_held_out_tuning_prefers_bigrams_for_bigram_generated_texts(spark):
    rng, texts = random.Random(3), []
    for _ in range(200):
        words = [rng.randrange(300)]
        for _ in range(60):
            words.append((words[-1] * 7 + rng.randrange(4)) % 300)
        texts.append(" ".join(map(str, words)))
    result = score_corpus(
        documents(spark, texts), F.col("doc_id") >= 20, tuning_share=1
    )
    assert result.weights[3, 2, 2] > 0.8
    assert all(
        row.score > row.unigram_score / 2
        for row in result.scores.where("NOT training").collect()
    )


def test_weights_are_fitted_on_all_training_texts_by_default(spark):
    rng = random.Random(4)
    docs_df = documents(spark, [generate_prose(rng) for _ in range(30)])
    is_training = F.col("doc_id") >= 5
    assert score_corpus(docs_df, is_training).weights == pytest.approx(
        score_corpus(docs_df, is_training, tuning_share=1).weights
    )


def test_all_tokens_are_out_of_vocabulary_without_training_texts(spark):
    rows = score_corpus(
        documents(spark, ["a b", None], [None, None]), F.col("doc_id") > 0
    ).scores.collect()
    assert sorted(row[1:] for row in rows) == [
        (False, 1, 0, 0, 0.0, 0.0),
        (False, 3, 0, 0, 0.0, 0.0),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert score_corpus(no_docs, F.lit(True)).scores.collect() == []

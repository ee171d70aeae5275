"""Score texts with an n-gram model trained on the same corpus and smoothed by deleted interpolation.

A token's probability interpolates the uniform distribution with the maximum-likelihood estimate of each order. The
weights depend on a bucket: the longest context seen in training, and the integer log2 of that context's count. They are
learned by expectation-maximisation on leave-one-out counts: each tuning text is subtracted from the counts and
predicted from the remainder.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import get_segment_ids
from tallyhouse.llm.ngram_counts import Block, BlockCounts, count_ngrams
from tallyhouse.llm.tasks import select_texts
from tallyhouse.session import changed_settings
from tallyhouse.sources.files import materialize

MAX_ORDER = 5
_COUNT_CLASSES = 64
# Held-out estimates are averaged within the cells of a fixed-size log-scale grid, with two steps per power of two.
_GRID_STEPS, _STEPS_PER_OCTAVE = 128, 2
_SLICE_TOKENS = 2**16
# Prior strength, in held-out tokens. Each bucket is smoothed towards the pooled weights for its context length.
_PRIOR_TOKENS = 5.0


@dataclass(frozen=True)
class ScoredCorpus:
    """Per-text ``scores`` and the interpolation ``weights[orders in use, count class]``, uniform weight first."""

    scores: DataFrame
    weights: np.ndarray


def score_corpus(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    tuning_share: float = 1.0,
    block_bytes: int = 8 * 2**20,
    range_keys: int = 1_000_000,
    fan_out: int = 2_048,
) -> ScoredCorpus:
    """Train on the documents for which ``training`` is true, and score every text in full.

    Tokens are words split on ASCII whitespace, with A to Z lower-cased, plus an end-of-text token; a null or empty text
    has only that token. Out-of-vocabulary words map to one additional unknown token. ``tuning_share`` of the training
    documents (all by default, otherwise sampled by hash) are held out in turn to fit the weights; the final counts
    include them.

    ``scores`` has ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``unigram_score`` (log10 probability with add-one smoothing) and ``score`` (log10 probability under the model, which
    is biased towards its training texts). Duplicate rows are counted and scored separately. Without training documents
    every token is unknown, and scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    is_training = F.coalesce(training, F.lit(False))
    is_tuning = is_training & (F.abs(F.xxhash64("doc_id") / 2.0**63) <= tuning_share)
    texts = select_texts(docs, is_training.alias("training"), is_tuning.alias("tuning"))
    corpus = count_ngrams(texts, order, block_bytes, range_keys, fan_out)
    model = _InterpolatedNgramModel(order, corpus.texts, corpus.tokens, corpus.types)

    sum_columns = ["tokens", *(f"estimates_{i}" for i in range(order))]
    cell_schema = "cell long, " + ", ".join(f"{name} double" for name in sum_columns)
    held_out = corpus.map_blocks(
        model.held_out_cells, cell_schema, tuning_only=True
    ).groupBy("cell")
    # Tuning shuffles nearly as much data as scoring, so its shuffle files must be cleaned up before scoring starts.
    with changed_settings(
        docs.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        cell_totals = materialize(
            held_out.agg(*(F.sum(name).alias(name) for name in sum_columns)),
            "held-out-cells",
        )
    cells = cell_totals.toArrow().sort_by("cell")
    weights = model.fit_weights(*(column.to_numpy() for column in cells.columns))

    schema = """doc_id long, training boolean, n_tokens long, n_known long, train_tokens long,
        unigram_score double, score double"""
    return ScoredCorpus(
        corpus.map_blocks(
            lambda block, counts: model.score(block, counts, weights), schema
        ),
        weights,
    )


@dataclass(frozen=True)
class _InterpolatedNgramModel:
    order: int
    texts: int
    tokens: int
    types: int

    @property
    def grid(self) -> tuple[int, ...]:
        return self.order + 1, _COUNT_CLASSES, *[_GRID_STEPS] * self.order

    def held_out_cells(self, block: Block, counts: BlockCounts) -> Sequence[np.ndarray]:
        """Return the id, token count and summed estimates of each occupied grid cell.

        Tokens are binned by bucket and estimates, both computed with the token's own text left out of the counts.
        """
        text_ids = get_segment_ids(block.bounds)
        lengths = np.diff(block.bounds)
        loo_counts = []
        for ids, totals in counts:
            keys, inverse, own_counts = np.unique(
                text_ids * len(totals) + ids, return_inverse=True, return_counts=True
            )
            loo_counts.append((inverse, totals[keys % len(totals)] - own_counts))
        cells, probs = [], []
        for _, _, bucket, estimates in _iter_ngram_estimates(
            block, loo_counts, self.texts - 1, self.tokens - lengths
        ):
            bins = np.rint(
                -_STEPS_PER_OCTAVE * np.log2(np.maximum(estimates, 1e-300))
            ).astype(np.int64)
            cells.append(np.ravel_multi_index((*bucket, *bins), self.grid, mode="clip"))
            probs.append(estimates.astype(np.float32))
        encoded = pa.array(np.concatenate(cells)).dictionary_encode()
        indices = encoded.indices.to_numpy()
        return encoded.dictionary, *(
            np.bincount(indices, values).astype(float)
            for values in (None, *np.hstack(probs))
        )

    def fit_weights(
        self, cells: np.ndarray, n_tokens: np.ndarray, *sums: np.ndarray
    ) -> np.ndarray:
        depth, count_class, *_ = np.unravel_index(cells, self.grid)
        estimates = np.column_stack(
            [
                np.full(len(cells), 1 / (self.types + 1)),
                *(total / n_tokens for total in sums),
            ]
        )
        n_orders = self.order + 1
        bucket = depth * _COUNT_CLASSES + count_class
        order_mask = np.tri(n_orders)[:, None, :]
        weights = _normalize(np.repeat(order_mask, _COUNT_CLASSES, axis=1))
        for _ in range(200):
            soft_counts = (
                _normalize(weights[depth, count_class] * estimates) * n_tokens[:, None]
            )
            expected = np.column_stack(
                [
                    np.bincount(bucket, col, n_orders * _COUNT_CLASSES)
                    for col in soft_counts.T
                ]
            )
            expected = expected.reshape(weights.shape)
            pooled_weights = _normalize(
                expected.sum(axis=1, keepdims=True) + order_mask
            )
            prev_weights = weights
            weights = _normalize(expected + _PRIOR_TOKENS * pooled_weights)
            if np.abs(weights - prev_weights).max() < 1e-4:
                break
        return weights

    def score(self, block: Block, counts: BlockCounts, weights: np.ndarray) -> Sequence:
        lengths = np.diff(block.bounds)
        train_tokens = np.full(len(lengths), self.tokens)
        sums = np.zeros((3, len(lengths)))
        for text_ids, word_counts, bucket, estimates in _iter_ngram_estimates(
            block, counts, self.texts, train_tokens
        ):
            token_weights = weights[bucket]
            probs = token_weights[:, 0] / (self.types + 1) + np.einsum(
                "to,ot->t", token_weights[:, 1:], estimates
            )
            unigram_probs = (word_counts + 1) / (self.tokens + self.types + 1)
            for total, values in zip(
                sums, (word_counts > 0, np.log10(unigram_probs), np.log10(probs))
            ):
                total += np.bincount(text_ids, values, len(lengths))
        return (
            block.doc_ids,
            block.training,
            lengths,
            sums[0].astype(np.int64),
            train_tokens,
            sums[1],
            sums[2],
        )


def _iter_ngram_estimates(
    block: Block, counts: BlockCounts, n_texts: int, train_tokens: np.ndarray
) -> Iterator[tuple]:
    """Yield the text indices, unigram counts, buckets and per-order estimates for each slice of tokens.

    Every word is followed by a token, so a context's count is that of the shorter n-gram one token earlier.
    """
    block_text_ids = get_segment_ids(block.bounds)
    for start in range(0, len(block_text_ids), _SLICE_TOKENS):
        positions = np.arange(start, min(start + _SLICE_TOKENS, len(block_text_ids)))
        text_ids = block_text_ids[positions]
        is_text_start = block.bounds[text_ids] == positions
        freqs = np.array([totals[ids[positions]] for ids, totals in counts])
        prefix_freqs = [
            np.where(is_text_start, n_texts, totals[ids[positions - 1]])
            for ids, totals in counts[:-1]
        ]
        context_freqs = np.array([train_tokens[text_ids], *prefix_freqs])
        depth = np.count_nonzero(context_freqs, axis=0)
        deepest_freq = np.where(
            depth > 1, context_freqs[depth - 1, positions - start], 1
        )
        yield text_ids, freqs[0], (
            depth,
            np.log2(deepest_freq).astype(np.int64),
        ), freqs / np.maximum(context_freqs, 1)


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)

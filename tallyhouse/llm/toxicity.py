"""Multi-label toxicity classification with a classifier chain of logistic regressions.

Each classifier takes the text's term features and the predicted probabilities of the preceding categories. Training
uses out-of-fold predictions for those probabilities, so they reflect the earlier classifiers' accuracy on unseen text.
Terms are words and word prefixes, which match inflected and compound forms in any language. Feature hashing maps them
to a fixed-width vector, which bounds the model size regardless of how many terms are selected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    gather_lists,
    list_array,
    split_words,
    count_values,
)
from tallyhouse.llm.fitting import sample_labelled_docs, minimize, sigmoid
from tallyhouse.llm.tasks import map_batches, map_texts, iter_text_batches
from tallyhouse.sources.files import materialize

TERM_BITS = 25
_STEM_LENGTHS = range(3, 9)
# Critical value of the likelihood-ratio test: about one term in ten thousand exceeds it by chance.
_MIN_LR_STATISTIC = 15.0
# Common words become significant from even a small bias, such as their language, and would only bloat the sample.
_MIN_ODDS_RATIO = 3.0
_L2_PENALTY = 1.0
# The prior assumes that each category is rare.
_PRIOR_LOG_ODDS = -3.0
_CLUSTERING_STARTS = 10
_CLUSTERING_STEPS = 20
_KEYWORDS = 3


@dataclass(frozen=True)
class _Features:
    """Sparse term features in COO format, plus dense features: intercept, text length and preceding probabilities."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(
        cls, terms: pa.ListArray, counts: pa.ListArray, n_words: np.ndarray
    ) -> "_Features":
        dense = np.column_stack(
            [np.ones(len(terms)), np.log1p(np.asarray(n_words) / 100)]
        )
        rows = terms.value_parent_indices().to_numpy()
        return cls(
            rows,
            terms.flatten().to_numpy(),
            np.log1p(counts.flatten().to_numpy()),
            dense,
        )

    def with_column(self, column: np.ndarray) -> "_Features":
        return _Features(
            self.rows, self.columns, self.values, np.column_stack([self.dense, column])
        )

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        sparse = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.dense)
        )
        return _PRIOR_LOG_ODDS + sparse + self.dense @ weights[-self.dense.shape[1] :]


@dataclass(frozen=True)
class CategoryClassifier:
    """A binary classifier for one category, with its number of positive ``examples``.

    ``weights`` holds the coefficients for the chain's terms, the intercept, text length and each preceding category.
    Only categories discovered by clustering have ``keywords``.
    """

    category: str
    examples: int
    keywords: tuple[str, ...]
    weights: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    """Classifiers in prediction order (``links``) and their shared vocabulary of hashed ``terms``."""

    links: tuple[CategoryClassifier, ...]
    terms: pa.Int64Array

    def probabilities(self, texts: pa.Array) -> list[pa.Array]:
        features = _Features.of(*_count_terms(texts, self.terms))
        predictions = []
        for classifier in self.links:
            features = features.with_column(
                sigmoid(features.log_odds(classifier.weights))
            )
            predictions.append(
                pa.array(
                    features.dense[:, -1],
                    mask=np.full(len(texts), not classifier.examples),
                )
            )
        return predictions


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    kinds: int = 0,
    max_rows: int = 20_000,
    folds: int = 4,
) -> ClassifierChain:
    """Fit a classifier chain on ``categories``, which are binary columns of ``labels``, in the given order.

    If only overall toxicity is labelled, set ``kinds`` to prepend that many subcategories to the chain. They are
    discovered by clustering the last category's positive documents on their discriminative terms, and are named
    ``kind_1``, ``kind_2``, etc. in descending order of size.

    At most ``max_rows`` labelled documents are used. Feature selection runs in Spark, and only the selected terms'
    counts are collected. A null label excludes the document from that category's fit, and rows are not deduplicated.
    If there are no labels or documents, every category has zero examples.
    """
    target_cols = [
        F.coalesce((F.col(name).cast("int") > 0).cast("int"), F.lit(-1))
        for name in categories
    ]
    valid_labels = labels.select("doc_id", *categories).dropna(
        how="all", subset=list(categories)
    )
    sample = sample_labelled_docs(docs, valid_labels, max_rows).select(
        "doc_id", "text", F.array(*target_cols).alias("targets")
    )
    sample = materialize(sample, "toxicity-sample")
    terms, spellings = (
        column.combine_chunks()
        for column in _select_discriminative_terms(sample, len(categories)).columns
    )

    def count_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_batches(batches):
            yield batch["doc_id"], batch["targets"], *_count_terms(batch["text"], terms)

    schema = "doc_id long, targets array<int>, terms array<long>, counts array<long>, n_words long"
    table = map_batches(sample, count_batch_terms, schema).toArrow().sort_by("doc_id")
    features = _Features.of(
        *(table[name].combine_chunks() for name in ("terms", "counts", "n_words"))
    )
    targets = (
        pc.list_flatten(table["targets"]).to_numpy().reshape(-1, len(categories)).T
    )
    category_specs = [
        (
            f"kind_{rank}",
            np.where(targets[-1] < 0, -1, members),
            tuple(spellings.take(top_terms).to_pylist()),
        )
        for rank, (members, top_terms) in enumerate(
            _discover_categories(features, targets[-1] > 0, spellings, kinds), 1
        )
    ]
    category_specs += [(name, target, ()) for name, target in zip(categories, targets)]

    fold_ids = np.arange(len(table)) % folds
    classifiers = []
    for name, target, keywords in category_specs:
        weights = _fit_classifier(features, len(terms), target, target >= 0)
        classifiers.append(
            CategoryClassifier(name, int(np.sum(target > 0)), keywords, weights)
        )
        if len(classifiers) < len(category_specs):
            features = features.with_column(
                _predict_out_of_fold(features, len(terms), target, fold_ids)
            )
    return ClassifierChain(tuple(classifiers), terms)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score each document's full text, returning ``doc_id`` and a probability column ``p_<category>`` per category.

    The probability is null for categories without positive examples. Null text is scored as an empty string, which has
    no terms. Duplicate rows are preserved, and other columns are ignored.
    """
    return map_texts(
        docs,
        chain.probabilities,
        ", ".join(f"`p_{clf.category}` double" for clf in chain.links),
    )


def _discover_categories(
    features: _Features, row_mask: np.ndarray, spellings: pa.Array, count: int
) -> Iterator[tuple]:
    """Yield the membership mask and top terms for ``count`` clusters of the selected rows. Clusters may be empty."""
    entry_mask = row_mask[features.rows]
    rows, row_ids = np.unique(features.rows[entry_mask], return_inverse=True)
    terms, values = features.columns[entry_mask], features.values[entry_mask]
    cluster_ids = np.full(len(row_mask), -1)
    if count and len(rows):
        values = values / np.sqrt(np.bincount(row_ids, values**2))[row_ids]
        runs = (
            _spherical_kmeans(row_ids, terms, values, count, seed)
            for seed in range(_CLUSTERING_STARTS)
        )
        cluster_ids[rows] = max(
            runs, key=lambda cosines: cosines.max(axis=0).sum()
        ).argmax(axis=0)
    for cluster in sorted(
        range(count), key=lambda cluster_id: -np.sum(cluster_ids == cluster_id)
    ):
        members = cluster_ids == cluster
        term_ids, frequencies = count_values(features.columns[members[features.rows]])
        scores = frequencies**2 / np.bincount(features.columns)[term_ids]
        # A word and its prefixes score about the same, so keep only the highest-scoring term per stem.
        term_spellings = spellings.take(term_ids).to_pylist()
        best_by_stem = {}
        for _, spelling, term_id in sorted(
            zip(scores, term_spellings, term_ids), reverse=True
        ):
            best_by_stem.setdefault(spelling[: _STEM_LENGTHS[0]], term_id)
        yield members, pa.array(list(best_by_stem.values())[:_KEYWORDS], pa.int64())


def _spherical_kmeans(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Cluster sparse unit rows with k-means++ style initialization and return centroid-to-row cosine similarities."""

    def compute_centroid_cosines(members: np.ndarray) -> np.ndarray:
        centroid = np.bincount(columns, values * members[rows])
        return np.bincount(rows, values * centroid[columns]) / (
            np.linalg.norm(centroid) or 1
        )

    rng, cosines = np.random.default_rng(seed), np.zeros((0, rows[-1] + 1))
    row_ids = np.arange(cosines.shape[1])
    while (
        len(cosines) < count
        and (sq_dists := np.round(1 - cosines.max(axis=0, initial=0), 9) ** 2).any()
    ):
        cosines = np.vstack(
            [
                cosines,
                compute_centroid_cosines(
                    row_ids == rng.choice(row_ids, p=sq_dists / sq_dists.sum())
                ),
            ]
        )
    for _ in range(_CLUSTERING_STEPS):
        cosines = np.array(
            [
                compute_centroid_cosines(cosines.argmax(axis=0) == cluster)
                for cluster in range(len(cosines))
            ]
        )
    return cosines


def _predict_out_of_fold(
    features: _Features, n_terms: int, target: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a classifier trained on the other folds."""
    predictions = np.zeros(len(target))
    for fold in np.unique(fold_ids):
        holdout_mask = fold_ids == fold
        weights = _fit_classifier(
            features, n_terms, target, (target >= 0) & ~holdout_mask
        )
        predictions[holdout_mask] = sigmoid(features.log_odds(weights))[holdout_mask]
    return predictions


def _fit_classifier(
    features: _Features, n_terms: int, target: np.ndarray, used: np.ndarray
) -> np.ndarray:
    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features.log_odds(weights)
        errors = (sigmoid(log_odds) - target) * used
        term_gradient = np.bincount(
            features.columns, features.values * errors[features.rows], n_terms
        )
        loss = (np.logaddexp(0, log_odds) - target * log_odds)[
            used
        ].sum() + _L2_PENALTY * (weights @ weights) / 2
        return (
            loss,
            np.concatenate([term_gradient, errors @ features.dense])
            + _L2_PENALTY * weights,
        )

    return minimize(
        compute_loss_and_gradient, np.zeros(n_terms + features.dense.shape[1])
    )


def _select_discriminative_terms(sample: DataFrame, n_categories: int) -> pa.Table:
    """Return the ``term`` hash and a ``spelling`` for each term significantly overrepresented in any category."""
    count_cols = ["everywhere", *(f"category_{i}" for i in range(n_categories))]

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_batches(batches):
            tokenized = _Terms.of(batch["text"])
            terms, first_indices = np.unique(tokenized.hashes, return_index=True)
            text_ids, term_ids, _ = tokenized.counts(pa.array(terms))
            label_masks = (
                batch["targets"].flatten().to_numpy().reshape(-1, n_categories).T > 0
            )
            counts = (
                np.bincount(ids, minlength=len(terms))
                for ids in (
                    term_ids,
                    *(term_ids[mask[text_ids]] for mask in label_masks),
                )
            )
            yield terms, tokenized.spellings.take(first_indices), *counts

    partial_counts = map_batches(
        sample,
        count_doc_frequencies,
        "term long, spelling string, "
        + ", ".join(f"{name} long" for name in count_cols),
    )
    sums = [F.sum(name).alias(name) for name in count_cols]
    term_counts = partial_counts.groupBy("term").agg(
        F.rtrim(F.min("spelling")).alias("spelling"), *sums
    )
    counts = materialize(term_counts.where(F.col("everywhere") > 1), "toxicity-terms")
    grand_total, *category_totals = counts.agg(*sums).first()
    lr_statistics = [
        F.expr(_likelihood_ratio_sql(name, "everywhere", total / grand_total))
        for name, total in zip(count_cols[1:], category_totals)
        if total and total < grand_total
    ]
    selected_terms = counts.where(
        F.array_max(F.array(F.lit(0.0), *lr_statistics)) >= _MIN_LR_STATISTIC
    )
    return selected_terms.select("term", "spelling").toArrow().sort_by("term")


def _likelihood_ratio_sql(successes: str, trials: str, base_rate: float) -> str:
    """Build SQL for the binomial likelihood-ratio statistic, or 0 unless the odds ratio exceeds ``_MIN_ODDS_RATIO``."""
    failures = f"({trials} - {successes})"
    return f"""if({successes} <= {failures} * {_MIN_ODDS_RATIO * base_rate / (1 - base_rate)}D, 0, 2 * (
        {successes} * ln({successes} / ({trials} * {base_rate}D))
        + if({failures} = 0, 0, {failures} * ln({failures} / ({trials} * {1 - base_rate}D)))))"""


def _count_terms(
    texts: pa.Array, terms: pa.Int64Array
) -> tuple[pa.ListArray, pa.ListArray, np.ndarray]:
    """Return the indices of the matching ``terms``, their frequencies and the word count for each text."""
    tokenized = _Terms.of(texts)
    text_ids, term_ids, counts = tokenized.counts(terms)
    offsets = text_ids.searchsorted(np.arange(len(texts) + 1))
    return (
        list_array(term_ids, offsets),
        list_array(counts, offsets),
        np.diff(tokenized.bounds),
    )


@dataclass(frozen=True)
class _Terms:
    """Texts as dictionary-encoded ``words``, plus each word's terms. ``sources`` maps each term to its word index."""

    words: pa.Array
    bounds: np.ndarray
    sources: np.ndarray
    spellings: pa.Array
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Terms":
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        encoded_words = words.values.dictionary_encode()
        vocabulary = pc.utf8_lower(encoded_words.dictionary.cast(pa.string()))
        lengths = pc.utf8_length(vocabulary).to_numpy()
        # A trailing space distinguishes a whole word from an identical prefix of a longer word.
        spellings = [pc.binary_join_element_wise(vocabulary, "", " ")]
        sources = [np.arange(len(vocabulary))]
        for length in _STEM_LENGTHS:
            sources.append(np.flatnonzero(lengths >= length))
            spellings.append(
                pc.utf8_slice_codeunits(vocabulary.take(sources[-1]), 0, length)
            )
        spellings = pa.concat_arrays(spellings)
        encoded_terms = spellings.cast(pa.binary()).dictionary_encode()
        digests = np.fromiter(
            map(
                xxh3_64_intdigest,
                encoded_terms.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )
        hashes = (digests >> 64 - TERM_BITS).astype(np.int64)[
            encoded_terms.indices.to_numpy()
        ]
        return cls(
            encoded_words.indices,
            words.bounds,
            np.concatenate(sources),
            spellings,
            hashes,
        )

    def counts(self, terms: pa.Int64Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of text indices, indices into ``terms`` and frequencies, sorted by text and term."""
        term_ids = pc.index_in(self.hashes, terms).fill_null(-1).to_numpy()
        matches = np.flatnonzero(term_ids >= 0)
        matches = matches[np.argsort(self.sources[matches], kind="stable")]
        word_ids = np.arange(self.sources.max(initial=-1) + 2)
        by_word = list_array(
            term_ids[matches], self.sources[matches].searchsorted(word_ids)
        )
        by_text = gather_lists(by_word, self.words, self.bounds)
        keys, counts = count_values(
            by_text.value_parent_indices().to_numpy() * len(terms)
            + by_text.flatten().to_numpy()
        )
        return *np.divmod(keys, max(len(terms), 1)), counts

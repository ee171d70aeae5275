"""Importance resampling: select the subset of a corpus that most resembles a target corpus.

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its log likelihood ratio under the two
models, in thousandths. Adding Gumbel noise and taking the highest scores samples documents without replacement, in
proportion to that ratio (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

The corpus is scanned twice, to count features and to compute weights, and no text is shuffled. Weights are integers,
summed on bit planes, so they are exact and don't depend on partitioning.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    get_segment_ids,
    split_words,
    count_values,
)
from tallyhouse.llm.bit_planes import SignedPlanes
from tallyhouse.llm.tasks import map_batches, map_texts, iter_text_batches, select_texts
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.ranking import magnitude_band, rank_rows
from tallyhouse.sources.files import materialize

UNITS_PER_NAT = 1_000
# The histograms and log-ratio bit planes hold one value per bucket. This caps what is collected and sent to tasks.
MAX_BUCKETS = 2**22

# DuckDB equivalent with default settings, over the documents and benchmark tables. Requires a crc32(string) function.
IMPORTANCE_SAMPLING_SQL = r"""
WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark
), words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), features AS (
    FROM words JOIN (SELECT word, crc32(word) % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)) USING (word)
), counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform
    FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id) GROUP BY doc_id
), scored AS (
    SELECT *, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score, n_features >= 20 AS eligible FROM weighed
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
           count(*) OVER (PARTITION BY eligible) * 10 // 100 AS places
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(eligible AND place <= places, place, NULL) AS rank FROM placed
"""


@dataclass(frozen=True)
class FeatureSettings:
    """Feature hashing settings: each n-gram of 1 to ``longest`` words, joined by single spaces, is bucketed by CRC-32.

    Words are split on non-alphanumeric ASCII characters, and A to Z are lower-cased.
    """

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need at least one word, and from 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash bucket of each n-gram feature."""
        text_ids = get_segment_ids(words.bounds)
        ngrams = words.values
        feature_text_ids = []
        buckets = []
        for offset in range(min(self.longest, max(len(text_ids), 1))):
            if offset:
                ngrams = pc.binary_join_element_wise(
                    ngrams[:-1], words.values[offset:], b" "
                )
            encoded = ngrams.dictionary_encode()
            in_same_text = text_ids[: len(ngrams)] == text_ids[offset:]
            hashes = np.fromiter(
                map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            feature_text_ids.append(text_ids[offset:][in_same_text])
            buckets.append(
                (hashes % self.buckets)[encoded.indices.to_numpy()[in_same_text]]
            )
        return np.concatenate(feature_text_ids), np.concatenate(buckets)


@dataclass(frozen=True)
class SamplingSettings:
    """Sample ``percent`` of the documents with at least ``min_words``, rounded down. ``seed`` determines the noise."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024


def sample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    features: FeatureSettings = FeatureSettings(),
    sampling: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of ``docs``.

    ``target`` needs only a ``text`` column. Sampled rows are ranked from 1 by descending score, breaking ties by lowest
    id; the others have a null rank. Null and empty texts have no features and weight 0, and texts are never truncated.
    Duplicate rows count separately and get consecutive ranks. A row with a null id is counted and weighted, but has a
    null score and is excluded from sampling. An empty target is treated as the uniform distribution, and empty ``docs``
    gives no rows. Other columns are ignored.
    """
    log_ratios = compute_log_ratios(
        count_features_by_bucket(docs, features),
        count_features_by_bucket(target, features),
    )
    return sample_top_k(
        compute_importance_weights(docs, log_ratios, features), sampling
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: FeatureSettings = FeatureSettings(),
    sampling: SamplingSettings = SamplingSettings(),
) -> DataFrame:
    """Return the sampled rows of ``docs`` with all their columns. Rows that share an id are selected together."""
    return semi_join(
        docs,
        sample_by_importance(docs, target, features, sampling)
        .dropna(subset=["rank"])
        .select("doc_id"),
    )


def count_features_by_bucket(
    corpus: DataFrame, features: FeatureSettings
) -> np.ndarray:
    """Count the corpus's features per hash bucket. Each task emits one partial histogram."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in iter_text_batches(batches):
            counts += np.bincount(
                features.of(_tokenize(batch["text"]))[1], minlength=len(counts)
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    texts = select_texts(corpus.select(F.lit(None).alias("doc_id"), "text"))
    totals = (
        map_batches(texts, count_partition, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's add-one smoothed log(target / source) probability ratio, in thousandths, rounded down."""
    n_source, n_target = (
        float(counts.sum() + len(counts)) for counts in (source, target)
    )
    return np.floor(
        UNITS_PER_NAT * np.log((target + 1) * n_source / ((source + 1) * n_target))
    ).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: FeatureSettings
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of each text's feature log ratios."""
    planes = SignedPlanes.of(log_ratios)

    def compute_batch_weights(texts: pa.Array) -> Sequence:
        words = _tokenize(texts)
        text_ids, buckets = features.of(words)
        pair_keys, counts = count_values(text_ids * features.buckets + buckets)
        weights = planes.dot(
            *np.divmod(pair_keys, features.buckets), counts, len(texts)
        )
        return (
            np.diff(words.bounds),
            np.bincount(text_ids, minlength=len(texts)),
            weights,
        )

    return map_texts(
        docs, compute_batch_weights, "n_words long, n_features long, weight long"
    )


def sample_top_k(weighted: DataFrame, sampling: SamplingSettings) -> DataFrame:
    """Add each row's ``score`` and ``rank``. Ranking is partitioned by score band, so no task sorts the full corpus."""
    scored = materialize(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(sampling.seed)),
        "importance",
    )
    is_eligible = F.col("score").isNotNull() & (F.col("n_words") >= sampling.min_words)
    sort_key = -F.col("score")
    ranked = rank_rows(
        scored.where(is_eligible),
        sort_key,
        magnitude_band(sort_key),
        ties_by=["doc_id"],
    )
    rank = F.when(
        F.col("row_position") * 100 <= F.col("group_rows") * sampling.percent,
        F.col("row_position"),
    )
    return union_all(
        [ranked.select(*scored.columns, rank.alias("rank")), scored.where(~is_eligible)]
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive deterministic Gumbel noise from the seed and ``doc_id``, so a retried task samples the same documents."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, ASCII_NON_ALPHANUMERIC)

"""Score document quality with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's potential is linear in its own features and those of the previous and next lines, and a learned pairwise
weight rewards adjacent lines with the same label. Forward-backward gives each line's probability of being good, and
the document score is the length-weighted mean of those probabilities. Scoring requires no shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    flatten_to_bytes,
    list_array,
    get_segment_ids,
    get_run_offsets,
    split_words,
    count_values,
)
from tallyhouse.llm.fitting import sample_labelled_docs, minimize, sigmoid
from tallyhouse.llm.tasks import map_batches, map_texts, iter_text_batches, select_texts
from tallyhouse.sources.files import materialize

# ASCII character classes. The fraction of a line in each class is used as a feature.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@^_~",
    "|/\\[]{}",
    string.whitespace,
)
_BYTE_TO_CLASS = bytes(
    next((n for n, chars in enumerate(_CHARACTER_CLASSES, 1) if chr(b) in chars), 0)
    for b in range(256)
)
_N_FEATURES = len(_CHARACTER_CLASSES) + 9
_L2_PENALTY = 1.0
# The prior favours the good label when there is no other evidence.
_PRIOR_LOG_ODDS = 2.0
_PASSAGE_LINES, _PASSAGES_PER_CHAIN = 8, 3


@dataclass(frozen=True)
class _Lines:
    """The non-blank lines in a batch of texts, each with its text index, line number and trimmed content."""

    text: np.ndarray
    number: np.ndarray
    content: pa.StringArray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        lines = pc.split_pattern(texts, "\n")
        content = pc.ascii_trim_whitespace(lines.flatten())
        non_blank_idx = np.flatnonzero(pc.binary_length(content).to_numpy())
        text_idx = lines.value_parent_indices().to_numpy()[non_blank_idx]
        return cls(
            text_idx,
            non_blank_idx - lines.offsets.to_numpy()[text_idx],
            content.take(non_blank_idx),
        )

    def features(self) -> np.ndarray:
        """Compute per-line features: character class ratios, length, repetition, and first and last character flags."""
        data, offsets = flatten_to_bytes(self.content)
        n_lines = len(self.content)
        n_bytes = np.diff(offsets)
        n_classes = len(_CHARACTER_CLASSES) + 1
        class_ids = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
        classified_idx = np.flatnonzero(class_ids)
        bins = (
            get_segment_ids(classified_idx.searchsorted(offsets)) * n_classes
            + class_ids[classified_idx]
        )
        class_counts = np.bincount(bins, minlength=n_lines * n_classes).reshape(
            n_lines, n_classes
        )[:, 1:]

        words = split_words(self.content)
        word_ids = words.values.dictionary_encode().indices.to_numpy()
        line_idx = get_segment_ids(words.bounds)
        n_words = np.diff(words.bounds)
        line_word_keys = line_idx << 32 | word_ids
        n_adjacent_repeats = np.bincount(
            line_idx[1:][line_word_keys[1:] == line_word_keys[:-1]], minlength=n_lines
        )
        n_distinct_words = np.bincount(
            count_values(line_word_keys)[0] >> 32, minlength=n_lines
        )
        n_short_words = np.bincount(
            line_idx, pc.binary_length(words.values).to_numpy() <= 3, n_lines
        )
        text_line_keys = (
            self.text << 32 | self.content.dictionary_encode().indices.to_numpy()
        )
        _, inverse, line_counts = np.unique(
            text_line_keys, return_inverse=True, return_counts=True
        )
        return np.column_stack(
            [
                np.sqrt(class_counts / n_bytes[:, None]),
                np.log(n_words),
                1 / n_words,
                np.log(n_bytes / n_words),
                n_short_words / n_words,
                n_adjacent_repeats / n_words,
                n_distinct_words / n_words,
                np.log(line_counts[inverse]),
                pc.utf8_is_upper(pc.utf8_slice_codeunits(self.content, 0, 1)).to_numpy(
                    zero_copy_only=False
                ),
                np.isin(np.frombuffer(data, np.uint8)[offsets[1:] - 1], list(b'.!?"')),
            ]
        )


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature standardisation, ``weights`` for the good label, and the pairwise ``agreement`` weight."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    agreement: float

    def marginals(self, lines: _Lines) -> np.ndarray:
        offsets = get_run_offsets(lines.text)
        design_matrix = _add_neighbour_features(
            (lines.features() - self.centre) / self.scale, offsets
        )
        return forward_backward(
            _PRIOR_LOG_ODDS + design_matrix @ self.weights, self.agreement, offsets
        )[0]


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_lines: int = 100_000
) -> LineModel:
    """Fit the model on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad). Null labels are ignored.

    Lines inherit their document's label. Whole-document chains would contain no label transitions, so training chains
    concatenate passages from different documents. Training uses at most ``max_rows`` documents and about
    ``max_lines`` of their lines, both sampled by hash. With no training examples, every line is predicted good.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("quality").cast("int") > 0).alias("good")
    ).dropna()

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_batches(batches):
            lines = _Lines.of(batch["text"])
            features = list_array(
                lines.features().ravel(), np.arange(len(lines.text) + 1) * _N_FEATURES
            )
            yield batch["doc_id"].take(lines.text), lines.number, batch["good"].take(
                lines.text
            ), features

    schema_ddl = "doc_id long, line long, good boolean, features array<double>"
    lines = materialize(
        map_batches(
            sample_labelled_docs(docs, valid_labels, max_rows),
            extract_features,
            schema_ddl,
        ),
        "labelled-lines",
    )
    passages = lines.withColumn(
        "passage", F.xxhash64(F.floor(F.col("line") / _PASSAGE_LINES), "doc_id")
    )
    sampled_df = passages.where(
        F.abs(F.col("passage") / 2.0**63) * lines.count() <= max_lines
    )
    table = sampled_df.toArrow().sort_by(
        [("passage", "ascending"), ("line", "ascending")]
    )

    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, _N_FEATURES)
    offsets = get_run_offsets(
        get_segment_ids(get_run_offsets(table["passage"].to_numpy()))
        // _PASSAGES_PER_CHAIN
    )
    return _fit_crf(features, table["good"].to_numpy(), offsets)


def label_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """Return one row per non-blank line: ``doc_id``, zero-based ``line_number``, the trimmed ``line`` and ``p_good``.

    Null and blank texts produce no rows. Duplicate input rows produce duplicate lines.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_batches(batches):
            lines = _Lines.of(batch["text"])
            yield batch["doc_id"].take(
                lines.text
            ), lines.number, lines.content, model.marginals(lines)

    return map_batches(
        select_texts(docs),
        label_batches,
        "doc_id long, line_number long, line string, p_good double",
    )


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_lines`` (non-blank) and ``n_bad_lines`` (``p_good`` below 0.5).

    Null, empty and blank texts have no good lines and score 0. Duplicate rows are preserved.
    """
    return map_texts(
        docs,
        lambda texts: _compute_quality_scores(texts, model),
        "score double, n_lines long, n_bad_lines long",
    )


def filter_by_quality(docs: DataFrame, model: LineModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, keeping all columns.

    Rows are returned unchanged, even if the text is null or invalid UTF-8. Null and blank texts score 0. Duplicate
    rows are either all kept or all dropped.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_text_batches(batches):
            yield batch.filter(
                _compute_quality_scores(batch["text"], model)[0] >= threshold
            ).columns

    other_columns = F.struct(
        *(docs[i] for i, name in enumerate(docs.columns) if name != "text")
    ).alias("rest")
    original_text = F.when(
        ~F.is_valid_utf8("text") | F.isnull("text"),
        F.array(F.col("text").cast("binary")),
    )
    input_df = select_texts(docs, other_columns, original_text.alias("original")).drop(
        "doc_id"
    )
    filtered_df = map_batches(
        input_df, filter_batches, input_df.schema.toNullable().toDDL()
    )
    text = F.when(F.isnull("original"), F.col("text")).otherwise(
        F.col("original")[0].cast("string")
    )
    return filtered_df.select(text.alias("text"), "rest.*").to(docs.schema.toNullable())


def forward_backward(
    log_odds: np.ndarray, agreement: float, offsets: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return P(good) per line, the expected number of same-label adjacent pairs, and the log partition function.

    With two labels, each message is a single log-odds value. Each step is vectorised across all chains.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    first_idx = offsets[:-1][longest_first]
    last_idx = offsets[1:][longest_first] - 1
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    forward_msgs = np.zeros(len(log_odds))
    backward_msgs = np.zeros(len(log_odds))

    def compute_message(belief: np.ndarray) -> np.ndarray:
        return np.logaddexp(belief + agreement, 0) - np.logaddexp(belief, agreement)

    for step, n_active in enumerate(active_counts[1:-1], 1):
        forward_idx = first_idx[:n_active] + step
        backward_idx = last_idx[:n_active] - step
        forward_msgs[forward_idx] = compute_message(
            log_odds[forward_idx - 1] + forward_msgs[forward_idx - 1]
        )
        backward_msgs[backward_idx] = compute_message(
            log_odds[backward_idx + 1] + backward_msgs[backward_idx + 1]
        )

    forward = log_odds + forward_msgs
    pair_starts = np.delete(np.arange(len(log_odds)), last_idx)
    left = forward[pair_starts]
    right = (log_odds + backward_msgs)[pair_starts + 1]
    expected_agreements = sigmoid(
        agreement + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    ).sum()
    log_partition = (
        np.logaddexp(left, agreement).sum() + np.logaddexp(forward[last_idx], 0).sum()
    )
    return sigmoid(forward + backward_msgs), expected_agreements, log_partition


def _compute_quality_scores(
    texts: pa.Array, model: LineModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lines = _Lines.of(texts)
    p_good = model.marginals(lines)
    lengths = pc.utf8_length(lines.content).to_numpy()
    good_chars, total_chars = (
        np.bincount(lines.text, weights, len(texts))
        for weights in (p_good * lengths, lengths)
    )
    n_lines, n_bad = (
        np.bincount(idx, minlength=len(texts))
        for idx in (lines.text, lines.text[p_good < 0.5])
    )
    return good_chars / np.maximum(total_chars, 1), n_lines, n_bad


def _fit_crf(
    features: np.ndarray, is_good: np.ndarray, offsets: np.ndarray
) -> LineModel:
    """Fit the CRF by maximising the L2-regularised conditional log-likelihood of the chains' labels."""
    centre = features.sum(axis=0) / max(len(features), 1)
    scale = np.sqrt(
        ((features - centre) ** 2).sum(axis=0) / max(len(features), 1) + 0.01
    )
    design_matrix = _add_neighbour_features((features - centre) / scale, offsets)
    n_agreements = np.count_nonzero(
        np.delete(is_good[1:] == is_good[:-1], offsets[1:-1] - 1)
    )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = _PRIOR_LOG_ODDS + design_matrix @ params[:-1]
        agreement = params[-1]
        marginals, expected_agreements, log_partition = forward_backward(
            log_odds, agreement, offsets
        )
        loss = (
            log_partition
            - log_odds[is_good].sum()
            - agreement * n_agreements
            + _L2_PENALTY * (params @ params) / 2
        )
        return (
            loss,
            np.append(
                (marginals - is_good) @ design_matrix,
                expected_agreements - n_agreements,
            )
            + _L2_PENALTY * params,
        )

    params = minimize(compute_loss_and_gradient, np.zeros(design_matrix.shape[1] + 1))
    return LineModel(centre, scale, params[:-1], float(params[-1]))


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack an intercept, each line's features and its neighbours'. Chain boundaries are padded with the line itself."""
    prev_idx = np.arange(len(features)) - 1
    next_idx = np.arange(len(features)) + 1
    prev_idx[offsets[:-1]] += 1
    next_idx[offsets[1:] - 1] -= 1
    return np.column_stack(
        [np.ones(len(features)), features, features[prev_idx], features[next_idx]]
    )

"""Detect license notices in text using a single word-level suffix automaton built from all templates.

Each text is streamed through the automaton to find the longest template match ending at each word. Long matches are
then chained in template order into spans that meet a coverage threshold. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import ASCII_NON_ALPHANUMERIC, split_words
from tallyhouse.llm.license_texts import NOTICES, PHRASES
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.tasks import map_texts

_SPAN_SCHEMA = "struct<first_word long, end_word long, label string, phrase string, coverage double>"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Scan the full text of each document and return ``doc_id``, ``n_words`` and the sorted license ``spans``.

    Text is split on ASCII punctuation and whitespace, and A-Z is lowercased. Each span has ``first_word``
    (zero-based), ``end_word`` (exclusive), ``label``, ``phrase`` (null for a notice) and ``coverage``.

    ``phrases`` maps phrases to labels; every complete occurrence produces a span. ``notices`` maps labels to longer
    texts. Notice matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words and kept
    if they cover at least ``min_coverage`` of the notice. Overlapping notices are resolved by most matched words, then
    highest coverage, then order in ``notices``. Null and empty texts have no spans. Duplicate rows are preserved.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(
        _LicenseScanner(phrases, notices, min_match, max_gap, min_coverage)
    )
    return map_texts(
        docs,
        lambda texts: scanner.value.scan(texts),
        f"n_words long, spans array<{_SPAN_SCHEMA}>",
    )


class _MatchChain(NamedTuple):
    """An ordered chain of matches: its start and end in the text, its end in the template, and its matched word count."""

    start: int
    end: int
    template_end: int
    matched: int


class _LicenseScanner:
    def __init__(
        self,
        phrases: Mapping[str, str],
        notices: Mapping[str, str],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self.phrases = list(phrases)
        self.labels = [*phrases.values(), *notices]
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        words = split_words(
            pa.array([*phrases, *notices.values()], pa.string()), ASCII_NON_ALPHANUMERIC
        )
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_numpy().astype(np.int64)
        self.alphabet = encoded.dictionary
        self.sizes = np.diff(words.bounds).tolist()
        self.automaton = SuffixAutomaton(
            [tokens[start:end].tolist() for start, end in pairwise(words.bounds)]
        )
        self.neighbours = pa.array(tokens[:-1] * len(self.alphabet) + tokens[1:])
        self.shortest_match = min([min_match, *self.sizes[: len(phrases)]])

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        tokens = (
            pc.index_in(words.values, self.alphabet)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        stats_by_text = defaultdict(list)
        for start, end in self._stretches(tokens, words.bounds):
            text_idx = words.bounds.searchsorted(start, "right") - 1
            range_stats = self.automaton.matching_statistics(tokens[start:end].tolist())
            stats_by_text[text_idx] += enumerate(
                range_stats, int(start - words.bounds[text_idx]) + 1
            )
        spans = [[] for _ in range(len(texts))]
        for text_idx, stats in stats_by_text.items():
            spans[text_idx] = sorted(
                [*self._phrase_spans(stats), *self._notice_spans(stats)],
                key=lambda s: s[:3],
            )
        return np.diff(words.bounds), spans

    def _stretches(self, tokens: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the candidate token ranges to scan. A match cannot span a bigram that appears in no template."""
        continues_range = np.zeros(len(tokens) + 1, bool)
        bigram_starts = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        bigrams = tokens[bigram_starts] * len(self.alphabet) + tokens[bigram_starts + 1]
        continues_range[bigram_starts + 1] = pc.is_in(
            pa.array(bigrams), self.neighbours
        ).to_numpy(zero_copy_only=False)
        continues_range[text_offsets] = False
        range_offsets = np.flatnonzero(~continues_range)
        candidates = np.flatnonzero(np.diff(range_offsets) >= self.shortest_match)
        candidates = candidates[tokens[range_offsets[candidates]] >= 0]
        return np.column_stack(
            [range_offsets[candidates], range_offsets[candidates + 1]]
        )

    def _phrase_spans(self, stats: list[tuple]) -> Iterator[tuple]:
        for end, (length, state) in stats:
            for template in self.automaton.completed[state]:
                if template < len(self.phrases) and self.sizes[template] <= length:
                    yield end - self.sizes[template], end, self.labels[
                        template
                    ], self.phrases[template], 1.0

    def _notice_spans(self, stats: list[tuple]) -> Iterator[tuple]:
        longest_by_start = {
            end - length: (end, state)
            for end, (length, state) in stats
            if length >= self.min_match
        }
        matches_by_template = defaultdict(list)
        for start, (end, state) in longest_by_start.items():
            for template, template_end in self.automaton.ends[state]:
                if template >= len(self.phrases):
                    matches_by_template[template].append(
                        _MatchChain(start, end, template_end, end - start)
                    )
        chains = [
            (-chain.matched, self.sizes[template], template, chain)
            for template, matches in matches_by_template.items()
            for chain in self._chains(matches)
            if chain.matched >= self.min_coverage * self.sizes[template]
        ]
        covered = np.zeros(stats[-1][0], bool)
        for _, size, template, chain in sorted(chains):
            if not covered[chain.start : chain.end].any():
                covered[chain.start : chain.end] = True
                yield chain.start, chain.end, self.labels[
                    template
                ], None, chain.matched / size

    def _chains(self, matches: list[_MatchChain]) -> Iterator[_MatchChain]:
        """Yield the best chain ending at each match. Words shared by overlapping matches are counted once."""
        active_chains = []
        for match in matches:
            active_chains = [
                chain
                for chain in active_chains
                if match.start - chain.end <= self.max_gap
            ]
            best = match
            for chain in active_chains:
                gain = min(
                    match.matched,
                    match.end - chain.end,
                    match.template_end - chain.template_end,
                )
                template_gap = match.template_end - match.matched - chain.template_end
                if (
                    gain > 0
                    and template_gap <= self.max_gap
                    and chain.matched + gain > best.matched
                ):
                    best = match._replace(
                        start=chain.start, matched=chain.matched + gain
                    )
            active_chains.append(best)
            yield best

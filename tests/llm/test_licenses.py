from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.license_texts import NOTICES
from tallyhouse.llm.licenses import _MatchChain, _LicenseScanner, scan_licenses
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, reference_tokenize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=8)


def collect_license_spans(spark, texts: list[str], **options) -> list[list]:
    return [
        row.spans
        for row in sorted(scan_licenses(documents(spark, texts), **options).collect())
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(TOKENS, min_size=1, max_size=4), st.lists(st.integers(0, 3), max_size=20)
)
def test_matching_statistics_agree_with_brute_force(templates, text):
    automaton = SuffixAutomaton(templates)

    def find_end_positions(pattern: list[int]) -> list[tuple[int, int]]:
        positions = (
            (template_id, end)
            for template_id, tokens in enumerate(templates)
            for end in range(len(pattern), len(tokens) + 1)
        )
        return [
            (template_id, end)
            for template_id, end in positions
            if templates[template_id][end - len(pattern) : end] == pattern
        ]

    for end, (length, state) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            size
            for size in range(end + 1)
            if find_end_positions(text[end - size : end])
        )
        assert not length or sorted(automaton.ends[state]) == find_end_positions(
            text[end - length : end]
        )
        full_matches = [
            template_id
            for template_id in automaton.completed[state]
            if len(templates[template_id]) <= length
        ]
        assert sorted(full_matches) == [
            n
            for n, tokens in enumerate(templates)
            if text[:end][-len(tokens) :] == tokens
        ]


def test_phrases_match_at_every_occurrence_but_not_across_documents(spark):
    texts = [
        "CC BY-NC, cc_by_nc; é under\nthe MIT License",
        "under the mit",
        "license cc by ncx",
    ]
    actual = [
        [(span.first_word, span.label) for span in spans]
        for spans in collect_license_spans(spark, texts)
    ]
    assert actual == [[(0, "cc-by-nc"), (3, "cc-by-nc"), (7, "mit")], [], []]
    (overlapping,) = collect_license_spans(
        spark, ["go go go"], phrases={"go go": "two", "go": "one"}, notices={}
    )
    assert [span[:2] for span in overlapping] == [
        (0, 1),
        (0, 2),
        (1, 2),
        (1, 3),
        (2, 3),
    ]


def test_distinguishes_similar_license_notices(spark):
    for label, spans in zip(
        NOTICES,
        collect_license_spans(
            spark, [f"two words {text} more" for text in NOTICES.values()]
        ),
    ):
        assert [
            (span.first_word, span.label, span.coverage)
            for span in spans
            if not span.phrase
        ] == [(2, label, 1.0)]


def test_matches_are_chained_across_edits_but_not_out_of_order(spark):
    words = reference_tokenize(NOTICES["mit"], WORD_PATTERN)
    # Deliberately corrupt the notice in three ways: replace every tenth word, reverse the chunk order, and truncate it.
    edited = ["changed" if i % 10 == 5 else word for i, word in enumerate(words)]
    reordered = [
        word for start in range(len(words), -1, -8) for word in words[start : start + 8]
    ]
    (chained_span,), *other_spans = collect_license_spans(
        spark, [" ".join(variant) for variant in (edited, reordered, words[:20])]
    )
    assert chained_span.label == "mit" and 0.85 < chained_span.coverage < 0.92
    assert other_spans == [[], []]


def test_edge_case_texts_have_correct_word_counts_and_no_license_spans(
    odd_docs, no_docs
):
    rows = sorted(scan_licenses(odd_docs).collect())
    assert [(row.n_words, row.spans) for row in rows] == [
        (len(reference_tokenize(text, WORD_PATTERN)), []) for text in EDGE_CASE_TEXTS
    ]
    assert scan_licenses(no_docs).collect() == []


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 6), st.integers(4, 7), st.integers(0, 25)),
        min_size=1,
        max_size=7,
    )
)
def test_chaining_finds_optimal_subsequence(match_specs):
    matches = [_MatchChain(0, 4, 4, 4)]
    for start_delta, length, template_start in match_specs:
        start = matches[-1].start + start_delta
        end = max(start + length, matches[-1].end + 1)
        matches.append(
            _MatchChain(start, end, template_start + end - start, end - start)
        )

    def count_matched_words(chain: tuple) -> int:
        gains = [
            min(b.matched, b.end - a.end, b.template_end - a.template_end)
            for a, b in pairwise(chain)
        ]
        gaps = [
            max(b.start - a.end, b.template_end - b.matched - a.template_end)
            for a, b in pairwise(chain)
        ]
        return (
            chain[0].matched + sum(gains)
            if min(gains, default=1) > 0 and max(gaps, default=0) <= 3
            else 0
        )

    expected = [
        max(
            count_matched_words((*prefix, last))
            for size in range(n + 1)
            for prefix in combinations(matches[:n], size)
        )
        for n, last in enumerate(matches)
    ]
    assert [
        chain.matched
        for chain in _LicenseScanner({}, NOTICES, 4, 3, 0.5)._chains(matches)
    ] == expected

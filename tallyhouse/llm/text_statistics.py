"""Text quality statistics, computed per row with built-in Spark functions and no shuffle."""

from pyspark.sql import DataFrame

WINDOW_WORDS = 3
_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1

# Equivalent DuckDB query over a table named documents.
TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM numbered WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(regexp_extract_all(text, '[A-Z]')) AS n_capitals,
    len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words
FROM lined LEFT JOIN covered USING (doc_id)
"""


def text_statistics(docs: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Return the SQL ``passthrough_exprs`` and the following counts for each full ``text``, treating null as empty.

    ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_capitals`` (A-Z), ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank duplicates of an earlier line) and
    ``n_repeat_words`` (words covered by a repeated trigram, including its first occurrence).

    All counts are exact. Duplicate trigrams are found by sorting, which takes O(n log n) time in the text length.
    """
    df = docs.selectExpr(
        f"struct({', '.join(passthrough_exprs)}) AS carried",
        "coalesce(string(text), '') AS text",
    )
    df = df.selectExpr(
        "carried",
        r"regexp_replace(text, r'[\t-\r]', ' ') AS spaced",
        r"filter(split(text, '\n'), line -> line RLIKE r'\S') AS lines",
    )
    df = df.selectExpr("*", "split(spaced, ' ') AS between_spaces")
    df = df.selectExpr(
        "carried",
        "array_remove(between_spaces, '') AS words",
        """struct(
            bigint(length(spaced) - size(between_spaces) + 1) AS word_chars,
            bigint(regexp_count(spaced, '[#*$%&|<>]')) AS n_symbols,
            bigint(regexp_count(spaced, '[A-Z]')) AS n_capitals,
            bigint(size(lines)) AS n_lines,
            bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines) AS counts""",
    )
    duplicate_windows = "filter(windows, (this, n) -> this.key = get(windows, n - 1).key OR this.key = get(windows, n + 1).key)"
    repeat_word_count = f"""aggregate(
        sort_array({duplicate_windows}.place),
        named_struct('words', 0L, 'last', -{WINDOW_WORDS}),
        (seen, place) -> named_struct('words', seen.words + least(place - seen.last, {WINDOW_WORDS}), 'last', place),
        seen -> seen.words)"""
    return _add_candidate_duplicate_windows(df).selectExpr(
        "carried.*",
        "bigint(size(words)) AS n_words",
        "counts.*",
        f"{repeat_word_count} AS n_repeat_words",
    )


def _add_candidate_duplicate_windows(df: DataFrame) -> DataFrame:
    """Add ``windows``, a sorted array of the text (``key``) and position (``place``) of trigrams that share a hash.

    Primitives sort much faster than structs, so each trigram is first packed into a long, with its hash in the high
    bits and its position in the low bits. Text is built only for entries adjacent to an equal hash after sorting.
    """
    next_words = ", ".join(
        f"words[place + {offset}]" for offset in range(1, WINDOW_WORDS)
    )
    packed_hashes = f"""sort_array(transform(
        slice(words, 1, greatest(size(words) - {WINDOW_WORDS - 1}, 0)),
        (word, place) -> shiftleft(xxhash64(word, {next_words}), {_POSITION_BITS}) | place))"""
    has_duplicate_hash = " OR ".join(
        f"shiftright(code ^ get(codes, n {step}), {_POSITION_BITS}) = 0"
        for step in ("- 1", "+ 1")
    )
    positions = f"transform(filter(codes, (code, n) -> {has_duplicate_hash}), code -> int(code & {_POSITION_MASK}))"
    window_struct = f"named_struct('key', concat_ws(' ', words[place], {next_words}), 'place', place)"
    return df.selectExpr("*", f"{packed_hashes} AS codes").selectExpr(
        "* EXCEPT (codes)",
        f"sort_array(transform({positions}, place -> {window_struct})) AS windows",
    )

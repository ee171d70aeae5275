"""Detect credentials and distinguish leaks from examples by the number of distinct owners.

An example key from documentation appears in the repositories of many unrelated owners, while a real key is confined
to one owner, however often that owner copies it. Each candidate is therefore hashed, and the distinct repositories and
owners per hash are counted across the corpus.

Only built-in Spark functions are used. Texts are scanned once and never shuffled. Raw candidate values are never
stored or returned, only their locations and hashes.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.tiers import first_match
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.files import materialize


class SecretPattern(NamedTuple):
    """Regexes for a secret ``value`` and its preceding ``prefix``. Values shorter than ``min_length`` are dropped.

    If ``always`` is set, matches are reported even when classified as examples or placeholders.
    """

    name: str
    value: str
    prefix: str = ""
    min_length: int = 1
    always: bool = False


# Generic credential patterns, followed by the published token formats of common services.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        prefix=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?""",
        min_length=6,
        always=True,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", always=True),
    SecretPattern("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", always=True),
    SecretPattern(
        "service_token",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|npm_|pypi-|hf_|AIza)[\w-]{20,}",
    ),
    SecretPattern(
        "web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"
    ),
    SecretPattern("bearer", r"[\w.~+/-]{20,}=*", prefix=r"Bearer\x20"),
    SecretPattern("url_password", r"[^\s:/@]{6,}+(?=@)", prefix=r"://[^\s:/@]++:"),
    SecretPattern(
        "private_key",
        r"[A-Za-z0-9+/=\s]{40,}+(?=-----END)",
        prefix=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    ),
)
# Substrings that commonly indicate a placeholder value.
PLACEHOLDER_MARKERS = (
    "changeme",
    "dummy",
    "example",
    "password",
    "placeholder",
    "redacted",
    "sample",
    "xxxx",
    "your",
)
LEAK_VERDICTS = ("live", "shared")


@dataclass(frozen=True)
class VerdictThresholds:
    """Classification thresholds. A value is an example once it reaches both the owner and repository thresholds.

    A value looks live if it has no placeholder marker, is not just plain letters of one case, and has a Shannon entropy
    of at least ``min_entropy`` bits per character.
    """

    example_owners: int = 3
    example_repositories: int = 5
    min_entropy: float = 2.75


def scan_secrets(
    docs: DataFrame,
    repository: ColumnOrName,
    owner: ColumnOrName,
    thresholds: VerdictThresholds = VerdictThresholds(),
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` per input row, with spans sorted by start, then ``SECRET_PATTERNS`` order.

    Each span has a ``kind``, the value's ``start`` and exclusive ``end`` in code points, the ``prefix_start``, the
    value's SHA-256 as ``value_hash``, the ``n_repositories`` and ``n_owners`` it appears in, and a ``verdict``:

    - ``example``: widely copied.
    - ``placeholder``: not widely copied, but does not look live.
    - ``live``: looks live and has a single owner.
    - ``shared``: looks live and has a few owners, e.g. after a fork or a leak.

    Each pattern is matched independently, leftmost first and without overlaps. Matches of patterns without ``always``
    are reported only when live or shared.

    Null or empty texts have no spans, and long texts are never truncated. Duplicate rows and rows with a duplicate or
    null id each get their own spans; duplicates do not increase the repository count. A null owner or repository counts
    as one distinct value, and repositories are scoped by owner. Empty input returns no rows. Other columns are ignored.
    """
    scanned = materialize(
        _find_matches(docs, repository, owner, thresholds), "secret-candidates"
    )
    matches = scanned.select(
        "row", "doc_id", "repository", "owner", F.inline("matches")
    )
    with_counts = lookup(
        matches, spread(matches.dropna(subset=["value_hash"])), ["value_hash"]
    )
    spans_by_row = _collect_spans_by_row(
        with_counts.withColumn("verdict", _classify_secret(thresholds))
    )
    empty_spans = F.array().cast(spans_by_row.schema["spans"].dataType).alias("spans")
    return spans_by_row.union(
        scanned.where(F.size("matches") == 0).select("doc_id", empty_spans)
    )


def get_leaked_secrets(scan_results: DataFrame) -> DataFrame:
    """Return the credentials to revoke from ``scan_secrets`` output, with one row per leaked ``value_hash``.

    Each row has the ``verdict``, ``n_owners``, ``n_repositories``, the matching ``kinds``, and one location: the
    smallest ``doc_id`` containing the value (null only if all ids are null) and the ``start`` and ``end`` of its first
    occurrence there. Duplicate rows do not affect the result, which is empty if there are no leaks.
    """
    leaks = scan_results.select("doc_id", F.inline("spans")).where(
        F.col("verdict").isin(*LEAK_VERDICTS)
    )
    location = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "start", "end")
    leaks_by_hash = leaks.groupBy(
        "value_hash", "verdict", "n_owners", "n_repositories"
    ).agg(
        F.sort_array(F.collect_set("kind")).alias("kinds"),
        F.min(location).alias("place"),
    )
    return leaks_by_hash.select("*", "place.doc_id", "place.start", "place.end").drop(
        "place"
    )


def spread(candidates: DataFrame) -> DataFrame:
    """Return ``n_repositories`` and ``n_owners`` for each ``value_hash``.

    All three stages partially aggregate before shuffling, so very common values and large owners do not cause skew.
    """
    distinct_occurrences = candidates.select(
        "value_hash", "owner", "repository"
    ).distinct()
    by_owner = distinct_occurrences.groupBy("value_hash", "owner").count()
    return by_owner.groupBy("value_hash").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _find_matches(
    docs: DataFrame,
    repository: ColumnOrName,
    owner: ColumnOrName,
    thresholds: VerdictThresholds,
) -> DataFrame:
    """Return all ``matches`` per row. Each stores its end offset relative to the same pattern's previous match."""
    normalized_docs = docs.select(
        F.col("doc_id").cast("long"),
        as_column(repository).cast("string").alias("repository"),
        as_column(owner).cast("string").alias("owner"),
        F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
            "text"
        ),
    )
    regexes = [pattern.prefix + pattern.value for pattern in SECRET_PATTERNS]
    raw_matches = F.array(
        *(F.regexp_extract_all("text", F.lit(regex), 0) for regex in regexes)
    )
    # regexp_extract_all does not return offsets, so derive them from the lengths of the gaps between matches.
    gap_lengths = [
        F.when(
            F.size(F.col("found")[pattern_idx]) > 0,
            F.transform(F.split("text", regex), lambda gap: F.length(gap)),
        )
        for pattern_idx, regex in enumerate(regexes)
    ]

    def build_match_structs(pattern_idx: int) -> Column:
        def to_struct(match: Column, match_idx: Column) -> Column:
            value = F.col("values")[pattern_idx][match_idx]
            return F.struct(
                F.lit(pattern_idx).alias("kind"),
                match_idx.alias("place"),
                (F.col("gaps")[pattern_idx][match_idx] + F.length(match)).alias(
                    "advance"
                ),
                F.length(match).alias("length"),
                F.length(value).alias("value_length"),
                F.when(
                    F.length(value) >= SECRET_PATTERNS[pattern_idx].min_length,
                    _normalize_secret(value),
                ).alias("value_hash"),
                _looks_live(value, thresholds.min_entropy).alias("looks_live"),
            )

        return F.transform(F.col("found")[pattern_idx], to_struct)

    def extract_values(pattern_idx: int) -> Column:
        prefix = f"^{SECRET_PATTERNS[pattern_idx].prefix}"
        return F.transform(
            F.col("found")[pattern_idx],
            lambda match: F.regexp_replace(match, prefix, ""),
        )

    pattern_indices = range(len(SECRET_PATTERNS))
    # Use a generator so Spark cannot collapse these arrays into the per-match transform and recompute them each time.
    gaps_and_values = F.struct(
        F.array(*gap_lengths).alias("gaps"),
        F.array(*map(extract_values, pattern_indices)).alias("values"),
    )
    return (
        normalized_docs.withColumn("found", raw_matches)
        .select("*", F.inline(F.array(gaps_and_values)))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "repository",
            "owner",
            F.concat(*map(build_match_structs, pattern_indices)).alias("matches"),
        )
    )


def _normalize_secret(value: Column) -> Column:
    """Return the SHA-256 of the value with whitespace removed, so line wrapping does not affect the hash."""
    return F.unhex(F.sha2(F.regexp_replace(value, r"\s", ""), 256))


def _looks_live(value: Column, min_entropy: float) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.regexp_extract_all(value, F.lit(r"[!-~]"), 0)),
        F.lit(0.0),
        add_entropy_term,
    )
    is_placeholder = value.rlike(
        rf"(?i:{'|'.join(PLACEHOLDER_MARKERS)})|^(?:[A-Z]?[a-z_.-]*+|[A-Z_.-]++)$"
    )
    return ~is_placeholder & (entropy >= min_entropy)


def _classify_secret(thresholds: VerdictThresholds) -> Column:
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict_rules = {
        "example": (n_owners >= thresholds.example_owners)
        & (n_repositories >= thresholds.example_repositories),
        "placeholder": ~F.col("looks_live"),
        "live": n_owners == 1,
    }
    return first_match(verdict_rules, "shared")


def _collect_spans_by_row(matches: DataFrame) -> DataFrame:
    """Compute match offsets and collect each row's spans in one shuffle. Group size is bounded by a single text."""
    cumulative_window = (
        Window.partitionBy("row", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.repartition("row").withColumn(
        "end", F.sum("advance").over(cumulative_window)
    )
    start = (F.col("end") - F.col("value_length")).alias("start")
    pattern_idx = F.col("kind")
    span = F.struct(
        F.lit([pattern.name for pattern in SECRET_PATTERNS])[pattern_idx].alias("kind"),
        start,
        "end",
        (F.col("end") - F.col("length")).alias("prefix_start"),
        F.lower(F.hex("value_hash")).alias("value_hash"),
        "n_repositories",
        "n_owners",
        "verdict",
    )
    is_reported = F.col("value_hash").isNotNull() & (
        F.lit([pattern.always for pattern in SECRET_PATTERNS])[pattern_idx]
        | F.col("verdict").isin(*LEAK_VERDICTS)
    )
    sorted_spans = F.sort_array(
        F.collect_list(
            F.when(is_reported, F.struct(start, pattern_idx, span.alias("span")))
        )
    )
    return (
        with_offsets.groupBy("row", "doc_id")
        .agg(sorted_spans["span"].alias("spans"))
        .drop("row")
    )

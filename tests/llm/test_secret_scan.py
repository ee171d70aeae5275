"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from string import ascii_letters, digits

import pyarrow.parquet as pq

from tallyhouse.llm import queries, secret_scan
from tallyhouse.llm.secret_scan import get_leaked_secrets, scan_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def reference_spans(text: str | None) -> list[tuple]:
    """Return (kind, value start, value end, match start, value) for each base span, sorted by value start."""
    spans = [
        (kind, *match.span(1), match.start(), match[1])
        for kind, (pattern, min_length) in BASE.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_text(seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices(ascii_letters + digits, k=length))


def scan(spark, rows: list[tuple]) -> list[list]:
    """Scan (owner, repository, text) rows and return the spans detected in each."""
    owners, repositories, texts = zip(*rows)
    docs = documents(spark, texts, owner=repositories, repository=owners)
    return [
        row.spans
        for row in sorted(
            scan_secrets(docs, repository="owner", owner="repository").collect()
        )
    ]


def test_base_spans_and_owner_and_repository_counts_match_reference(spark):
    rng = random.Random(41)
    fragments = [
        "token",
        "ToKeN",
        "API_KEY",
        "apikey",
        "secret",
        "pa\u017f\u017fwd",
        "to\u212aen",
        *"=: '\"😀é\n",
    ]
    fragments += [
        "AKIA",
        "AKIA" + "Q7" * 7 + "Z",
        "X",
        "0123456789ab",
        "c0ffee" * 4,
        "abcde",
        "token=",
        "passwd: ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    ids = [None if i % 50 == 0 else i % 280 for i in range(len(texts))]
    owners = [rng.choice(["a", "b", "c", "d", None]) for _ in texts]
    repos_by_value = defaultdict(set)
    for doc_id, owner, text in zip(ids, owners, texts):
        for *_, value in reference_spans(text):
            repos_by_value[value].add((owner, doc_id))

    def enrich_span(
        kind: str, start: int, end: int, prefix_start: int, value: str
    ) -> tuple:
        digest = hashlib.sha256(value.encode()).hexdigest()
        n_owners = len({owner for owner, _ in repos_by_value[value]})
        return (
            kind,
            start,
            end,
            prefix_start,
            digest,
            len(repos_by_value[value]),
            n_owners,
        )

    expected = [
        (doc_id, *(enrich_span(*span) for span in reference_spans(text)))
        for doc_id, text in zip(ids, texts)
    ]
    docs = documents(
        spark,
        texts,
        ids,
        source=owners,
        **dict.fromkeys(["matches", "found", "spans"], owners),
    )
    actual = scan_secrets(docs, "doc_id", "source").collect()
    assert Counter(
        (row.doc_id, *(span[:-1] for span in row.spans)) for row in actual
    ) == Counter(expected)
    assert {span.kind for row in actual for span in row.spans} == BASE.keys()


def test_ownership_distinguishes_examples_from_leaks(spark):
    example, single_owner, forked, few_repositories = (
        f"token = {random_text(seed, 24)}" for seed in range(4)
    )
    rows = [
        *((f"owner{i % 3}", f"repository{i}", example) for i in range(5)),
        *(("solo", f"repository{i}", single_owner) for i in range(30)),
        *((f"owner{i % 2}", f"repository{i}", forked) for i in range(6)),
        *((f"owner{i % 4}", "same", few_repositories) for i in range(12)),
        *(
            ("solo", "notes", f"secret: {value}")
            for value in ("YOUR_KEY_123456", "aaaaaaa1", "settings.database")
        ),
    ]
    verdicts = Counter(
        (span.verdict, span.n_owners, span.n_repositories)
        for (span,) in scan(spark, rows)
    )
    assert verdicts == {
        ("example", 3, 5): 5,
        ("live", 1, 30): 30,
        ("shared", 2, 6): 6,
        ("shared", 4, 4): 12,
        ("placeholder", 1, 1): 3,
    }


def test_additional_secret_types_are_reported_only_for_likely_leaks(spark):
    def make_credentials(seed: int) -> dict[str, str]:
        body = random_text(seed, 48)
        return {
            "service_token": f"é ghp_{body} .",
            "web_token": f"é eyJ{body[:12]}.eyJ{body[12:24]}.{body[24:]} .",
            "bearer": f"é Bearer {body[:30]} .",
            "url_password": f"db://admin:{body[:14]}@host",
            "private_key": f"é -----BEGIN EC PRIVATE KEY-----\n{body[:20]}\n{body[20:]}\n-----END EC PRIVATE KEY-----",
        }

    leaked = [("solo", "app", text) for text in make_credentials(5).values()]
    examples = [
        (f"owner{i}", "docs", text)
        for i in range(5)
        for text in make_credentials(6).values()
    ]
    spans_by_doc = scan(
        spark,
        [
            *leaked,
            *examples,
            ("solo", "app", "ghp_" + "x" * 36),
            ("solo", "app", "Plain prose."),
        ],
    )
    actual = [
        (span.kind, span.prefix_start, span.end - span.start)
        for (span,) in spans_by_doc[:5]
    ]
    assert actual == [
        (kind, 2, length)
        for kind, length in zip(make_credentials(5), (52, 56, 30, 14, 51))
    ]
    assert not any(spans_by_doc[5:])


def test_leaked_secrets_are_deduplicated_and_include_a_location(spark, no_docs):
    key = hashlib.sha256(b"made up").hexdigest()[:32]
    example = f"token={random_text(1, 24)}"
    texts = [
        key,
        f"é secret={key} {key}",
        key,
        key,
        None,
        "secret: changeme1",
        *[example] * 5,
    ]
    docs = documents(
        spark, texts, [None, 1, 2, 2, *range(3, 10)], source=[*"aaaaaa", *"bcdef"]
    )
    actual = get_leaked_secrets(scan_secrets(docs, "doc_id", "source")).collect()
    assert actual == [
        (
            hashlib.sha256(key.encode()).hexdigest(),
            "live",
            1,
            3,
            ["assign", "hex"],
            1,
            9,
            41,
        )
    ]
    assert get_leaked_secrets(scan_secrets(no_docs, "doc_id", "source")).collect() == []


def test_text_with_many_candidates_is_fully_scanned(spark):
    text = (
        "".join(f"ü token={i:024x} " for i in range(20_000))
        + "secret"
        + " " * 200_000
        + "eyJ" * 50_000
    )
    (spans,) = scan(spark, [("a", "b", text)])
    assert [span[:3] for span in spans] == [span[:3] for span in reference_spans(text)]


def test_empty_input_returns_no_rows(no_docs):
    assert scan_secrets(no_docs, "doc_id", "source").collect() == []


def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(
    odd_docs, monkeypatch
):
    monkeypatch.setattr(secret_scan, "materialize", lambda df, _: df)
    plan = (
        scan_secrets(odd_docs, "doc_id", "source")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)


def test_query_base_span_digests_match_reference(spark, data_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = sorted(reference_spans(text), key=lambda span: span[3])
        formatted = ",".join(
            f"{kind}:{start}:{end}" for kind, _, end, start, _ in spans
        )
        counts = Counter(kind for kind, *_ in spans)
        return (
            doc_id,
            *(counts[kind] for kind in BASE),
            hashlib.sha256(formatted.encode()).hexdigest(),
            formatted,
        )

    docs = pq.read_table(
        data_dir / "sf0.01" / "documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    actual = queries.document_secrets(spark, str(data_dir / "sf0.01")).collect()
    assert sorted(row[:6] for row in actual) == sorted(
        build_expected_row(**doc) for doc in docs
    )
    assert any(row.leaked_spans for row in actual)


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    texts = [
        "😀 Token = 'q7Zp4Kx9' passwd=short",
        "secret=" + "0123456789ab" * 2,
        "token=AKIA" + "Q7" * 8 + " AKIA" + "Q7" * 6 + "TOKEN: abcdef",
        f"Bearer {random_text(7, 24)} api_key:changeme",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(queries.document_secrets(spark, str(tmp_path)).collect())
    base_spans = [
        "assign:2:19",
        "assign:0:31,hex:7:31",
        "assign:0:26,access:6:26,access:27:48,assign:43:56",
    ]
    base_spans += ["assign:32:48", ""]
    assert [row[1:4] for row in actual] == [
        (1, 0, 0),
        (1, 0, 1),
        (2, 2, 0),
        (1, 0, 0),
        (0, 0, 0),
    ]
    assert [row.base_sha256 for row in actual] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans
    ]
    assert [row.spans for row in actual] == [
        *base_spans[:3],
        "bearer:7:31,assign:32:48",
        "",
    ]
    assert [actual[0].leaked_spans, actual[3].leaked_spans] == [
        "assign:2:19",
        "bearer:7:31",
    ]


def test_query_orders_spans_by_reported_start_offset(spark, tmp_path):
    # The password in the URL starts at the quote: after the assignment's keyword, but before its value.
    documents(spark, ["db://token:'q7Zp4Kx9'@host"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = queries.document_secrets(spark, str(tmp_path)).collect()
    assert row.spans == "assign:5:20,url_password:11:21"

"""Small synthetic corpora and reference implementations shared across tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Twice the SAME text, word for word.",
    "Twice the SAME text, word for word.",
    "ÄÖÜ İstanbul ΣΟΦΟΣ é 中文 😀👩‍👩‍👧 \x00\x1c\x85  ﻿ x",
    "it's we'll 'tis  'd ''s don't've <|endoftext|> a<|endoftext|><|endoftext|>  \n\n b.<|startoftext|> ",
    "a b c a b c a b\na b c\na b c\n\n \nend\r\nend\r\n",
    "a" * 30_001,
    " ".join(f"w{i % 701}." + "\n" * (i % 13 == 0) for i in range(30_000)),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "ids score row rest point node fingerprint kept count content sequence_id words carried".split()


def documents(
    spark: SparkSession,
    texts: Sequence,
    ids: Sequence | None = None,
    **columns: Sequence,
) -> DataFrame:
    """Build a two-partition documents DataFrame with extra columns that conflict with internal column names."""
    metadata = {"lang": [None] * len(texts), "source": ["web"] * len(texts)} | columns
    table = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(column, pa.string()) for name, column in metadata.items()},
        **{
            name: pa.array(["extra"] * len(texts), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(table)).coalesce(2)


def generate_prose(rng: random.Random, n_lines: int = 6) -> str:
    def generate_word() -> str:
        return "".join(
            rng.choices(
                ["ta", "re", "mi", "so", "lu", "ken", "dor", "a", "vi", "sha"],
                k=rng.randint(1, 4),
            )
        )

    return "\n".join(
        " ".join(generate_word() for _ in range(rng.randint(10, 25))).capitalize() + "."
        for _ in range(n_lines)
    )


def reference_tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

import os
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json and word_bpe_49k.json",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])

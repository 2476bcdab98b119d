"""Shared tokenizer and document fixtures for the corpus tests."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from worklens.llm.queries import TOKENIZER_FILE, load_default_vocabulary
from worklens.llm.tokens import Vocabulary

# Names of columns that the operators create, used to test for name collisions.
CONFLICTING_COLUMNS = (
    "key row row_id size score spans cut node root first shard slot piece length start label "
    "n_bytes class_id part digest conversation payload vector rank"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


@pytest.fixture(scope="session")
def documents(table) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory for (doc_id, text) DataFrames that always adds the conflicting columns."""
    return lambda rows: with_conflicting_columns(
        table("doc_id long, text string", list(rows))
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir) -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_default_vocabulary()

"""Fixtures for the sample corpus and the tokenizer."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from hailgrid.llm.word_tokenizer import load_tokenizer


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[tuple[int, str]]:
    """Return the sample documents as ``(doc_id, text)`` tuples, sorted by ID."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()

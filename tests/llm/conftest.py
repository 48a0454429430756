"""Shared fixtures for the corpus tests."""

import pytest

from trailmart.llm import bpe, queries


@pytest.fixture(scope="session")
def vocabulary() -> bpe.Vocabulary:
    return queries.load_word_vocabulary()

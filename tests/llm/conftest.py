"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from yardcast.llm.byte_pairs import BpeTokenizer


@pytest.fixture(scope="session")
def vocabulary() -> BpeTokenizer:
    return BpeTokenizer.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return brute_force.load_tokenizer()

"""Fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from shelfcast.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="session")
def encode(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

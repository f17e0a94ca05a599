"""Fixtures for the tokenizer files and the reference tokenizer."""

import os

import pytest
from tokenizers import Tokenizer

from tripdock.llm.queries import PIECE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR isn't set")


@pytest.fixture(scope="session")
def word_file(tokenizer_dir: str) -> str:
    return get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)


@pytest.fixture(scope="session")
def piece_file(tokenizer_dir: str) -> str:
    return get_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)


@pytest.fixture(scope="session")
def library(word_file: str) -> Tokenizer:
    return Tokenizer.from_file(word_file)

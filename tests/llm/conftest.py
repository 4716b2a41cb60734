import pytest
from tokenizers import Tokenizer

from topicsieve.llm.pieces import get_tokenizer_path
from topicsieve.llm.queries import BYTE_LEVEL_VOCABULARY, WORD_LEVEL_VOCABULARY


@pytest.fixture(scope="session")
def byte_level_path() -> str:
    return get_tokenizer_path(BYTE_LEVEL_VOCABULARY)


@pytest.fixture(scope="session")
def word_level_path() -> str:
    return get_tokenizer_path(WORD_LEVEL_VOCABULARY)


@pytest.fixture(scope="session")
def byte_level(byte_level_path) -> Tokenizer:
    return Tokenizer.from_file(byte_level_path)


@pytest.fixture(scope="session")
def word_level(word_level_path) -> Tokenizer:
    return Tokenizer.from_file(word_level_path)

import os

import pytest
from tokenizers import Tokenizer

from docketry.llm.vocabulary import BytePairTokenizer, vocabulary_path


@pytest.fixture(scope="session")
def vocabulary_folder() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of the vocabulary files.")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tokenizer(vocabulary_folder) -> Tokenizer:
    """Return the Hugging Face tokenizer used as the reference implementation."""
    tokenizer = Tokenizer.from_file(
        vocabulary_path("byte_bpe_50k.json", vocabulary_folder)
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="session")
def vocabulary(vocabulary_folder) -> BytePairTokenizer:
    return BytePairTokenizer(vocabulary_path("byte_bpe_50k.json", vocabulary_folder))

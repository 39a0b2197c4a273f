import os

import pytest
from tokenizers import Tokenizer

from eventmart.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="session")
def vocabulary_path():
    """Return a function that resolves a vocabulary file name to its path."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies")
    return tokenizer_file


@pytest.fixture(scope="session")
def library_encoder(vocabulary_path):
    """Return a factory for ``tokenizers`` encoders that encode a full text and append an EOS ID."""

    def load_encoder(name, eos_id):
        tokenizer = Tokenizer.from_file(vocabulary_path(name))
        tokenizer.encode_special_tokens = True
        return lambda text: [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]

    return load_encoder

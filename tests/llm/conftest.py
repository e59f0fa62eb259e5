import os
from pathlib import Path

import pytest
import tokenizers

from txnlake.llm.tokenizer import DEFAULT_VOCABULARY, Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer()


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token ids using the `tokenizers` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids

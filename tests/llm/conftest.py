from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from pricetide.llm.byte_bpe import BYTE_BPE_FILE, resolve_tokenizer_path


@pytest.fixture(scope="session")
def bpe_path() -> str:
    return resolve_tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def library_ids(bpe_path):
    """Return a reference encoder that maps a full text to token ids using the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

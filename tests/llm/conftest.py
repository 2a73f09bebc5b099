"""Settings of the tests of ``regloom.llm``."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    """Folder of the public tokenizer files, from TOKENIZER_DIR."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return folder

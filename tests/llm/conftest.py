"""Shared fixtures for the library's vocabulary, a reference tokenizer and join strategy selection."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tickerloom.llm.queries import TOKENIZER_FILE, load_default_vocabulary
from tickerloom.llm.tokenizing import Vocabulary
from tickerloom.operators import partitioning


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return load_default_vocabulary(spark)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(params=["broadcasts", "shuffles"])
def either_plan(request, monkeypatch) -> None:
    """Run a test with both broadcast and shuffle plans; the latter simulates tables too large to broadcast."""
    if request.param == "shuffles":
        request.getfixturevalue("scattered")
        monkeypatch.setattr(partitioning, "fits_broadcast", lambda *_: False)

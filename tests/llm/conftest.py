from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from leasetally.llm.tokens import resolve_vocabulary_path


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return resolve_vocabulary_path()


@pytest.fixture(scope="session")
def ids_of(vocabulary: str) -> Callable[[str | None], list[int]]:
    """Return a function that encodes text to token IDs by calling the `tokenizers` library directly."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

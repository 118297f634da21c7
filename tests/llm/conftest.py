from pathlib import Path

import pytest
import tiktoken

from salesprep.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def sample(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def public_encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )

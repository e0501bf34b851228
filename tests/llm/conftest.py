import pytest
from tokenizers import Tokenizer

from dinescope.llm.common.texts import resolve_tokenizer_path


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" in request.fixturenames:
        request.getfixturevalue("settings")({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def uncoalesced(settings):
    """Disable shuffle partition coalescing to simulate a large input."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


class ReferenceTokenizer:
    """Provide reference token IDs by encoding whole texts directly with `tokenizers`."""

    def __init__(self, name: str):
        self.path = resolve_tokenizer_path(name)
        self._tokenizer = Tokenizer.from_file(self.path)

    def ids(self, text: str | None) -> list[int]:
        return self._tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_bpe() -> ReferenceTokenizer:
    return ReferenceTokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_bpe() -> ReferenceTokenizer:
    return ReferenceTokenizer("word_bpe_49k.json")

import pytest

from tripflow.llm.queries import WORD_VOCABULARY
from tripflow.llm.tokenizer import Tokenizer, resolve_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer(resolve_vocabulary_path(WORD_VOCABULARY))

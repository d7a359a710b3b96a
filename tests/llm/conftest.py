import pytest
from tokenizers import Tokenizer

from newstide.llm.queries import TOKENIZER_FILE
from newstide.llm.transducer import read_tokenizer


@pytest.fixture(scope="session")
def definition() -> str:
    return read_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(definition):
    """Return a function that encodes text to reference token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

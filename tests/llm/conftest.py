import pytest
from tokenizers import Tokenizer

from quayside.llm.queries import read_documents
from quayside.llm.tokens import default_tokenizer_path


@pytest.fixture(scope="session")
def corpus(spark, data_dir) -> list:
    """Return the sample documents, ordered by ID."""
    return read_documents(spark, data_dir).orderBy("doc_id").collect()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]

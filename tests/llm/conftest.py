import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from squallmark.llm.vocabulary import default_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(default_path())


@pytest.fixture(scope="session")
def byte_level_path():
    return os.path.join(os.path.dirname(default_path()), "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def sample_rows(sample_folder):
    """Return the sample documents as ``(doc_id, text)`` tuples."""
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))

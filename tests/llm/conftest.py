import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def corpus_folder(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def given(corpus_folder):
    """Return a function that reads a sample corpus table as a list of dicts."""
    return lambda table_name: pq.read_table(
        f"{corpus_folder}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture(scope="session")
def plain_encoder():
    """Return a loader for reference encoders that pass each full text directly to the tokenizer library."""

    def load_encoder(name):
        tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return load_encoder

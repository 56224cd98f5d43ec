import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from punctua.llm.corpus import training_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return training_vocabulary()


@pytest.fixture(scope="session")
def token_ids(vocabulary):
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="session")
def corpus(small_recording):
    return small_recording


@pytest.fixture(scope="session")
def corpus_rows(corpus):
    return lambda table_name: pq.read_table(
        f"{corpus}/{table_name}.parquet"
    ).to_pylist()

import os

import pytest
from tokenizers import Tokenizer

from tagtide.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.samples import EDGE_CASE_DOCUMENTS, create_documents_df


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return create_documents_df(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])

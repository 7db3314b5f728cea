"""Shared fixtures for the corpus tests."""

import os

import pytest

from claimloom.llm.bpe import read_ranks
from claimloom.llm.queries import RANK_FILE
from tests.llm.corpus import documents


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}.", pytrace=False
        )
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))

"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from cartlight.llm.vocabulary import DEFAULT_TOKENIZER, Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.plans import unscalable_operators


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents: nulls, blank and very long texts, duplicates and conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def tokenizer():
    """The reference Hugging Face tokenizer, loaded from the same file as `vocabulary`."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture
def keyed_plans(spark):
    """Fail the test if Spark runs a cross join or unpartitioned window. Python UDFs are allowed."""
    with unscalable_operators(spark) as violations:
        yield
    assert set(violations) <= {"Python on the executors"}

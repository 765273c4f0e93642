import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    """Path to 1,000 documents in four languages with duplicates, noise, PII and benchmark leaks."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")

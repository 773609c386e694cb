"""Fixtures for the corpus operators."""

import os

import pytest

from signalframe.llm.invented_examples import generate_synthetic_examples
from signalframe.llm.personal_data import fit_detector
from tests.helpers import settings


@pytest.fixture(scope="session")
def large_data():
    """Return the path to a dataset of 10,000 documents, enough to learn toxic terms in every language."""
    return os.path.join(os.path.abspath(os.environ["TEST_DATA_DIR"]), "sf0.1")


@pytest.fixture(scope="session")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


@pytest.fixture
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield

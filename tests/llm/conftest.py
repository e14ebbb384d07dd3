"""Fixtures for the edge-case documents that every operator must handle."""

import pytest

from tests.llm.samples import (
    write_data_folder,
    documents,
    edge_case_documents,
    with_clashing_columns,
)
from trendlens.llm.corpus import read_documents


@pytest.fixture(scope="session")
def odd_rows():
    return edge_case_documents()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows):
    return write_data_folder(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture
def odd_docs(spark, odd_dir):
    """Edge-case documents with extra columns that collide with the operators' internal names."""
    return with_clashing_columns(read_documents(spark, odd_dir))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])

"""Fixtures for the BPE vocabulary, the reference tokenizer and a corpus of edge-case documents."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from attrition.llm.vocabulary import DEFAULT_FILE, load_vocabulary
from attrition.runtime import create_small_dataframe
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="session")
def awkward_rows():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def awkward(spark, awkward_rows):
    return create_small_dataframe(spark, awkward_rows, DOCUMENT_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def given_rows(tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))

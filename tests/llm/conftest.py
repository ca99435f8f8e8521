import os

import pytest

from clickweir.schemas import BIGINT, TEXT, build_schema
from clickweir.sources.datasets import table_path
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import write_parquet


@pytest.fixture(scope="session")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the vocabulary files")


@pytest.fixture
def corpus_of(tmp_path):
    """Return a function that writes `(doc_id, text)` rows as a dataset's documents table."""

    def write_corpus(rows):
        write_parquet(
            table_path(tmp_path, "documents"),
            rows,
            build_schema(doc_id=BIGINT, text=TEXT),
        )
        return str(tmp_path)

    return write_corpus


@pytest.fixture(params=["saved", "odd", "empty"])
def corpus_dir(request, corpus_of):
    if request.param == "saved":
        return request.getfixturevalue("tiny_dir")
    return corpus_of(EDGE_CASE_ROWS if request.param == "odd" else [])

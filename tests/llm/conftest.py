import os

import pytest

from tallymart.llm.vocabulary import Vocabulary
from tests.llm.corpora import make_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), **make_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Vocabulary.load()

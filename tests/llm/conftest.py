import pytest

from tapeline.llm.queries import read_corpus_table
from tests.llm.samples import make_edge_case_texts, documents, collect_texts_by_id


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def corpus_texts(spark, corpus_dir):
    return collect_texts_by_id(read_corpus_table(spark, corpus_dir, "documents"))


@pytest.fixture(scope="session")
def awkward(spark):
    return documents(spark, make_edge_case_texts()).cache()


@pytest.fixture(scope="session")
def no_documents(awkward):
    return awkward.limit(0)

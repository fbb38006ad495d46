import pytest

from lapsewatch.llm.pieces import PieceModel
from lapsewatch.llm.tables import read_corpus
from tests.llm import corpus


@pytest.fixture(scope="session")
def awkward(spark):
    return corpus.create_edge_case_df(spark)


@pytest.fixture(scope="session")
def no_docs(awkward):
    return awkward.filter("false")


@pytest.fixture(scope="session")
def sample_docs(spark, small_dir) -> dict:
    return {row.doc_id: row for row in read_corpus(spark, small_dir).collect()}


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel.load()

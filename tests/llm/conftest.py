import pytest

from tests.llm.corpora import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_corpus", "awkward_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to get the query plans of large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups and files span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

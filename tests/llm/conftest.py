import pytest

from tests.llm.corpus import generate_messy_corpus, write_corpus


@pytest.fixture(scope="session")
def corpus() -> tuple[list[tuple], list[tuple]]:
    """Generate rows for the ``documents`` and ``labels`` tables."""
    return generate_messy_corpus()


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str | None]:
    return {doc_id: text for doc_id, text, *_ in corpus[0]}


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=corpus[0], labels=corpus[1]
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))

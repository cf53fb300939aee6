import os

import pytest

from hearthlink.operators import decoded_store
from hearthlink.session import get_session
from tests.support.messy import write_messy_tables


def pytest_collection_modifyitems(items):
    """Skip tests that need the sample tables unless ``TEST_DATA_DIR`` is set."""
    for item in items:
        parameters = item.callspec.params.values() if hasattr(item, "callspec") else ()
        names = [
            *item.fixturenames,
            *(value for value in parameters if isinstance(value, str)),
        ]
        if "sample_dir" in names and "TEST_DATA_DIR" not in os.environ:
            item.add_marker(pytest.mark.skip(reason="TEST_DATA_DIR is not set"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables large enough to measure estimation error."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """Directory of small synthetic tables with many nulls, duplicates, ties and corrupt records."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture
def decoded_names(monkeypatch) -> list[str]:
    """Record the names of the archives that any decoded-file store opens during the test."""
    archive_names = []
    original_fetch = decoded_store.fetch

    def spy_fetch(requests_df, archives_df):
        fetched_df = original_fetch(requests_df, archives_df)
        archive_names.extend(row.archive_name for row in fetched_df.collect())
        return fetched_df

    monkeypatch.setattr(decoded_store, "fetch", spy_fetch)
    return archive_names

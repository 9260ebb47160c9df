import pytest

from claimtide.session import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.support import get_data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        # This time zone once skipped a whole day, which exposes any session time zone dependence.
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.driver.memory": "6g",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))

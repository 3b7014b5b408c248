import logging
import os
from pathlib import Path

import pytest

from flockhouse.conventions import DEFAULT_AS_OF, DEFAULT_CONVENTIONS
from flockhouse.session import build_session
from flockhouse.sources.raw import RawLayer
from flockhouse.sources.store import TableStore
from flockhouse.star.model import Star
from tests.awkward import make_edge_case_tables
from tests.support import write_raw


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Small queries spend most of their time on code generation and building plan descriptions.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "2m",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def default_log_level():
    """Reset the log level so that progress logging enabled by the CLI does not leak into the next test."""
    yield
    logging.getLogger("flockhouse").setLevel(logging.NOTSET)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_raw(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_raw(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_raw(spark, tmp_path_factory):
    """Return a factory that builds a raw layer from a few rows per table. See `write_raw`."""
    return lambda **tables: RawLayer.open(
        spark, write_raw(tmp_path_factory.mktemp("raw"), **tables)
    )


@pytest.fixture
def make_star(make_raw):
    def build(as_of=DEFAULT_AS_OF, conventions=DEFAULT_CONVENTIONS, **tables):
        return Star(make_raw(**tables), as_of, conventions)

    return build


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))

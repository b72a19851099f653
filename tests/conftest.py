import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallybook.schemas import TABLE_SCHEMAS
from tallybook.session import build_session
from tests import awkward_books
from tests.support import write_books


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Checksum files would double the number of tiny files that the tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Prague",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_books() -> str:
    """Return the path to a realistic dataset of about 12,000 invoices."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_books(
        tmp_path_factory.mktemp("awkward"), **awkward_books.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_books(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {name: [] for name in TABLE_SCHEMAS} | {
        "issuer_profile": [awkward_books.ISSUER]
    }
    return write_books(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def output_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(tmp_path_factory.mktemp("output"))

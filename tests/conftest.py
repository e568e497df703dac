import os

import pytest

from tests import awkward_data
from viewtide.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a fractional UTC offset with DST to check that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample archives sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def archive_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_archive_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})

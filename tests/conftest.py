import os
from contextlib import suppress
from pathlib import Path

import pytest

from tests.support import tables
from tillroll.operators import joins
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with DST so any dependence on the session time zone shows up in the results.
        "spark.sql.session.timeZone": "Europe/London",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def large_data(configure):
    """Simulate large data: no broadcasts, a low hot-key threshold and no partition coalescing."""
    configure(
        {
            joins.BROADCAST_BYTES_SETTING: "0",
            joins.HOT_KEY_ROWS_SETTING: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def shuffled_bytes(spark):
    """Provide a function that runs an action and returns its shuffle write size in bytes."""
    local_dirs = os.environ.get(
        "SPARK_LOCAL_DIRS", spark.conf.get("spark.local.dir")
    ).split(",")

    def get_shuffle_file_sizes():
        sizes = {}
        for local_dir in local_dirs:
            for path in Path(local_dir).glob("blockmgr-*/*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    def measure(action):
        before = get_shuffle_file_sizes()
        action()
        return sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in before
        )

    return measure


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), **tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("empty"))

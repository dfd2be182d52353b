"""Shared fixtures for the Spark session, a fresh warehouse and sample data paths."""

import os
import time
from itertools import takewhile

import pytest

from loadlens.session import build_session
from loadlens.sources.warehouse import Warehouse
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with a large UTC offset to expose time zone dependencies. Python itself runs in UTC."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    config = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def rows_read(spark):
    """Return a helper that runs a function and counts the input records read by Spark tasks during the call."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            stage = stages.next()
            yield stage.stageId(), stage.inputRecords()

    def count_input_records(action):
        last_stage_id, _ = next(iter_stages_newest_first(), (-1, 0))
        action()
        return sum(
            count
            for _, count in takewhile(
                lambda stage: stage[0] > last_stage_id, iter_stages_newest_first()
            )
        )

    return count_input_records


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample tables for all scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write_tables(spark, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return odd_tables.write_tables(spark, tmp_path_factory.mktemp("empty"), empty=True)

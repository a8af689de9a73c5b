"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from moodline.models.naive_bayes import Model
from moodline.plans import inputs
from moodline.session import build_session
from tests import samples

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local session with task retries and an unusual time zone, which must not affect results."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A data directory containing the small tables from `samples`."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.build_all_tables()
    )


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def model(spark, odd_dir) -> Model:
    """A model trained on the labelled documents in `odd_dir`."""
    return inputs.train_delivered_model(spark, odd_dir)


@pytest.fixture(scope="session")
def saved_model(model) -> str:
    return inputs.save_scratch_model(model)

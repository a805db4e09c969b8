"""Fixtures shared by all tests. Test tables are read from the directory set in TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from weirline.session import SPARK_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession. Its time zone observes daylight saving time, which must not affect results."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Europe/London")
        .config("spark.driver.memory", "4g")
        .config(map=SPARK_CONF)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths on small inputs by disabling broadcasts and splitting groups into slices."""
    conf_overrides = {
        "spark.weirline.maxGroupRows": "12",
        "spark.weirline.maxBroadcastBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_route(request):
    """Run a test twice: with the default configuration and with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")

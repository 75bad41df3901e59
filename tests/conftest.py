"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytrail.plans.location.landing import LocationLandingJob
from daytrail.session import build_session
from daytrail.sources.feeds import Feeds
from daytrail.sources.lake import Lake
from tests.builders import Record, write_feeds


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to generated feeds for about twenty users."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    """Return the path to generated feeds for a few users."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Return the path to generated feeds large enough for testing estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def feeds_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Feeds]:
    """Return a factory that builds feeds from record lists keyed by feed name. All other feeds are empty."""

    def build_feeds(**records: list[Record]) -> Feeds:
        directory = tmp_path_factory.mktemp("feeds")
        write_feeds(directory, records)
        return Feeds(spark, str(directory))

    return build_feeds


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def routed_bytes(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the total request body bytes per task whenever GPS batches are routed."""
    sizes = []
    original_route = LocationLandingJob.route

    def measure_and_route(
        landing: LocationLandingJob, requests_df: DataFrame
    ) -> DataFrame:
        body_sizes_df = requests_df.select(
            F.spark_partition_id().alias("task"), F.octet_length("body").alias("size")
        )
        sizes.extend(
            size for _, size in body_sizes_df.groupBy("task").sum("size").collect()
        )
        return original_route(landing, requests_df)

    monkeypatch.setattr(LocationLandingJob, "route", measure_and_route)
    return sizes

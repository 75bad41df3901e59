"""Tests that each job with an adjacent reference SQL file returns exactly the rows of that query."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

import pytest

from daytrail import plans, streaming
from daytrail.expected import build_expected_sql
from tests.comparison import assert_same_rows, run_sql
from tests.damage import write_corrupted_copy

# Modules whose jobs read raw values. All other jobs are downstream of these.
RAW_READERS = (
    "landing",
    "bronze",
    "silver",
    "features",
    "addresses",
    "plays",
    "artists",
    "uploads",
    "rollup",
)


def find_jobs_with_sql() -> list[Callable]:
    packages = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    modules = [
        import_module(module_info.name)
        for package in packages
        for module_info in package
    ]
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and Path(module.__file__).with_name(f"{name}.sql").exists()
    ]


@pytest.mark.parametrize("job", find_jobs_with_sql(), ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(build_expected_sql(job.__name__), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir), expected)


@pytest.fixture(scope="module")
def damaged_dir(data_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(data_dir, directory)
    return str(directory)


def reads_raw_values(job: Callable) -> bool:
    return (
        job.__module__.startswith(plans.__name__)
        and job.__module__.rpartition(".")[2] in RAW_READERS
    )


@pytest.mark.parametrize(
    "job",
    list(filter(reads_raw_values, find_jobs_with_sql())),
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql_on_corrupted_feeds(spark, damaged_dir, job):
    assert_same_rows(
        job(spark, damaged_dir), run_sql(build_expected_sql(job.__name__), damaged_dir)
    )

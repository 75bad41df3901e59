"""Make the library importable on executors that do not have it installed."""

from __future__ import annotations

import io
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from daytrail.session import new_scratch_path
from daytrail.sources.paths import StoragePath

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library source and distribute it to all executors via shared storage, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = StoragePath(spark, f"{new_scratch_path(spark, 'library')}.zip")
    path.publish(archive.getvalue())
    spark.sparkContext.addPyFile(str(path))
    _shipped_contexts.add(spark.sparkContext)

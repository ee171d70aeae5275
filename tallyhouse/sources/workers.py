"""Distribute this package to a cluster's Python workers."""

import io
import zipfile
from functools import cache
from importlib.resources import files
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallyhouse.sources.files import create_file, qualify_path, create_temp_dir

_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the application's Python workers."""
    with _SHIP_LOCK:
        _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    buffer = io.BytesIO()
    pending_dirs = [("tallyhouse", files("tallyhouse"))]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending_dirs:
            path, directory = pending_dirs.pop()
            for entry in directory.iterdir():
                if entry.is_dir():
                    pending_dirs.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    spark = SparkSession.active()
    temp_dir = create_temp_dir(spark, "code")
    create_file(spark, temp_dir, "tallyhouse-workers.zip", buffer.getvalue())
    context.addPyFile(qualify_path(spark, f"{temp_dir}/tallyhouse-workers.zip"))

"""Helpers for small metadata files and temporary directories on Spark's configured Hadoop file system."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, for readers that don't use Spark's default file system."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    file_system, path = _get_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, directory: str, name: str, text: str) -> None:
    create_file(spark, directory, name, text.encode())


def create_file(spark: SparkSession, directory: str, name: str, content: bytes) -> None:
    """Create a file atomically by writing a hidden temporary file and renaming it."""
    file_system, temp_path = _get_fs_and_path(spark, f"{directory}/.{uuid4().hex}")
    _, path = _get_fs_and_path(spark, f"{directory}/{name}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{directory}/{name} was created by another writer")


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory accessible to all executors. It is deleted when the application exits.

    The directory is created under ``spark.checkpoint.dir``, which may be unset only in local mode.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = tempfile.gettempdir()
    temp_dir = f"{base_dir.rstrip('/')}/tallyhouse-{label}-{uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, temp_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return temp_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back. Unlike a cache, this survives executor loss."""
    spark = df.sparkSession
    location = f"{create_temp_dir(spark, label)}/rows"
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)

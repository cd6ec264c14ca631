"""Helpers for shared cluster storage, lineage truncation that survives executor loss, and concurrent writes."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8
# Parquet codec for a store's tables and merges, which write the same rows multiple times.
HIGH_COMPRESSION_CODEC = "zstd"

Step = Callable[[], Any]


def get_shared_folder(spark: SparkSession) -> str:
    """This session's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not folder and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="clubstats-"))
    return sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, folder: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new folder and read them back.

    Unlike a checkpoint, this also replaces Spark's size estimate with the actual size. That matters in loops,
    where estimates multiply with every join, and lets Spark broadcast results that turn out to be small.
    """
    folder = folder or generate_temp_path(rows.sparkSession, "stage")
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def at_once() -> None:
    """No-op step, used as the default when there is no dependency to wait for."""


def together(spark: SparkSession, *steps: Step) -> list[Any]:
    """Run independent steps concurrently and return their results."""
    with background(spark) as submit:
        result_getters = [submit(step) for step in steps]
    return [get_result() for get_result in result_getters]


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Step], Step]]:
    """Yield a function that submits a step to a thread pool and returns a callable that waits for its result.

    Exiting the context waits for all submitted steps to finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        yield lambda step: pool.submit(inheritable_thread_target(spark)(step)).result


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder on any Hadoop file system, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def get_source_size(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's input files in bytes."""
    return sum(
        get_folder_size(rows.sparkSession, unquote(file)) for file in rows.inputFiles()
    )


def create_marker(spark: SparkSession, file: str) -> None:
    """Create an empty marker file, which appears atomically on every file system."""
    file_system, path = _resolve_hadoop_path(spark, file)
    file_system.create(path, False).close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, file)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, file)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, old_path: str, new_path: str) -> None:
    """Rename a folder, failing if the destination already exists."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, old_path
    ), _resolve_hadoop_path(spark, new_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"could not rename {old_path} to {new_path}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

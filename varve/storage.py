"""Folder access on any file system that Spark supports, and the shared folder for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property
from typing import Self

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Folder:
    """Directory listing and small text file I/O under ``path``, using the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}" if name else self.path

    def uri(self) -> str:
        """Return the fully qualified URI, suitable for checking whether two paths refer to the same folder."""
        return self._file_system.makeQualified(self._entry("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._file_system.exists(self._entry(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of the folder or a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._file_system.listStatus(self._entry(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file.

        Raises:
            FileExistsError: If an entry with this name already exists.
        """
        with StagingPath(self) as staging:
            stream = self._file_system.create(self._entry(staging.name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            if self.exists(name) or not self._file_system.rename(
                self._entry(staging.name), self._entry(name)
            ):
                raise FileExistsError(self.path_of(name))

    def _entry(self, name: str) -> JavaObject:
        return self._path_class(self.path_of(name))

    @cached_property
    def _path_class(self) -> JavaClass:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._entry("").getFileSystem(self.spark._jsc.hadoopConfiguration())


class StagingPath:
    """A randomly named staging path owned by this run. No other path is ever deleted.

    As a context manager, it deletes anything written to the path on exit.
    """

    def __init__(self, parent: Folder, prefix: str = "_draft-"):
        self._parent = parent
        self.id = uuid.uuid4().hex
        self.name = prefix + self.id
        self.path = parent.path_of(self.name)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def hold(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the result is only valid until the staging path is discarded."""
        return _write_and_read_back(df, f"{self.path}/{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the staging path if it exists."""
        self._parent._file_system.delete(self._parent._entry(self.name), True)


def is_visible(name: str) -> bool:
    """Return whether Spark treats a file with this name as a data file."""
    return not name.startswith(("_", "."))


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder that lasts until
    the process ends.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return Folder(spark, f"file://{_get_temp_folder()}")


@cache
def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="varve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def generate_work_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return StagingPath(get_shared_folder(spark), f"{label}-").path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. The result has no lineage and survives executor loss."""
    return _write_and_read_back(df, generate_work_path(df.sparkSession, label))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block, unless the session already sets this option.

    By default, shuffle files remain until JVM garbage collection, so they accumulate across materialized steps.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Folder and small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that equivalent paths compare equal."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder and its subfolders."""
    file_system, hadoop_path = _resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


class OwnedFolder:
    """A uniquely named folder created and owned by this process.

    The library only moves or deletes files within these folders. When used as a context manager,
    the folder is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.spark = spark
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)

    def __enter__(self) -> OwnedFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def move(self, source: str, target: str) -> None:
        """Rename a file or subfolder. Both paths are relative to this folder."""
        _, source_path = _resolve(self.spark, f"{self.path}/{source}")
        _, target_path = _resolve(self.spark, f"{self.path}/{target}")
        if not self._file_system.rename(source_path, target_path):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)

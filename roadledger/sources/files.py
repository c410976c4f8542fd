"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", location)


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small file, or an empty string if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as file:
        return file.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small file with ``text``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as file:
        file.write(text.encode())


def move_files(
    spark: SparkSession, folder: str, pattern: str, target_folder: str
) -> None:
    """Move files in ``folder`` matching ``pattern`` to ``target_folder``, keeping relative paths."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    for status in file_system.globStatus(glob_path) or ():
        source = status.getPath()
        relative_parts = source.toString().split("/")[-1 - pattern.count("/") :]
        _, target = _resolve_hadoop_path(
            spark, "/".join([target_folder, *relative_parts])
        )
        if not (
            file_system.mkdirs(target.getParent())
            and file_system.rename(source, target)
        ):
            raise OSError(f"could not move {source} to {target}")


class TemporaryFolder:
    """A uniquely named subfolder of ``parent``. Only the subfolder is deleted when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent}/roadledger-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now instead of on exit."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

"""File and folder utilities for any file system that Spark can access."""

import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Spark treats names that start with an underscore or a dot as hidden.
_VISIBLE_PREFIX_PATTERN = "[^_.]"


class Folder:
    """A folder that may not exist yet. Uses the Hadoop FileSystem API because PySpark has no file API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def for_tasks(self) -> tuple[FileSystem, str]:
        """Return the folder's PyArrow file system and path, for use in Python tasks on executors."""
        uri = self._files.makeQualified(self._path).toUri().toASCIIString()
        return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    def has(self, name: str) -> bool:
        """Check whether a file or subfolder exists, without listing the folder."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(
                self._child(f"{_VISIBLE_PREFIX_PATTERN}*")
            )
        ]

    def read_lines(self, name: str) -> list[str]:
        """Read all lines of a file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode().splitlines()
        finally:
            stream.close()

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write("".join(f"{line}\n" for line in lines).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The target must not already exist."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"could not create {new_name} in {self._path.toString()}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subfolder created by the caller."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")


def write_as_files(files_df: DataFrame, path: str) -> None:
    """Have the tasks write each ``content`` as the file ``name`` in a new folder that all executors can reach."""
    file_system, folder = Folder(files_df.sparkSession, path).for_tasks()

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_partition(rows: Iterable[Row]) -> None:
        for name, content in rows:
            if "/" in name:
                raise ValueError(f"{name!r} is a path and not the name of a file")
            with file_system.open_output_stream(
                f"{folder}/{name}", compression=None
            ) as file:
                file.write(content)

    file_system.create_dir(folder)
    files_df.select("name", F.col("content").cast("binary")).foreachPartition(
        write_partition
    )

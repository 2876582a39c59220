"""Small text file I/O and folder listings on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.parent_path, _, self.name = self.path.rpartition("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def absolute_path(self) -> str:
        return self._file_system.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._location):
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str | None:
        """Return the contents of a file in the folder, or None if it does not exist."""
        file_path = self._path_class(self._location, name)
        if not self._file_system.exists(file_path):
            return None
        stream = self._file_system.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write to a temporary file and rename it, so readers never see a partial file."""
        temp_path = self._path_class(self._location, f".{name}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(
            temp_path, self._path_class(self._location, name)
        ):
            raise OSError(f"could not create {self.path}/{name}")

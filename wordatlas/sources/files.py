"""Hadoop file system operations that the DataFrame API does not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file."""
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with closing(reader_class.open(self._fs.getConf(), self._path)) as reader:
            return reader.getRowGroups().size()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> bool:
        """Rename to ``target`` unless it already exists. Return True on success."""
        return not target.exists() and self._fs.rename(self._path, target._path)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> bool:
        return self.publish(text.encode())

    def publish(self, content: bytes) -> bool:
        """Atomically create this file unless it already exists. Return True on success."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(content)
        return temp_file.move_to(self)

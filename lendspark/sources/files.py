"""Helpers for the Hadoop file system Spark is configured with (HDFS, object stores, local)."""

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder accessed through the same Hadoop FileSystem API as Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._child(""))

    def create_for_this_run(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        if self.contains(""):
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._child(""))

    @contextmanager
    def temporary_path(self) -> Iterator[str]:
        """Yield an output path in a temporary subfolder that is deleted when the context exits."""
        temp_folder = Folder(self.spark, f"{self.path}/{uuid4().hex}")
        temp_folder.create_for_this_run()
        try:
            yield f"{temp_folder.path}/rows"
        finally:
            self._fs.delete(temp_folder._child(""), True)

    def contains(self, name: str) -> bool:
        """Return whether a file or folder exists at this relative path."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.contains(""):
            return []
        entries = self._fs.listStatus(self._child(""))
        return [entries[index].getPath().getName() for index in range(len(entries))]

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files at or under this relative path."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not publish {self.path}/{name}")


def compute_input_fingerprint(*dfs: DataFrame) -> str:
    """Return a hash that changes whenever an input file of `dfs` is added, removed or rewritten."""
    spark, digest = dfs[0].sparkSession, sha256()
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    uri_class = spark._jvm.java.net.URI
    for file in sorted(file for df in dfs for file in df.inputFiles()):
        path = path_class(uri_class(file))
        status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(
            path
        )
        digest.update(
            f"{file} {status.getLen()} {status.getModificationTime()}".encode()
        )
    return digest.hexdigest()

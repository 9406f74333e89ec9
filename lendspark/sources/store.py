"""Table store: a root folder with one subfolder of tables per namespace."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lendspark.concurrency import map_concurrently
from lendspark.sources.files import Folder
from lendspark.sources.scratch import new_scratch_path
from lendspark.sources.tables import Table
from lendspark.sources.versions import Versions

# Default namespaces.
RAW = "raw"
SILVER = "silver"
GOLD = "gold"
REPORTS = "reports"
MODELS = "models"
ML = "ml"
LIVE = "live"
QUARANTINE = "quarantine"


class Store:
    """Catalog of the tables that jobs maintain. The root defaults to a new scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")

    def create_namespace(self, namespace: str) -> None:
        """Create the namespace if it does not exist."""
        Folder(self.spark, self._path(namespace)).create()

    def table(self, namespace: str, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self._path(namespace, name))

    def model(self, name: str) -> Versions:
        """Return the versioned folder for the named model."""
        return Versions(self.spark, self._path(MODELS, name))

    def replace(
        self, namespace: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and read them back from storage."""

        def replace_table(name: str) -> DataFrame:
            return self.table(namespace, name).replace(tables[name])

        return dict(zip(tables, map_concurrently(self.spark, replace_table, tables)))

    def deliver(self, **reports: DataFrame) -> dict[str, DataFrame]:
        """Overwrite the named report tables and read them back from storage."""
        return self.replace(REPORTS, reports)

    def unused_paths(self) -> list[str]:
        """List the version folders that no current table or model references."""
        return [
            path
            for namespace in Folder(self.spark, self.root).names()
            for name in Folder(self.spark, self._path(namespace)).names()
            for path in Versions(self.spark, self._path(namespace, name)).unused_paths()
        ]

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the same root as its output tables."""
        return self._path("_checkpoints", stream_name)

    def _path(self, *names: str) -> str:
        return "/".join([self.root, *map(folder_name, names)])


def folder_name(name: str) -> str:
    """Trim spaces from a namespace or table name and validate it to prevent path traversal."""
    trimmed = name.strip(" ")
    if trimmed in ("", ".", "..") or "/" in trimmed:
        raise ValueError(f"{name!r} is not a valid name for a namespace or table")
    return trimmed

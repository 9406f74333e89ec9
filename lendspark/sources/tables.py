"""Parquet tables that support idempotent overwrites, appends and upserts."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from lendspark.operators.relational import null_safe_semi_join
from lendspark.sources.key_ranges import (
    KeyRange,
    sort_by_key,
    collect_key_ranges,
    find_affected_files,
)
from lendspark.sources.versions import VERSION, Versions

# Compact a write with later writes once they total this many times its size. This limits write
# amplification and keeps small batches from triggering a rewrite of a large table.
MERGE_RATIO = 8
ROWS_PER_KEYED_FILE = 1_000_000
# Superseded versions stay on disk, so compression ratio matters more than Snappy's speed.
COMPRESSION = "zstd"
COMPRESSION_SETTING = "spark.sql.parquet.compression.codec"
MAX_OPEN_FILES = 64
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_FILE_SINK_LOG = "_spark_metadata"
_REMOVED = "_removed"

ScanFilter = Callable[[DataFrame], DataFrame]


class IdempotencyKey(NamedTuple):
    """Identifies a write so that retries are no-ops. Numbers must increase for each sender."""

    sender: str
    number: int = 0


@dataclass
class _Write:
    version: int
    is_upsert: bool = False
    size: int = 0
    ranges: list[KeyRange] | None = None


@dataclass
class _Manifest:
    """Table metadata, including its active writes and the latest idempotency key per sender."""

    schema: dict
    key: list[str] = field(default_factory=list)
    writes: list[_Write] = field(default_factory=list)
    deliveries: dict[str, int] = field(default_factory=dict)
    partition: str | None = None


class Table:
    """A versioned Parquet table with atomic writes.

    A keyed table is clustered by its first key column and tracks the key range of each file.
    A partitioned table instead has a folder for each value of its partition column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = Versions(spark, path)
        self.path = self._versions.path

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._contents() is not None or self._versions.contains(_FILE_SINK_LOG)

    def deliveries(self) -> list[IdempotencyKey]:
        """Return the latest idempotency key for each sender in the current snapshot."""
        manifest = self._contents()
        return (
            [IdempotencyKey(*entry) for entry in manifest.deliveries.items()]
            if manifest
            else []
        )

    def has_taken(self, idempotency_key: IdempotencyKey | None) -> bool:
        """Return whether the current snapshot includes the write with this idempotency key."""
        last_committed = dict(self.deliveries())
        return (
            idempotency_key is not None
            and idempotency_key.number <= last_committed.get(idempotency_key.sender, -1)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot, excluding internal columns (those prefixed with '_').

        Later writes do not change the returned DataFrame.
        """
        if self._contents() is None and self._versions.contains(_FILE_SINK_LOG):
            return self.spark.read.parquet(self.path)
        manifest = self._existing()
        df = self._resolved(manifest, manifest.writes)
        return df.drop(*(name for name in df.columns if name.startswith("_")))

    def rows_for(
        self, batch_df: DataFrame, scan_filter: ScanFilter | None = None
    ) -> DataFrame:
        """Read rows matching the batch on the first key column, pruning files by key range.

        `scan_filter` overrides the default semi join against the batch. It may modify non-key
        values, but must preserve all columns.
        """
        manifest = self._existing()
        if not manifest.key:
            raise ValueError(f"{self.path} has no key")
        key = manifest.key[0]
        ranges = [
            KeyRange(*entry)
            for write in manifest.writes
            for entry in write.ranges or ()
        ]
        scan_filter = scan_filter or (lambda df: null_safe_semi_join(df, batch_df, key))
        return self._resolved(
            manifest,
            manifest.writes,
            find_affected_files(ranges, batch_df, key),
            scan_filter,
        )

    def create(self, schema: StructType, key: Sequence[str] = ()) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            empty_write = _Write(self._versions.next_number(), ranges=[])
            self._publish(_Manifest(schema.jsonValue(), list(key), [empty_write]))

    def replace(
        self,
        df: DataFrame,
        idempotency_keys: Iterable[IdempotencyKey] = (),
        key: Sequence[str] = (),
        partition: str | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the new snapshot.

        `idempotency_keys` identifies the writes included in `df` and replaces all recorded keys.
        With `rebalance=False`, rows are not shuffled by `partition`: each task writes one file per
        partition value it contains. This suits a large table that comes straight from a scan.
        """
        manifest = _Manifest(
            df.schema.jsonValue(), list(key), [], dict(idempotency_keys), partition
        )
        df = sort_by_key(df, key[0]) if key else df
        manifest.writes.append(self._write(df, manifest, rebalance=rebalance))
        self._publish(manifest)
        return self.read()

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append rows to the table."""
        self._add(self._contents_for(df), df, idempotency_key, is_upsert=False)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        idempotency_key: IdempotencyKey | None = None,
        remove: Column | None = None,
    ) -> None:
        """Upsert `df`, replacing all existing rows with the same keys. Key matching is null-safe.

        Rows matching `remove` are tombstones: they delete existing rows and are hidden from reads.
        """
        manifest = self._contents_for(df)
        if manifest.key not in ([], list(key)):
            raise ValueError(
                f"{self.path} is keyed by {manifest.key}, not by {list(key)}"
            )
        manifest.key = list(key)
        changes_df = df if remove is None else df.withColumn(_REMOVED, remove)
        self._add(manifest, changes_df, idempotency_key, is_upsert=True)

    def _add(
        self,
        manifest: _Manifest,
        df: DataFrame,
        idempotency_key: IdempotencyKey | None,
        is_upsert: bool,
    ) -> None:
        if not self.has_taken(idempotency_key):
            manifest.writes.append(self._write(df, manifest, is_upsert))
            manifest.deliveries.update([idempotency_key] if idempotency_key else [])
            self._publish(manifest)
            self._merge_small_writes(manifest)

    def _merge_small_writes(self, manifest: _Manifest) -> None:
        """Compact the oldest eligible write (see `MERGE_RATIO`) together with all later writes."""
        writes = [write for write in manifest.writes if write.size]
        for index, oldest in enumerate(writes):
            retained, to_compact = writes[:index], writes[index:]
            meets_size_ratio = (
                sum(write.size for write in to_compact[1:]) >= MERGE_RATIO * oldest.size
            )
            has_mixed_modes = len({write.is_upsert for write in to_compact}) > 1
            if (
                meets_size_ratio
                and len(to_compact) > 2
                and not (retained and has_mixed_modes)
            ):
                is_upsert = bool(retained) and oldest.is_upsert
                df = self._resolved(manifest, to_compact, keep_removals=is_upsert)
                df = sort_by_key(df, manifest.key[0]) if manifest.key else df
                manifest.writes = [*retained, self._write(df, manifest, is_upsert)]
                self._publish(manifest)
                return

    def _resolved(
        self,
        manifest: _Manifest,
        writes: list[_Write],
        files: Collection[str] | None = None,
        scan_filter: ScanFilter = lambda df: df,
        keep_removals: bool = False,
    ) -> DataFrame:
        """Merge `writes` on read, dropping rows superseded by a later upsert among them."""
        df = scan_filter(self._scan(manifest, writes, files))
        if upserts := [write for write in writes if write.is_upsert]:
            df = _drop_superseded_rows(
                df, self._scan(manifest, upserts, files), manifest.key
            )
            df = df if keep_removals else df.where(~F.col(_REMOVED).eqNullSafe(True))
        return df.drop(VERSION) if keep_removals else df.drop(VERSION, _REMOVED)

    def _contents(self) -> _Manifest | None:
        if current := self._versions.current():
            writes = [_Write(**write) for write in current.details["writes"]]
            return _Manifest(**current.details | {"writes": writes})
        return None

    def _existing(self) -> _Manifest:
        if manifest := self._contents():
            return manifest
        raise FileNotFoundError(f"no table is stored at {self.path}")

    def _contents_for(self, df: DataFrame) -> _Manifest:
        """Return the current manifest, or a new one, after validating `df` against its schema."""
        manifest = self._contents() or _Manifest(df.schema.jsonValue())
        table_schema = StructType.fromJson(manifest.schema).simpleString()
        if df.schema.simpleString() != table_schema:
            raise ValueError(
                f"{self.path} holds {table_schema}, not {df.schema.simpleString()}"
            )
        return manifest

    def _scan(
        self, manifest: _Manifest, writes: list[_Write], files: Collection[str] | None
    ) -> DataFrame:
        paths = []
        for write in writes:
            folder = self._versions.path_of(write.version)
            if files is None or write.ranges is None:
                paths.append(folder)
            else:
                paths += [
                    f"{folder}/{name}" for name, *_ in write.ranges if name in files
                ]
        schema = StructType.fromJson(manifest.schema)
        schema = schema.add(_REMOVED, BooleanType()).add(VERSION, IntegerType())
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*schema.names) if manifest.partition else df

    def _write(
        self,
        df: DataFrame,
        manifest: _Manifest,
        is_upsert: bool = False,
        rebalance: bool = True,
    ) -> _Write:
        if VERSION in df.columns:
            raise ValueError(
                f"the column name '{VERSION}' is reserved in stored tables"
            )
        version = self._versions.next_number()
        key = manifest.key
        ranges = None
        path = self._versions.path_of(version)
        codec = self.spark.conf.get(COMPRESSION_SETTING, COMPRESSION)
        if partition := manifest.partition:
            if rebalance:
                # Even out file sizes by coalescing small partitions and splitting skewed ones.
                df = df.hint("rebalance", partition)
            else:
                _configure_concurrent_writers(df.sparkSession)
            df.write.partitionBy(partition).parquet(path, compression=codec)
        else:
            writer = df.write.option(
                "maxRecordsPerFile", ROWS_PER_KEYED_FILE if key else 0
            )
            writer.parquet(path, compression=codec)
            if key:
                ranges = collect_key_ranges(
                    self.spark.read.schema(df.schema).parquet(path), key[0]
                )
        return _Write(
            version, is_upsert, self._versions.size_of(f"{VERSION}={version}"), ranges
        )

    def _publish(self, manifest: _Manifest) -> None:
        versions = [write.version for write in manifest.writes]
        self._versions.publish(versions[-1], asdict(manifest), versions)


def _configure_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already sets a limit.

    By default, Spark sorts and spills all of a task's rows before writing. With this setting, it
    sorts only those left once the limit is reached. It is not reset, as active writes may need it.
    """
    if spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)


def _drop_superseded_rows(
    df: DataFrame, upserts_df: DataFrame, key: list[str]
) -> DataFrame:
    """Drop the rows whose key was upserted in a later version."""
    latest_df = (
        upserts_df.groupBy(*key).agg(F.max(VERSION).alias(VERSION)).alias("latest")
    )
    key_conditions = [
        F.col(f"stored.{name}").eqNullSafe(F.col(f"latest.{name}")) for name in key
    ]
    # Joining on the hash forces a separate shuffle, which AQE needs to split a skewed key.
    stored_hash, latest_hash = (
        F.xxhash64(*(f"{side}.{name}" for name in key)) for side in ("stored", "latest")
    )
    is_older = F.col(f"stored.{VERSION}") < F.col(f"latest.{VERSION}")
    return df.alias("stored").join(
        latest_df, [stored_hash == latest_hash, *key_conditions, is_older], "left_anti"
    )

"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.text import SLICE_BYTES, iter_slices
from lendspark.sources.scratch import stage, temporary_path

Kernel = Callable[[pa.Array], pa.Array]

MAX_BROADCAST_KEYS = 1_000_000
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default is tuned for narrow rows. With text columns it uses hundreds of megabytes of
    off-heap memory per task, in both the JVM and the Python worker.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory that this worker's Arrow memory pools would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sliced_udf(
    make_kernel: Callable[[], Kernel], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that builds its kernel once per task and runs it on size-limited slices."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            release_memory()
            for row_slice in iter_slices(batch, max_bytes):
                yield kernel(batch[row_slice])

    limit_arrow_batch_size(SparkSession.active())
    # Marked nondeterministic only so the optimizer won't inline it into every filter on its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()


def aggregate_row_partitions(
    rows: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Aggregate each partition into partial counts, reading slices limited by `text` size."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        return aggregate_fn(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], max_bytes)
        )

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(aggregate_partition, schema)


def aggregate_text_partitions(
    docs: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run `aggregate_row_partitions` on the sanitized `text` column only."""
    texts = docs.select(sanitized_text().alias("text"))
    return aggregate_row_partitions(
        texts,
        lambda batches: aggregate_fn(batch["text"] for batch in batches),
        schema,
        max_bytes,
    )


def stage_and_clean_shuffles(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Stage `rows` and have Spark delete their shuffle files now rather than at a later GC."""
    conf = rows.sparkSession.conf
    previous_setting = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(rows, path)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


@contextmanager
def settled(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` with shuffle cleanup, and delete the staged files when the context exits."""
    with temporary_path(rows.sparkSession) as path:
        yield stage_and_clean_shuffles(rows, path)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct_col)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Count a narrow numeric table and add a broadcast hint if it has at most `max_rows` rows.

    Broadcasting avoids shuffling the texts on the other side of the join. Larger tables fall back
    to a regular join, with the same result.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def document_key() -> Column:
    """Return a non-null key made of the document id and text hash. Duplicate rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64(sanitized_text()).alias("text_hash"))


def join_document_results(
    docs: DataFrame, results: DataFrame, result_col: str
) -> DataFrame:
    """Left-join the array column `result_col` from `results`, which must be unique on `document`.

    Unmatched documents get an empty array.
    """
    key_col = temp_column_name()
    hash_col = temp_column_name()
    value_col = temp_column_name()
    keyed_results = results.select(
        F.col("document").alias(key_col), F.col(result_col).alias(value_col)
    )
    # As in `lookup_join`, adding the hash to the join key lets Spark split heavily skewed keys.
    keyed_docs, keyed_results = (
        df.withColumn(hash_col, F.xxhash64(key_col))
        for df in (docs.withColumn(key_col, document_key()), keyed_results)
    )
    joined = keyed_docs.join(keyed_results, [hash_col, key_col], "left")
    return joined.withColumn(result_col, F.coalesce(value_col, F.array())).drop(
        key_col, hash_col, value_col
    )

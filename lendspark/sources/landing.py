"""Reading source tables from a landing folder.

A table called NAME is `NAME.parquet` in that folder: one file, or a folder of files.
"""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from lendspark.sources.files import Folder
from lendspark.sources.schemas import SCHEMAS

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


class SourceError(ValueError):
    """Raised when a source table is missing or incompatible with its declared schema."""


def has_source(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether a source table exists in the folder."""
    return Folder(spark, folder).contains(f"{name}.parquet")


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. Column names are case-insensitive."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_source(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    # By default Spark ignores files over a week older than the newest one, even if unprocessed.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path would have to be a folder; a glob pattern also matches a single file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def check_source(spark: SparkSession, folder: str, name: str) -> None:
    """Raise `SourceError` unless the table exists and is compatible with its declared schema."""
    try:
        actual_schema = spark.read.parquet(
            f"{folder}/{name}.parquet", mergeSchema=True
        ).schema
    except AnalysisException as error:
        raise SourceError(f"{name}: no readable table in {folder}") from error
    except Py4JJavaError as error:
        raise SourceError(
            f"{name}: its files are unreadable or differ in their types"
        ) from error
    check_schema(actual_schema, name)


def check_schema(actual_schema: StructType, name: str) -> None:
    """Raise `SourceError` unless `actual_schema` has all declared columns with compatible types."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[name]:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _can_safely_cast(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            declared = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual}, which does not fit {declared}"
            )
    if errors:
        raise SourceError(f"{name}: {'; '.join(errors)}")


def _can_safely_cast(actual: DataType, declared: DataType) -> bool:
    """Return whether the actual type can be read as the declared type without data loss."""
    if actual in _INTEGERS_BY_WIDTH and declared in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(declared)
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        return (
            actual.scale <= declared.scale
            and actual.precision - actual.scale <= declared.precision - declared.scale
        )
    return actual.simpleString() == declared.simpleString()

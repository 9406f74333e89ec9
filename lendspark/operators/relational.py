"""Skew-tolerant helpers for joining, ranking and combining DataFrames.

No join here forces a broadcast. Adaptive query execution (AQE) broadcasts a side that turns out to
be small, and otherwise shuffles both and splits skewed partitions. The joins are structured so that
this skew optimisation can apply.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lendspark.sources.scratch import stage

# A key is hot if its hash bucket exceeds twice the mean bucket size by more than this many rows.
HOT_KEY_ROWS = 10_000
KEY_BUCKETS = 1 << 14

_KEY_HASH = "_key_hash"
_OTHER_KEY = "_other_key"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a lookup with at most one row per key. Key types must agree; null keys never match.

    AQE splits a skewed partition only if both join inputs come directly from a shuffle, and a side
    already grouped by the join key would not be reshuffled. Also joining on the key's hash forces
    that shuffle. The hash also sorts faster than IDs that share a long prefix.
    """
    keys = [join_key] if isinstance(join_key, str) else list(join_key)
    key_hash = F.xxhash64(*keys)
    left_df = df.withColumn(_KEY_HASH, key_hash)
    right_df = lookup_df.withColumn(_KEY_HASH, key_hash)
    return left_df.join(right_df, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Check whether a key may overload a task. Each task shuffles at most `KEY_BUCKETS` counts."""
    bucket_counts = df.groupBy(F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))).count()
    excess_rows = F.max("count") - 2 * F.sum("count") / KEY_BUCKETS
    return bool(bucket_counts.agg(excess_rows > HOT_KEY_ROWS).first()[0])


def skew_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join two DataFrames, tolerating skew on either side. Null keys never match.

    AQE cannot split the right side of a left join, but it can split both sides of an inner join.
    The right side is therefore checked eagerly for hot keys. If it has one, it is padded with a row
    of nulls per unmatched key, and an inner join gives the same result at about twice the cost.
    """
    right_df = right_df.where(F.col(join_key).isNotNull())
    if not has_hot_key(right_df, join_key):
        return lookup_join(left_df, right_df, join_key).select(
            *left_df.columns, *right_df.drop(join_key).columns
        )
    unmatched_keys_df = (
        left_df.select(join_key, F.lit(False).alias("has_details"))
        .union(right_df.select(join_key, F.lit(True)))
        .groupBy(join_key)
        .agg(F.bool_or("has_details").alias("has_details"))
        .where(~F.col("has_details"))
        .select(join_key)
    )
    padded_df = union_by_name([right_df, unmatched_keys_df]).withColumnRenamed(
        join_key, _OTHER_KEY
    )
    return left_df.join(padded_df, F.col(join_key).eqNullSafe(F.col(_OTHER_KEY))).drop(
        _OTHER_KEY
    )


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows of `left_df` whose join key occurs in `right_df`, treating nulls as equal."""
    right_keys_df = right_df.select(F.col(join_key).alias(_OTHER_KEY)).distinct()
    return left_df.join(
        right_keys_df, F.col(join_key).eqNullSafe(F.col(_OTHER_KEY)), "left_semi"
    )


def ascending(*columns: str | Column) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def get_top_rows(df: DataFrame, sort_keys: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows ordered by `sort_keys`, numbered from 1 in `row_no`.

    Each task keeps only its local top N, and only the global top N rows are numbered.
    """
    top_df = df.orderBy(*sort_keys).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*"
    )


def with_row_number(
    df: DataFrame, sort_keys: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend a 1-based row number column ordered by `sort_keys`, avoiding a single-task sort.

    Rows are numbered within each sorted partition, then offset by the sizes of earlier partitions.
    Avoid sort keys with many ties, since tied rows cannot be spread across partitions.
    """
    row_id = F.monotonically_increasing_id()
    row_count = F.count("*")
    sorted_df = df.orderBy(*sort_keys)
    staged_df = stage(
        sorted_df.withColumns({"_part": F.spark_partition_id(), output_col: row_id})
    )
    offsets_df = staged_df.groupBy("_part").agg(
        (
            F.sum(row_count).over(Window.orderBy("_part"))
            - row_count
            - F.min(output_col)
            + 1
        ).alias("_shift")
    )
    row_number = (F.col(output_col) + F.col("_shift")).alias(output_col)
    return staged_df.join(offsets_df, "_part").select(row_number, *df.columns)


def over_global_window(aggregate: Column) -> Column:
    """Evaluate an aggregate over an unpartitioned window, repeating the result on every row.

    This runs in a single task, so use it only for reports already aggregated to one row per month
    or category.
    """
    return aggregate.over(Window.partitionBy())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row aggregates into one row, computing them in parallel."""
    union_df = union_by_name(dfs)
    return union_df.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in union_df.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema)

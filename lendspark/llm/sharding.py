"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, with no hash ring or lookup table.
Growing from n to n + 1 shards moves about 1/(n + 1) of the rows, all into the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.frames import (
    broadcast_if_small,
    stage_and_clean_shuffles,
    temp_column_name,
)

# Total stripes (sub-partitions) across all shards, so no task has to number a whole shard's rows.
STRIPES = 1 << 16
# An id with more rows than this is skewed, and is salted into groups of at most this size.
RUN_ROWS = 1 << 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: its last pseudo-random jump that stays in range."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        jump_factor = 2.0**31 / ((state[active] >> np.uint64(33)) + 1.0)
        next_shard = np.floor((shard_ids[active] + 1.0) * jump_factor)
        active = active[next_shard < shards]
        shard_ids[active] = next_shard[next_shard < shards]
    return shard_ids


def shard_for_key(key: Column | str, shards: int) -> Column:
    """Return the 0-based shard for a key of any type, hashed as a string. Null is a valid key."""
    if not 1 <= shards < 2**31:
        raise ValueError(f"shards must be a positive 32-bit number, not {shards}")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), shards))

    return jump_hash_udf(
        F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    )


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous 0-based index within the shard.

    Rows with equal keys share a shard, so `key="text"` co-locates duplicates. Slots are based on a
    hash of `doc_id`, which permutes each shard deterministically and spreads a hot key over all
    stripes. Rows with duplicate or null ids get adjacent slots in arbitrary order, and are split
    across tasks if skewed. Empty input gives empty output.
    """
    hash_col, stripe_col, salt_col, offset_col = (temp_column_name() for _ in range(4))
    salted_df = _split_skewed_keys(
        docs.withColumn(hash_col, F.xxhash64("doc_id")), hash_col, salt_col
    )
    stripes_per_shard = F.lit(max(STRIPES // shards, 1))
    sharded_df = salted_df.withColumns(
        {
            "shard": shard_for_key(key, shards),
            stripe_col: F.pmod(hash_col, stripes_per_shard),
        }
    )

    partition_cols = ["shard", stripe_col, salt_col]
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(stripe_col, salt_col)
    )
    offsets_df = (
        sharded_df.groupBy(partition_cols)
        .count()
        .select(*partition_cols, (running_count - F.col("count")).alias(offset_col))
    )

    row_number = F.row_number().over(
        Window.partitionBy(partition_cols).orderBy(hash_col, "doc_id")
    )
    numbered_df = sharded_df.withColumn("slot", row_number - 1).join(
        offsets_df, partition_cols
    )
    return numbered_df.withColumn("slot", F.col(offset_col) + F.col("slot")).drop(
        hash_col, stripe_col, salt_col, offset_col
    )


def rows_to_move(
    docs: DataFrame, shards: int, target_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with their `shard` and `grown_shard`."""
    shard_cols = {
        "shard": shard_for_key(key, shards),
        "grown_shard": shard_for_key(key, target_shards),
    }
    return docs.withColumns(shard_cols).where(F.col("shard") != F.col("grown_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new folder, partitioned by shard. File names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _split_skewed_keys(df: DataFrame, by: str, salt_col: str) -> DataFrame:
    """Add a salt column that splits skewed values of `by` into bounded groups. Other rows get -1.

    Duplicate rows differ only by position, so the salted rows are staged to keep the salt stable.
    """
    skewed_keys = stage_and_clean_shuffles(
        df.groupBy(by).count().where(F.col("count") > RUN_ROWS).select(by)
    )
    if skewed_keys.isEmpty():
        return df.withColumn(salt_col, F.lit(-1).cast("long"))
    skewed_keys = broadcast_if_small(skewed_keys)
    row_id = F.monotonically_increasing_id()
    salted_df = df.join(skewed_keys, by, "left_semi").withColumn(
        salt_col, F.floor(row_id / RUN_ROWS)
    )
    return (
        df.join(skewed_keys, by, "left_anti")
        .withColumn(salt_col, F.lit(-1))
        .union(stage_and_clean_shuffles(salted_df))
    )

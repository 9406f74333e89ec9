"""Range partitioning and file pruning, so a batch reads only the files that may contain its keys.

Keys are compared as strings, which works for both IDs and dates.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyRange(NamedTuple):
    """The min and max key of one file. A null key is treated as an empty string."""

    file: str
    lowest: str
    highest: str


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort globally by key, salting skewed keys with a row hash that is stable across retries."""
    return df.orderBy(_key_as_string(key), F.xxhash64(*df.columns))


def collect_key_ranges(scan_df: DataFrame, key: str) -> list[KeyRange]:
    """Collect the min and max key of each file in a scan."""
    by_file = scan_df.groupBy("_metadata.file_name")
    ranges_df = by_file.agg(F.min(_key_as_string(key)), F.max(_key_as_string(key)))
    return [KeyRange(*row) for row in ranges_df.collect()]


def find_affected_files(
    ranges: Sequence[KeyRange], batch_df: DataFrame, key: str
) -> set[str]:
    """Return the files whose key range contains a key from the batch.

    Executors bucket each key by binary search over the range bounds, so only distinct bucket IDs
    are collected to the driver. An ID is odd if the key equals a bound, and even otherwise.
    """
    if len(ranges) < 2:
        return {key_range.file for key_range in ranges}
    bounds = sorted(
        {
            bound
            for key_range in ranges
            for bound in (key_range.lowest, key_range.highest)
        }
    )
    bounds_col = F.from_json(F.lit(json.dumps(bounds)), "array<string>")
    key_col = _key_as_string(key)
    bucket_col = F.aggregate(
        F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))]),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds_col, acc + step - 1) <= key_col, acc + step
        ).otherwise(acc),
        lambda acc: 2 * acc
        - F.get(bounds_col, acc - 1).eqNullSafe(key_col).cast("int"),
    )
    buckets = sorted(
        bucket for (bucket,) in batch_df.select(bucket_col).distinct().collect()
    )
    bucket_by_bound = {bound: 2 * index + 1 for index, bound in enumerate(bounds)}
    return {
        key_range.file
        for key_range in ranges
        if bisect_left(buckets, bucket_by_bound[key_range.lowest])
        < bisect_right(buckets, bucket_by_bound[key_range.highest])
    }


def _key_as_string(key: str) -> Column:
    return F.coalesce(F.col(key).cast("string"), F.lit(""))

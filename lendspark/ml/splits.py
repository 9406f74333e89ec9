"""Split datasets by id hash, so duplicates stay in the same split and reruns are reproducible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1000

HOLDOUT_SHARE = 0.2
HOLDOUT_TOLERANCE = 0.04
VALIDATION_SHARE = 0.15


def holdout_condition(df: DataFrame, id_column: str) -> Column:
    """Return a predicate that selects about 20% of the rows as the holdout set.

    Normally it selects the first 20% of hash buckets, so an id stays in its split as data grows.
    If the ids are heavily skewed, buckets are skipped or added until the share is within tolerance.
    """
    bucket = _hash_bucket(id_column, "holdout")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    min_rows, max_rows = (
        (HOLDOUT_SHARE + sign * HOLDOUT_TOLERANCE) * total_rows for sign in (-1, 1)
    )

    holdout_buckets, holdout_size = [], 0
    for bucket_id in range(BUCKETS):
        if bucket_id >= BUCKETS * HOLDOUT_SHARE and holdout_size >= min_rows:
            break
        if holdout_size + bucket_sizes.get(bucket_id, 0) <= max_rows:
            holdout_buckets.append(bucket_id)
            holdout_size += bucket_sizes.get(bucket_id, 0)
    return bucket.isin(holdout_buckets)


def validation_condition(id_column: str) -> Column:
    """Return a predicate that selects the training rows used to validate candidate models."""
    return _hash_bucket(id_column, "validation") < BUCKETS * VALIDATION_SHARE


def _hash_bucket(id_column: str, salt: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), id_column), BUCKETS)

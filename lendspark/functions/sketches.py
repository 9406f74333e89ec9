"""Approximate distinct counts in bounded memory.

Theta sketches retain the smallest hashes of the input values. They are mergeable, are exact below
capacity, and give the same estimate regardless of row order or duplicates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sketches keep 2 ** 14 hashes, for a standard error of 0.8%.
LOG2_NOMINAL_ENTRIES = 14


def fingerprint(column: str) -> Column:
    """Hash each non-null value, since sketches support only some types and skip empty strings."""
    return F.when(F.isnotnull(column), F.xxhash64(column))


def distinct_sketch(fingerprints: Column | str) -> Column:
    """Aggregate the non-null `fingerprint` values into a theta sketch."""
    return F.theta_sketch_agg(fingerprints, LOG2_NOMINAL_ENTRIES)


def merge_sketches(sketch_col: str) -> Column:
    """Aggregate a column of theta sketches into their union."""
    return F.theta_union_agg(sketch_col, LOG2_NOMINAL_ENTRIES)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values from a theta sketch."""
    return F.theta_sketch_estimate(sketch)

"""Pseudorandom columns derived from a seed and row number, unaffected by partitioning or retries."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendspark.functions.bands import first_match


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates deterministic pseudorandom columns from the row number column `n`."""

    seed: int
    ranges: Mapping[str, tuple[int, int]]

    def among(self, name: str, max_value: Column | int) -> Column:
        """Sample a uniform integer in [1, `max_value`]. Each name gives an independent sample."""
        return F.pmod(F.xxhash64(F.lit(self.seed), F.lit(name), "n"), max_value) + 1

    def between(
        self, name: str, min_value: Column | int, max_value: Column | int
    ) -> Column:
        """Sample a uniform 32-bit integer from `min_value` to `max_value`, inclusive."""
        return (min_value - 1 + self.among(name, max_value - min_value + 1)).cast("int")

    def figure(self, name: str) -> Column:
        """Sample an integer from the range configured for `name`."""
        return self.between(name, *self.ranges[name])

    def category(self, name: str, weights: Mapping[str, int]) -> Column:
        """Sample a category using the given percentage weights."""
        sample = self.between(name, 0, 99)
        cumulative_weights = accumulate(weights.values())
        return first_match(
            (sample < threshold, category)
            for category, threshold in zip(weights, cumulative_weights)
        )


def format_id(prefix: str, min_digits: int, number: Column) -> Column:
    """Format an ID such as 'APP-000042', zero-padded to `min_digits` and never truncated."""
    number_str = number.cast("string")
    padded = F.lpad(
        number_str, F.greatest(F.length(number_str), F.lit(min_digits)), "0"
    )
    return F.concat(F.lit(prefix), padded)

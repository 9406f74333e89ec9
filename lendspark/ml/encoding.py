"""Encode features as a small number of discrete levels, robust to nulls and outliers."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.concurrency import run_concurrently
from lendspark.functions.arithmetic import coalesce_zero
from lendspark.sources.scratch import stage

BINS = 24
RATE_LEVELS = 64

# Smoothing pseudo-count that shrinks each category's outcome rate towards the global rate.
PRIOR_ROWS = 20


@dataclass(frozen=True)
class Encoding:
    """Quantile binning for numeric features and target encoding for categorical features.

    Numeric level 0 is reserved for missing values. Each category, including null, is encoded as its
    smoothed and quantized outcome rate, so rare categories deviate only as far as their data
    supports. Categories unseen in training fall back to the feature's level in `usual`.
    """

    edges: dict[str, list[float]]
    usual: dict[str, int]
    row_count: int
    value_levels: DataFrame

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        outcome: Column,
        bins: int = BINS,
    ) -> "Encoding":
        """Fit the encoding for an outcome in [0, 1]. The result is independent of row order."""

        def fit_target_encoding() -> tuple[DataFrame, dict[str, int]]:
            levels_df = stage(_compute_value_levels(df, categorical_cols, outcome))
            level_nearest_mean = F.min_by("level", F.struct("unusualness", "level"))
            fallbacks = dict(
                levels_df.groupBy("feature").agg(level_nearest_mean).collect()
            )
            return levels_df.drop("unusualness"), {
                name: fallbacks.get(name, 0) for name in categorical_cols
            }

        quantiles, (levels_df, fallbacks) = run_concurrently(
            df.sparkSession,
            _compute_quantiles(df, numeric_cols, bins).collect,
            fit_target_encoding,
        )
        edges = {row.feature: row.edges for row in quantiles}
        return cls(
            {name: sorted(set(edges.get(name) or [0.0])) for name in numeric_cols},
            fallbacks,
            max((row.row_count for row in quantiles), default=0),
            levels_df,
        )

    @property
    def features(self) -> list[str]:
        """All feature names, in the same order as the level columns."""
        return [*self.edges, *self.usual]

    @property
    def level_names(self) -> list[str]:
        """The names of the columns that `with_levels` adds."""
        return [f"{name}_level" for name in self.features]

    @property
    def level_counts(self) -> list[int]:
        """The number of possible levels per feature, bounded at any row count or cardinality."""
        return [len(edges) + 2 for edges in self.edges.values()] + [RATE_LEVELS] * len(
            self.usual
        )

    def with_levels(self, df: DataFrame) -> DataFrame:
        """Add the level columns, marking categorical ones nominal so MLlib considers each level."""
        bucketizer = Bucketizer(
            splitsArray=[
                [-math.inf, *edges, math.inf] for edges in self.edges.values()
            ],
            inputCols=[f"{name}_on_grid" for name in self.edges],
            outputCols=[f"{name}_bin" for name in self.edges],
        )
        level_cols = [
            coalesce_zero(F.col(f"{name}_bin") + 1).alias(f"{name}_level")
            for name in self.edges
        ]
        encoded_df = df.withColumns(
            {f"{name}_on_grid": _quantize_log_scale(name) for name in self.edges}
        )
        nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": RATE_LEVELS}}
        for name, fallback in self.usual.items():
            lookup_df = self.value_levels.where(F.col("feature") == name).select(
                "value", "level"
            )
            join_condition = F.col(name).eqNullSafe(F.col(f"{name}_value"))
            encoded_df = encoded_df.join(
                lookup_df.toDF(f"{name}_value", f"{name}_rate"), join_condition, "left"
            )
            level = F.coalesce(f"{name}_rate", F.lit(fallback))
            level_cols.append(level.alias(f"{name}_level", metadata=nominal_metadata))
        return bucketizer.transform(encoded_df).select(*df.columns, *level_cols)


def _compute_quantiles(df: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    probabilities = [i / (bins - 1) for i in range(1, bins - 1)]
    quantized_df = df.select(
        *(_quantize_log_scale(name).alias(name) for name in features)
    )
    counts = (
        quantized_df.unpivot([], features, "feature", "value")
        .groupBy("feature", "value")
        .count()
    )
    return counts.groupBy("feature").agg(
        F.percentile("value", probabilities, F.col("count")).alias("edges"),
        F.sum("count").alias("row_count"),
    )


def _compute_value_levels(
    df: DataFrame, features: Sequence[str], outcome: Column
) -> DataFrame:
    """Target-encode each (`feature`, `value`) as a `level`, with finer steps near rates 0 and 1."""
    labelled_df = df.select(*features, outcome.cast("double").alias("outcome"))
    global_rate = labelled_df.agg(F.avg("outcome")).scalar()
    totals = labelled_df.unpivot("outcome", features, "feature", "value").groupBy(
        "feature", "value"
    )
    totals = totals.agg(F.sum("outcome").alias("outcomes"), F.count("*").alias("rows"))
    smoothed_rate = (F.col("outcomes") + PRIOR_ROWS * F.col("overall")) / (
        F.col("rows") + PRIOR_ROWS
    )
    level = F.round(F.asin(F.sqrt(smoothed_rate)) / (math.pi / 2) * (RATE_LEVELS - 1))
    return totals.withColumn("overall", global_rate).select(
        "feature",
        "value",
        level.cast("int").alias("level"),
        F.abs(smoothed_rate - F.col("overall")).alias("unusualness"),
    )


def _quantize_log_scale(column: str) -> Column:
    """Quantize a numeric column on a logarithmic scale, in steps of about 0.1%.

    This bounds the cardinality, so exact quantiles can be computed in memory at any row count.
    """
    return F.floor(F.asinh(F.col(column).cast("double")) * 1000).cast("double")

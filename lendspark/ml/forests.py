"""Random forests that estimate the probabilities of binary outcomes.

These are regression forests on 0/1 labels (Malley et al. 2012). MLlib's classification trees merge
sibling leaves that predict the same class, which flattens the probabilities of a rare outcome.

The forests are trained on cells instead of raw rows. A cell is a distinct combination of feature
levels and outcomes, weighted by its row count. A single aggregation builds the cells, and the
training passes read only those. All sums are integer-valued and the cells are sorted
deterministically, so the same input produces the same model on any cluster.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.concurrency import map_concurrently
from lendspark.ml.encoding import Encoding
from lendspark.sources.versions import Versions

NUM_TREES = 24
CANDIDATE_DEPTHS = (3, 5, 7)
MIN_ROWS_PER_LEAF = 20
SEED = 7

_LEVELS = "value_levels"
_FEATURES = "_features"
_WEIGHT = "_weight"
_SHARE = "_share"
_IS_VALIDATION = "_validates"


@dataclass(frozen=True)
class ProbabilityForests:
    """One forest per outcome, all trained on the same encoded features."""

    encoding: Encoding
    forests: dict[str, RandomForestRegressionModel]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        encoding: Encoding,
        outcomes: Mapping[str, Column],
        is_validation: Column,
        depths: Sequence[int] = CANDIDATE_DEPTHS,
        weight: Column | int = 1,
    ) -> "ProbabilityForests":
        """For each outcome, select the depth with the lowest validation error and refit on all rows.

        Rows with a null outcome are excluded from that outcome's forest. Candidate forests are
        evaluated on the rows matching `is_validation` after training on the remaining rows.
        """
        cells = _build_training_cells(
            df, encoding, outcomes, is_validation & (len(depths) > 1), weight
        ).persist()
        try:
            fit_outcome = partial(_fit_best_forest, cells, encoding, depths=depths)
            forests = map_concurrently(df.sparkSession, fit_outcome, outcomes)
        finally:
            cells.unpersist()
        return cls(encoding, dict(zip(outcomes, forests)))

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add a probability column named after each outcome. No rows are dropped."""
        scored_df = _assemble_features(self.encoding.with_levels(df), self.encoding)
        for outcome, forest in self.forests.items():
            scored_df = forest.transform(scored_df).withColumnRenamed(
                "prediction", outcome
            )
        return scored_df.select(*df.columns, *self.forests)

    def importances(self, outcome: str) -> dict[str, float]:
        """Return an outcome's feature importances, as fractions of the total error reduction."""
        importances = self.forests[outcome].featureImportances.toArray().tolist()
        return dict(zip(self.encoding.features, importances))

    def save(self, store: Versions) -> None:
        """Save a new model version. Readers get the previous version until it is published."""
        version = store.next_number()
        for outcome, forest in self.forests.items():
            forest.save(f"{store.path_of(version)}/{outcome}")
        encoding = dict(vars(self.encoding))
        encoding.pop("value_levels").write.parquet(
            f"{store.path_of(version)}/{_LEVELS}"
        )
        store.publish(version, {"outcomes": list(self.forests), "encoding": encoding})

    @classmethod
    def load(cls, store: Versions) -> "ProbabilityForests":
        """Load the latest published model version."""
        version = store.current()
        if version is None:
            raise FileNotFoundError(f"no model is saved at {store.path}")
        forests = {
            outcome: RandomForestRegressionModel.load(
                f"{store.path_of(version.number)}/{outcome}"
            )
            for outcome in version.details["outcomes"]
        }
        levels_df = store.spark.read.parquet(
            f"{store.path_of(version.number)}/{_LEVELS}"
        )
        return cls(
            Encoding(**version.details["encoding"], value_levels=levels_df), forests
        )


def _build_training_cells(
    df: DataFrame,
    encoding: Encoding,
    outcomes: Mapping[str, Column],
    is_validation: Column,
    weight: Column | int,
) -> DataFrame:
    labels = (outcome.cast("double").alias(name) for name, outcome in outcomes.items())
    keys = [*encoding.level_names, *outcomes, _IS_VALIDATION]
    cells = (
        encoding.with_levels(df)
        .groupBy(*encoding.level_names, *labels, is_validation.alias(_IS_VALIDATION))
        .agg(F.sum(F.lit(weight)).alias(_WEIGHT))
    )
    # Bootstrap samples are drawn per partition, so partitioning must depend only on the data.
    num_partitions = (
        1 + math.isqrt(min(encoding.row_count, math.prod(encoding.level_counts))) // 50
    )
    sorted_cells = cells.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    return _assemble_features(_split_cell_weights(sorted_cells), encoding)


def _split_cell_weights(cells: DataFrame) -> DataFrame:
    """Split a cell of weight n into about log2(n) rows with near-equal weights that sum to n.

    Bootstrapping samples each row independently. Without splitting, about a third of the trees
    would miss a cell entirely, no matter how much of the portfolio it represents.
    """
    num_splits = F.ceil(F.log2(F.greatest(_WEIGHT, F.lit(2))))
    exploded_df = cells.withColumn(
        _SHARE, F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return exploded_df.withColumn(
        _WEIGHT, F.floor((F.col(_WEIGHT) + F.col(_SHARE)) / num_splits)
    ).drop(_SHARE)


def _assemble_features(encoded_df: DataFrame, encoding: Encoding) -> DataFrame:
    return VectorAssembler(
        inputCols=encoding.level_names, outputCol=_FEATURES
    ).transform(encoded_df)


def _fit_best_forest(
    cells: DataFrame, encoding: Encoding, outcome: str, depths: Sequence[int]
) -> RandomForestRegressionModel:
    spark = cells.sparkSession
    cells = cells.where(F.isnotnull(outcome))
    class_totals = cells.groupBy(outcome, _IS_VALIDATION).agg(F.sum(_WEIGHT)).collect()
    total_weight = sum(weight for *_, weight in class_totals)
    positive_weight = sum(label * weight for label, _, weight in class_totals)
    if not class_totals:
        # With no training data, fit on one placeholder cell so the forest always predicts 0.
        placeholder = {name: F.lit(0) for name in (*encoding.level_names, outcome)} | {
            _WEIGHT: F.lit(1)
        }
        cells, total_weight = (
            _assemble_features(spark.range(1).withColumns(placeholder), encoding),
            1,
        )
    # Lower the minimum leaf weight so that a very rare class can still form a leaf.
    min_leaf_weight = min(
        MIN_ROWS_PER_LEAF, positive_weight / 4, (total_weight - positive_weight) / 4
    )

    def fit_forest(depth: int, train_df: DataFrame) -> RandomForestRegressionModel:
        return RandomForestRegressor(
            featuresCol=_FEATURES,
            labelCol=outcome,
            weightCol=_WEIGHT,
            numTrees=NUM_TREES,
            maxDepth=depth,
            maxBins=max(encoding.level_counts),
            featureSubsetStrategy="0.5",
            minWeightFractionPerNode=min_leaf_weight / total_weight,
            seed=SEED,
        ).fit(train_df)

    if len({is_validation for _, is_validation, _ in class_totals}) < 2:
        return fit_forest(depths[0], cells)
    candidates = map_concurrently(
        spark, partial(fit_forest, train_df=cells.where(~F.col(_IS_VALIDATION))), depths
    )
    errors = _squared_errors(cells.where(_IS_VALIDATION), outcome, candidates)
    return fit_forest(depths[errors.index(min(errors))], cells)


def _squared_errors(
    cells: DataFrame, outcome: str, forests: Sequence[RandomForestRegressionModel]
) -> list[int]:
    """Sum each forest's weighted squared error in integer millionths, so row order is irrelevant."""
    errors = []
    for i, forest in enumerate(forests):
        cells = forest.transform(cells).withColumnRenamed(
            "prediction", f"prediction_{i}"
        )
        squared_error = (F.col(f"prediction_{i}") - F.col(outcome)) ** 2
        errors.append(F.sum(F.floor(squared_error * 1e6) * F.col(_WEIGHT)))
    return [error or 0 for error in cells.agg(*errors).first()]

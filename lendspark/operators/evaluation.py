"""Evaluation metrics for binary and multiclass classifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import coalesce_zero
from lendspark.functions.bands import first_match

# ROC AUC grades and their exclusive lower bounds.
AUC_GRADES = {"Excellent": 0.9, "Good": 0.8, "Fair": 0.7, "Weak": 0.5}
NO_SKILL_GRADE = "No better than random"

QUALITY_COLUMNS = (
    "accuracy",
    "precision_score",
    "recall_score",
    "f1_score",
    "auc",
    "auc_grade",
)


def compute_binary_metrics(
    df: DataFrame,
    actual: Column,
    predicted: Column,
    score: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion matrix counts and `QUALITY_COLUMNS` for each group.

    Higher scores indicate the positive class. ROC AUC is exact. Rows are pre-aggregated by score
    and only distinct scores are sorted, so scores should be integers or rounded to a few decimals.
    """
    confusion_conditions = {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tn": ~actual & ~predicted,
    }
    per_score = df.groupBy(*by, score.alias("score")).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in confusion_conditions.items()
        )
    )
    positives = F.col("tp") + F.col("fn")
    negatives = F.col("fp") + F.col("tn")
    cumulative_negatives = F.sum(negatives).over(
        Window.partitionBy(*by).orderBy("score")
    )
    per_score = per_score.withColumn(
        "pairs_won", positives * (cumulative_negatives - negatives / 2)
    )

    tp, fp, fn, tn = (coalesce_zero(F.sum(name)) for name in confusion_conditions)
    auc = F.try_divide(F.sum("pairs_won"), (tp + fn).cast("double") * (fp + tn))
    grade_cases = [(auc > threshold, grade) for grade, threshold in AUC_GRADES.items()]
    return per_score.groupBy(*by).agg(
        *(
            count.alias(name)
            for name, count in zip(confusion_conditions, (tp, fp, fn, tn))
        ),
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision_score"),
        F.try_divide(tp, tp + fn).alias("recall_score"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        auc.alias("auc"),
        first_match([*grade_cases, (auc.isNotNull(), NO_SKILL_GRADE)]).alias(
            "auc_grade"
        ),
    )


def compute_class_metrics(
    df: DataFrame, label_column: str, predicted: Column, classes: Sequence[str]
) -> DataFrame:
    """Compute per-class precision and recall, along with overall accuracy."""
    actual = F.col(label_column)
    is_correct = actual == predicted

    def build_class_struct(class_name: str) -> Column:
        actual_count = F.count_if(actual == class_name)
        predicted_count = F.count_if(predicted == class_name)
        correct_count = F.count_if(is_correct & (actual == class_name))
        return F.struct(
            F.lit(class_name).alias(label_column),
            actual_count.alias("actual_count"),
            predicted_count.alias("predicted_count"),
            correct_count.alias("correct_count"),
            F.try_divide(correct_count, predicted_count).alias("precision_score"),
            F.try_divide(correct_count, actual_count).alias("recall_score"),
            F.count("*").alias("row_count"),
            F.try_divide(F.count_if(is_correct), F.count("*")).alias("accuracy"),
        )

    return df.agg(F.array(*map(build_class_struct, classes)).alias("classes")).select(
        F.inline("classes")
    )

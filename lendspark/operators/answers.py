"""Answer requests using the named metrics. Each answer includes an explanation of what was measured."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions.bands import direction
from lendspark.functions.dates import month_number
from lendspark.functions.labels import short_dollars
from lendspark.operators import metrics
from lendspark.operators.questions import (
    compare_state_approval,
    get_recent_approval_rates,
)
from lendspark.operators.relational import (
    ascending,
    create_literal_df,
    create_empty_df,
    over_global_window,
    union_by_name,
)
from lendspark.operators.requests import (
    CUSTOMERS,
    LOANS,
    NAMED_DIMENSIONS,
    PORTFOLIO,
    Request,
    AmbiguousQuestionError,
    deduplicate_spellings,
)

# The count metric reported as the sample size for each subject.
_SAMPLE_SIZE_COLUMNS = {
    LOANS.name: "total_loans",
    CUSTOMERS.name: "total_customers",
    PORTFOLIO.name: "total_applications",
}
_MONETARY_METRICS = (
    "total_portfolio_value",
    "avg_loan_size",
    "total_repaid",
    "total_exposure",
    "total_loan_volume",
)
_COMPARISON_OPERATORS = {
    ">": operator.gt,
    "<": operator.lt,
    ">=": operator.ge,
    "<=": operator.le,
}
_ANSWER_LIST_SCHEMA = (
    "question_no int, label string, value double, direction string, explanation string"
)


def find_mentioned_values(
    questions: Sequence[str], summary: DataFrame
) -> list[dict[str, list[str]]]:
    """Return the portfolio's industries and products mentioned in each question."""

    def normalise_text(text: Column) -> Column:
        """Lowercase the text, strip plural suffixes and surround each word with spaces."""
        padded = F.regexp_replace(
            F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"\W+", " "
        )
        return F.regexp_replace(padded, r"(?<=\w{3})s ", " ")

    dimension_values = summary.unpivot(
        [], list(NAMED_DIMENSIONS), "dimension", "value"
    ).distinct()
    exploded_questions = F.posexplode(
        F.lit(list(questions)).cast("array<string>")
    ).alias("number", "question")
    value = F.col("value")
    is_mentioned = value.rlike(r"\w") & normalise_text(F.col("question")).contains(
        normalise_text(value)
    )
    mentions: list[dict[str, list[str]]] = [{} for _ in questions]
    for dimension, matched_value, question_index, _ in sorted(
        dimension_values.select("*", exploded_questions).where(is_mentioned).collect()
    ):
        mentions[question_index].setdefault(dimension, []).append(matched_value)
    return mentions


def answer_request(
    request: Request, loans: DataFrame, customers: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return one row per segment and metric, with its value, sample size and explanation.

    `label` is the segment's key. `direction` is the sign of a monthly series' least-squares slope.
    """
    condition = _build_filter_condition(request, summary)
    if request.asks_why:
        return _explain_approval_gap(
            summary.where(condition), *request.filters["state"]
        )

    subject, by = request.subject, request.by
    metric_names = list(
        dict.fromkeys([*request.metrics, _SAMPLE_SIZE_COLUMNS[subject.name]])
    )
    if subject is LOANS:
        metrics_df = metrics.compute_loan_metrics_by_customer_segment(
            loans, customers, metric_names, by, condition, subject
        )
    elif subject is PORTFOLIO:
        metrics_df = metrics.compute_metrics(
            subject, summary, metric_names, by, condition
        )
    elif {*by, *request.filters} <= set(subject.dimensions):
        metrics_df = metrics.compute_metrics(
            subject, customers, metric_names, by, condition
        )
    else:
        metrics_df = metrics.compute_customer_metrics_by_loan_segment(
            loans, customers, metric_names, by, condition, subject
        )

    primary_metric = request.metrics[0]
    is_trend = "application_month" in by and not request.count
    trend_columns = {
        f"{name}_direction": (
            _trend_direction(name, by) if is_trend else F.lit(None).cast("string")
        )
        for name in request.metrics
    }
    sort_order = (
        []
        if is_trend
        else [
            (
                F.asc_nulls_last(primary_metric)
                if request.lowest_first
                else F.desc(primary_metric)
            )
        ]
    )
    metrics_df = metrics_df.withColumns(trend_columns).orderBy(
        *sort_order, *ascending(*by)
    )
    if request.count:
        metrics_df = metrics_df.limit(request.count)
    return metrics_df.select(
        F.inline(F.array(*(_explain_metric(request, x) for x in request.metrics)))
    )


def union_numbered_answers(
    spark: SparkSession, answers: Sequence[DataFrame | AmbiguousQuestionError]
) -> DataFrame:
    """Union the answers, tagged with `question_no`. Ambiguous or empty ones get a placeholder row."""
    empty_df = create_empty_df(spark, _ANSWER_LIST_SCHEMA)
    answer_dfs, status_rows = [empty_df], []
    for question_no, answer in enumerate(answers, start=1):
        if isinstance(answer, AmbiguousQuestionError):
            status_rows.append(
                (question_no, "unclear", f"Please clarify the question: {answer}.")
            )
        else:
            status_rows.append(
                (question_no, "answered", "0 rows of the book match the question.")
            )
            answer_dfs.append(
                answer.withColumn("question_no", F.lit(question_no)).select(
                    empty_df.columns
                )
            )
    statuses = create_literal_df(
        spark, status_rows, "question_no int, status string, remark string"
    )
    explanation = F.coalesce("explanation", "remark").alias("explanation")
    joined_df = statuses.join(union_by_name(answer_dfs), "question_no", "left")
    return joined_df.select(
        "question_no", "label", "value", "status", "direction", explanation
    )


def _build_filter_condition(request: Request, summary: DataFrame) -> Column:
    month = F.col("application_month")
    condition = month.isNotNull() if "application_month" in request.by else F.lit(True)
    for dimension, values in request.filters.items():
        condition &= F.col(dimension).isin(list(values))
    for column, comparison, value in request.thresholds:
        condition &= _COMPARISON_OPERATORS[comparison](F.col(column), F.lit(value))
    if request.months:
        condition &= (
            month
            >= get_recent_approval_rates(summary, request.months)
            .agg(F.min(month))
            .scalar()
        )
    return condition


def _trend_direction(metric: str, by: Sequence[str]) -> Column:
    """Label the trend by the sign of its least-squares slope, using sums that are exact for counts."""
    series_window = Window.partitionBy(
        *(name for name in by if name != "application_month")
    )
    y = F.col(metric).cast("double")
    x = F.when(y.isNotNull(), month_number(F.col("application_month")))
    month_count, sum_x, sum_y, sum_xy = (
        agg_expr.over(series_window)
        for agg_expr in (F.count(y), *map(F.sum, (x, y, x * y)))
    )
    slope_numerator = month_count * sum_xy - sum_x * sum_y
    return F.when(
        month_count > 1, direction(slope_numerator, "increasing", "decreasing")
    )


def _describe_scope(request: Request) -> str:
    """Describe the request's scope, omitting filters already shown in the segment label."""
    scope = request.subject.name
    conditions = [
        f"{dimension} {' or '.join(deduplicate_spellings(values))}"
        for dimension, values in request.filters.items()
        if dimension not in request.by
    ]
    conditions += [
        f"{column} {comparison} {value:,f}"
        for column, comparison, value in request.thresholds
    ]
    if conditions:
        scope += f" with {' and '.join(conditions).replace('_', ' ')}"
    if request.months:
        scope += f" in the last {request.months} months"
    if request.count:
        rank_label = "lowest" if request.lowest_first else "highest"
        scope += (
            f", among the {request.count} {rank_label}"
            if request.count > 1
            else f", the {rank_label}"
        )
    return scope


def _explain_metric(request: Request, metric: str) -> Column:
    def format_key(name: str) -> Column:
        return (
            F.date_format(name, "yyyy-MM")
            if name == "application_month"
            else F.col(name)
        )

    def concat_keys(names: Sequence[str]) -> Column:
        return F.concat_ws(
            " / ", *(F.coalesce(format_key(x), F.lit("unknown")) for x in names)
        )

    keys = [name for name in request.by if name != "business_name"]
    label = (
        concat_keys(keys)
        if len(keys) > 1
        else format_key(keys[0]) if keys else F.lit(None)
    )
    segment = concat_keys(request.by) if request.by else F.lit("Overall")
    if metric in _MONETARY_METRICS:
        formatted_value = short_dollars(F.col(metric))
    elif metric.startswith("total_"):
        formatted_value = F.format_number(metric, 0)
    else:
        formatted_value = F.concat(
            F.format_number(metric, 1), F.lit("/100" if "health" in metric else "%")
        )

    sample_size = F.col(_SAMPLE_SIZE_COLUMNS[request.subject.name])
    trend = F.col(f"{metric}_direction")
    metric_sentence = F.concat(
        segment,
        F.lit(f": {metric.replace('avg_', 'average_').replace('_', ' ')} is "),
        F.coalesce(formatted_value, F.lit("unknown")),
        F.lit(" across "),
        F.format_number(F.coalesce(sample_size, F.lit(0)), 0),
        F.lit(f" {_describe_scope(request)}."),
    )
    explanation = F.concat_ws(
        " ", metric_sentence, F.concat(F.lit("The trend is "), trend, F.lit("."))
    )
    return _build_answer_struct(
        segment, metric, F.col(metric), sample_size, explanation, label, trend
    )


def _explain_approval_gap(summary: DataFrame, state_a: str, state_b: str) -> DataFrame:
    """Break down two states' approval rate gap by industry, largest absolute contribution first."""
    contribution = F.col("mix_effect") + F.col("rate_effect")
    industries = compare_state_approval(summary, state_a, state_b, "industry")
    industries = industries.withColumn("gap", over_global_window(F.sum(contribution)))
    segment = F.coalesce("industry", F.lit("unknown"))
    template = (
        f"%s accounts for %+.2f of the %+.2f points by which {state_a}'s approval rate differs "
        f"from {state_b}'s: %+.2f by its share of the applications and %+.2f by its own rate."
    )
    explanation = F.when(
        contribution.isNull(), "One of the two states has no applications."
    ).otherwise(
        F.format_string(
            template, segment, contribution, "gap", "mix_effect", "rate_effect"
        )
    )
    application_count = F.col("applications_a") + F.col("applications_b")
    answer = _build_answer_struct(
        segment,
        "approval_rate_gap",
        contribution,
        application_count,
        explanation,
        F.col("industry"),
        None,
    )
    return industries.orderBy(F.abs(contribution).desc(), "industry").select(
        F.inline(F.array(answer))
    )


def _build_answer_struct(
    segment: Column,
    metric: str,
    value: Column,
    sample_size: Column,
    explanation: Column,
    label: Column,
    trend: Column | None,
) -> Column:
    return F.struct(
        segment.alias("segment"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
        sample_size.alias("sample_size"),
        explanation.alias("explanation"),
        label.cast("string").alias("label"),
        F.lit(trend).cast("string").alias("direction"),
    )

"""Loan recommendations: join requests to portfolio benchmarks, then apply the credit rules.

Requests are entered manually, so product and industry join keys are trimmed and lowercased.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import mean_from_total, coalesce_zero, percent
from lendspark.functions.bands import first_match, concat_matching_names, translate
from lendspark.functions.labels import whole_dollars
from lendspark.operators import gold, silver
from lendspark.operators.relational import lookup_join
from lendspark.sources.scratch import stage

# Delinquency rate thresholds, in percent, for safe, risky and unacceptable segments.
LOW_DELINQUENCY = 15
HIGH_DELINQUENCY = 30
SEVERE_DELINQUENCY = 40

# A loan amount is large if it exceeds this multiple of the product's mean.
LARGE_AMOUNT_FACTOR = 1.5

ADVISED_TIERS = {
    "Approve": "Low",
    "Conditional Approve": "Medium",
    "Review": "High",
    "Decline": "Very High",
}
REQUEST_INPUTS = ("loan_amount", "loan_product", "industry", "credit_score", "state")
BENCHMARK_COLUMNS = (
    "score_tier",
    "product_avg_score",
    "product_avg_amount",
    "industry_approval_rate",
    "industry_delinquency",
    "industry_product_delinquency",
    "tier_product_delinquency",
    "customer_late_payments",
    "customer_min_health",
)
ADVICE_COLUMNS = ("recommendation", "advised_tier", "factors", "missing_inputs")

# Maps each criterion for outright approval to the loan condition imposed when it is not met.
CONDITIONS = {
    "strong_score": "Obtain a director's guarantee and rescore in six months",
    "modest_amount": "Secure the part of the amount above the product's mean",
    "sound_industry": "Review trading figures every quarter",
    "good_history": "Collect by direct debit and monitor the first year's payments",
}

_SEGMENT_TOTALS = (
    "loans",
    "delinquent_loans",
    "score_total",
    "scores",
    "amount_total",
    "amounts",
)


def aggregate_holdings(loans: DataFrame) -> DataFrame:
    """Aggregate loans by customer, product and tier into the metrics needed for benchmarks."""
    return loans.groupBy("customer_id", "loan_product", "risk_tier").agg(
        F.count("*").alias("loans"),
        F.count_if(gold.is_delinquent()).alias("delinquent_loans"),
        F.sum("credit_score").alias("score_total"),
        F.count("credit_score").alias("scores"),
        F.sum("loan_amount").alias("amount_total"),
        F.count("loan_amount").alias("amounts"),
        F.sum("late_payment_count").alias("late_payments"),
        F.min("payment_health_score").alias("min_health"),
    )


def aggregate_segment_totals(holdings: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up the output of `aggregate_holdings` by industry, product and tier."""
    return (
        gold.with_segment(holdings, customers)
        .groupBy(
            _normalized_join_key("industry"),
            _normalized_join_key("loan_product"),
            F.col("risk_tier").alias("score_tier"),
        )
        .agg(*(F.sum(name).alias(name) for name in _SEGMENT_TOTALS))
    )


def industry_approval_rates(summary: DataFrame) -> DataFrame:
    """Compute the unrounded approval rate for each industry."""
    rate = percent(F.sum("total_approvals"), F.sum("total_applications"))
    return summary.groupBy(_normalized_join_key("industry")).agg(
        rate.alias("industry_approval_rate")
    )


def with_benchmarks(
    requests: DataFrame,
    holdings: DataFrame,
    segments: DataFrame,
    approval_rates: DataFrame,
) -> DataFrame:
    """Add `BENCHMARK_COLUMNS` to requests. Benchmarks without matching portfolio data are null."""
    delinquency = percent(F.sum("delinquent_loans"), F.sum("loans"))
    metrics_by_keys = {
        ("loan_product_key",): [
            F.try_divide(F.sum("score_total"), F.sum("scores")).alias(
                "product_avg_score"
            ),
            mean_from_total(F.sum("amount_total"), F.sum("amounts")).alias(
                "product_avg_amount"
            ),
        ],
        ("industry_key",): [delinquency.alias("industry_delinquency")],
        ("industry_key", "loan_product_key"): [
            delinquency.alias("industry_product_delinquency")
        ],
        ("score_tier", "loan_product_key"): [
            delinquency.alias("tier_product_delinquency")
        ],
    }
    payment_history = holdings.groupBy("customer_id").agg(
        F.sum("late_payments").alias("customer_late_payments"),
        F.min("min_health").alias("customer_min_health"),
    )

    tier = silver.risk_tier_from_score(F.col("credit_score")).alias("score_tier")
    df = requests.select(
        "*",
        _normalized_join_key("industry"),
        _normalized_join_key("loan_product"),
        tier,
    )
    # Join the benchmarks to the distinct key combinations first, then back to the requests.
    join_keys = ["industry_key", "loan_product_key", "score_tier"]
    benchmarks = lookup_join(
        df.select(*join_keys).distinct(), approval_rates, "industry_key"
    )
    for keys, metrics in metrics_by_keys.items():
        benchmarks = lookup_join(
            benchmarks, segments.groupBy(*keys).agg(*metrics), keys
        )
    # Struct equality treats null fields as equal, so requests with missing keys still match.
    benchmarks = stage(
        benchmarks.withColumn("kind", F.struct(*join_keys)).drop(*join_keys)
    )
    df = lookup_join(df.withColumn("kind", F.struct(*join_keys)), benchmarks, "kind")
    df = lookup_join(df, payment_history, "customer_id")
    df = df.withColumn(
        "customer_late_payments", coalesce_zero("customer_late_payments")
    )
    return df.select(*requests.columns, *BENCHMARK_COLUMNS)


def with_advice(benchmarked_df: DataFrame) -> DataFrame:
    """Add `ADVICE_COLUMNS` to requests that already have benchmark columns.

    Any one rule triggers a decline or review, whereas an approval requires all of its criteria.
    Rules that evaluate to null count neither for nor against, so inconclusive cases go to review.
    """
    tier = F.col("score_tier")
    strengths = _strength_conditions()
    delinquency = F.col("industry_delinquency")
    health = F.col("customer_min_health")
    decline_rules = {
        "low_score": tier == silver.RISKIEST_TIER,
        "risky_segment": F.col("industry_product_delinquency") > SEVERE_DELINQUENCY,
        "poor_health": health < gold.POOR_HEALTH_THRESHOLD,
    }
    review_rules = {
        "weak_score": tier == "High",
        "large_amount": _is_large_amount(),
        "risky_industry": delinquency > HIGH_DELINQUENCY,
        "prior_late": F.col("customer_late_payments") > 0,
    }
    is_strong = reduce(operator.and_, (strengths[name] for name in CONDITIONS))
    is_acceptable = (
        tier.isin("Low", "Medium")
        & ~_is_large_amount()
        & (delinquency < HIGH_DELINQUENCY)
    )
    recommendation = first_match(
        [
            (_any_condition(decline_rules), "Decline"),
            (_any_condition(review_rules), "Review"),
            (is_strong, "Approve"),
            (is_acceptable, "Conditional Approve"),
        ],
        "Review",
    )
    return benchmarked_df.withColumn("recommendation", recommendation).withColumns(
        {
            "advised_tier": translate(F.col("recommendation"), ADVISED_TIERS),
            "factors": concat_matching_names(decline_rules | review_rules),
            "missing_inputs": concat_matching_names(
                {name: F.isnull(name) for name in REQUEST_INPUTS}
            ),
        }
    )


def explain_advice(advice_df: DataFrame) -> DataFrame:
    """Explain each recommendation with supporting factors, benchmark comparisons and conditions."""
    strengths = _strength_conditions()
    is_conditional = F.col("recommendation") == "Conditional Approve"
    unmet_criteria = {
        name: is_conditional & ~strengths[name].eqNullSafe(True) for name in CONDITIONS
    }
    conditions = F.concat_ws(
        "; ",
        *(F.when(unmet_criteria[name], CONDITIONS[name]) for name in unmet_criteria),
    )

    def concat_text(*parts: str | Column) -> Column:
        """Concatenate literals and columns, returning null if any part is null."""
        return F.concat(*map(F.lit, parts))

    def format_metric(name: str, decimals: int = 1) -> Column:
        return F.format_number(name, decimals)

    def format_list(name: str) -> Column:
        return F.nullif(F.regexp_replace(name, ",", ", "), F.lit(""))

    details = F.concat_ws(
        "; ",
        concat_text("credit score ", format_metric("credit_score", 0)),
        concat_text("product's mean score ", format_metric("product_avg_score", 0)),
        concat_text("amount ", whole_dollars(F.col("loan_amount"))),
        concat_text(
            "product's mean amount ", whole_dollars(F.col("product_avg_amount"))
        ),
        concat_text(
            "industry delinquency ", format_metric("industry_delinquency"), "%"
        ),
        concat_text(
            "delinquency of this product there ",
            format_metric("industry_product_delinquency"),
            "%",
        ),
        concat_text(
            "lowest payment health so far ", format_metric("customer_min_health", 0)
        ),
        concat_text(
            "late payments so far ", format_metric("customer_late_payments", 0)
        ),
        concat_text("against it: ", format_list("factors")),
        concat_text("missing: ", format_list("missing_inputs")),
    )
    return advice_df.select(
        "request_id",
        "recommendation",
        concat_matching_names(strengths).alias("supporting_factors"),
        concat_matching_names(unmet_criteria).alias("unmet_criteria"),
        F.nullif(conditions, F.lit("")).alias("conditions"),
        (F.col("credit_score") - F.col("product_avg_score")).alias("score_gap"),
        F.try_divide("loan_amount", "product_avg_amount").alias("amount_ratio"),
        concat_text(F.col("recommendation"), ": ", details, ".").alias("explanation"),
    )


def get_pending_requests(applications: DataFrame, customers: DataFrame) -> DataFrame:
    """Return pending applications as advice requests, with the applicant's industry and state."""
    pending_df = silver.filter_pending(applications).select(
        "application_id", "customer_id", "loan_amount", "loan_product", "credit_score"
    )
    return gold.join_customer_columns(pending_df, customers, "industry", "state")


def _strength_conditions() -> dict[str, Column]:
    """Return the predicate for each supporting factor, keyed by name."""
    tier = F.col("score_tier")
    delinquency = F.col("industry_delinquency")
    is_below_avg_amount = F.col("loan_amount") < F.col("product_avg_amount")
    return {
        "strong_score": tier == "Low",
        "fair_score": tier == "Medium",
        "modest_amount": is_below_avg_amount,
        "acceptable_amount": ~is_below_avg_amount & ~_is_large_amount(),
        "sound_industry": delinquency < LOW_DELINQUENCY,
        "acceptable_industry": (delinquency >= LOW_DELINQUENCY)
        & (delinquency < HIGH_DELINQUENCY),
        "good_history": F.col("customer_min_health") > gold.GOOD_HEALTH_THRESHOLD,
    }


def _is_large_amount() -> Column:
    return F.col("loan_amount") > F.col("product_avg_amount") * LARGE_AMOUNT_FACTOR


def _normalized_join_key(column: str) -> Column:
    return F.lower(F.trim(column)).alias(f"{column}_key")


def _any_condition(conditions: Mapping[str, Column]) -> Column:
    return reduce(operator.or_, conditions.values())

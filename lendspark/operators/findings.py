"""Combine the health check reports into a single ranked list of findings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.bands import first_match, translate
from lendspark.operators.advisor import HIGH_DELINQUENCY, LOW_DELINQUENCY
from lendspark.operators.gold import GOOD_HEALTH_THRESHOLD, POOR_HEALTH_THRESHOLD
from lendspark.operators.health import CUSTOMER_SHARE_LIMIT, SEGMENT_SHARE_LIMIT
from lendspark.operators.relational import ascending, union_by_name

SEVERITIES = ("Concern", "Watch", "Healthy")

_SEGMENT_NOUNS = {"industry": "industry", "loan_product": "product", "state": "state"}

# Findings in priority order: an observation template taking (segment, figure), and a next step.
FINDING_TEMPLATES = {
    "delinquency_rate": (
        "%2$.1f%% of loans have paid late",
        "Step up collections on late loans",
    ),
    "avg_payment_health": (
        "Mean payment health is %2$.1f",
        "Work through the early warnings",
    ),
    "customer_id_concentration": (
        "Customer %s holds %.1f%% of the exposure",
        "Review this customer's limits and security",
    ),
    **{
        f"{dimension}_concentration": (
            f"The {noun} %s holds %.1f%% of the exposure",
            f"Steer new lending away from this {noun}",
        )
        for dimension, noun in _SEGMENT_NOUNS.items()
    },
    "worst_industry": (
        "%s has the highest delinquency, %.1f%%",
        "Review its credit policy",
    ),
    "weakest_product": (
        "%s has the lowest payment health, %.1f",
        "Review its terms and pricing",
    ),
    "unhealthy_loans": ("%2$,.0f loans are in poor health", "Contact their borrowers"),
    "repeat_high_risk_customers": (
        "%2$,.0f customers hold several high-risk loans",
        "Assess them as a whole before lending more",
    ),
    "delinquency_rate_change": ("Delinquency moved %2$+.1f points", "Follow the trend"),
    "approval_rate_change": (
        "The approval rate moved %2$+.1f points",
        "Follow the trend",
    ),
    "applications_change": (
        "Applications moved by %2$+,.0f in the month",
        "Follow the trend",
    ),
}


def rank_findings(
    headline_metrics: DataFrame,
    trends: DataFrame,
    concentration: DataFrame,
    problem_areas: DataFrame,
) -> DataFrame:
    """Return one row per finding with a non-null `figure`, most severe first (a few dozen at most).

    Only metrics that determine the overall status can be worse than 'Healthy': portfolio
    delinquency, payment health and concentration. Their `limit_value` is the breached threshold.
    """
    delinquency_rate = F.col("delinquency_rate")
    avg_health = F.col("avg_payment_health")
    headline_findings = [
        _build_finding(
            "delinquency_rate",
            Concern=(delinquency_rate > HIGH_DELINQUENCY, HIGH_DELINQUENCY),
            Watch=(delinquency_rate >= LOW_DELINQUENCY, LOW_DELINQUENCY),
        ),
        _build_finding(
            "avg_payment_health",
            Concern=(avg_health < POOR_HEALTH_THRESHOLD, POOR_HEALTH_THRESHOLD),
            Watch=(avg_health < GOOD_HEALTH_THRESHOLD, GOOD_HEALTH_THRESHOLD),
        ),
    ]
    trend_findings = [
        _build_finding(name) for name in FINDING_TEMPLATES if name.endswith("_change")
    ]
    problem_findings = [
        _build_finding(
            "worst_industry", "worst_industry_delinquency", "worst_industry"
        ),
        _build_finding("weakest_product", "weakest_product_health", "weakest_product"),
        _build_finding("unhealthy_loans"),
        _build_finding("repeat_high_risk_customers"),
    ]
    is_customer = F.col("dimension") == "customer_id"
    share_limit = F.when(is_customer, CUSTOMER_SHARE_LIMIT).otherwise(
        SEGMENT_SHARE_LIMIT
    )
    name = F.concat("dimension", F.lit("_concentration"))
    concentration_finding = _build_finding(
        name, "share_pct", "segment", Watch=(F.col("flagged"), share_limit)
    )
    findings = union_by_name(
        report.select(F.inline(F.array(*finding_structs)))
        for report, finding_structs in (
            (headline_metrics, headline_findings),
            (trends.orderBy(F.desc("application_month")).limit(1), trend_findings),
            (problem_areas, problem_findings),
            (concentration.where("flagged"), [concentration_finding]),
        )
    )

    finding = F.col("finding")
    template, next_step = (
        translate(finding, dict(zip(FINDING_TEMPLATES, x)))
        for x in zip(*FINDING_TEMPLATES.values())
    )
    observation = F.printf(
        template, F.coalesce("segment", F.lit("(unknown)")), "figure"
    )
    limit_text = F.concat(
        F.lit("against a limit of "), F.format_number("limit_value", 0)
    )
    rank_window = Window.orderBy(
        F.array_position(F.lit(list(SEVERITIES)), F.col("severity")),
        F.array_position(F.lit(list(FINDING_TEMPLATES)), finding),
        F.desc("figure"),
        *ascending("segment"),
    )
    return findings.where(F.isnotnull("figure")).select(
        F.row_number().over(rank_window).alias("finding_rank"),
        "*",
        F.concat_ws(", ", observation, limit_text).alias("observation"),
        next_step.alias("next_step"),
    )


def _build_finding(
    name: str | Column,
    value_column: str | None = None,
    segment_column: str | None = None,
    **severity_rules: tuple[Column, Column | int],
) -> Column:
    """Build a finding struct from report columns. `severity_rules` maps severity to (condition, limit)."""
    cases = {**severity_rules, "Healthy": (F.lit(True), None)}
    return F.struct(
        F.lit(name).alias("finding"),
        (F.col(segment_column) if segment_column else F.lit(None))
        .cast("string")
        .alias("segment"),
        F.col(value_column or name).cast("double").alias("figure"),
        first_match(cases.values()).cast("double").alias("limit_value"),
        first_match(
            (condition, severity) for severity, (condition, _) in cases.items()
        ).alias("severity"),
    )

"""Executive health check: headline metrics, trends, exposure concentration and problem areas."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import money_sum, coalesce_zero, percent
from lendspark.functions.bands import direction, first_match
from lendspark.functions.dates import month_number, month_start
from lendspark.operators import gold, silver
from lendspark.operators.advisor import HIGH_DELINQUENCY, LOW_DELINQUENCY
from lendspark.operators.questions import get_recent_approval_rates
from lendspark.operators.relational import (
    ascending,
    lookup_join,
    over_global_window,
    combine_single_rows,
)

TRAILING_MONTHS = 12

# Concentration limits as a percentage of portfolio exposure. Larger shares are flagged.
SEGMENT_SHARE_LIMIT = 30
CUSTOMER_SHARE_LIMIT = 5

# Monthly trend metrics, mapped to their direction columns.
_TRENDS = {
    "applications": "volume_direction",
    "approval_rate": "approval_direction",
    "delinquency_rate": "delinquency_direction",
}


def compute_headline_metrics(
    loans: DataFrame, customers: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return one row with portfolio size, approval rates, delinquency and payment health.

    The current month is the latest month with applications, regardless of today's date.
    """
    latest_month = over_global_window(F.max("application_month"))
    monthly_approvals = get_recent_approval_rates(summary, TRAILING_MONTHS).withColumn(
        "age", F.months_between(latest_month, "application_month")
    )

    def approval_rate(lookback_months: int) -> Column:
        approvals, applications = (
            F.sum(F.when(F.col("age") < lookback_months, F.col(name)))
            for name in ("total_approvals", "total_applications")
        )
        return percent(approvals, applications)

    metrics = combine_single_rows(
        monthly_approvals.agg(
            F.max("application_month").alias("current_month"),
            approval_rate(1).alias("current_approval_rate"),
            approval_rate(TRAILING_MONTHS).alias("trailing_approval_rate"),
        ),
        loans.agg(
            money_sum("loan_amount").alias("portfolio_value"),
            _delinquency_rate(),
            F.avg("payment_health_score").alias("avg_payment_health"),
        ),
        customers.agg(F.count_if(gold.is_borrower()).alias("active_customers")),
    )
    return metrics.select(
        "current_month",
        "portfolio_value",
        "active_customers",
        "current_approval_rate",
        "trailing_approval_rate",
        "delinquency_rate",
        "avg_payment_health",
    )


def with_overall_status(metrics: DataFrame, concentration: DataFrame) -> DataFrame:
    """Add `overall_status` by applying the segment-level thresholds to the whole portfolio.

    High delinquency or poor payment health is a 'Concern'. 'Healthy' requires low delinquency, good
    payment health and no flagged concentration. All else, including an empty portfolio, is 'Watch'.
    """
    delinquency = F.col("delinquency_rate")
    avg_health = F.col("avg_payment_health")
    is_diversified = concentration.agg(F.count_if("flagged")).scalar() == 0
    status = first_match(
        [
            (
                (delinquency > HIGH_DELINQUENCY)
                | (avg_health < gold.POOR_HEALTH_THRESHOLD),
                "Concern",
            ),
            (
                (delinquency < LOW_DELINQUENCY)
                & (avg_health >= gold.GOOD_HEALTH_THRESHOLD)
                & is_diversified,
                "Healthy",
            ),
        ],
        "Watch",
    )
    return metrics.withColumn("overall_status", status)


def compute_monthly_trends(
    loans: DataFrame, summary: DataFrame, months: int
) -> DataFrame:
    """Compute recent monthly volume, approval rate and delinquency, with month-over-month changes.

    Months without applications are included. Delinquency is grouped by application month.
    """
    month = F.col("application_month")
    volumes = get_recent_approval_rates(summary, months + 1).select(
        month,
        F.col("total_applications").alias("applications"),
        percent(F.col("total_approvals"), F.col("total_applications")).alias(
            "approval_rate"
        ),
    )
    loans_by_month = loans.groupBy(
        silver.application_month().alias("application_month")
    )
    delinquency = loans_by_month.agg(_delinquency_rate())
    # At most `months + 1` rows remain, so they fit in a single lookup map keyed by month.
    metrics_by_month = volumes.join(delinquency, "application_month", "left").agg(
        F.max(month).alias("latest"),
        F.map_from_entries(F.collect_list(F.struct(month, F.struct(*_TRENDS)))).alias(
            "figures"
        ),
    )

    def get_metric(name: str, months_ago: int) -> Column:
        value = F.try_element_at("figures", F.add_months(month, -months_ago))[name]
        return coalesce_zero(value) if name == "applications" else value

    calendar = F.sequence(
        F.add_months("latest", 1 - months), "latest", F.expr("INTERVAL 1 MONTH")
    )
    changes = {name: get_metric(name, 0) - get_metric(name, 1) for name in _TRENDS}
    return metrics_by_month.withColumn("application_month", F.explode(calendar)).select(
        month,
        *(get_metric(name, 0).alias(name) for name in _TRENDS),
        *(change.alias(f"{name}_change") for name, change in changes.items()),
        *(
            direction(change, "up", "down").alias(_TRENDS[name])
            for name, change in changes.items()
        ),
    )


def compute_vintage_curves(loans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute cumulative delinquency (loans with a late fee) by decision month and months on book.

    The overall delinquency rate understates the risk of unseasoned loans. Curves extend to the
    latest month with a decision or a first late fee. Loans and fees with null dates are excluded.
    """
    vintage = F.col("vintage")
    first_late_month = F.col("late_since")
    decision_month = month_number(F.col("decision_date"))
    first_fee_month = month_number(F.col("first_late_fee_date"))
    cohorts = (
        lookup_join(loans, gold.get_first_late_fees(transactions), "application_id")
        .where(F.isnotnull("decision_date"))
        .groupBy(
            decision_month.alias("vintage"),
            F.when(first_fee_month < decision_month, decision_month)
            .otherwise(first_fee_month)
            .alias("late_since"),
        )
        .count()
    )
    new_delinquencies = F.collect_list(
        F.when(first_late_month.isNotNull(), F.struct(first_late_month, "count"))
    )
    vintages = cohorts.groupBy(vintage).agg(
        F.sum("count").alias("total_loans"),
        F.map_from_entries(new_delinquencies).alias("newly_late"),
        over_global_window(F.max(F.greatest(vintage, F.max(first_late_month)))).alias(
            "latest"
        ),
    )
    cumulative_window = Window.partitionBy(vintage).orderBy("month")
    delinquent_count = coalesce_zero(
        F.sum(F.try_element_at("newly_late", "month")).over(cumulative_window)
    )
    return vintages.withColumn(
        "month", F.explode(F.sequence(vintage, "latest"))
    ).select(
        month_start(vintage).cast("date").alias("vintage_month"),
        (F.col("month") - vintage).alias("months_on_book"),
        "total_loans",
        delinquent_count.alias("delinquent_loans"),
        percent(delinquent_count, F.col("total_loans")).alias("delinquency_rate"),
    )


def compute_exposure_concentration(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute exposure shares by industry, state and product, and for customers above the limit.

    Customers are filtered by share before ranking, which keeps the sort small.
    """
    exposure = F.col("exposure")
    is_customer = F.col("dimension") == "customer_id"
    customer_totals = loans.groupBy("customer_id", "loan_product").agg(
        F.sum("loan_amount").alias("exposure")
    )
    total_exposure = customer_totals.agg(
        F.when(F.sum(exposure) > 0, F.sum(exposure))
    ).scalar()
    share_limit = F.when(is_customer, CUSTOMER_SHARE_LIMIT).otherwise(
        SEGMENT_SHARE_LIMIT
    )
    dimensions = ["industry", "state", "loan_product", "customer_id"]
    segments = (
        gold.with_segment(customer_totals, customers)
        .unpivot("exposure", dimensions, "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(coalesce_zero(money_sum(exposure)).alias("exposure"))
        .withColumn("book", total_exposure)
        .withColumn(
            "flagged", (exposure * 100 > F.col("book") * share_limit).eqNullSafe(True)
        )
        .where(~is_customer | (F.col("flagged") & F.isnotnull("segment")))
    )
    rank_window = Window.partitionBy("dimension").orderBy(
        exposure.desc(), *ascending("segment")
    )
    return segments.select(
        "dimension",
        "segment",
        exposure,
        percent(exposure, F.col("book")).alias("share_pct"),
        F.row_number().over(rank_window).alias("exposure_rank"),
        percent(F.sum(exposure).over(rank_window), F.col("book")).alias(
            "cumulative_pct"
        ),
        "flagged",
    )


def find_problem_areas(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row with the worst industry, weakest product, and at-risk loan and customer counts.

    Loans are scanned once. A customer has multiple high-risk loans if the min and max IDs of those
    loans differ, which avoids a distinct count.
    """
    health_score = F.col("payment_health_score")
    high_risk_loan_id = F.when(gold.is_high_risk_tier(), F.col("application_id"))
    agg_exprs = {
        "loans": F.count("*"),
        "delinquent": F.count_if(gold.is_delinquent()),
        "health": F.sum(health_score),
        "unhealthy": F.count_if(health_score < gold.POOR_HEALTH_THRESHOLD),
    }
    customer_totals = loans.groupBy("customer_id", "loan_product").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items()),
        F.min(high_risk_loan_id).alias("first_risky"),
        F.max(high_risk_loan_id).alias("last_risky"),
    )
    # Each grouping set leaves the other two dimensions null, so a non-null value identifies the set.
    dimensions = ["industry", "loan_product", "customer_id"]
    segments = (
        gold.with_segment(customer_totals, customers)
        .groupingSets([[name] for name in dimensions], *dimensions)
        .agg(
            percent(F.sum("delinquent"), F.sum("loans")).alias("delinquency"),
            (F.sum("health") / F.sum("loans")).alias("health"),
            F.when(F.grouping("loan_product") == 0, F.sum("unhealthy")).alias(
                "unhealthy"
            ),
            (F.min("first_risky") < F.max("last_risky")).alias("is_repeatedly_risky"),
        )
    )

    def min_segment_by(sort_key: Column, dimension: str, metric: str) -> Column:
        return F.min(
            F.when(
                F.isnotnull(dimension),
                F.struct(sort_key.alias("place"), dimension, metric),
            )
        )

    worst_industry = min_segment_by(-F.col("delinquency"), "industry", "delinquency")
    weakest_product = min_segment_by(F.col("health"), "loan_product", "health")
    repeat_high_risk_count = F.count_if(
        F.isnotnull("customer_id") & F.col("is_repeatedly_risky")
    )
    return segments.agg(
        worst_industry["industry"].alias("worst_industry"),
        worst_industry["delinquency"].alias("worst_industry_delinquency"),
        weakest_product["loan_product"].alias("weakest_product"),
        weakest_product["health"].alias("weakest_product_health"),
        coalesce_zero(F.sum("unhealthy")).alias("unhealthy_loans"),
        repeat_high_risk_count.alias("repeat_high_risk_customers"),
    )


def _delinquency_rate() -> Column:
    return percent(F.count_if(gold.is_delinquent()), F.count("*")).alias(
        "delinquency_rate"
    )

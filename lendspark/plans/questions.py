"""Reports that answer recurring business questions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import answers, metrics, questions, requests
from lendspark.plans.book import LoanBook

DEFAULT_QUESTIONS = (
    "Count high-risk customers with exposure over $1M",
    "List customers with exposure above $750K and payment health below 40",
    "Why do NSW and VIC approval rates differ?",
    "How have applications trended over the last 12 months?",
    "Show profit per branch",
)

_LATE_PAYMENTS = ["late_payment_count"]


def answer_business_question(
    spark: SparkSession,
    source: str,
    question: str = "What are the delinquency rate and the average loan size by industry in NSW?",
) -> DataFrame:
    """Answer a natural-language question from the gold tables, explaining each figure."""
    book = LoanBook(spark, source)
    (mentioned_values,) = answers.find_mentioned_values(
        [question], book.volumes(*requests.NAMED_DIMENSIONS)
    )
    return _answer_request(requests.parse_question(question, mentioned_values), book)


def answer_question_list(
    spark: SparkSession, source: str, questions: Sequence[str] = DEFAULT_QUESTIONS
) -> DataFrame:
    """Answer several questions in one run, returning a clarification request for ambiguous ones."""
    book = LoanBook(spark, source).compute_once(
        "gold_loan_performance", "gold_portfolio_summary"
    )
    book.compute_once("gold_customer_360")
    results = []
    for question, mentioned_values in zip(
        questions, answers.find_mentioned_values(questions, book.summary())
    ):
        try:
            results.append(
                _answer_request(
                    requests.parse_question(question, mentioned_values), book
                )
            )
        except requests.AmbiguousQuestionError as error:
            results.append(error)
    return answers.union_numbered_answers(spark, results)


def run_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run an ad hoc Spark SQL statement against the raw, silver and gold tables."""
    LoanBook(spark, source).create_views()
    return spark.sql(statement)


def total_portfolio_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute the portfolio value as total approved principal, regardless of repayments."""
    loans = LoanBook(spark, source).loan_terms()
    return metrics.compute_metrics(metrics.LOANS, loans, ["total_portfolio_value"])


def approval_rate_by_industry(spark: SparkSession, source: str) -> DataFrame:
    """Rank industries by approval rate."""
    return questions.rank_approval_rates(
        LoanBook(spark, source).volumes("industry"), "industry"
    )


def approval_rate_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Rank states by approval rate."""
    return questions.rank_approval_rates(
        LoanBook(spark, source).volumes("state"), "state"
    )


def monthly_application_trend(
    spark: SparkSession, source: str, months: int = 12
) -> DataFrame:
    """Return the trend in applications and approvals over the latest months in the data."""
    return questions.get_recent_approval_rates(
        LoanBook(spark, source).volumes("application_month"), months
    )


def compare_state_approval(
    spark: SparkSession,
    source: str,
    state_a: str = "NSW",
    state_b: str = "VIC",
    by: str = "industry",
) -> DataFrame:
    """Decompose the approval rate gap between two states into segment mix and rate effects."""
    volumes = LoanBook(spark, source).volumes("state", by)
    return questions.compare_state_approval(volumes, state_a, state_b, by)


def delinquency_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Compute the delinquency rate (share of loans with a late payment) by product."""
    return questions.compute_delinquency_rates(
        LoanBook(spark, source).loans(_LATE_PAYMENTS), "loan_product"
    )


def delinquency_by_risk_tier(spark: SparkSession, source: str) -> DataFrame:
    """Compute delinquency by risk tier at application, to check that tiers predict late payment."""
    return questions.compute_delinquency_rates(
        LoanBook(spark, source).loans(_LATE_PAYMENTS), "risk_tier"
    )


def delinquency_by_industry(spark: SparkSession, source: str) -> DataFrame:
    """Compute the delinquency rate (share of loans with a late payment) by industry."""
    book = LoanBook(spark, source)
    return questions.delinquency_by_industry(
        book.loans(_LATE_PAYMENTS), book.customers()
    )


def compare_product_delinquency(
    spark: SparkSession,
    source: str,
    product_a: str = "Term Loan",
    product_b: str = "Line of Credit",
) -> DataFrame:
    """Return the delinquency rates of two products and the difference between them."""
    loans = LoanBook(spark, source).loans(_LATE_PAYMENTS)
    return questions.compare_product_delinquency(loans, product_a, product_b)


def size_and_repayment_by_product(spark: SparkSession, source: str) -> DataFrame:
    """Summarise loan size and repayment performance by product."""
    return questions.size_and_repayment_by_product(LoanBook(spark, source).loans())


def high_risk_customers(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Return the high-risk customers with the largest exposure."""
    return questions.high_risk_customers(LoanBook(spark, source).customer_360(), count)


def high_exposure_poor_health(
    spark: SparkSession, source: str, threshold: int = questions.HIGH_EXPOSURE_THRESHOLD
) -> DataFrame:
    """Return all customers with high exposure and poor payment health."""
    return questions.high_exposure_poor_health(
        LoanBook(spark, source).customer_360(), threshold
    )


def high_risk_over_threshold(
    spark: SparkSession, source: str, threshold: int = questions.HIGH_EXPOSURE_THRESHOLD
) -> DataFrame:
    """Count the high-risk customers whose exposure exceeds the threshold."""
    return questions.count_high_risk_over(
        LoanBook(spark, source).customer_360(), threshold
    )


def _answer_request(request: requests.Request, book: LoanBook) -> DataFrame:
    return answers.answer_request(
        request, book.loans(), book.customer_360(), book.summary()
    )

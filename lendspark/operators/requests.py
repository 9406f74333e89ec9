"""Parse natural-language questions into structured requests.

The parser is rule-based and uses no language model. Known phrases are consumed one by one, each
selecting a metric, dimension, filter or ranking. If anything other than stop words remains, the
question is rejected to avoid misinterpreting it.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import functions as F

from lendspark.functions.arithmetic import money_sum, percent
from lendspark.operators import metrics
from lendspark.operators.gold import POOR_HEALTH_THRESHOLD
from lendspark.operators.metrics import SemanticModel
from lendspark.operators.questions import HIGH_EXPOSURE_THRESHOLD


def _extend_model(model: SemanticModel, **extra_metrics) -> SemanticModel:
    return replace(model, metrics={**model.metrics, **extra_metrics})


LOANS = _extend_model(metrics.LOANS, total_repaid=lambda: money_sum("total_repaid"))
CUSTOMERS = _extend_model(metrics.CUSTOMERS, total_customers=lambda: F.count("*"))
# A plain "approval rate" means approvals over applications, not the mean of the summary's rates.
PORTFOLIO = _extend_model(
    metrics.PORTFOLIO,
    approval_rate=lambda: percent(
        F.sum("total_approvals"), F.sum("total_applications")
    ),
)

_CUSTOMERS_PATTERN = r"(?:customer|borrower|client)s?|business(?:es)?"
_COUNT_PATTERN = r"(?:how many|number of|count(?: of| the| all)?|most|fewest)"

# Regex patterns for each metric and dimension. Earlier entries take precedence when they overlap.
METRIC_PHRASES = {
    "overall_delinquency_rate": r"(average |mean )?delinquency( rates?)?",
    "avg_loan_size": r"(average |mean )?(loan sizes?|size of loans)|(average|mean) loan amounts?",
    "total_repaid": r"how much (has been |was )?repaid|(total|amount) (repaid|repayments)",
    "avg_repayment_ratio": r"(average |mean )?(repayment (ratios?|rates?|performance)|repays?)",
    "avg_customer_health": r"(average |mean )?customer health",
    "avg_payment_health": r"(average |mean )?payment health( scores?)?",
    "total_portfolio_value": r"portfolio value|total value|worth",
    "total_exposure": r"(loan )?exposures?",
    "total_active_customers": (
        rf"({_COUNT_PATTERN} )?active ({_CUSTOMERS_PATTERN})"
        rf"|{_COUNT_PATTERN} (borrowers|({_CUSTOMERS_PATTERN}) (have|with) (a loan|loans))"
    ),
    "total_customers": rf"{_COUNT_PATTERN} ({_CUSTOMERS_PATTERN})",
    "avg_approval_rate": r"(average|mean) approval rates?",
    "approval_rate": r"approval rates?",
    "total_approvals": r"(how many |number of )?(approvals|applications (were |are )?approved)",
    "total_loan_volume": r"loan volumes?",
    "total_applications": r"(how many |number of )?(loan )?applications",
    "total_loans": rf"{_COUNT_PATTERN} loans",
}
DIMENSION_PHRASES = {
    "application_month": r"monthly|(by|per|each|which) month|trend\w*",
    "industry": r"industr(y|ies)|sectors?",
    "state": r"states?",
    "loan_product": r"(loan )?products?( types?)?",
    "risk_tier": r"(risk )?tiers?",
    "customer_risk_category": r"(customer )?risk categor(y|ies)",
    "revenue_band": r"revenue bands?",
    "employee_band": r"employee bands?",
    "application_id": r"(by|per|each|every|which) loans?",
}
LOWER_IS_BETTER = ("overall_delinquency_rate",)

# Dimensions whose values are looked up in the data, and the mapping of state names to codes.
NAMED_DIMENSIONS = ("industry", "loan_product")
STATES = {
    "new south wales": "NSW",
    "victoria": "VIC",
    "queensland": "QLD",
    "western australia": "WA",
    "south australia": "SA",
    "tasmania": "TAS",
    "australian capital territory": "ACT",
    "northern territory": "NT",
}

# Measures that support threshold filters, mapped to their column in each semantic model.
THRESHOLD_COLUMNS = {
    "exposure": {CUSTOMERS.name: "total_exposure"},
    "health": {
        CUSTOMERS.name: "avg_payment_health",
        LOANS.name: "payment_health_score",
    },
    "amount": {LOANS.name: "loan_amount"},
    "credit score": {CUSTOMERS.name: "avg_credit_score", LOANS.name: "credit_score"},
}
COMPARISONS = {
    **dict.fromkeys(("over", "above", "more than", "greater than", "exceeding"), ">"),
    **dict.fromkeys(("under", "below", "less than", "lower than"), "<"),
    "at least": ">=",
    "at most": "<=",
}
UNIT_EXPONENTS = {"k": 3, "thousand": 3, "m": 6, "million": 6, "b": 9, "billion": 9}
TOP_CUSTOMERS = 10

_THRESHOLD_PATTERN = (
    rf"(?:high |large |poor )?(?:total |loan |payment )?({'|'.join(THRESHOLD_COLUMNS)})s?"
    rf"(?: scores?)?(?: of| is)? ({'|'.join(COMPARISONS)}) (\d+(?:\.\d+)?) ?({'|'.join(UNIT_EXPONENTS)})?"
)
_SUPERLATIVE_PATTERN = (
    r"highest|largest|biggest|most|top|best|lowest|smallest|fewest|least|bottom|worst"
)
_STOP_WORDS = frozenset("""
    a across all an and are at been between book but by compare compared comparison did do does each
    every find for from get give has have how in is it list loan loans me of on our over overall per
    please portfolio rank ranked show tell that the their there to total us versus vs was we were
    what which who whole whose with
    """.split())
_WHY_STOP_WORDS = frozenset(
    "better differ difference different gap one other perform than".split()
)


class AmbiguousQuestionError(ValueError):
    """Raised when a question cannot be interpreted unambiguously."""


class Threshold(NamedTuple):
    """A row-level filter that compares a column with a value."""

    column: str
    comparison: str
    value: Decimal


@dataclass(frozen=True)
class Request:
    """A structured query parsed from a question."""

    subject: SemanticModel
    metrics: Sequence[str]
    by: Sequence[str]
    filters: Mapping[str, Sequence[str]]
    thresholds: Sequence[Threshold]
    lowest_first: bool
    count: int | None
    months: int | None
    asks_why: bool


class _QuestionScanner:
    """A scanner that lowercases a question, strips punctuation and consumes matched phrases."""

    def __init__(self, question: str):
        tokens = re.findall(r"\d[\d,]*(?:\.\d+)?\w*|n't|\w+|[<>%]", question.lower())
        self.whole = self.left = " ".join(tokens).replace(",", "")

    def take(self, phrase: str) -> list[re.Match]:
        pattern = re.compile(rf"(?<!\S)(?:{phrase})(?!\S)")
        matches = list(pattern.finditer(self.left))
        self.left = " ".join(pattern.sub(" ", self.left).split())
        return matches

    def take_names(self, phrases: Mapping[str, str]) -> list[str]:
        return [name for name, phrase in phrases.items() if self.take(phrase)]


def parse_question(
    question: str, dimension_values: Mapping[str, Sequence[str]]
) -> Request:
    """Parse a question into a `Request`, given the `NAMED_DIMENSIONS` values it mentions."""
    scanner = _QuestionScanner(question)
    filters = _extract_filters(scanner, dimension_values)
    thresholds = _extract_thresholds(scanner)
    risk_matches = scanner.take(
        rf"(very high|high|medium|low) risk(?=( loans| tier| (?:{_CUSTOMERS_PATTERN}))?)"
    )
    period_matches = scanner.take(r"(?:last|latest|past) (?:(\d+) months|year)")
    asks_why = bool(scanner.take("why|explain"))
    if re.search(
        f"({_SUPERLATIVE_PATTERN}|total) (loan size|size of loans)", scanner.left
    ):
        raise AmbiguousQuestionError("only the average size of loans is measured")
    superlatives = re.findall(rf"\b(?:{_SUPERLATIVE_PATTERN})\b", scanner.left)
    singular_match = re.search(
        r"\b(which|what) (\w+ ){1,3}(has|had|is|repays)\b", scanner.left
    )
    top_n_matches = scanner.take(
        rf"(?:{_SUPERLATIVE_PATTERN}) (\d+)|(\d+) (?:{_SUPERLATIVE_PATTERN})"
    )

    metric_names, group_by = scanner.take_names(METRIC_PHRASES), scanner.take_names(
        DIMENSION_PHRASES
    )
    list_prefix = rf"(which|list|show|find|who are|by|per|each|{_SUPERLATIVE_PATTERN}) (me |our |the |all )*"
    if scanner.take(f"{'' if top_n_matches else list_prefix}(?:{_CUSTOMERS_PATTERN})"):
        group_by += ["customer_id", "business_name"]
        metric_names = [
            name.replace("payment", "customer") for name in metric_names
        ] or ["total_exposure"]
    mentions_customers = bool(re.search(_CUSTOMERS_PATTERN, scanner.whole))
    scanner.take(f"{_SUPERLATIVE_PATTERN}|{_CUSTOMERS_PATTERN}")
    if any(len(values) > 1 for values in [*filters.values(), risk_matches]):
        scanner.take("or")
    stop_words = _STOP_WORDS | _WHY_STOP_WORDS if asks_why else _STOP_WORDS
    if unknown := [word for word in scanner.left.split() if word not in stop_words]:
        raise AmbiguousQuestionError(
            f"no metric, segment or condition is known as {' '.join(unknown)!r}"
        )

    model = _resolve_semantic_model(metric_names)
    for level, noun in (match.groups() for match in risk_matches):
        is_loan_risk = noun in (" loans", " tier") or (
            not noun and not mentions_customers
        )
        dimension = "risk_tier" if is_loan_risk else "customer_risk_category"
        filters.setdefault(dimension, []).append(
            level.title() + ("" if is_loan_risk else " Risk")
        )
    group_by += [
        name
        for name, values in filters.items()
        if len(deduplicate_spellings(values)) > 1
    ]
    limit = int(top_n_matches[0][1] or top_n_matches[0][2]) if top_n_matches else None
    if superlatives and not limit:
        limit = (
            1
            if singular_match
            else TOP_CUSTOMERS if "customer_id" in group_by else None
        )
    request = Request(
        model,
        metric_names,
        list(dict.fromkeys(group_by)),
        filters,
        [
            _build_threshold(model, mentions_customers, *threshold)
            for threshold in thresholds
        ],
        lowest_first=bool(superlatives)
        and _is_ascending(superlatives[-1], metric_names[0]),
        count=limit,
        months=int(period_matches[0][1] or 12) if period_matches else None,
        asks_why=asks_why,
    )
    _validate_request(request, is_ranked=bool(superlatives))
    return request


def deduplicate_spellings(values: Sequence[str]) -> list[str]:
    """Trim, deduplicate case-insensitively and sort values, keeping the first spelling of each."""
    return sorted(
        {value.strip().lower(): value.strip() for value in reversed(values)}.values()
    )


def _extract_filters(
    scanner: _QuestionScanner, dimension_values: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    filters = {
        dimension: list(values) for dimension, values in dimension_values.items()
    }
    for value in (value for values in dimension_values.values() for value in values):
        scanner.take(
            " ".join(
                f"{word.rstrip('s')}s*"
                for word in _QuestionScanner(value).whole.split()
            )
        )
    state_codes = STATES | {code.lower(): code for code in STATES.values()}
    revenue_matches = scanner.take(
        rf"(micro|small|medium|large)(?: sized)?(?= (?:{_CUSTOMERS_PATTERN}))"
    )
    employee_matches = scanner.take(r"(1 4|5 19|20 99) (?:employees|staff)")
    filters["state"] = list(
        dict.fromkeys(
            state_codes[match[0]] for match in scanner.take("|".join(state_codes))
        )
    )
    filters["revenue_band"] = [match[1].title() for match in revenue_matches]
    filters["employee_band"] = [
        match[1].replace(" ", "-") for match in employee_matches
    ]
    return {dimension: values for dimension, values in filters.items() if values}


def _extract_thresholds(scanner: _QuestionScanner) -> list[tuple[str, str, Decimal]]:
    thresholds = [
        (
            measure,
            COMPARISONS[comparison],
            Decimal(number) * 10 ** UNIT_EXPONENTS.get(unit, 0),
        )
        for measure, comparison, number, unit in (
            match.groups() for match in scanner.take(_THRESHOLD_PATTERN)
        )
    ]
    if scanner.take("(high|large) exposures?"):
        thresholds.append(("exposure", ">", Decimal(HIGH_EXPOSURE_THRESHOLD)))
    if scanner.take("poor (payment )?health"):
        thresholds.append(("health", "<", Decimal(POOR_HEALTH_THRESHOLD)))
    return thresholds


def _build_threshold(
    model: SemanticModel,
    mentions_customers: bool,
    measure: str,
    comparison: str,
    value: Decimal,
) -> Threshold:
    column = THRESHOLD_COLUMNS[measure].get(model.name)
    if column is None or (model is LOANS and mentions_customers):
        raise AmbiguousQuestionError(
            f"these figures on {model.name} cannot be limited by {measure}"
        )
    return Threshold(column, comparison, value)


def _resolve_semantic_model(metric_names: Sequence[str]) -> SemanticModel:
    if not metric_names:
        raise AmbiguousQuestionError(f"ask for one of {sorted(METRIC_PHRASES)}")
    for model in (LOANS, CUSTOMERS, PORTFOLIO):
        if set(metric_names) <= set(model.metrics):
            return model
    raise AmbiguousQuestionError(
        f"{metric_names} come from different tables; ask for them one at a time"
    )


def _is_ascending(superlative: str, metric: str) -> bool:
    if superlative in ("best", "worst"):
        return (superlative == "best") == (metric in LOWER_IS_BETTER)
    return superlative in ("lowest", "smallest", "fewest", "least", "bottom")


def _validate_request(request: Request, is_ranked: bool) -> None:
    is_summary = request.subject is PORTFOLIO
    dimensions = (
        PORTFOLIO.dimensions
        if is_summary
        else (*LOANS.dimensions, *CUSTOMERS.dimensions)
    )
    if unsupported := sorted({*request.by, *request.filters} - set(dimensions)):
        raise AmbiguousQuestionError(
            f"{request.subject.name} are not summarised by {', '.join(unsupported)}"
        )
    if request.months and not is_summary:
        raise AmbiguousQuestionError(
            "only questions on applications can be limited to recent months"
        )
    if is_ranked and not request.by:
        raise AmbiguousQuestionError(
            "say what to rank, such as industries, products or customers"
        )
    if is_ranked and len(request.metrics) > 1:
        raise AmbiguousQuestionError("rank by one metric at a time")
    if "Very High Risk" in request.filters.get("customer_risk_category", ()):
        raise AmbiguousQuestionError(
            "customers are of low, medium or high risk; only loans go beyond"
        )
    compares_states = (
        request.by == ["state"] and len(request.filters.get("state", ())) == 2
    )
    if request.asks_why and not (
        compares_states and request.metrics == ["approval_rate"]
    ):
        raise AmbiguousQuestionError(
            "only the gap between two states' approval rates can be explained"
        )

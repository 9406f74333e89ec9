"""Column expressions that map numbers and conditions to labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. Null conditions do not match."""
    (condition, value), *rest = cases
    case_expr = F.when(condition, value)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def assign_band(
    value: Column, upper_bounds: Mapping[str, object], default: str
) -> Column:
    """Return the first label whose upper bound exceeds `value`; `default` if null or unmatched."""
    return first_match(
        ((value < bound, label) for label, bound in upper_bounds.items()), default
    )


def translate(
    column: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up a column's values in a small static mapping."""
    return first_match(
        ((column == key, value) for key, value in mapping.items()), default
    )


def direction(
    change: Column, rising: str, falling: str, unchanged: str = "stable"
) -> Column:
    """Return the label for the sign of `change`, or null if it is null."""
    return first_match(
        [(change > 0, rising), (change < 0, falling), (change == 0, unchanged)]
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, in order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )

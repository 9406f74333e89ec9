"""Helpers for parsing JSON strings that may be malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object.

    Spark stops parsing after the first value. Wrapping the text in an outer object forces a full
    parse: trailing content either invalidates the outer object or appears as a second value.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}'))
    parsed = F.from_json(
        wrapped, "values array<string>, closed boolean", _STRICT_JSON_OPTIONS
    )
    is_single_value = parsed["closed"] & (F.size(parsed["values"]) == 1)
    return text.rlike(r"^\s*\{") & is_single_value.eqNullSafe(True)


def extract_json_field(text: Column, field_name: str) -> Column:
    """Extract a top-level JSON field, decoding strings and returning other values as compact JSON.

    Returns null if the field is missing or null, or if the text is not a well-formed object.
    """
    return F.when(is_json_object(text), F.get_json_object(text, f"$['{field_name}']"))

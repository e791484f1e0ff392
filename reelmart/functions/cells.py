"""Parse the raw string fields of a dump: missing values, numbers and lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers found in the dumps, after trimming.
MISSING_TOKEN = "\\N"
NULL_TOKENS = (MISSING_TOKEN, "NULL")
MISSING_SPELLINGS = ("", *NULL_TOKENS)
_MISSING_SQL = ", ".join(f"r'{marker}'" for marker in MISSING_SPELLINGS)

# Spark's casts also accept tabs, "NaN", "7d" and hexadecimal, so validate the format first.
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# from_json coerces numbers and objects to strings and ignores trailing text, so validate first.
_SPACE = r"[ \t\r\n]*+"
_ELEMENT = (
    r'(?:null|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")' + _SPACE
)
_STRING_ARRAY = (
    rf"\A{_SPACE}\[{_SPACE}(?:{_ELEMENT}(?:,{_SPACE}{_ELEMENT})*+)?\]{_SPACE}\z"
)


def cell(name: str) -> Column:
    """Trim a string column and convert null markers to null."""
    return F.expr(
        f"CASE WHEN trim(`{name}`) NOT IN ({_MISSING_SQL}) THEN trim(`{name}`) END"
    )


def to_integer(name: str) -> Column:
    """Parse a column as a 32-bit integer (optional sign and ASCII digits), or null if invalid."""
    return F.expr(
        f"CASE WHEN `{name}` RLIKE r'{_INTEGER}' THEN try_cast(`{name}` AS int) END"
    )


def to_decimal(name: str) -> Column:
    """Parse a column as a finite double (optional point and exponent), or null if invalid."""
    cast_expr = f"try_cast(`{name}` AS double)"
    is_valid = f"`{name}` RLIKE r'{_DECIMAL}' AND abs({cast_expr}) < double('inf')"
    return F.expr(f"CASE WHEN {is_valid} THEN {cast_expr} END")


def distinct_items(items: Column | str) -> Column:
    """Trim array elements, drop null markers and deduplicate, preserving first-seen order."""
    trimmed = F.transform(items, lambda item: F.trim(item))
    return F.array_except(trimmed, F.expr(f"array({_MISSING_SQL})"))


def list_items(text: Column | str) -> Column:
    """Split a comma-separated string into distinct items. Returns null for null input."""
    return distinct_items(F.split(text, ","))


def json_strings(name: str) -> Column:
    """Parse a JSON array of strings and nulls. Returns null for any other input."""
    text = F.col(name)
    return F.when(text.rlike(_STRING_ARRAY), F.from_json(text, "array<string>"))


def leak_problem(name: str) -> Column:
    """Flag cleaned text as "null" if null or "token" if it contains `MISSING_TOKEN`, else null."""
    text = F.col(name)
    return F.when(text.isNull(), "null").when(text.contains(MISSING_TOKEN), "token")

"""Safe parsing of feed strings: invalid values become null instead of failing the job.

Each function takes the name of a string column. Spark's built-in casts are too permissive for the feeds
('NaN', '1d', a bare year), so values are validated against the accepted formats first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Nearly all numbers match the first pattern, which needs no range checks.
SIMPLE_NUMBER_PATTERN = r"^-?[0-9]{1,9}(?:\.[0-9]{1,20})?\z"
NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DATE_OR_TIMESTAMP_PATTERN = (
    r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})? *\z"
)


def _parse_number(column: str, fast_path_sql: str, fallback_sql: str) -> Column:
    return F.expr(
        f"CASE WHEN `{column}` RLIKE r'{SIMPLE_NUMBER_PATTERN}' THEN {fast_path_sql} "
        f"WHEN `{column}` RLIKE r'{NUMBER_PATTERN}' THEN {fallback_sql} END"
    )


def _safe_decimal_sql(column: str, decimal_type: str) -> str:
    """Settle extreme exponents by magnitude, as exact arithmetic on '1e-999999999' takes minutes."""
    magnitude = f"abs(try_cast(`{column}` AS DOUBLE))"
    return f"CASE WHEN {magnitude} < 1e-3 THEN 0 WHEN {magnitude} <= 1e10 THEN try_cast(`{column}` AS {decimal_type}) END"


def to_money(column: str) -> Column:
    """Parse as ``decimal(12,2)``, rounding half away from zero."""
    return _parse_number(
        column,
        f"try_cast(`{column}` AS DECIMAL(12,2))",
        _safe_decimal_sql(column, "DECIMAL(12,2)"),
    )


def to_int(column: str) -> Column:
    """Parse as ``int``, truncating any fractional part, so '40.0' becomes 40."""
    return _parse_number(
        column,
        f"try_cast(substring_index(`{column}`, '.', 1) AS INT)",
        f"try_cast({_safe_decimal_sql(column, 'DECIMAL(38,28)')} DIV 1 AS INT)",
    )


def to_double(column: str) -> Column:
    """Parse as ``double``, returning null for non-finite values."""
    value = f"try_cast(`{column}` AS DOUBLE)"
    return _parse_number(
        column, value, f"IF(abs({value}) < double('Infinity'), {value}, NULL)"
    )


def to_instant(column: str) -> Column:
    """Parse as a UTC ``timestamp`` regardless of the session time zone. Date-only values become midnight."""
    text = f"`{column}`"
    # Fast path: nearly all values are full timestamps. Check the separators and let the cast validate the rest.
    has_separators = f"substr({text}, 5, 1) = '-' AND substr({text}, 14, 1) = ':' AND substr({text}, 17, 1) = ':'"
    has_boundary_digits = (
        f"{text} >= '1' AND contains('0123456789', substr({text}, 19))"
    )
    is_full_timestamp = (
        f"octet_length({text}) = 19 AND {has_separators} AND {has_boundary_digits}"
    )
    normalized = f"""CASE WHEN {is_full_timestamp} THEN {text}
        WHEN {text} RLIKE r'{DATE_OR_TIMESTAMP_PATTERN}' THEN rpad(trim({text}), 19, ' 00:00:00') END"""
    # Parsing a time zone suffix on every value is slow, so skip it when the session is already in UTC.
    utc_text = f"IF(current_timezone() IN ('UTC', 'Etc/UTC'), {normalized}, concat({normalized}, 'Z'))"
    return F.expr(f"try_cast({utc_text} AS TIMESTAMP)")

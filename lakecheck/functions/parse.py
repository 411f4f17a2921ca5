"""Column expressions that turn landed text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.  Parsing never raises: a value
that does not follow the rule becomes NULL, whatever the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakecheck.functions.text import as_column

# Text accepted as a strict calendar date: four-digit year, two-digit month and
# day, joined by '-', with nothing around it.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Text accepted as an integer, ignoring outer white space: optional sign, digits.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

# Text accepted as money, ignoring outer white space: optional sign, digits and
# an optional decimal point with at most two decimals.  Casts ignore the same white space.
MONEY_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]{0,2})?\s*$"

MONEY_TYPE = "decimal(18,2)"


def strict_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; anything else is NULL.

    The text is not trimmed, so a padded date is NULL, and so are dates without
    leading zeros, other layouts and impossible days such as 2025-02-30.
    """
    c = as_column(col)
    return F.when(c.rlike(STRICT_DATE_PATTERN), c.try_cast("date"))


def lenient_date(col: Column | str) -> Column:
    """Cast text to a date without a pattern; accepts forms like ``2020-1-5``."""
    return as_column(col).try_cast("date")


def parse_int(col: Column | str) -> Column:
    """Text to int: optional sign and digits within int range, else NULL."""
    c = as_column(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_money(col: Column | str) -> Column:
    """Text to ``decimal(18,2)`` under the money rule, else NULL.

    '$12.00', '1,200.00' and 'N/A' are NULL; '12' becomes 12.00.
    """
    c = as_column(col)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(MONEY_TYPE))


def cast_numeric(col: Column | str, data_type: str) -> Column:
    """Cast text to a numeric Spark type, NULL when it does not convert."""
    return as_column(col).try_cast(data_type)


def cast_money(col: Column | str) -> Column:
    """Cast a number or aggregate to two decimal places (``decimal(18,2)``)."""
    return as_column(col).cast(MONEY_TYPE)


def flag_to_boolean(col: Column | str, true_value: str = "Y") -> Column:
    """True exactly when the text equals ``true_value``; NULL and anything else is false."""
    return as_column(col).eqNullSafe(F.lit(true_value))


def parse_as(col: Column | str, data_type: str) -> Column:
    """Parse landed text into ``data_type`` with the strict rules above.

    Text types pass through unchanged; dates, integers and ``decimal(p,s)``
    follow :func:`strict_date`, :func:`parse_int` and the money rule.
    """
    t = data_type.strip().lower().replace(" ", "")
    c = as_column(col)
    if t in ("string", "varchar", "text") or t.startswith("varchar(") or t.startswith("char("):
        return c
    if t == "date":
        return strict_date(c)
    if t in ("int", "integer"):
        return parse_int(c)
    if t in ("bigint", "long"):
        return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))
    if t.startswith("decimal"):
        return F.when(c.rlike(MONEY_PATTERN), c.try_cast(t))
    if t == "boolean":
        return flag_to_boolean(c)
    return c.try_cast(t)

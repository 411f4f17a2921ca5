"""Column expressions: trimming, strict parsing and money arithmetic."""

from lakecheck.functions.money import average_amount, safe_ratio, total_amount
from lakecheck.functions.parse import (
    MONEY_TYPE,
    cast_money,
    cast_numeric,
    flag_to_boolean,
    lenient_date,
    parse_as,
    parse_int,
    parse_money,
    strict_date,
)
from lakecheck.functions.text import as_column, is_blank, normalize_name, trim_spaces, trim_strings

__all__ = [
    "MONEY_TYPE",
    "as_column",
    "average_amount",
    "cast_money",
    "cast_numeric",
    "flag_to_boolean",
    "is_blank",
    "lenient_date",
    "normalize_name",
    "parse_as",
    "parse_int",
    "parse_money",
    "safe_ratio",
    "strict_date",
    "total_amount",
    "trim_spaces",
    "trim_strings",
]

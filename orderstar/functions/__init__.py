"""Column-level functions: number and date parsing, currency conversion, key splitting."""

from orderstar.functions.dates import calendar_parts, parse_iso_date, weekday_parts
from orderstar.functions.numbers import is_number_text, number_core, parse_decimal, parse_whole, to_usd
from orderstar.functions.text import blank_to_null, brand_of, split_key

__all__ = [
    "blank_to_null",
    "brand_of",
    "calendar_parts",
    "is_number_text",
    "number_core",
    "parse_decimal",
    "parse_iso_date",
    "parse_whole",
    "split_key",
    "to_usd",
    "weekday_parts",
]

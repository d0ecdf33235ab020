"""Column expressions for cleaning raw export text.

Every function here maps Columns to a Column built from Spark's built-in functions, so it
runs inside whole-stage code generation; none needs a Python UDF.
"""

from shopstar.functions.calendar import calendar_columns, hour_bucket, hour_key, parse_wall_clock
from shopstar.functions.measures import total_with_tax, unit_price
from shopstar.functions.numbers import as_long, parse_amount, parse_integer
from shopstar.functions.text import clean_text, split_descriptor, title_case

__all__ = [
    "as_long",
    "calendar_columns",
    "clean_text",
    "hour_bucket",
    "hour_key",
    "parse_amount",
    "parse_integer",
    "parse_wall_clock",
    "split_descriptor",
    "title_case",
    "total_with_tax",
    "unit_price",
]

"""Text tokenization and number formatting for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"

# A run of Unicode letters and digits; trailing symbols distinguish "c++" and "c#" from "c".
_WORD = r"[\p{L}\p{M}\p{N}]+[+#]*"


def words(text: Column | str) -> Column:
    """Return the distinct lowercase words of the full text, or an empty array for null."""
    return F.array_distinct(tokenize_words(text))


def tokenize_words(text: Column | str) -> Column:
    """Split the text into lowercase words, preserving order and duplicates."""
    lowercase_text = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercase_text, F.lit(_WORD), 0)


def format_count(count: Column) -> Column:
    """Format the count with commas as thousands separators."""
    return F.format_number(count, 0)


def format_span(first_year: Column, last_year: Column) -> Column:
    """Format a year range with an en dash, or return ``N/A`` if either year is null."""
    year_range = F.concat(
        first_year.cast("string"), F.lit(" – "), last_year.cast("string")
    )
    return F.coalesce(year_range, F.lit(NOT_AVAILABLE))

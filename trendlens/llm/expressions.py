"""Column expressions over whole texts, evaluated in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Very frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au dans de du en est et la le les par pas pour que qui sur un une
    al con del el las lo los no para por se su una y
    """.split())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Split the text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split the text on line feeds, keeping blank lines."""
    return F.split(text, "\n")


def has_word(text: Column) -> Column:
    """Return whether the text contains anything other than ASCII whitespace."""
    return text.rlike(WORD_PATTERN)


def indices(count: Column | int) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    count = F.lit(count)
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Apply the integer-valued ``func`` to each array element and sum the results."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + func(x))

"""Column expressions for a repository's owner, topics and language."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def owner_of(name: Column | str) -> Column:
    """Extract the owner from ``owner/repository``; return the whole name if it has no slash."""
    return F.substring_index(name, "/", 1)


def is_non_empty(column: str) -> Column:
    """Return a filter condition matching strings that are neither null nor empty."""
    return F.col(column) != ""


def first_non_empty(text: Column, fallback: Column | str) -> Column:
    """Return the text, or the fallback if the text is null or empty."""
    return F.coalesce(F.when(text != "", text), fallback)


def topic_set(topics: Column | str) -> Column:
    """Return the distinct non-null, non-empty topics sorted in byte order; never null."""
    non_empty_topics = F.filter(
        F.coalesce(topics, F.array()), lambda topic: topic != ""
    )
    return F.sort_array(F.array_distinct(non_empty_topics))


def has_topics(topics: Column | str) -> Column:
    """Return whether the array contains a non-null, non-empty topic; never null."""
    return F.coalesce(F.array_max(topics), F.lit("")) != ""

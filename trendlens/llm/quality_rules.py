"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.expressions import (
    STOP_WORDS,
    has_word,
    indices,
    let,
    split_lines,
    array_sum,
    text_or_empty,
    split_words,
)

# A word counts as repeated if it lies in a window of this many words that occurs twice or more.
REPEAT_WINDOW = 5

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*[-*•‣◦]\s"


class Rule(NamedTuple):
    """Bounds on a count, or on its ratio to the count named by ``per``. Bounds are inclusive."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    # A ratio says little about a short text, so it is not tested while ``per`` is below this.
    from_size: int = 1


# Rules that hold for prose in any language.
BASE_RULES = (
    Rule("too_few_words", "n_words", least=10),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.2),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols", "n_symbols", "word_chars", most=0.08, from_size=30),
    Rule("few_stop_words", "n_stop_words", "n_words", least=0.02, from_size=50),
    Rule("doubled_words", "n_doubled_words", "n_words", most=0.35, from_size=10),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.7, from_size=10),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9, from_size=5),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", most=0.3, from_size=5),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add a struct of the text's ``counts``, the names of its ``failed_rules``, and ``kept``.

    A null text has no words, like an empty one, and a text of any length is read whole. A value
    that ties with a bound passes. Rows are independent, so repeated rows and null ids stay as they
    are and no rows give no rows.
    Input columns named like the added ones are replaced, and all others are kept.
    """
    # A later filter is not pushed through a generator, so each text is counted only once.
    counts = F.explode(F.array(_compute_text_counts(text_or_empty(), stop_words)))
    names = [
        F.when(_violates_rule(rule, F.col("counts")), F.lit(rule.name))
        for rule in rules
    ]
    failed = F.array_compact(F.array(*names).cast("array<string>"))
    verdict = {"failed_rules": failed, "kept": F.size(failed) == 0}
    return docs.withColumn("counts", counts).withColumns(verdict)


def _violates_rule(rule: Rule, counts: Column) -> Column:
    value, is_tested = counts[rule.count], F.lit(True)
    if rule.per:
        value = F.try_divide(value, counts[rule.per])
        is_tested = counts[rule.per] >= rule.from_size
    # A missing bound compares as null, which fails nothing.
    return is_tested & ((value < F.lit(rule.least)) | (value > F.lit(rule.most)))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def is_stop_word(word: Column) -> Column:
        spellings = {
            style(stop) for stop in stop_words for style in (str, str.title, str.upper)
        }
        return word.isin(sorted(spellings))

    def is_cut_off(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_stop_words": F.size(F.filter(words, is_stop_word)),
            "n_repeat_words": _count_repeated_words(words),
            "n_doubled_words": F.size(
                F.filter(words, lambda own, at: own == F.get(words, at - 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, is_cut_off)),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    full_lines = F.filter(split_lines(text), has_word)
    return let(
        split_words(text),
        lambda words: let(full_lines, lambda lines: counted(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a repeated window. Only texts that have one pay for a sort."""

    def window(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))

    def count(windows: Column) -> Column:
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_differ, 0).otherwise(
            let(_repeated_window_starts(windows), _count_covered_words)
        )

    return let(F.transform(indices(F.size(words) - REPEAT_WINDOW + 1), window), count)


def _repeated_window_starts(windows: Column) -> Column:
    """The ascending positions of the windows that sort next to an equal one."""

    def with_twin(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)
            after = F.get(ordered, at + 1)
            return (entry["words"] == before["words"]) | (
                entry["words"] == after["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    placed = F.transform(
        windows, lambda own, at: F.struct(own.alias("words"), at.alias("start"))
    )
    return let(F.sort_array(placed), with_twin)


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words by which it reaches beyond the one before it."""

    def added(start: Column, at: Column) -> Column:
        return F.least(start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW))

    return array_sum(F.transform(starts, added))

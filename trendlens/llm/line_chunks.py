"""Passage deduplication using content-defined chunking over lines.

A rolling hash is computed over each text's line hashes, with a chunk boundary at each local
minimum (Bjørner, Blass and Gurevich, 2010). Boundaries depend on four neighbouring lines, not
on position, so a passage splits the same way in every text, into chunks of about three lines.
A passage of only a few lines may contain no such chunk, so the shortest spans of over 50 words that
start or end at each line are added too. These overlap, and cover any passage of that many words.
Only hashes are counted across the corpus; chunks with equal hashes are then compared byte for byte.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.corpus import wrap_with_unique_key
from trendlens.llm.expressions import WORD_PATTERN, has_word, indices, let, split_lines
from trendlens.operators.joins import join_lookup, make_salted_joiner
from trendlens.sources.scratch import materialize_as_table

# Shorter runs of adjacent chunks are too likely to repeat by chance.
MIN_CHUNK_BYTES = 40

# A line or run of lines above this word count is a passage, regardless of chunk boundaries.
LONG_LINE_WORDS = 50


def remove_repeated_chunks(
    docs: DataFrame,
    min_bytes: int = MIN_CHUNK_BYTES,
    long_line_words: int | None = LONG_LINE_WORDS,
    name: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add the removed 0-based line numbers as ``name``.

    The first occurrence, ordered by id and then line number, is kept, as is any occurrence that
    overlaps it. Duplicate passages of over ``long_line_words`` words are removed entirely. In
    shorter passages, lines that share a chunk with other text may remain.

    Adjacent duplicates are merged into a run, which is removed only if it has at least
    ``min_bytes`` and either two lines with words or one long line. An isolated short duplicate line
    is therefore kept. A few short lines first seen in a text cannot reach the threshold just by
    repeating within it. ``n_chars``, if present, is updated.

    Every row is returned, with empty text if all lines are removed. Null and empty texts are
    unchanged, and long texts are not truncated. Among duplicate rows, one keeps its text. Null ids
    sort last. Empty input gives empty output.
    An existing column with the output name is overwritten; all others are preserved.
    """
    records = wrap_with_unique_key(docs)
    candidates = materialize_as_table(
        _find_duplicate_candidates(records.select("key", "doc.text"), long_line_words)
    )

    def is_passage(content: Column) -> Column:
        has_enough_text = F.size(F.filter(split_lines(content), has_word)) > 1
        if long_line_words is not None:
            has_enough_text |= (
                F.regexp_count(content, F.lit(WORD_PATTERN)) > long_line_words
            )
        return (F.octet_length(content) >= min_bytes) & has_enough_text

    text = F.col("doc.text")
    removed = F.col("removed")
    duplicate_lines = F.when(
        F.isnotnull("runs"), _passage_line_numbers(text, F.col("runs"), is_passage)
    )
    annotated = join_lookup(
        records,
        _merge_duplicate_runs(_find_duplicate_chunks(candidates, min_bytes)),
        ["key"],
        "left",
    )
    annotated = annotated.withColumn("removed", F.coalesce(duplicate_lines, F.array()))

    deduped_text = F.when(F.size(removed) == 0, text).otherwise(
        _remove_lines(text, removed)
    )
    doc = F.col("doc").withField("text", F.col("rest")).withField(name, removed)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size(removed) == 0, F.col("doc.n_chars"))
        n_chars = n_chars.otherwise(
            F.length("rest").try_cast(docs.schema["n_chars"].dataType)
        )
        doc = doc.withField("n_chars", n_chars)
    return (
        annotated.withColumn("rest", deduped_text)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def split_into_chunks(
    text: Column,
    long_line_words: int | None = LONG_LINE_WORDS,
    content_fn: Callable[[Column], Column] = lambda content: content,
) -> Column:
    """Split text into chunks, each with its ``first`` line, number of ``lines`` and ``content``.

    Chunks that partition the text come first, then overlapping chunks of over ``long_line_words``
    words. ``content_fn`` is applied as each chunk is built, to avoid holding all content in memory.
    """

    def build_chunks(lines: Column) -> Column:
        def build_chunk(span: Column) -> Column:
            start = F.shiftright(span, 32).cast("int")
            n_lines = (span % 2**32).cast("int")
            content = content_fn(_chunk_content(lines, start, n_lines))
            return F.struct(
                start.alias("first"), n_lines.alias("lines"), content.alias("content")
            )

        def starts_to_spans(starts: Column) -> Column:
            def span_end(i: Column) -> Column:
                return F.coalesce(F.get(starts, i + 1), F.size(lines))

            return F.transform(
                starts, lambda start, i: _encode_span(start, span_end(i))
            )

        spans = let(let(_rolling_hashes(lines), _chunk_starts), starts_to_spans)
        if long_line_words is not None:
            spans = F.array_union(spans, _overlapping_spans(lines, long_line_words))
        return F.transform(spans, build_chunk)

    return let(split_lines(text), build_chunks)


def _encode_span(start: Column, end: Column) -> Column:
    """Pack a start line and line count into a long, as ``array_union`` on structs is quadratic."""
    return F.shiftleft(start.cast("long"), 32) + (end - start)


def _chunk_content(lines: Column, start: Column, n_lines: Column) -> Column:
    return F.concat_ws("\n", F.slice(lines, start + 1, n_lines))


def _overlapping_spans(lines: Column, n_words: int) -> Column:
    """Return the shortest spans of over ``n_words`` words starting or ending at each nonblank line.

    No such span covers blank lines between two long lines, so those two lines also form a span.
    """

    def build_spans(line_ids: Column) -> Column:
        def is_span_start(i: Column) -> Column:
            first, last = line_ids[i], line_ids[i + n_words]
            starts_line = ~F.get(line_ids, i - 1).eqNullSafe(first)
            ends_line = ~F.get(line_ids, i + (n_words + 1)).eqNullSafe(last)
            crosses_blank_lines = F.get(line_ids, i + 1).eqNullSafe(last) & (
                last > first + 1
            )
            return starts_line | ends_line | crosses_blank_lines

        starts = F.filter(indices(F.size(line_ids) - n_words), is_span_start)
        return F.transform(
            starts, lambda i: _encode_span(line_ids[i], line_ids[i + n_words] + 1)
        )

    def repeat_id_per_word(line: Column, line_id: Column) -> Column:
        return F.array_repeat(line_id, F.regexp_count(line, F.lit(WORD_PATTERN)))

    return let(F.flatten(F.transform(lines, repeat_id_per_word)), build_spans)


def _rolling_hashes(lines: Column) -> Column:
    """Compute a cyclic polynomial hash over each line and the line before it."""

    def combine_hashes(hashes: Column) -> Column:
        def hash_window(current: Column, i: Column) -> Column:
            previous = F.coalesce(F.get(hashes, i - 1), F.lit(0))
            rotated = F.shiftleft(previous, 1).bitwiseOR(
                F.shiftrightunsigned(previous, 63)
            )
            return current.bitwiseXOR(rotated)

        return F.transform(hashes, hash_window)

    return let(F.transform(lines, lambda line: F.xxhash64(line)), combine_hashes)


def _chunk_starts(rolling: Column) -> Column:
    """Return line 0 and each line after a strict local minimum, avoiding single-line chunks."""

    def is_chunk_start(i: Column) -> Column:
        follows_minimum = F.get(rolling, i - 1) < F.least(
            F.get(rolling, i - 2), rolling[i]
        )
        return (i == 0) | (i.between(2, F.size(rolling) - 2) & follows_minimum)

    return F.filter(indices(F.size(rolling)), is_chunk_start)


def _find_duplicate_candidates(
    texts: DataFrame, long_line_words: int | None
) -> DataFrame:
    """Find chunks with duplicate hashes, then fetch the content of only those chunks."""
    hashed_chunks = split_into_chunks(F.col("text"), long_line_words, F.xxhash64)
    index = materialize_as_table(
        texts.select("key", F.inline(hashed_chunks).alias("first", "lines", "hash"))
    )
    duplicate_hashes = (
        index.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidate_spans = (
        make_salted_joiner(index, ["hash"], "left_semi")(duplicate_hashes)
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "lines")).alias("chunks"))
    )
    # Use a generator so each text is split only once and its chunks are streamed row by row.
    all_lines = F.explode(F.array(split_lines(F.col("text")))).alias("all_lines")
    candidate_docs = join_lookup(texts, candidate_spans, ["key"]).select(
        "key", "chunks", all_lines
    )
    chunks = candidate_docs.select("key", "all_lines", F.inline("chunks"))
    content = _chunk_content(F.col("all_lines"), F.col("first"), F.col("lines"))
    return chunks.select("key", "first", "lines", content.alias("content"))


def _find_duplicate_chunks(candidates: DataFrame, min_bytes: int) -> DataFrame:
    """Return the candidates that exactly match an earlier chunk.

    ``echo`` flags a short duplicate in the same text as its first occurrence. Identical chunks are
    aggregated map-side, so no single task receives every copy of a frequent chunk.
    """
    # Identify chunks within a text by digest, so the content is shuffled only once.
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    first_occurrences = (
        candidates.groupBy("content")
        .agg(F.min(F.struct("key", "first")).alias("place"))
        .select("place.key", digest, F.col("place.first").alias("original"))
    )
    is_short = F.octet_length("content") < min_bytes
    return (
        candidates.select("key", "first", "lines", digest, is_short.alias("short"))
        .join(first_occurrences, ["key", "digest"], "left")
        .filter(
            F.isnull("original")
            | (F.col("first") >= F.col("original") + F.col("lines"))
        )
        .select(
            "key",
            "first",
            "lines",
            (F.col("short") & F.isnotnull("original")).alias("echo"),
        )
    )


def _merge_duplicate_runs(duplicates: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping duplicates into a sorted array of ``runs`` per key."""
    window = Window.partitionBy("key").orderBy("first", "lines")
    end = F.col("first") + F.col("lines")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    run = F.struct(
        F.min("first").alias("first"),
        (F.max(end) - F.min("first")).alias("lines"),
        F.bool_and("echo").alias("echo"),
    )
    return (
        duplicates.withColumn("after_gap", F.col("first") > prev_max_end)
        .withColumn("gaps", F.count_if("after_gap").over(window))
        .groupBy("key", "gaps")
        .agg(run.alias("run"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
    )


def _passage_line_numbers(
    text: Column, runs: Column, is_passage: Callable[[Column], Column]
) -> Column:
    """Return line numbers of runs that are passages, testing ``echo`` runs on distinct lines."""

    def filter_passages(lines: Column) -> Column:
        def should_remove(run: Column) -> Column:
            run_lines = F.slice(lines, run["first"] + 1, run["lines"])
            lines_to_check = F.when(run["echo"], F.array_distinct(run_lines)).otherwise(
                run_lines
            )
            return let(F.concat_ws("\n", lines_to_check), is_passage)

        return F.filter(runs, should_remove)

    def to_line_numbers(run: Column) -> Column:
        return F.sequence(run["first"], run["first"] + run["lines"] - 1)

    return F.flatten(
        F.transform(let(split_lines(text), filter_passages), to_line_numbers)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(indices(F.size(lines)), line_numbers)
        return F.concat_ws("\n", F.transform(remaining_indices, lambda i: lines[i]))

    return let(split_lines(text), join_remaining_lines)

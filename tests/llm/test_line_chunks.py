"""Tests for content-defined line chunking and chunk deduplication."""

from itertools import groupby

from pyspark.sql import functions as F

from corpus_pipeline import deduplicate_lines
from tests.comparing import bag, rows
from tests.llm.samples import (
    doc,
    documents,
    has_clashing_columns,
    make_documents,
    generate_text,
    words,
)
from trendlens.llm.corpus import read_documents
from trendlens.llm.line_chunks import split_into_chunks, remove_repeated_chunks
from trendlens.llm.queries import deduplicated_lines


def clean_texts(spark, texts, **kwargs):
    result = remove_repeated_chunks(documents(spark, make_documents(texts)), **kwargs)
    return [text for _, text in bag(result, "doc_id", "text")]


def test_chunks_cover_text_and_are_shift_resistant(spark):
    text = generate_text("text", 3600)
    docs = documents(spark, make_documents([text, f"A new first line.\n{text}"]))
    (_, chunks), (_, shifted) = bag(
        docs, "doc_id", split_into_chunks(F.col("text"), None)
    )
    assert "\n".join(content for _, _, content in chunks) == text
    assert min(n_lines for _, n_lines, _ in chunks) == 2 and 80 < len(chunks) < 120
    assert [(start + 1, *rest) for start, *rest in chunks[2:]] == shifted[
        2 - len(chunks) :
    ]


def test_deduplication_matches_reference_implementation(spark, sample_dir):
    seen, expected = {}, []
    docs = read_documents(spark, sample_dir)
    for doc_id, text, chunks in bag(
        docs, "doc_id", "text", split_into_chunks(F.col("text"))
    ):
        duplicates, removed = set(), set()
        for start, n_lines, content in sorted(chunks):
            if seen.setdefault(content, (doc_id, start + n_lines)) <= (doc_id, start):
                duplicates.update(range(start, start + n_lines))
        for is_dup, run in groupby(
            enumerate(text.split("\n")), lambda line: line[0] in duplicates
        ):
            line_numbers, run_lines = zip(*run)
            content = "\n".join(run_lines)
            is_passage = len(run_lines) > 1 or len(words(content)) > 50
            if is_dup and is_passage and len(content.encode()) >= 40:
                removed.update(line_numbers)
        cleaned = "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed
        )
        expected.append((doc_id, cleaned, len(cleaned), sorted(removed)))
    result = deduplicated_lines(spark, sample_dir)
    assert bag(result, "doc_id", "text", "n_chars", "removed_lines") == expected
    assert 50 < sum(bool(row[3]) for row in expected) < 400


def test_keeps_only_first_occurrence_of_shared_passage(spark, at_either_size):
    passage = generate_text("licence", 360)
    texts = [
        f"{generate_text(n, 12 * n + 12)}\n{passage}\n{generate_text(-n - 1)}"
        for n in range(12)
    ]
    first, *rest = clean_texts(spark, texts)
    assert first == texts[0]
    for i, text in enumerate(rest, 1):
        assert text.startswith(generate_text(i, 12 * i + 12))
        assert text.endswith(generate_text(-i - 1))
        assert len(set(text.split("\n")) & set(passage.split("\n"))) < 10


def test_removes_duplicate_passage_over_fifty_words_regardless_of_wrapping(
    spark, at_either_size
):
    def make_wrapped_passage(n_words, n_lines):
        tokens = words(generate_text(f"{n_words} in {n_lines}", n_words))
        bounds = [n_words * i // n_lines for i in range(n_lines + 1)]
        return "\n".join(
            " ".join(tokens[start:end]) for start, end in zip(bounds, bounds[1:])
        )

    passages = [
        make_wrapped_passage(n_words, n_lines)
        for n_words in (51, 52, 77, 120)
        for n_lines in range(2, 11)
    ]
    for sizes in [(1, 50), (50, 1), (2, 60, 3), (30, 0, 0, 30), (55, 0, 55), (1,) * 51]:
        lines = [
            generate_text(f"{sizes} {i}", size, per_line=60)
            for i, size in enumerate(sizes)
        ]
        passages.append("\n".join(lines))
    texts = [f"Top {n}\n{passage}\nEnd {n}" for n, passage in enumerate(passages * 2)]
    deduplicated = [f"Top {n}\nEnd {n}" for n in range(len(passages), len(texts))]
    assert clean_texts(spark, texts) == texts[: len(passages)] + deduplicated


def test_deduplicates_consecutive_passages_within_document(spark):
    passage = generate_text("refrain", 60, per_line=30)
    assert clean_texts(spark, [f"Top\n{passage}\n{passage}\nEnd"]) == [
        f"Top\n{passage}\nEnd"
    ]


def test_removes_single_duplicate_line_only_above_word_threshold(spark):
    short = generate_text("short", 50, per_line=50)
    long = generate_text("long", 51, per_line=51)
    texts = [f"Top {n}\n{short}\nMiddle {n}\n{long}\nEnd {n}" for n in range(2)] + [
        long,
        short,
    ]
    assert clean_texts(spark, texts) == [
        texts[0],
        f"Top 1\n{short}\nMiddle 1\nEnd 1",
        "",
        short,
    ]
    assert clean_texts(spark, texts, long_line_words=None) == texts


def test_empties_exact_duplicates_with_short_or_blank_lines(spark, at_either_size):
    texts = [f"{generate_text(n, 36)}\nNo {n}\nOk {n}" for n in range(12)]
    texts += [generate_text(n, 48).replace("\n", "\n\n") + "\n" for n in range(12, 18)]
    texts += [generate_text("list", 20, per_line=1), "a\nb\n" * 20]
    assert clean_texts(spark, texts * 2) == texts + [""] * len(texts)
    deduplicated_df = deduplicate_lines(
        spark, documents(spark, make_documents(texts * 2)), ""
    )
    assert bag(deduplicated_df, "doc_id", "text") == list(enumerate(texts))


def test_removes_duplicate_run_only_if_at_least_forty_bytes(spark):
    below_min = "\n".join("abcdefghijklmnopqrst")
    at_min = "\n".join("ABCDEFGHIJKLMNOPQRSÜ")
    assert clean_texts(spark, [below_min, at_min] * 2) == [
        below_min,
        at_min,
        below_min,
        "",
    ]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: F.lit(0).cast("long"))
    texts = [
        generate_text(1),
        generate_text(2),
        generate_text(2),
        generate_text(1).upper(),
    ]
    assert clean_texts(spark, texts) == [
        generate_text(1),
        generate_text(2),
        "",
        generate_text(1).upper(),
    ]


def test_edge_case_rows(odd_docs, odd_rows):
    result = remove_repeated_chunks(
        odd_docs.withColumn("removed_lines", F.lit("stale"))
    )
    same_text_row = doc(10, generate_text("twin"), source="books")
    duplicate_row = doc(11, generate_text("repeated row"))
    expected = [*odd_rows, doc(10, "", source="books"), doc(11, ""), doc(11, "")]
    for row in (same_text_row, duplicate_row, duplicate_row):
        expected.remove(row)
    actual = rows(result, *same_text_row)
    assert sorted(map(repr, actual)) == sorted(
        repr(tuple(row.values())) for row in expected
    )
    assert has_clashing_columns(result)


def test_empty_input(no_docs):
    assert rows(remove_repeated_chunks(no_docs)) == []

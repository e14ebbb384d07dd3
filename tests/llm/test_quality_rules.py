"""Tests for threshold-based quality rules and the counts they evaluate."""

import random

import duckdb
from pyspark.sql import functions as F

from tests.comparing import bag, rows
from tests.llm.samples import (
    write_data_folder,
    documents,
    has_clashing_columns,
    make_documents,
    generate_text,
)
from trendlens.llm.corpus import read_labels
from trendlens.llm.quality_rules import Rule, apply_rules
from trendlens.llm.queries import rule_verdicts
from trendlens.llm.sql import RULE_COUNTS


def query_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).fetchall()


def failed(spark, texts, **kwargs):
    result = apply_rules(documents(spark, make_documents(texts)), **kwargs)
    return [rule_names for _, rule_names in bag(result, "doc_id", "failed_rules")]


def test_counts_match_reference_sql(spark, sample_dir, odd_rows, tmp_path):
    rng = random.Random(1)
    # Generate texts from a tiny vocabulary to cover every way repeated n-grams can overlap.
    texts = [
        "".join(rng.choices(["a ", "b\n", "A\t"], [9, 3, 1], k=n % 40))
        for n in range(200)
    ]
    synthetic_dir = write_data_folder(
        tmp_path, make_documents([row["text"] for row in odd_rows] + texts)
    )
    for data_dir in (sample_dir, synthetic_dir):
        result = rule_verdicts(spark, data_dir).drop("kept", "failed_rules")
        assert bag(result) == sorted(query_duckdb(data_dir, RULE_COUNTS))


def test_counts_match_known_values(spark):
    text = "a b c d e f\n#1 of é$\n\na b c d e f\n \n- the end..."
    (counts,) = (
        apply_rules(documents(spark, make_documents([text])))
        .select("counts.*")
        .collect()
    )
    assert counts.asDict() == {
        "n_words": 18,
        "word_chars": 28,
        "n_symbols": 2,
        "n_stop_words": 4,
        "n_repeat_words": 12,
        "n_doubled_words": 0,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_bullet_lines": 1,
        "n_ellipsis_lines": 1,
    }


def test_each_rule_flags_only_its_violation(spark):
    # Each failing text is synthetic and violates exactly one rule.
    clean = generate_text("clean", 120)
    failing = {
        "too_few_words": "Just the three",
        "repeated_words": f"{clean} {clean}",
        "word_length": " ".join(letter * 30 for letter in "abcdefghijkl"),
        "symbols": clean.replace(" ", " ## "),
        "few_stop_words": " ".join(f"word{i}" for i in range(60)),
        "doubled_words": " ".join(f"{word} {word}" for word in clean.split()),
        "repeated_lines": generate_text("wide", 300, per_line=300) + "\nMore" * 12,
        "bullet_lines": "- " + clean.replace("\n", "\n- "),
        "cut_off_lines": clean.replace(".", "… "),
    }
    assert failed(spark, [clean, *failing.values()]) == [
        [],
        *[[name] for name in failing],
    ]


def test_rule_bounds_are_inclusive(spark):
    size_rule = Rule("size", "n_words", least=2, most=3)
    rules = [size_rule, Rule("mean", "word_chars", "n_words", most=1)]
    texts = [None, "a", "a b", "a b c", "a b c d", "a bc"]
    assert failed(spark, texts, rules=rules) == [
        ["size"],
        ["size"],
        [],
        [],
        ["size"],
        ["mean"],
    ]
    assert failed(spark, ["a"], rules=[]) == [[]]


def test_preserves_columns_of_edge_case_rows(odd_docs, odd_rows, no_docs):
    result = apply_rules(
        odd_docs.withColumns({"kept": F.lit("stale"), "counts": F.lit(0)})
    )
    verdicts = bag(result, "doc_id", "kept")
    assert len(verdicts) == len(odd_rows)
    assert {doc_id for doc_id, passed in verdicts if passed} == {
        None,
        -9,
        8,
        10,
        11,
        12,
    }
    assert has_clashing_columns(result)
    assert rows(apply_rules(no_docs)) == []


def test_verdicts_match_quality_labels(spark, sample_dir):
    labeled_df = rule_verdicts(spark, sample_dir).join(
        read_labels(spark, sample_dir), "doc_id"
    )
    pass_rate = F.avg(F.col("kept").cast("int"))
    pass_rates_df = (
        labeled_df.filter("NOT base_failed").groupBy("quality").agg(pass_rate)
    )
    (_, low_quality_pass_rate), (_, high_quality_pass_rate) = bag(pass_rates_df)
    assert low_quality_pass_rate < 0.1 and high_quality_pass_rate > 0.99
    assert labeled_df.filter("base_failed AND kept").isEmpty()

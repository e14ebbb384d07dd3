"""Integration tests for the queries and the pipeline from raw documents to packed sequences."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import rows
from tests.llm.samples import (
    SYLLABLES,
    write_data_folder,
    doc,
    has_clashing_columns,
    generate_text,
)
from trendlens.catalog import queries_of
from trendlens.llm import cli, queries
from trendlens.llm.corpus import read_documents
from trendlens.llm.fingerprints import with_fingerprints

STAGES = dict(corpus_pipeline.STAGES)
QUERIES = queries_of(queries)


def test_pipeline_filters_deduplicates_and_mixes_documents(spark, tmp_path):
    sources = ["large"] * 90 + ["small"] * 30
    langs = list(SYLLABLES) * 40
    docs = [
        doc(n, generate_text(n, 60, langs[n]), langs[n], src)
        for n, src in enumerate(sources)
    ]
    # Use a single line so that texts differing by one word share no chunks.
    single_line = generate_text("essay", 4000, per_line=4000)
    docs += [
        doc(200, "123 456 !!!", source="small"),
        doc(201, docs[100]["text"], langs[100], "small"),
        doc(202, single_line, source="small"),
        doc(203, f"{single_line} Thanks.", source="small"),
        doc(204, generate_text("filler", 9000), source="large"),
    ]
    sequences = corpus_pipeline.run(spark, write_data_folder(tmp_path, docs))
    pieces = sequences.select(F.inline("pieces")).where("start = 0")
    doc_counts = Counter(doc_id for (doc_id,) in rows(pieces, "doc_id"))
    assert (
        doc_counts[200] == doc_counts[201] == doc_counts[203] == 0
        and doc_counts[202] > 0
    )
    assert {doc_counts[doc_id] for doc_id in range(90)} == {0, 1}
    assert {doc_counts[doc_id] for doc_id in range(90, 120)} == {1, 2}


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_preserve_input_columns(spark, odd_docs, odd_dir, name):
    extra_columns = ["lang_pred", "removed_lines", "epoch", "Progress"]
    docs = odd_docs.withColumns({column: F.lit(column) for column in extra_columns})
    result = STAGES[name](spark, docs, odd_dir)
    assert result.dtypes == docs.dtypes and has_clashing_columns(result)
    assert set(rows(result, *extra_columns)) == {tuple(extra_columns)}


def test_pipeline_packs_edge_case_rows(spark, odd_dir):
    sequence_lengths = rows(
        corpus_pipeline.run(spark, odd_dir), F.octet_length("ids") / 4
    )
    assert set(sequence_lengths) == {(2048,)}


@pytest.mark.parametrize("query", [corpus_pipeline.run, *QUERIES.values()])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert rows(query(spark, write_data_folder(tmp_path))) == []


def test_fingerprints_rules_and_line_chunks_use_no_python_udfs(
    spark, sample_dir, capsys
):
    with_fingerprints(read_documents(spark, sample_dir)).explain()
    queries.rule_verdicts(spark, sample_dir).explain()
    queries.deduplicated_lines(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans and not any(
        word in plans for word in ("Python", "Arrow", "Pandas")
    )


def test_cli_writes_query_result(spark, odd_dir, odd_rows, tmp_path):
    cli.main(["rule_verdicts", odd_dir, str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(odd_rows)

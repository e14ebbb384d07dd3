"""Tests for reading source tables."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import bag
from trendlens.sources import tables


@pytest.mark.parametrize(("row_groups", "is_shuffled"), [(1, True), (100, False)])
def test_read_table_repartitions_only_files_with_few_row_groups(
    spark, tmp_path, monkeypatch, capsys, row_groups, is_shuffled
):
    monkeypatch.setattr(tables, "MIN_SHARE_BYTES", 1000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    lines = {id: hashlib.sha256(bytes(id)).hexdigest() for id in range(1000)}
    arrow_table = pa.table({"line_id": list(lines), "line": list(lines.values())})
    pq.write_table(
        arrow_table, tmp_path / "repo_lines.parquet", row_group_size=1000 // row_groups
    )

    result_df = tables.read_table(spark, tmp_path, "repo_lines", spread=True)
    result_df.explain()
    assert ("Exchange" in capsys.readouterr().out) == is_shuffled
    assert dict(bag(result_df)) == lines

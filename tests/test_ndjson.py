"""Tests for reading, writing and safely overwriting NDJSON result folders."""

import json
import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.building import at, create_df
from tests.comparing import bag, rows
from trendlens.schemas import LONG, make_schema
from trendlens.sources import files, ndjson

ID_SCHEMA = make_schema(id=LONG)


def written(folder):
    part_files = sorted(folder.glob("part-*.json"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def test_nulls_are_explicit_and_non_finite_numbers_become_null(spark, tmp_path):
    values = [math.nan, math.inf, -math.inf, None, 0.1]
    ndjson.write_result(
        create_df(spark, "x DOUBLE", [(value,) for value in values]), tmp_path
    )
    assert written(tmp_path) == [{"x": None}] * 4 + [{"x": 0.1}]


def test_round_trip_preserves_strings_arrays_and_timestamps(spark, tmp_path):
    input_df = create_df(
        spark,
        "text STRING, topics ARRAY<STRING>, seen TIMESTAMP, id BIGINT",
        [
            ('\n\r"\\\0  🚀 ', [None, "", "b", "b"], at(microseconds=7), -(2**63)),
            ("", [], None, 2**63 - 1),
            (None, None, None, None),
        ],
    )
    ndjson.write_result(input_df, tmp_path)
    assert bag(ndjson.read_result(spark, tmp_path, input_df.schema)) == bag(input_df)


def test_write_overwrites_previous_result_even_with_empty_input(spark, tmp_path):
    ndjson.write_result(spark.range(9, numPartitions=3), tmp_path)
    ndjson.write_result(spark.range(2, numPartitions=2), tmp_path, single_file=True)
    assert written(tmp_path) == [{"id": 0}, {"id": 1}]
    assert len(list(tmp_path.glob("part-*"))) == 1
    ndjson.write_result(spark.range(0), tmp_path)
    assert rows(ndjson.read_result(spark, tmp_path, ID_SCHEMA)) == []


def test_previous_result_is_preserved_on_failure_and_archived_on_success(
    spark, tmp_path
):
    folder = tmp_path / "ids"
    ndjson.write_result(spark.range(1), folder)
    with pytest.raises(SparkRuntimeException):
        ndjson.write_result(
            spark.range(9).filter(F.assert_true(F.col("id") < 5).isNull()), folder
        )
    assert written(folder) == [{"id": 0}]
    ndjson.write_result(
        ndjson.read_result(spark, folder, ID_SCHEMA).selectExpr("id + 1 AS id"), folder
    )
    assert written(folder) == [{"id": 1}]
    assert list(map(written, (tmp_path / ndjson.REPLACED).iterdir())) == [[{"id": 0}]]


def test_read_falls_back_to_previous_result_after_crash_between_renames(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "ids [1]"
    original_move = files.move
    for row_count in (1, 2):
        ndjson.write_result(spark.range(row_count), folder)

    def fail_on_final_move(spark, source, target):
        if target == folder:
            raise OSError("stopped")
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", fail_on_final_move)
        ndjson.write_result(spark.range(3), folder)
    assert not folder.exists() and bag(
        ndjson.read_result(spark, folder, ID_SCHEMA)
    ) == [(0,), (1,)]
    assert len(ndjson.list_replaced_results(spark, tmp_path)) == 1
    ndjson.write_result(spark.range(4), folder)
    assert ndjson.read_result(spark, folder, ID_SCHEMA).count() == 4
    assert len(ndjson.list_replaced_results(spark, tmp_path)) == 3
    folder.rename(tmp_path / "retired")
    assert rows(ndjson.read_result(spark, folder, ID_SCHEMA)) == []


@pytest.mark.parametrize(
    "other", ["notes.txt", ".hidden", "nested/part-0.json", "part-0.json/x"]
)
def test_write_rejects_folder_with_unrelated_files(spark, tmp_path, other):
    (tmp_path / other).parent.mkdir(exist_ok=True)
    (tmp_path / other).write_text("keep me")
    with pytest.raises(FileExistsError):
        ndjson.write_result(spark.range(1), tmp_path)
    assert (tmp_path / other).read_text() == "keep me"


def test_write_rejects_existing_file_as_output_path(spark, tmp_path):
    (tmp_path / "repos.json").write_text("keep me")
    with pytest.raises(FileExistsError):
        ndjson.write_result(spark.range(1), tmp_path / "repos.json")
    assert (tmp_path / "repos.json").read_text() == "keep me"


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        # The truncated line is synthetic test data.
        (
            {
                "part-0.json": '{"id":1}\n\n{"id"',
                "part-1.json": '{"id":1}',
                "x.json": "{}",
            },
            [1, 1],
        ),
        ({"x.json": '{"id":2}\r\n{"id":3.0}\r\n', "y.txt": '{"id":4}'}, [2, 3]),
        ({"part-0.json": "", "x.json": '{"id":2}'}, []),
        ({}, []),
    ],
    ids=["parts", "no parts", "empty part", "missing"],
)
def test_read_prefers_part_files_and_falls_back_to_any_json_file(
    spark, tmp_path, content, expected
):
    folder = tmp_path / "odd [name] {1}"
    for filename, lines in content.items():
        folder.mkdir(exist_ok=True)
        (folder / filename).write_bytes(lines.encode())
    assert [
        id for (id,) in bag(ndjson.read_result(spark, folder, ID_SCHEMA))
    ] == expected


def test_read_head_preserves_row_order_across_part_files(spark, tmp_path):
    ndjson.write_result(
        spark.range(40, numPartitions=12).select(-F.col("id")).toDF("id"), tmp_path
    )
    assert rows(ndjson.read_head(spark, tmp_path, ID_SCHEMA, 15)) == [
        (-id,) for id in range(15)
    ]

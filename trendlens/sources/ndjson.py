"""Read and write newline-delimited JSON folders for store exports and named results."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from trendlens.functions.numbers import finite_or_null
from trendlens.operators.joins import join_lookup
from trendlens.operators.parsing import parse_records
from trendlens.operators.sequences import prepare_sequences
from trendlens.schemas import STRING, make_schema
from trendlens.sources import files
from trendlens.sources.scratch import materialize
from trendlens.sources.tables import empty_table

PART_FILE_GLOB = "part-*.json"
JSON_FILE_GLOB = "*.json"

# Siblings of a result folder, used to stage the new result and to archive the previous one.
INCOMING, REPLACED = "_incoming", "_replaced"

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_lines(spark: SparkSession, location: str, file_glob: str = "*") -> DataFrame:
    """Read UTF-8 lines from a file, or a folder's matching files, into a ``line`` column."""
    text_df = spark.read.text(str(location), lineSep="\n", pathGlobFilter=file_glob)
    return text_df.select(F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read each ``line`` with a 1-based ``line_id``, numbered across files in name order.

    A first pass counts the lines in each file split, which avoids shuffling the lines.
    """
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    file_split = F.struct(path.alias("file"), "_metadata.file_block_start").alias(
        "piece"
    )
    lines = spark.read.text(str(location), lineSep="\n").select(
        file_split,
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    split_stats = lines.groupBy("piece").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    split_ends = prepare_sequences(
        materialize(split_stats), [], ["piece"]
    ).with_running_total("end", F.col("size"))
    offsets = split_ends.result().select(
        "piece", (F.col("end") - F.col("last")).alias("shift")
    )
    line_id = (F.col("serial") + F.col("shift")).alias("line_id")
    return join_lookup(lines, offsets, ["piece"]).select(line_id, "line")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column to a new folder of text files."""
    lines.select("line").write.text(folder, lineSep="\n")


def read_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from all part files, or from all JSON files if there are no part files.

    Falls back to the previous result if an overwrite is in progress or was interrupted. Otherwise,
    a missing folder returns an empty DataFrame.
    """
    for pattern in (PART_FILE_GLOB, JSON_FILE_GLOB):
        if files.count_matches(spark, folder, pattern):
            return read_lines(spark, files.escape_glob(folder), pattern)
    if pending_suffix := _find_pending_swap(spark, folder):
        return read_result_lines(
            spark, files.sibling_path(spark, folder, REPLACED) + pending_suffix
        )
    return empty_table(spark, make_schema(line=STRING))


def read_result(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a result folder, skipping blank and malformed lines and keeping duplicates."""
    return parse_records(read_result_lines(spark, folder), schema)


def with_file_position(lines: DataFrame) -> DataFrame:
    """Add a ``place`` sort key of file name and position in the file. Call right after reading."""
    file_position = F.struct(
        F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id()
    )
    return lines.withColumn("place", file_position)


def read_head(
    spark: SparkSession, folder: str, schema: StructType, num_rows: int
) -> DataFrame:
    """Read the first ``num_rows`` rows of a result folder in stored order, across part files."""
    records = parse_records(
        with_file_position(read_result_lines(spark, folder)), schema, keep=["place"]
    )
    return records.orderBy("place").limit(num_rows).drop("place")


def read_with_key_count(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read rows with their JSON ``key_count``, to check that nulls were written explicitly."""
    records = parse_records(read_result_lines(spark, folder), schema, keep=["line"])
    return records.withColumn("key_count", F.size(F.json_object_keys("line"))).drop(
        "line"
    )


def write_result(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write ``df`` as standard JSON part files, preserving row order.

    Nulls are written explicitly. NaN and infinities, which JSON does not support, become null. An
    existing result is replaced only after the write completes, even if ``df`` is empty, and is
    archived under ``_replaced`` for a retention policy to delete. Raises ``FileExistsError`` if the
    location contains anything other than a result.

    ``single_file`` coalesces to one partition and is only suitable for small results.
    """
    spark = df.sparkSession
    if pending_suffix := _find_pending_swap(spark, folder):
        files.move(
            spark, files.sibling_path(spark, folder, INCOMING) + pending_suffix, folder
        )
    is_overwrite = _check_result_folder(spark, folder)
    suffix = f"-{uuid.uuid4().hex}"
    write_path = (
        files.sibling_path(spark, folder, INCOMING) + suffix
        if is_overwrite
        else str(folder)
    )
    finite_df = nullify_non_finite(df)
    (finite_df.coalesce(1) if single_file else finite_df).write.json(
        write_path,
        mode="append",
        ignoreNullFields=False,
        timestampFormat=_TIMESTAMP_FORMAT,
    )
    if is_overwrite:
        files.move(spark, folder, files.sibling_path(spark, folder, REPLACED) + suffix)
        files.move(spark, write_path, folder)


def list_replaced_results(spark: SparkSession, parent: str) -> list[str]:
    """List archived results under ``parent``, except those readers still use as a fallback."""
    staged_names = set(files.list_names(spark, files.join_path(parent, INCOMING)))
    archive_dir = files.join_path(parent, REPLACED)
    names = files.list_names(spark, archive_dir)
    return [
        files.join_path(archive_dir, name) for name in names if name not in staged_names
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns({name: finite_or_null(df[name]) for name in float_cols})


def _find_pending_swap(spark: SparkSession, folder: str) -> str | None:
    """Return the suffix shared by the archived and staged folders of an unfinished swap, if any."""
    if files.exists(spark, folder):
        return None
    staging_dir, _, name = files.sibling_path(spark, folder, INCOMING).rpartition("/")
    staged_names = files.list_names(
        spark, staging_dir, f"{files.escape_glob(name)}-{'?' * 32}"
    )
    archive_prefix = files.sibling_path(spark, folder, REPLACED)
    suffixes = (staged_name.removeprefix(name) for staged_name in staged_names)
    return next(
        (suffix for suffix in suffixes if files.exists(spark, archive_prefix + suffix)),
        None,
    )


def _check_result_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder exists and is non-empty. Raise if it has non-result content."""
    entry_count = files.count_matches(spark, folder, "*")
    has_unexpected_content = files.is_file(spark, folder) or (
        entry_count
        > files.count_matches(
            spark, folder, f"{{{PART_FILE_GLOB},_SUCCESS,_temporary}}"
        )
        or files.count_matches(spark, folder, f"{PART_FILE_GLOB}/*")
    )
    if has_unexpected_content:
        raise FileExistsError(f"{folder} holds something other than a result")
    return entry_count > 0

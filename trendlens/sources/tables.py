"""Batch and streaming readers for input tables, using explicit schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlens.schemas import TABLE_SCHEMAS
from trendlens.sources import files

# Minimum input bytes per task. Below this, repartitioning costs more than it saves.
MIN_SHARE_BYTES = 256 * 1024


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a folder."""
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir``. Set ``spread`` to parallelize expensive per-row work."""
    location = table_location(data_dir, name)
    df = read_landed(spark, location, TABLE_SCHEMAS[name])
    return repartition_if_few_row_groups(df, location) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream."""
    location = table_location(data_dir, name)
    df = stream_landed(spark, location, TABLE_SCHEMAS[name])
    return repartition_if_few_row_groups(df, location) if spread else df


def repartition_if_few_row_groups(rows: DataFrame, location: str) -> DataFrame:
    """Repartition the rows of a Parquet file whose row group count limits parallelism.

    Each row group is read by a single task regardless of size. Folders and files with enough row
    groups are left unchanged, so this never shuffles a large table.
    """
    spark = rows.sparkSession
    if not (str(location).endswith(".parquet") and files.is_file(spark, location)):
        return rows
    max_partitions = files.folder_bytes(spark, location) // MIN_SHARE_BYTES
    num_partitions = min(max_partitions, spark.sparkContext.defaultParallelism)
    needs_repartition = num_partitions > 2 * files.count_row_groups(spark, location)
    return rows.repartition(num_partitions) if needs_repartition else rows


def read_landed(
    spark: SparkSession, location: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read files in any Spark file format. The explicit schema avoids a schema inference pass."""
    return spark.read.schema(schema).format(file_format).load(str(location))


def stream_landed(
    spark: SparkSession,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read files as a stream, processing each new file once."""
    reader = spark.readStream.schema(schema).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not files.is_file(spark, location):
        return reader.load(str(location))
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent, sep, name = str(location).rstrip("/").rpartition("/")
    return reader.load(f"{parent}{sep}{{{name}}}")


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a job report, as a local relation in the query plan."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)

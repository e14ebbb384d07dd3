"""Read and write Parquet folders bucketed by key, so joins on that key do not shuffle them.

Spark gets bucketing metadata only from its catalog. Each read or write therefore registers the
folder as an external table in the current database and drops it immediately, keeping the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendlens.sources import files


def write_bucketed(
    rows: DataFrame, folder: str, key: Sequence[str], num_buckets: int, **options: str
) -> None:
    """Write the rows to a new folder, one file per bucket."""
    writer = (
        rows.repartition(num_buckets, *key)
        .write.bucketBy(num_buckets, *key)
        .sortBy(*key)
    )
    spark = rows.sparkSession
    with _temp_table_name(spark) as name:
        writer.saveAsTable(
            name, format="parquet", path=files.qualify_path(spark, folder), **options
        )


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a bucketed folder. ``key`` and ``num_buckets`` must match those used to write it."""
    bucket_spec = f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS"
    location = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"trendlens_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

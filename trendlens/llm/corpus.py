"""Readers for the corpus tables, and a unique key for their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.joins import make_lookup_joiner, materialize_with_size
from trendlens.operators.ranking import with_row_number
from trendlens.schemas import INT, LONG, STRING, make_schema
from trendlens.sources.tables import (
    read_landed,
    repartition_if_few_row_groups,
    table_location,
)

DOCUMENT_SCHEMA = make_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
LABEL_SCHEMA = make_schema(doc_id=LONG, quality=INT, toxic=INT)

_MAX_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    location = table_location(data_dir, "documents")
    return repartition_if_few_row_groups(
        read_landed(spark, location, DOCUMENT_SCHEMA), location
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels, which cover a subset of the documents."""
    return read_landed(spark, table_location(data_dir, "labels"), LABEL_SCHEMA)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``.

    A null id belongs to no fold.
    """
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def wrap_with_unique_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add a unique composite ``key`` of ``id`` and ``copy``.

    The struct prevents name collisions between input columns and an operator's own. Keys sort by
    id, nulls last. Rows with a duplicate id are numbered from 0 in ``copy``. Only those rows are
    shuffled, and they are checkpointed so that their numbers are stable across reads.
    """
    id_or_max = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    wrapped = docs.select(id_or_max.alias("id"), F.struct("*").alias("doc"))
    duplicate_ids, size = materialize_with_size(
        wrapped.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )
    numbered = wrapped.withColumn("position", F.lit(1).cast("long"))
    if size:
        # Input order only breaks ties between identical texts, and lets a range sort split them.
        with_tiebreaker = wrapped.withColumn("arrival", F.monotonically_increasing_id())
        duplicates = make_lookup_joiner(with_tiebreaker, ["id"], size, "left_semi")(
            duplicate_ids
        )
        duplicates = duplicates.withColumn("content", F.xxhash64("doc.text"))
        numbered = make_lookup_joiner(numbered, ["id"], size, "left_anti")(
            duplicate_ids
        ).unionByName(
            with_row_number(duplicates, ["id"], ["content", "arrival"]).drop(
                "content", "arrival"
            )
        )
    key = F.struct("id", (F.col("position") - 1).alias("copy"))
    return numbered.select(key.alias("key"), "doc")

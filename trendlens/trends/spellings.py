"""Detect names that differ only in case or surrounding spaces, which trends count separately."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.repos import is_non_empty


def spelling_variants(repos: DataFrame) -> DataFrame:
    """Map each variant ``spelling`` of a language or topic to its most common form, ``usual``."""
    fields = F.create_map(
        F.lit("language"),
        F.array("language"),
        F.lit("topic"),
        F.array_distinct("topics"),
    )
    normalized_name_window = Window.partitionBy("field", F.lower(F.trim("spelling")))
    frequency_window = normalized_name_window.orderBy(F.desc("repo_count"), "spelling")
    return (
        repos.select(F.explode(fields).alias("field", "spellings"))
        .select("field", F.explode("spellings").alias("spelling"))
        .filter(is_non_empty("spelling"))
        .groupBy("field", "spelling")
        .agg(F.count("*").alias("repo_count"))
        .withColumn("usual", F.first("spelling").over(frequency_window))
        .withColumn("usual_count", F.first("repo_count").over(frequency_window))
        .filter(F.col("spelling") != F.col("usual"))
    )

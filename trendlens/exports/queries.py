"""Export queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.exports import quality, records
from trendlens.schemas import COMPACT_RECORD_SCHEMA
from trendlens.sources import files, ndjson
from trendlens.sources.scratch import scratch_folder
from trendlens.sources.tables import read_table


def unpack_export(spark: SparkSession, data_dir: str) -> str:
    """Write the archived export lines back to files and return the output directory."""
    folder = files.join_path(scratch_folder(spark, "export"), "lines")
    ndjson.write_lines(read_table(spark, data_dir, "repo_lines"), folder)
    return folder


def export_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as newline-delimited JSON and read the exported records back."""
    folder = scratch_folder(spark, "export")
    ndjson.write_result(read_table(spark, data_dir, "repos"), folder)
    return ndjson.read_with_key_count(spark, folder, COMPACT_RECORD_SCHEMA)


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export records, including those with missing or wrongly typed fields."""
    return records.parse_records_lenient(
        ndjson.read_lines(spark, unpack_export(spark, data_dir))
    )


def read_export_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export records that have a language and a year, using an inferred schema."""
    lines = ndjson.read_lines(spark, unpack_export(spark, data_dir))
    valid_records = records.parse_records_strict(
        lines, ["id", "name", "stars", "forks"]
    )
    return valid_records.select("id", "name", "language", "year", "stars", "forks")


def profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export: record count, field names, years and sample languages."""
    return quality.profile(quality.compute_facet_counts(_read_lines(spark, data_dir)))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export's fields, their JSON types, and how often each field is missing."""
    return quality.schema_drift(_read_lines(spark, data_dir))


def export_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the export's invalid lines to a quarantine directory and read them back."""
    folder = folder or scratch_folder(spark, "quarantine")
    invalid_lines = quality.quarantine(_read_lines(spark, data_dir))
    ndjson.write_result(invalid_lines, folder)
    return ndjson.read_result(spark, folder, invalid_lines.schema)


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrepancies between the export and the store."""
    repos = read_table(spark, data_dir, "repos")
    return quality.reconcile(_read_lines(spark, data_dir), repos).drop("first_line_id")


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_lines", spread=True)

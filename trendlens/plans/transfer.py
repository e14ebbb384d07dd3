"""Import and export store records as newline-delimited JSON."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendlens.history.current import as_compact, filter_writes_with_id
from trendlens.operators.keyed import latest_by_key
from trendlens.operators.parsing import parse_records
from trendlens.plans.ingest import DETAILED, RepoStore
from trendlens.schemas import COMPACT_RECORD_SCHEMA
from trendlens.sources import files, ndjson


def read_export_records(store: RepoStore) -> DataFrame:
    """Read either crawler's store in the compact schema used by exports."""
    records = store.read_existing()
    return as_compact(records) if store.crawler is DETAILED else records


def export_for_analysis(store: RepoStore, export_path: str) -> int:
    """Export the store's records, overwriting any earlier export, and return the row count."""
    records = read_export_records(store)
    observation = Observation()
    ndjson.write_result(
        records.observe(observation, F.count("*").alias("records")), export_path
    )
    return observation.get["records"]


def seed_from_export(
    spark: SparkSession, export_path: str, store_path: str
) -> RepoStore:
    """Seed a compact store from another system's export, keeping the last record per id."""
    lines = ndjson.with_file_position(ndjson.read_lines(spark, export_path))
    records = filter_writes_with_id(
        parse_records(lines, COMPACT_RECORD_SCHEMA, keep=["place"])
    )
    store = RepoStore(spark, store_path)
    store.seed(
        latest_by_key(records, ["id"], ["place"]),
        files.folder_bytes(spark, export_path),
    )
    return store

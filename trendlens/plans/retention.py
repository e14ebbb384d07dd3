"""List obsolete job output for a retention policy to clean up. The library never deletes it."""

from pyspark.sql import SparkSession

from trendlens.schemas import make_schema
from trendlens.sources import files, ndjson
from trendlens.sources.keyed_table import KeyedTable


def list_obsolete_folders(spark: SparkSession, root_path: str) -> list[str]:
    """List superseded results and old table versions under a store, stream or job folder."""
    obsolete = ndjson.list_replaced_results(spark, root_path)
    for name in files.list_names(spark, root_path):
        child_path = files.join_path(root_path, name)
        # Folder names alone identify the versions in use, so an empty schema is enough.
        obsolete += KeyedTable(spark, child_path, make_schema(), []).unused_folders()
        obsolete += ndjson.list_replaced_results(spark, child_path)
    return obsolete

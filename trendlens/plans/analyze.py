"""Analysis job: read an export, write the seven result folders and build their manifest."""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.numbers import total
from trendlens.operators.parsing import parse_records
from trendlens.schemas import (
    COMPACT_RECORD_SCHEMA,
    DOUBLE,
    LONG,
    STRING,
    select_fields,
    make_schema,
)
from trendlens.sources import files, ndjson
from trendlens.sources.scratch import cached, materialize
from trendlens.sources.tables import literal_table
from trendlens.trends.cohorts import compute_cohort_stats
from trendlens.trends.results import LENIENT_PROFILE, Profile

logger = logging.getLogger(__name__)

ANALYSIS_INPUT_SCHEMA = select_fields(
    COMPACT_RECORD_SCHEMA,
    "id",
    "name",
    "language",
    "created_year",
    "topics",
    "stars",
    "forks",
)
PREVIEW_ROWS = 20


@dataclass(frozen=True)
class AnalysisResult:
    """Input record counts and output metadata of an analysis run."""

    records_loaded: int
    records_in_cohorts: int
    manifest: DataFrame
    output: str
    profile: Profile

    def read(self, name: str) -> DataFrame:
        """Read the named result from the output folder."""
        path = files.join_path(self.output, name)
        return ndjson.read_result(
            self.manifest.sparkSession, path, self.profile[name].schema
        )

    def preview(self, name: str, limit: int = PREVIEW_ROWS) -> DataFrame:
        """Read the first ``limit`` rows of the named result without modifying it."""
        path = files.join_path(self.output, name)
        return ndjson.read_head(
            self.manifest.sparkSession, path, self.profile[name].schema, limit
        )


def analyze_export(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    profile: Profile = LENIENT_PROFILE,
) -> AnalysisResult:
    """Parse the export once and write each of the profile's results under ``output_path``."""
    with cached(
        parse_records(ndjson.read_lines(spark, export_path), ANALYSIS_INPUT_SCHEMA)
    ) as repos:
        in_cohort = F.col("language").isNotNull() & F.col("created_year").isNotNull()
        num_loaded, num_in_cohorts = repos.agg(
            F.count("*"), F.count_if(in_cohort)
        ).first()
        logger.info(
            "loaded %d records, %d of them with a language and a year",
            num_loaded,
            num_in_cohorts,
        )
        return AnalysisResult(
            num_loaded,
            num_in_cohorts,
            publish_results(repos, output_path, profile),
            output_path,
            profile,
        )


def publish_results(
    repos: DataFrame, output_path: str, profile: Profile = LENIENT_PROFILE
) -> DataFrame:
    """Write the profile's results concurrently and return their manifest.

    Cohort stats are computed once and shared by the results that use them. Manifest metrics are
    observed during the write. Control totals are exact longs, or doubles if any result in the
    profile has a fractional control column.
    """
    spark = repos.sparkSession
    control_type = (
        LONG if all(spec.has_whole_control() for spec in profile.values()) else DOUBLE
    )
    stats = compute_cohort_stats(repos)
    if sum(spec.from_cohorts for spec in profile.values()) > 1:
        stats = materialize(stats)

    def publish(name: str) -> tuple:
        spec = profile[name]
        path = files.join_path(output_path, name)
        observation = Observation()
        df = spec.compute(stats if spec.from_cohorts else repos)
        control_total = total(F.col(spec.control).cast(control_type)).alias("control")
        ndjson.write_result(
            df.observe(observation, F.count("*").alias("rows"), control_total), path
        )
        metrics = observation.get
        logger.info("wrote %d rows to %s", metrics["rows"], path)
        return (
            name,
            metrics["rows"],
            metrics["control"],
            files.folder_bytes(spark, path),
        )

    with ThreadPoolExecutor(len(profile)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(publish), name)
            for name in profile
        ]
        entries = [future.result() for future in futures]
    manifest_schema = make_schema(
        result=STRING, row_count=LONG, control_total=control_type, bytes=LONG
    )
    return literal_table(spark, entries, manifest_schema)

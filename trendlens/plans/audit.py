"""Audit job: run all data quality checks on a raw export before analysis."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.exports import quality
from trendlens.plans.ingest import COMPACT, Crawler, RepoStore
from trendlens.plans.transfer import read_export_records
from trendlens.sources import files, ndjson
from trendlens.sources.scratch import materialize

# Subfolders that an audit writes under its report path.
PROFILE = "profile"
QUARANTINE = "quarantine"
RECONCILIATION = "reconciliation"
SUMMARY = "summary"


@dataclass(frozen=True)
class AuditResult:
    """Export profile, and a summary of ``total`` and ``first_line`` by ``section`` and ``item``."""

    profile: DataFrame
    summary: DataFrame


def audit_export(
    spark: SparkSession,
    export_path: str,
    store_path: str | None,
    report_path: str,
    crawler: Crawler = COMPACT,
) -> AuditResult:
    """Profile an NDJSON file or folder, quarantine invalid lines, and reconcile with the store.

    Lines are numbered from 1 across files in name order. Reconciliation is skipped if no store is
    given. Neither the export nor the store is modified, and a rerun overwrites the reports.
    """

    def write_report(name: str, df: DataFrame) -> DataFrame:
        df = materialize(df)
        ndjson.write_result(df, files.join_path(report_path, name))
        return df

    stored = (
        read_export_records(RepoStore(spark, store_path, crawler))
        if store_path
        else None
    )
    lines = ndjson.read_numbered_lines(spark, export_path)
    parsed = quality.parse_and_materialize(lines)
    facet_counts = quality.compute_facet_counts(lines, parsed)
    sections = {
        "export": F.lit(["records"]),
        "field": F.col("keys"),
        "year": F.array(F.col("year").cast("string")),
        "language": F.array("language"),
    }
    findings = _explode_findings(
        facet_counts, sections, "record_count", "first_line_id"
    )
    quarantined = write_report(QUARANTINE, quality.quarantine(lines, parsed))
    findings += _explode_findings(
        quarantined, {"quarantine": F.array("reason")}, F.lit(1), "line_id"
    )
    if stored is not None:
        mismatches = write_report(
            RECONCILIATION, quality.reconcile(lines, stored, parsed)
        )
        findings += _explode_findings(
            mismatches, {"store": F.array("status")}, F.lit(1), "first_line_id"
        )
    summary = (
        reduce(DataFrame.union, findings)
        .filter(F.col("item").isNotNull())
        .groupBy("section", "item")
        .agg(F.sum("count").alias("total"), F.min("line").alias("first_line"))
        .orderBy("section", "item")
    )
    return AuditResult(
        write_report(PROFILE, quality.profile(facet_counts)),
        write_report(SUMMARY, summary),
    )


def _explode_findings(
    df: DataFrame, sections: dict[str, Column], count_col: Column | str, line_col: str
) -> list[DataFrame]:
    """Return one DataFrame per section, with its item array exploded into rows."""
    output_columns = ["section", "item", "count", "line"]
    return [
        df.select(F.lit(section), F.explode(items), count_col, line_col).toDF(
            *output_columns
        )
        for section, items in sections.items()
    ]

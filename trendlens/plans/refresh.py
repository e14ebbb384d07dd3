"""End-to-end refresh: ingest landed responses, export, analyze and compute dashboard metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendlens.dashboard.feeds import summary
from trendlens.plans.analyze import AnalysisResult, analyze_export
from trendlens.plans.ingest import (
    COMPACT,
    Crawler,
    LoadResult,
    RepoStore,
    load_landed_pages,
)
from trendlens.plans.transfer import export_for_analysis
from trendlens.sources import files, ndjson
from trendlens.trends.cohorts import COHORT_KEYS

# Subfolders that a refresh writes under its output path.
EXPORT = "export"
RESULTS = "results"
SUMMARY = "summary"


@dataclass(frozen=True)
class RefreshResult:
    """The result of each stage of a refresh."""

    load: LoadResult
    analysis: AnalysisResult
    summary: DataFrame

    def cohort_overview(self) -> DataFrame:
        """Read each cohort's counts, growth and star share from the written results."""
        read = self.analysis.read
        return (
            read("lang_year_counts")
            .join(
                read("growth_rates").select(*COHORT_KEYS, "growth_pct"),
                COHORT_KEYS,
                "left",
            )
            .join(
                read("market_share").select(*COHORT_KEYS, "share_pct_stars"),
                COHORT_KEYS,
                "left",
            )
        )


def refresh(
    spark: SparkSession,
    landing: str,
    grid: str,
    store: str,
    output: str,
    crawler: Crawler = COMPACT,
    file_format: str = "parquet",
) -> RefreshResult:
    """Run all stages in order. To recover from any interruption, rerun with the same paths.

    The load is idempotent, and each downstream stage overwrites its own output.
    """
    export_path, results_path, summary_path = (
        files.join_path(output, name) for name in (EXPORT, RESULTS, SUMMARY)
    )

    def export_and_count(repo_store: RepoStore) -> int:
        return export_for_analysis(repo_store, export_path)

    load_result = load_landed_pages(
        spark, landing, grid, store, crawler, file_format, count_store=export_and_count
    )
    analysis = analyze_export(spark, export_path, results_path)
    summary_df = summary(spark, results_path)
    ndjson.write_result(summary_df, summary_path)
    return RefreshResult(
        load_result,
        analysis,
        ndjson.read_result(spark, summary_path, summary_df.schema),
    )

"""Load, analyze and serve repository metadata. Paths can be any location that Spark can read."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trendlens.accounts.lookups import filter_by_logins, user_bundles
from trendlens.catalog import all_queries
from trendlens.dashboard import feeds
from trendlens.history.queries import search_repos
from trendlens.plans.analyze import PREVIEW_ROWS, analyze_export
from trendlens.plans.audit import audit_export
from trendlens.plans.ingest import CRAWLERS, RepoStore, load_landed_pages
from trendlens.plans.refresh import refresh
from trendlens.plans.retention import list_obsolete_folders
from trendlens.plans.search import search_store
from trendlens.plans.transfer import export_for_analysis, seed_from_export
from trendlens.schemas import (
    EXPORT_LINE_SCHEMA,
    SEARCH_PAGE_SCHEMA,
    SNAPSHOT_SCHEMA,
    USER_LOOKUP_SCHEMA,
    select_fields,
)
from trendlens.session import build_session
from trendlens.sources import ndjson
from trendlens.sources.tables import read_landed, stream_landed
from trendlens.streaming import crawls, repos
from trendlens.trends.results import PROFILES

# Maps each streaming table to its job and input schema.
STREAMING_TABLES = {
    "store": (crawls.follow_landed_pages, SEARCH_PAGE_SCHEMA),
    "request_health": (crawls.follow_request_health, SEARCH_PAGE_SCHEMA),
    "crawl_sessions": (crawls.follow_crawl_sessions, SEARCH_PAGE_SCHEMA),
    "cohort_totals": (repos.follow_cohort_totals, SNAPSHOT_SCHEMA),
    "top_repos": (repos.follow_top_repos, SNAPSHOT_SCHEMA),
    "new_repos": (repos.follow_new_repos, SNAPSHOT_SCHEMA),
    "star_milestones": (repos.follow_star_milestones, SNAPSHOT_SCHEMA),
    "topic_counts": (
        repos.follow_topic_counts,
        select_fields(EXPORT_LINE_SCHEMA, "line"),
    ),
}

_ARGUMENTS = {
    "landing": {"help": "where the input files land"},
    "grid": {"help": "the languages, years and page limits that each crawler searches"},
    "store": {"help": "the folder of the repository store"},
    "export": {"help": "repository records as newline-delimited JSON"},
    "results": {"help": "the folder that holds one folder per trend result"},
    "reports": {"help": "the folder that gets one folder per report"},
    "location": {
        "help": "the folder of a store, of a stream, of results or of a refresh"
    },
    "folder": {"help": "the job's own folder; use the same one to rerun or resume"},
    "data_dir": {"help": "a folder with the input tables, each as NAME.parquet"},
    "logins": {"nargs": "+", "help": "accounts, in any letter case"},
    "language": {"help": "matched exactly"},
    "year": {"type": int},
    "feed": {"choices": ["summary", *feeds.FEEDS]},
    "table": {"choices": list(STREAMING_TABLES)},
    "--store": {"help": "the folder of the repository store"},
    "--reports": {"help": "also write the job's detailed reports into this folder"},
    "--crawler": {"choices": list(CRAWLERS), "default": "compact"},
    "--profile": {"choices": list(PROFILES), "default": "lenient"},
    "--format": {
        "default": "parquet",
        "help": "the file format of the input (default: parquet)",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
    "--pages": {
        "type": int,
        "nargs": "+",
        "default": [1],
        "help": "page numbers, from 1",
    },
    "--rows": {"type": int, "default": PREVIEW_ROWS, "help": "how many rows to show"},
    "--output": {
        "help": "write all rows to this folder as JSON lines instead of showing some"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active SparkSession if there is one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _follow and args.table in ("store", "new_repos") and not args.store:
        parser.error(f"following {args.table} needs --store")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("trendlens").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Initialize a new store from an export."""
    store = seed_from_export(spark, args.export, args.store)
    print(f"The store holds {store.read().count():,} repositories.")


def _load(spark: SparkSession, args: Namespace) -> None:
    """Upsert raw search responses into a store and show ingestion totals per search."""
    paths = (args.landing, args.grid, args.store)
    crawler = CRAWLERS[args.crawler]
    totals = load_landed_pages(
        spark, *paths, crawler, args.format, args.reports
    ).totals()
    totals.orderBy("run_id", "query_year", "query_language").show(
        args.rows, truncate=False
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a store for analysis."""
    export_for_analysis(_open_store(spark, args), args.export)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Profile an export, quarantine invalid lines and optionally reconcile it against a store."""
    audit = audit_export(
        spark, args.export, args.store, args.reports, CRAWLERS[args.crawler]
    )
    audit.profile.show(truncate=False, vertical=True)
    audit.summary.filter("section IN ('quarantine', 'store')").show(truncate=False)


def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Compute the seven trend results from an export, auditing it first if --reports is set."""
    if args.reports:
        _audit(spark, args)
    analysis = analyze_export(spark, args.export, args.results, PROFILES[args.profile])
    for name in analysis.profile if args.rows else []:
        print(name)
        analysis.preview(name, args.rows).show(args.rows, truncate=False)
    analysis.manifest.show(truncate=False)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load, export, analyze and summarize in one run."""
    crawler = CRAWLERS[args.crawler]
    result = refresh(
        spark, args.landing, args.grid, args.store, args.folder, crawler, args.format
    )
    result.summary.show(truncate=False)


def _feed(spark: SparkSession, args: Namespace) -> None:
    """Output a dashboard feed or summary metrics from stored results."""
    if args.feed == "summary":
        _write_or_show(feeds.summary(spark, args.results), args)
    else:
        _write_or_show(feeds.read_feed(spark, args.results, args.feed), args)


def _user(spark: SparkSession, args: Namespace) -> None:
    """Output account profiles and repository lists from raw user lookups."""
    lookups = read_landed(spark, args.landing, USER_LOOKUP_SCHEMA, args.format)
    _write_or_show(user_bundles(filter_by_logins(lookups, args.logins)), args)


def _search(spark: SparkSession, args: Namespace) -> None:
    """Output pages of the most-starred stored repositories for a language and creation year."""
    crawler = CRAWLERS[args.crawler]
    _write_or_show(
        search_store(spark, args.store, args.language, args.year, args.pages, crawler),
        args,
    )


def _search_log(spark: SparkSession, args: Namespace) -> None:
    """Search a data directory's write log for repositories by language and creation year."""
    _write_or_show(
        search_repos(spark, args.data_dir, args.language, args.year, args.pages), args
    )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as input files arrive."""
    start_stream, schema = STREAMING_TABLES[args.table]
    inputs = [
        stream_landed(spark, args.landing, schema, args.format, args.files_per_batch)
    ]
    if args.table == "store":
        inputs.append(_open_store(spark, args))
    elif args.table == "new_repos":
        inputs.append(_open_store(spark, args).read())
    start_stream(*inputs, args.folder, args.every).finish().show(
        args.rows, truncate=False
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact any store at a path into a single directory and list obsolete directories."""
    for crawler in CRAWLERS.values():
        RepoStore(spark, args.location, crawler).table.compact()
    print(*list_obsolete_folders(spark, args.location), sep="\n")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the tables in a data directory."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


def _open_store(spark: SparkSession, args: Namespace) -> RepoStore:
    return RepoStore(spark, args.store, CRAWLERS[args.crawler])


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        ndjson.write_result(df, args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="trendlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *arguments: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **argument_specs[argument])
        return subparser

    queries = all_queries()
    argument_specs = {
        **_ARGUMENTS,
        "name": {"choices": list(queries), "metavar": "name"},
    }
    load_options = ["--crawler", "--format"]
    audit_options = ["--reports", "--store", "--crawler"]
    output_options = ["--rows", "--output"]
    stream_options = [
        "--store",
        *load_options,
        "--every",
        "--files-per-batch",
        "--rows",
    ]
    add_command("seed", _seed, "export", "store")
    add_command(
        "load", _load, "landing", "grid", "store", *load_options, "--reports", "--rows"
    )
    add_command("export", _export, "store", "export", "--crawler")
    add_command("audit", _audit, "export", "reports", "--store", "--crawler")
    add_command(
        "analyze", _analyze, "export", "results", "--profile", "--rows", *audit_options
    )
    add_command(
        "refresh", _refresh, "landing", "grid", "store", "folder", *load_options
    )
    add_command("feed", _feed, "feed", "results", *output_options)
    add_command("user", _user, "landing", "logins", "--format", *output_options)
    add_command(
        "search",
        _search,
        "store",
        "language",
        "year",
        "--crawler",
        "--pages",
        *output_options,
    )
    add_command(
        "search-log",
        _search_log,
        "data_dir",
        "language",
        "year",
        "--pages",
        *output_options,
    )
    add_command("follow", _follow, "table", "landing", "folder", *stream_options)
    add_command("compact", _compact, "location")
    query_parser = add_command("query", _query, "name", "data_dir", *output_options)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    help_lines = [f"  {name:29}{query.__doc__}" for name, query in queries.items()]
    query_parser.epilog = "\n".join(["queries:", *help_lines])
    return parser

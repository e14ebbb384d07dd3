"""Account profiles and repository lists from raw user lookups. Logins are case-insensitive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trendlens.crawl.grid import PER_PAGE
from trendlens.crawl.responses import HTTP_OK
from trendlens.functions.numbers import or_zero, percent, total
from trendlens.functions.repos import owner_of
from trendlens.operators.joins import join_lookup
from trendlens.operators.keyed import latest_by_key
from trendlens.operators.parsing import parse_records, with_parsed_json
from trendlens.operators.ranking import top_n_per_group
from trendlens.schemas import LONG, STRING, make_schema


def get_latest_successful_lookups(lookups: DataFrame) -> DataFrame:
    """Return the latest successful lookup per lowercased login, ignoring any later failures."""
    successful = lookups.filter(F.col("status") == HTTP_OK).withColumn(
        "login", F.lower("login")
    )
    return latest_by_key(
        successful, ["login"], ["fetched_at", "lookup_id"]
    ).withColumnRenamed("body", "profile")


def user_bundles(lookups: DataFrame) -> DataFrame:
    """Return each account's raw profile and repository list (``[]`` if failed or malformed)."""
    return _with_repo_entries(lookups).select(
        "login",
        "fetched_at",
        "profile",
        F.when(F.col("entries").isNull(), "[]")
        .otherwise(F.col("repos_body"))
        .alias("repos"),
        or_zero(F.array_size("entries")).alias("repo_count"),
    )


def user_language_mix(lookups: DataFrame) -> DataFrame:
    """Aggregate repository counts and stars by language from each account's raw repository list.

    The list includes repositories that were never crawled. Missing languages are grouped as null.
    """
    entries = _with_repo_entries(lookups).select(
        "login", F.explode("entries").alias("line")
    )
    repos = parse_records(
        entries, make_schema(language=STRING, stargazers_count=LONG), keep=["login"]
    )
    account_repo_count = F.sum("repo_count").over(Window.partitionBy("login"))
    return (
        repos.groupBy("login", "language")
        .agg(
            F.count("*").alias("repo_count"),
            total("stargazers_count").alias("stars_sum"),
        )
        .withColumn("share_pct", percent("repo_count", account_repo_count))
    )


def user_portfolios(
    lookups: DataFrame, repos: DataFrame, k: int = PER_PAGE
) -> DataFrame:
    """Return each account's profile and top ``k`` stored repositories, by stars descending.

    The limit is applied before ``collect_list`` to bound the row size for very large owners.
    """
    accounts = get_latest_successful_lookups(lookups)
    repo_cols = ["id", "name", "language", "stars"]
    repos_with_login = repos.select(
        *repo_cols, F.lower(owner_of("name")).alias("login")
    )
    account_repos = join_lookup(
        repos_with_login, accounts.select("login"), ["login"], "left_semi"
    )
    entry = F.struct("position", F.struct(*repo_cols).alias("repo"))
    top_repos = (
        top_n_per_group(account_repos, ["login"], [F.desc("stars"), "id"], k)
        .groupBy("login")
        .agg(F.sort_array(F.collect_list(entry))["repo"].alias("repos"))
    )
    return (
        accounts.join(account_repos.groupBy("login").count(), "login", "left")
        .join(top_repos, "login", "left")
        .select(
            "login",
            "profile",
            or_zero("count").alias("repo_count"),
            F.coalesce("repos", F.array()).alias("repos"),
        )
    )


def filter_by_logins(lookups: DataFrame, logins: list[str]) -> DataFrame:
    """Filter lookups to the given logins, ignoring case."""
    return lookups.filter(
        F.lower("login").isin([F.lower(F.lit(login)) for login in logins])
    )


def _with_repo_entries(lookups: DataFrame) -> DataFrame:
    """Return accounts with ``entries``: one JSON string per repository, or null without a list."""
    repos_json = F.when(F.col("repos_status") == HTTP_OK, F.col("repos_body"))
    return with_parsed_json(
        get_latest_successful_lookups(lookups), "entries", repos_json, ArrayType(STRING)
    )

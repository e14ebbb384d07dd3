"""Repository owner metrics. Each job pre-aggregates map-side because the owner key is skewed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.numbers import or_zero, percent, total
from trendlens.functions.repos import is_non_empty, owner_of
from trendlens.operators.components import connected_components
from trendlens.operators.joins import join_lookup
from trendlens.operators.ranking import with_rank
from trendlens.sources.scratch import materialize


def owner_leaderboard(repos: DataFrame) -> DataFrame:
    """Rank owners by stars, with their totals, main language and most-starred repository."""
    language_stats = (
        _with_owner(repos)
        .groupBy("owner", "language")
        .agg(
            F.count("*").alias("repos"),
            F.sum("stars").alias("stars"),
            F.min(F.struct(-or_zero("stars"), "id")).alias("best"),
        )
    )
    owners = language_stats.groupBy("owner").agg(
        F.sum("repos").alias("repo_count"),
        total("stars").alias("stars_sum"),
        F.count_if(is_non_empty("language")).alias("language_count"),
        _main_language().alias("main_language"),
        F.min("best")["id"].alias("top_repo_id"),
    )
    return with_rank(materialize(owners), "stars_sum").select(*owners.columns, "rank")


def owner_language_moves(repos: DataFrame) -> DataFrame:
    """Count main-language transitions between the years in which an owner created repositories."""
    owner_window = Window.partitionBy("owner").orderBy("year")
    from_language_window = Window.partitionBy("year", "from_language")
    return (
        _with_owner(repos)
        .filter(is_non_empty("language") & F.col("created_year").isNotNull())
        .groupBy("owner", F.col("created_year").alias("year"), "language")
        .agg(F.count("*").alias("repos"))
        # Repartition by owner so the main-language aggregation and the window share one shuffle.
        .repartition("owner")
        .groupBy("owner", "year")
        .agg(_main_language().alias("to_language"))
        .withColumn("from_language", F.lag("to_language").over(owner_window))
        .filter(F.col("from_language").isNotNull())
        .groupBy("year", "from_language", "to_language")
        .agg(F.count("*").alias("owner_count"))
        .withColumn(
            "share_pct",
            percent("owner_count", F.sum("owner_count").over(from_language_window)),
        )
    )


def owner_transfer_groups(writes: DataFrame) -> DataFrame:
    """Group owners into connected components linked by repository transfers.

    Each owner of a repository is linked to the one whose name sorts first. This gives the same
    components as linking every pair of owners, but needs only one edge per owner.
    """
    repo_owners = materialize(writes.select("id", "owner").dropna().distinct())
    repositories = repo_owners.groupBy("id").agg(
        F.min("owner").alias("first_owner"), F.count("*").alias("owners")
    )
    transferred = repositories.filter(F.col("owners") > 1).drop("owners")
    edges = join_lookup(repo_owners, transferred, ["id"]).select(
        F.col("first_owner").alias("src"), F.col("owner").alias("dst")
    )
    components = connected_components(edges).withColumnRenamed("node", "owner")
    members = materialize(
        repo_owners.select("owner", F.lit(0).alias("repos"))
        .union(repositories.select("first_owner", F.lit(1)))
        .groupBy("owner")
        .agg(F.sum("repos").alias("repos"))
        .join(components, "owner", "left")
        .select("owner", "repos", F.coalesce("component", "owner").alias("group_owner"))
    )
    groups = members.groupBy("group_owner").agg(
        F.count("*").alias("group_size"), F.sum("repos").alias("group_repos")
    )
    return join_lookup(members, groups, ["group_owner"]).select(
        "owner", "group_owner", "group_size", "group_repos"
    )


def _with_owner(repos: DataFrame) -> DataFrame:
    return repos.filter(F.col("name").isNotNull()).withColumn("owner", owner_of("name"))


def _main_language() -> Column:
    """Aggregate to the non-empty language with the most ``repos``, breaking ties by byte order."""
    return F.min(
        F.when(is_non_empty("language"), F.struct(-F.col("repos"), "language"))
    )["language"]

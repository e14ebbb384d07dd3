"""Changes in name, language and stars between a repository's writes.

A repository's history may be too large for one task. It is either aggregated to one row per week
or month before the shuffle, or compared write by write with long histories split into blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.numbers import or_zero, percent, total
from trendlens.functions.times import utc_month, utc_week
from trendlens.history.current import LOG_ORDER, filter_writes_with_id
from trendlens.operators.keyed import latest_by_key
from trendlens.operators.ranking import top_n_per_group
from trendlens.operators.sequences import Sequences, prepare_sequences
from trendlens.trends.cohorts import COHORT_KEYS, TOP_REPOS_LIMIT


def filter_writes_with_stars(writes: DataFrame) -> DataFrame:
    """Return the writes with a non-null repository ID and star count."""
    return filter_writes_with_id(writes).filter(F.col("stars").isNotNull())


def repo_history(writes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each repository's name and language."""
    tracked_cols = ["full_name", "language"]
    is_new_version = ~F.col("previous").eqNullSafe(F.struct(*tracked_cols))
    sequences = _with_previous_values(filter_writes_with_id(writes), tracked_cols)
    versioned = sequences.with_running_total(
        "version", is_new_version.cast("int")
    ).result()
    # Copy each version's first write into the previous version to set its valid_to.
    closes_previous = is_new_version & (F.col("version") > 1)
    target_versions = F.sequence(
        F.col("version") - closes_previous.cast("int"), "version"
    )
    is_own_version = F.col("target") == F.col("version")
    return (
        versioned.withColumn("target", F.explode(target_versions))
        .groupBy("id", F.col("target").cast("int").alias("version"))
        .agg(
            *[
                F.max(F.when(is_own_version, F.col(name))).alias(name)
                for name in tracked_cols
            ],
            F.min("collected_at").alias("valid_from"),
            F.max(F.when(~is_own_version, F.col("collected_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("writes"),
        )
    )


def cohorts_as_of_month(writes: DataFrame) -> DataFrame:
    """Compute cohort totals as of the end of every month in the log.

    To avoid copying repositories into every month, each monthly state emits a positive delta to
    its cohort, and a negative one when it is superseded. Running sums of the deltas give the totals.
    """
    writes_with_month = filter_writes_with_id(writes).withColumn(
        "month", utc_month("collected_at")
    )
    superseded_month = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    sign = 1 - 2 * F.col("leaves")
    deltas = (
        latest_by_key(writes_with_month, ["id", "month"], LOG_ORDER)
        .select(*COHORT_KEYS, "stars", F.array("month", superseded_month).alias("span"))
        .select(*COHORT_KEYS, "stars", F.posexplode("span").alias("leaves", "since"))
        .filter(F.col("since").isNotNull())
        .groupBy(*COHORT_KEYS, "since")
        .agg(F.sum(sign).alias("repos"), total(sign * F.col("stars")).alias("stars"))
    )
    cohort_window = Window.partitionBy(*COHORT_KEYS).orderBy("since")
    last_month = (
        filter_writes_with_id(writes).agg(utc_month(F.max("collected_at"))).scalar()
    )
    running_totals = deltas.withColumns(
        {
            "repo_count": F.sum("repos").over(cohort_window),
            "stars_sum": F.sum("stars").over(cohort_window),
            "until": F.coalesce(
                F.add_months(F.lead("since").over(cohort_window), -1), last_month
            ),
        }
    )
    months = F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias(
        "month"
    )
    return running_totals.filter(F.col("repo_count") > 0).select(
        months, *COHORT_KEYS, "repo_count", "stars_sum"
    )


def trending_repos(writes: DataFrame, k: int = TOP_REPOS_LIMIT) -> DataFrame:
    """Return the top ``k`` repositories per week by net star gain.

    A week's deltas sum to its final count minus its starting count, so intermediate writes do not
    need to be compared.
    """
    weekly = (
        filter_writes_with_stars(writes)
        .groupBy("id", utc_week("collected_at").alias("week"))
        .agg(
            F.min(F.struct(*LOG_ORDER, "stars")).alias("first"),
            F.max(F.struct(*LOG_ORDER, "stars", "full_name")).alias("last"),
        )
    )
    previous_stars = F.lag("last.stars").over(Window.partitionBy("id").orderBy("week"))
    gain = F.col("last.stars") - F.coalesce(previous_stars, "first.stars")
    gains = weekly.select(
        "week", "id", "last.full_name", "last.stars", gain.alias("gain")
    )
    top_repos = top_n_per_group(
        gains.filter(F.col("gain") > 0), ["week"], [F.desc("gain"), "id"], k
    )
    return top_repos.select("week", "position", "id", "full_name", "stars", "gain")


def stars_earned_monthly(writes: DataFrame) -> DataFrame:
    """Sum stars gained and lost by language and the month each change was first observed."""
    star_delta = F.col("stars") - F.col("previous.stars")
    month_total = F.sum("gained").over(Window.partitionBy("month"))
    return (
        _with_previous_values(filter_writes_with_stars(writes), ["stars"], "language")
        .result()
        .filter(F.col("previous").isNotNull())
        .groupBy(utc_month("collected_at").alias("month"), "language")
        .agg(
            F.count_distinct("id").alias("repo_count"),
            F.sum(F.greatest(star_delta, F.lit(0))).alias("gained"),
            F.sum(F.greatest(-star_delta, F.lit(0))).alias("lost"),
        )
        .withColumn("share_pct", percent("gained", month_total))
    )


def language_switches(writes: DataFrame) -> DataFrame:
    """Aggregate switch counts, stars and net switches for each from/to language pair."""
    pair_cols = ["from_language", "to_language"]
    bidirectional_total = F.sum("switches").over(
        Window.partitionBy(F.least(*pair_cols), F.greatest(*pair_cols))
    )
    return (
        _with_previous_values(filter_writes_with_id(writes), ["language"], "stars")
        .result()
        .filter(F.col("previous.language") != F.col("language"))
        .groupBy(
            F.col("previous.language").alias(pair_cols[0]),
            F.col("language").alias(pair_cols[1]),
        )
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("id").alias("repo_count"),
            F.sum(or_zero("stars")).alias("stars_moved"),
        )
        .withColumn("net_switches", 2 * F.col("switches") - bidirectional_total)
    )


def _with_previous_values(
    writes: DataFrame, lag_cols: list[str], *extra_cols: str
) -> Sequences:
    """Deduplicate writes and add the preceding write's ``lag_cols`` as the ``previous`` struct."""
    projected = writes.select("id", *LOG_ORDER, *lag_cols, *extra_cols)
    return prepare_sequences(projected, ["id"], LOG_ORDER, distinct=True).with_previous(
        *lag_cols
    )

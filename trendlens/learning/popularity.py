"""Models that predict a repository's star count and its probability of star growth."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.times import DAY, micros_between
from trendlens.history.changes import filter_writes_with_stars
from trendlens.history.current import LOG_ORDER
from trendlens.learning.features import (
    ITERATION_LIMIT,
    feature_array,
    with_feature_vector,
    is_training,
    linear_score,
    log_count,
    require_convergence,
    assign_split,
)
from trendlens.operators.joins import join_lookup
from trendlens.operators.keyed import earliest_by_key
from trendlens.sources.scratch import materialize, materialize_with_metrics

FOLLOW_UP_DAYS = 30

# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
RIDGE = 0.001

# Relative convergence tolerance on the logistic regression loss or gradient.
TOLERANCE = 1e-6


def predict_stars(repos: DataFrame) -> DataFrame:
    """Predict log star counts by linear regression on forks, issues, size and topic count.

    ``watchers`` is excluded to avoid target leakage: the API also reports stars under that name.
    """
    log_forks = log_count("forks")
    log_issues = log_count("open_issues")
    features = feature_array(
        log_forks,
        log_issues,
        log_count("size"),
        log_count(F.array_size("topics")),
        *[F.isnull(name) for name in ("forks", "open_issues", "size")],
        *[F.col(name) == 0 for name in ("forks", "open_issues")],
        # Interaction terms give each of the two main features more weight if the other is missing.
        F.when(F.isnull("forks"), log_issues),
        F.when(F.isnull("open_issues"), log_forks),
    )
    is_labelled = F.col("stars").isNotNull()
    label = F.when(is_labelled, log_count("stars")).alias("log_stars")
    dataset = repos.select("id", assign_split(is_labelled), label, features)
    train_df = dataset.filter(is_training())
    if train_df.isEmpty():
        prediction = F.lit(None).cast("double")
    else:
        regression = LinearRegression(
            labelCol="log_stars", regParam=RIDGE, solver="normal"
        )
        prediction = linear_score(regression.fit(with_feature_vector(train_df)))
    return dataset.withColumn("predicted_log_stars", prediction).drop("inputs")


def first_month_outcomes(writes: DataFrame, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Label each repository's first write with whether stars ``grew`` 10% or more by follow-up.

    The follow-up is the earliest write at least ``days`` later. Repositories without one are dropped.
    """
    writes_with_stars = filter_writes_with_stars(writes)
    feature_cols = ["forks", "open_issues", "created_at", "updated_at"]
    first_writes = materialize(
        earliest_by_key(writes_with_stars, ["id"], LOG_ORDER).select(
            "id", "collected_at", "stars", *feature_cols
        )
    )
    first_seen = first_writes.select("id", F.col("collected_at").alias("first_seen"))
    later_writes = join_lookup(
        writes_with_stars.select("id", *LOG_ORDER, "stars"), first_seen, ["id"]
    ).filter(micros_between("first_seen", "collected_at") >= days * DAY)
    follow_ups = (
        earliest_by_key(later_writes, ["id"], LOG_ORDER)
        .select("id", "stars")
        .toDF("id", "then")
    )
    stars_before = F.col("stars").cast("decimal(20)")
    stars_after = F.col("then").cast("decimal(20)")
    grew = (stars_after > stars_before) & (10 * stars_after >= 11 * stars_before)
    return first_writes.join(follow_ups, "id").withColumn("grew", grew).drop("then")


def predict_breakouts(writes: DataFrame) -> DataFrame:
    """Predict the probability of at least 10% star growth by logistic regression on first writes."""
    timestamp_cols = ["created_at", "updated_at"]
    features = feature_array(
        *[log_count(name) for name in ("stars", "forks", "open_issues")],
        *[
            log_count(micros_between(name, "collected_at") / DAY)
            for name in timestamp_cols
        ],
        *map(F.isnull, timestamp_cols),
    )
    label = F.col("grew").cast("double")
    dataset, metrics = materialize_with_metrics(
        first_month_outcomes(writes).select(
            "id", assign_split(F.lit(True)), "grew", features
        ),
        base_rate=F.coalesce(F.avg(F.when(is_training(), label)), F.lit(0.0)),
    )
    if metrics["base_rate"] in (0.0, 1.0):
        score = F.lit(metrics["base_rate"])
    else:
        train_df = with_feature_vector(dataset.filter(is_training())).withColumn(
            "label", label
        )
        regression = LogisticRegression(
            regParam=RIDGE, tol=TOLERANCE, maxIter=ITERATION_LIMIT
        )
        model = regression.fit(train_df)
        require_convergence(model.summary.totalIterations)
        score = 1 / (1 + F.exp(-linear_score(model)))
    return dataset.withColumn("score", score).drop("inputs")

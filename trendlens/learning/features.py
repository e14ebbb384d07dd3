"""Train/test splitting and feature engineering for count columns."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Hold out one in this many labelled repositories. Splitting by ID is deterministic across runs.
TEST_ONE_IN = 5

# Training should stop on its convergence tolerance. Reaching this limit is treated as a failure.
ITERATION_LIMIT = 10_000


def assign_split(is_labelled: Column) -> Column:
    """Assign each repository to the train, test or unlabelled split."""
    labelled_split = F.when(F.col("id") % TEST_ONE_IN == 0, TEST).otherwise(TRAIN)
    return F.when(is_labelled, labelled_split).otherwise(UNLABELLED).alias("split")


def is_training() -> Column:
    """Return a filter condition matching the training split."""
    return F.col("split") == TRAIN


def log_count(count: Column | str) -> Column:
    """Return ``ln(1 + count)``, treating null or negative counts as 0."""
    return F.log1p(F.greatest(count, F.lit(0)))


def feature_array(*features: Column) -> Column:
    """Assemble numeric and boolean features into the ``inputs`` array; null and false become 0."""
    values = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    return F.array(*values).alias("inputs")


def with_feature_vector(rows: DataFrame) -> DataFrame:
    """Add the ``features`` vector that MLlib expects, built from the ``inputs`` array."""
    return rows.withColumn("features", array_to_vector(F.col("inputs")))


def require_convergence(iterations: int) -> None:
    """Raise ``RuntimeError`` if training reached the iteration limit."""
    if iterations >= ITERATION_LIMIT:
        raise RuntimeError(f"the fit did not converge in {iterations} iterations")


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the linear predictor as an expression on ``inputs``, so executors need no model."""
    terms = (
        float(weight) * F.col("inputs")[i]
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))

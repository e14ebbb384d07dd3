"""Predict a repository's language or topics from its other metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.repos import has_topics, is_non_empty, topic_set
from trendlens.functions.text import words
from trendlens.learning.features import is_training, assign_split
from trendlens.learning.voting import predict_top_labels, fit_token_weights

SUGGESTED_TOPICS = 5


def predict_language(repos: DataFrame) -> DataFrame:
    """Predict each repository's most likely language from its topics and full description."""
    tokens = F.concat(
        words("description"), F.transform(topic_set("topics"), _to_tag_token)
    )
    dataset = repos.select(
        "id", assign_split(is_non_empty("language")), "language", tokens.alias("tokens")
    )
    train_df = dataset.filter(is_training()).withColumn("labels", F.array("language"))
    predictions = predict_top_labels(dataset, fit_token_weights(train_df, 1), 1)
    return predictions.withColumn("predicted_language", F.get("best", 0)).drop("best")


def suggest_topics(repos: DataFrame, k: int = SUGGESTED_TOPICS) -> DataFrame:
    """Suggest ``k`` topics per untagged or held-out repository from its description and language."""
    tokens = F.array_append(
        words("description"), _to_tag_token(F.coalesce("language", F.lit("")))
    )
    dataset = repos.select(
        "id", assign_split(has_topics("topics")), "topics", tokens.alias("tokens")
    )
    train_df = dataset.filter(is_training()).withColumn("labels", topic_set("topics"))
    token_weights = fit_token_weights(train_df, k)
    predictions = predict_top_labels(
        dataset.filter(~is_training()).drop("topics"), token_weights, k
    )
    return predictions.withColumnRenamed("best", "suggested")


def _to_tag_token(value: Column) -> Column:
    """Prefix the value with ``#`` so it cannot collide with a description token."""
    return F.concat(F.lit("#"), value)

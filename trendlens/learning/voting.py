"""A sparse multi-label model in which each token votes for the labels it co-occurred with.

A label's score is its base rate plus one weight per token. Each weight is the non-negative
least-squares fit, with an elastic-net penalty, of the label's excess over its base rate in the rows
that contain the token. The penalty drives most weights to exactly zero, and all the rest are used:
a token has at most ``1 / PENALTY_PER_USE`` non-zero weights per label of an average row.

The model is stored as a table and applied with a join, so neither the vocabulary nor the label set
has to fit on one machine, as they would with a dense weight matrix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import join_lookup
from trendlens.operators.ranking import top_n_per_group
from trendlens.sources.scratch import materialize_with_metrics

# The L2 penalty shrinks a weight as if its token had occurred this many more times, at base rates.
RIDGE_PENALTY = 10

# The L1 penalty: a constant term, plus a term per row that contains the token.
PENALTY, PENALTY_PER_USE = 0.75, 0.005

# Scores are fixed-point integers in this unit, so their sums do not depend on row order.
_FIXED_POINT_UNIT = 1e-9

# Added to every row. It makes the most frequent labels candidates, so every row gets a prediction.
_BIAS_TOKEN = ""


def fit_token_weights(examples: DataFrame, k: int) -> DataFrame:
    """Learn each ``token``'s ``votes`` from rows of distinct ``tokens`` and ``labels``.

    Weights are non-negative, so a label without votes can reach a row's top ``k`` only if it is one
    of the ``k`` most frequent labels. Only those need to be candidates for every row.
    """
    # Appending a null label to every row lets one aggregation also count tokens, labels and rows.
    is_bias = F.col("token") == _BIAS_TOKEN
    is_total = F.col("label").isNull()
    counts, metrics = materialize_with_metrics(
        examples.select("labels", _explode_tokens_with_bias())
        .select(
            "token", F.explode(F.array_append("labels", F.lit(None))).alias("label")
        )
        .groupBy("token", "label")
        .count(),
        examples=F.max("count"),
    )
    base_rates = counts.filter(is_bias & ~is_total).select(
        "label", (F.col("count") / F.lit(metrics["examples"])).alias("base_rate")
    )
    token_counts = counts.filter(is_total).select("token", F.col("count").alias("uses"))

    excess = (
        F.col("count")
        - F.col("uses") * (F.col("base_rate") + PENALTY_PER_USE)
        - PENALTY
    )
    pairs = join_lookup(counts.filter(~is_bias & ~is_total), base_rates, ["label"])
    nonzero_pairs = join_lookup(pairs, token_counts, ["token"]).filter(excess > 0)
    top_labels = base_rates.orderBy(F.desc("base_rate"), "label").limit(k)

    def make_vote(weight: Column) -> Column:
        return F.struct(
            "label",
            _to_fixed_point(weight, "weight"),
            _to_fixed_point(F.col("base_rate"), "base"),
        )

    return (
        nonzero_pairs.select(
            "token", make_vote(excess / (F.col("uses") + RIDGE_PENALTY)).alias("vote")
        )
        .union(top_labels.select(F.lit(_BIAS_TOKEN), make_vote(F.lit(0))))
        .groupBy("token")
        .agg(F.collect_list("vote").alias("votes"))
    )


def predict_top_labels(df: DataFrame, token_weights: DataFrame, k: int) -> DataFrame:
    """Replace each row's ``tokens`` with ``best``, its top ``k`` labels by descending score.

    Each row must have a unique ``id``. A model fitted on empty input predicts empty lists.
    """
    passthrough_cols = [name for name in df.columns if name != "tokens"]
    scores = (
        join_lookup(
            df.select(*passthrough_cols, _explode_tokens_with_bias()),
            token_weights,
            ["token"],
            "left",
        )
        .filter(F.col("votes").isNotNull() | (F.col("token") == _BIAS_TOKEN))
        # Partition by id once so the sum, the ranking and the final list share a single shuffle.
        .repartition("id")
        .select(*passthrough_cols, F.inline_outer("votes"))
        .groupBy(*passthrough_cols, "label")
        .agg((F.sum("weight") + F.max("base")).alias("score"))
    )
    ranked_labels = F.sort_array(F.collect_list(F.struct("position", "label")))["label"]
    return (
        top_n_per_group(scores, ["id"], [F.desc("score"), "label"], k)
        .groupBy(*passthrough_cols)
        .agg(F.array_compact(ranked_labels).alias("best"))
    )


def _explode_tokens_with_bias() -> Column:
    return F.explode(F.array_append("tokens", _BIAS_TOKEN)).alias("token")


def _to_fixed_point(value: Column, name: str) -> Column:
    return F.floor(value / _FIXED_POINT_UNIT).alias(name)

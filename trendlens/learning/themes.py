"""Discover themes in repository descriptions without using the repositories' topics.

Most descriptions are only a few words long, too short for topic models that infer a mixture per
document. Instead, we build a graph of words that co-occur more often than expected by chance, treat
its communities as themes, and assign each description to its highest-scoring theme. No frequency
cutoffs are needed: boilerplate co-occurs evenly with all words and so gets little weight. The cost
is linear in the total text length.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numbers import percent
from trendlens.functions.repos import has_topics
from trendlens.functions.text import tokenize_words
from trendlens.operators.communities import communities
from trendlens.operators.graphs import node_degrees
from trendlens.operators.joins import (
    join_lookup,
    make_lookup_joiner,
    materialize_with_size,
)
from trendlens.operators.ranking import top_n_per_group
from trendlens.sources.scratch import materialize, materialize_with_metrics

# Two words co-occur if they are at most this many positions apart.
COOCCURRENCE_WINDOW = 4

# Weights are fixed-point integers in this unit, so their sums do not depend on row order.
_FIXED_POINT_UNIT = 0.001

KEYWORDS_PER_THEME = 8


def description_themes(repos: DataFrame) -> DataFrame:
    """Count repositories by theme and creation year, with their share of that year's described ones.

    Each ``theme`` is named after the first of its ``keywords``. Descriptions that match no theme are
    counted under a null theme, so each year's shares sum to 100. ``untagged_count`` counts the
    repositories that have no topics and are therefore missed by topic trends.
    """
    tokenized, text_count = _tokenize_descriptions(repos)
    vocabulary = materialize(word_themes(tokenized, text_count))
    keywords = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    themes = (
        top_n_per_group(
            vocabulary, ["community"], [F.desc("strength"), "word"], KEYWORDS_PER_THEME
        )
        .groupBy("community")
        .agg(keywords.alias("keywords"))
    )
    texts_with_year = tokenized.filter(F.col("year").isNotNull())
    counts = (
        _with_theme(texts_with_year, vocabulary)
        .groupBy("community", "year")
        .agg(
            F.count("*").alias("repo_count"),
            F.count_if("untagged").alias("untagged_count"),
        )
    )
    return (
        join_lookup(counts, texts_with_year.groupBy("year").count(), ["year"])
        .join(themes, "community", "left")
        .select(
            F.get("keywords", 0).alias("theme"),
            "keywords",
            "year",
            "repo_count",
            "untagged_count",
            percent("repo_count", "count").alias("share_pct"),
        )
    )


def word_themes(texts: DataFrame, text_count: int) -> DataFrame:
    """Return the ``community``, ``strength`` and ``backing`` of each ``word`` in the graph.

    ``backing`` is the strength per text that contains the word. Edges are weighted by the
    log-likelihood ratio of their co-occurrence count against independence (Dunning, 1993).
    """
    doc_freqs, vocab_size = materialize_with_size(
        texts.select(_explode_distinct_words()).groupBy("word").count()
    )
    pair = F.split("pair", " ")
    edges = (
        texts.select(F.explode(_cooccurring_pairs(F.col("words"))).alias("pair"))
        .groupBy("pair")
        .agg(pair[0].alias("src"), pair[1].alias("dst"), F.count("*").alias("together"))
    )
    for endpoint in ("src", "dst"):
        edges = make_lookup_joiner(edges, [endpoint], vocab_size)(
            doc_freqs.toDF(endpoint, f"{endpoint}_uses")
        )
    observed = F.col("together")
    expected = F.col("src_uses") / text_count * F.col("dst_uses")
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    weight = F.greatest(
        F.ceil(log_likelihood_ratio / _FIXED_POINT_UNIT), F.lit(1)
    ).alias("weight")
    edges = materialize(edges.filter(observed > expected).select("src", "dst", weight))
    word_communities = (
        communities(edges)
        .join(node_degrees(edges), "node")
        .withColumnRenamed("node", "word")
    )
    strength_per_text = F.ceil(F.col("strength") / F.col("count")).alias("backing")
    return word_communities.join(doc_freqs, "word").select(
        "word", "community", "strength", strength_per_text
    )


def _tokenize_descriptions(repos: DataFrame) -> tuple[DataFrame, int]:
    """Return the tokenized non-blank descriptions and their count. Stop words are null in ``words``."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    tokens = tokenize_words("description")
    masked_tokens = F.transform(
        tokens, lambda word: F.when(~word.isin(stop_words), word)
    )
    texts, metrics = materialize_with_metrics(
        repos.filter(F.trim("description") != "").select(
            "id",
            F.col("created_year").alias("year"),
            (~has_topics("topics")).alias("untagged"),
            masked_tokens.alias("words"),
        ),
        count=F.count("*"),
    )
    return texts, metrics["count"]


def _cooccurring_pairs(words: Column) -> Column:
    """Return the distinct pairs of different words within the window, each sorted and space-joined."""

    def build_pairs(word: Column, index: Column) -> Column:
        context = F.filter(
            F.slice(words, index + 2, COOCCURRENCE_WINDOW), lambda other: other != word
        )
        return F.transform(
            context,
            lambda other: F.concat_ws(
                " ", F.least(word, other), F.greatest(word, other)
            ),
        )

    return F.array_distinct(F.flatten(F.transform(words, build_pairs)))


def _explode_distinct_words() -> Column:
    """Explode to one row per distinct word, or a single null row for a text with no words."""
    return F.explode_outer(F.array_compact(F.array_distinct("words"))).alias("word")


def _with_theme(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Assign each text the ``community`` with the highest total ``backing`` over its words."""
    text_words = texts.select("id", "year", "untagged", _explode_distinct_words())
    return (
        join_lookup(text_words, vocabulary, ["word"], "left")
        .repartition("id")
        .groupBy("id", "year", "untagged", "community")
        .agg(F.struct(F.sum("backing"), "community").alias("choice"))
        .groupBy("id", "year", "untagged")
        .agg(F.max("choice")["community"].alias("community"))
    )

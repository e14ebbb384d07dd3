"""Queries that run each corpus operator with production settings on a full data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.class_model import fit_and_score
from trendlens.llm.corpus import in_fold, read_documents, read_labels
from trendlens.llm.expressions import text_or_empty
from trendlens.llm.language_id import fit_language_model, with_language
from trendlens.llm.line_chunks import remove_repeated_chunks
from trendlens.llm.mixing import mix_sources
from trendlens.llm.packing import pack_sequences
from trendlens.llm.quality_model import fit_quality_model, with_quality_score
from trendlens.llm.quality_rules import BASE_RULES, apply_rules
from trendlens.llm.sharding import write_shards
from trendlens.llm.simhash import near_duplicate_groups
from trendlens.llm.tokenizing import read_vocabulary
from trendlens.sources.files import join_path
from trendlens.sources.scratch import scratch_folder

QUALITY_THRESHOLD = 0.7
SHARDS = 8
VOCABULARY = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_ID = 1
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2

# The holdout fold excluded from each model's training data, as (fold index, number of folds).
QUALITY_HOLDOUT = (2, 4)
FLUENCY_HOLDOUT = (0, 10)
LANGUAGE_HOLDOUT = (0, 5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled good, training on 75% of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*QUALITY_HOLDOUT)
    model = fit_quality_model(docs, read_labels(spark, data_dir).filter(~held_out))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return with_quality_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus more evenly across sources, keeping the same token budget."""
    return mix_sources(read_documents(spark, data_dir)).docs


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight shuffled shards and read back each document's shard and slot."""
    output_dir = join_path(scratch_folder(spark, "shards"), "documents")
    text_bytes = text_or_empty().cast("binary")
    return write_shards(read_documents(spark, data_dir), output_dir, SHARDS).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    vocabulary = read_vocabulary(VOCABULARY, tokenizers)
    sequences = pack_sequences(
        read_documents(spark, data_dir), vocabulary, SEQUENCE_LENGTH, END_ID
    )
    checksum = F.crc32(F.substring("ids", 4 * F.col("offset") + 1, 4 * F.col("length")))
    return (
        sequences.select("sequence_id", "ids", F.inline("pieces"))
        .withColumn("ids_crc32", checksum)
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class bigram model on 90% of the corpus and return each document's log10 probability."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*FLUENCY_HOLDOUT)
    model, scores = fit_and_score(docs, ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its failed quality rules, and whether it is kept."""
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return apply_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *[f"counts.{name}" for name in count_fields],
        base_failed.alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passages that appear earlier in the corpus."""
    return remove_repeated_chunks(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, training on 80% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    return with_language(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )

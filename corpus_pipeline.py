"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input columns, regardless of their names. Every stage processes texts of any
length without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import queries as settings
from trendlens.llm.corpus import in_fold, read_documents
from trendlens.llm.expressions import has_word
from trendlens.llm.language_id import fit_language_model, filter_by_language
from trendlens.llm.line_chunks import remove_repeated_chunks
from trendlens.llm.mixing import mix_sources
from trendlens.llm.packing import pack_sequences
from trendlens.llm.simhash import drop_near_duplicates
from trendlens.llm.tokenizing import read_vocabulary
from trendlens.sources.scratch import materialize_as_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose top language probability is below 0.5.

    The model is trained on the documents in the data directory, so the input needs no language
    labels. Null and empty texts are dropped, as are all texts if the directory has no labelled
    documents. A probability of exactly 0.5 passes. Other nulls and duplicate rows have no effect.
    """
    train_df = read_documents(spark, sf_dir).filter(
        ~in_fold(*settings.LANGUAGE_HOLDOUT)
    )
    return filter_by_language(docs, fit_language_model(train_df))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages and drop documents that have no words left as a result.

    Texts that were already null or empty are kept. Duplicate rows that contain a passage are
    reduced to one row. Null ids sort last.
    """
    removed_col = _unused_name(docs, "removed_lines")
    cleaned_df = remove_repeated_chunks(docs, name=removed_col)
    return cleaned_df.filter((F.size(removed_col) == 0) | has_word(F.col("text"))).drop(
        removed_col
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and empty texts form one group, and duplicate rows are reduced to one row. Null ids sort
    last.
    """
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Upsampled copies keep their id.

    Null is treated as its own source, and equally sized sources are treated alike. A null or empty
    text counts as one token. Duplicate rows and rows with null ids are sampled independently.
    """
    temp_cols = (_unused_name(docs, "epoch"), _unused_name(docs, "progress"))
    return mix_sources(docs, names=temp_cols).docs.drop(*temp_cols)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into padded sequences.

    A null or empty text yields only the end token. Rows that share an id are all packed, and ties
    between equal-length segments are broken in seeded random order. Other columns are ignored.
    """
    vocabulary = read_vocabulary(settings.VOCABULARY)
    return pack_sequences(docs, vocabulary, settings.SEQUENCE_LENGTH, settings.END_ID)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in a data directory and return the packed sequences.

    Intermediate results are written as Parquet to the shared directory for the next stage to read.
    """
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _unused_name(docs: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name

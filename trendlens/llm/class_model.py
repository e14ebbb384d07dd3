"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

A text is tokenized into its ASCII-lowercased words followed by one end token. The vocabulary stores
the exact count and the class of every training word. It grows with the corpus, so it stays
distributed across the executors. The classes are learned in ``word_classes``.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from trendlens.llm.arrow_text import (
    with_small_arrow_batches,
    join_strings,
    lengths_to_offsets,
    iter_text_chunks,
    segment_sums,
)
from trendlens.llm.word_classes import (
    CHUNK_BYTES,
    ItemClasses,
    cluster_items,
    assign_word_classes,
    split_lowercase_words,
    collect_top_words,
    look_up_ranks,
    add_boundary_markers,
)
from trendlens.schemas import DOUBLE, INT, LONG, STRING, make_schema
from trendlens.sources.scratch import materialize_as_table

# Number of frequent words whose entries are broadcast to tasks (at most 21 MB). All other words are
# looked up with a join, so this limit does not affect counts or classes.
MAX_BROADCAST_WORDS = 2**18

# A class is stored in one byte.
MAX_CLASSES = 256


class BroadcastVocabulary(NamedTuple):
    """The lookup data sent to each task: ``entries`` for frequent words, and the item classes."""

    entries: pa.Table
    item_classes: ItemClasses
    smoothing: float


class ClassBigramModel(NamedTuple):
    """A fitted model. ``tokens`` and ``types`` are the total and distinct training token counts."""

    vocabulary: DataFrame
    carried: BroadcastVocabulary
    # Per class bigram: log10 of the transition probability over the next class's smoothed count.
    steps: np.ndarray
    ends: int
    tokens: int
    types: int


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    classes: int = 48,
    single_words: int = 2048,
    ending_groups: int = 1024,
    smoothing: float = 0.1,
    carried_words: int = MAX_BROADCAST_WORDS,
) -> tuple[ClassBigramModel, DataFrame]:
    """Fit a model on the rows matching ``is_training`` and score all rows as in ``score_documents``.

    Every training word is counted and classified. Counting class bigrams and scoring both need the
    class of every token, so they share a single lookup.

    ``single_words`` and ``ending_groups`` set how many individual words and suffix groups are
    clustered into classes before each word is reassigned independently. Transitions and emissions
    use additive ``smoothing``, with one extra word per class for out-of-vocabulary words. Null text
    is treated as empty, duplicate rows are counted each time, and a word keeps its class on a tie.
    """
    if not 2 <= classes <= MAX_CLASSES or smoothing <= 0:
        raise ValueError(
            f"the model needs 2 to {MAX_CLASSES} classes, and smoothing above zero"
        )
    training_docs = docs.where(is_training)
    item_classes = cluster_items(training_docs, classes, single_words, ending_groups)
    vocabulary = materialize_as_table(assign_word_classes(training_docs, item_classes))
    entries = collect_top_words(vocabulary.drop("moved"), carried_words)
    broadcast_vocab = BroadcastVocabulary(entries, item_classes, smoothing)

    texts = docs.select("doc_id", is_training.alias("is_training"), "text")
    classified = materialize_as_table(
        _classify_tokens(texts, broadcast_vocab, vocabulary)
    )
    class_bigrams = _count_class_bigrams(classified.where("is_training"), classes)
    class_sizes = vocabulary.groupBy("word_class").count().toArrow()
    type_counts = np.bincount(
        class_sizes["word_class"].to_numpy(), class_sizes["count"].to_numpy(), classes
    )
    transitions = (class_bigrams + smoothing) / (class_bigrams + smoothing).sum(
        axis=1, keepdims=True
    )
    transition_scores = np.log10(
        transitions / (class_bigrams.sum(axis=0) + smoothing * (type_counts + 1))
    )
    num_ends = int(class_bigrams[0].sum())
    num_tokens = int(class_bigrams.sum())
    model = ClassBigramModel(
        vocabulary,
        broadcast_vocab,
        transition_scores,
        num_ends,
        num_tokens,
        int(type_counts.sum()) + (num_ends > 0),
    )
    return model, _compute_scores(classified, model)


def fit_class_model(docs: DataFrame, **kwargs) -> ClassBigramModel:
    """Fit a model on all rows, passing ``kwargs`` to ``fit_and_score``. Only ``text`` is read."""
    return fit_and_score(
        docs.select(F.lit(0).alias("doc_id"), "text"), F.lit(True), **kwargs
    )[0]


def score_documents(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the full, untruncated text. ``unigram_score`` is a baseline
    that uses only the smoothed word counts, to show what the classes add. A null or empty text has
    only the end token. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input gives empty output. A model fitted on empty input treats every token as unknown.
    """
    texts = docs.select("doc_id", "text")
    return _compute_scores(
        _classify_tokens(texts, model.carried, model.vocabulary), model
    )


def _compute_scores(classified: DataFrame, model: ClassBigramModel) -> DataFrame:
    transition_scores = model.steps
    smoothing = model.carried.smoothing

    @F.arrow_udf("double")
    def sum_transition_scores(classes: pa.Array, corrections: pa.Array) -> pa.Array:
        sequence, offsets = _build_class_sequence(classes, corrections)
        return pa.array(
            segment_sums(transition_scores[sequence[:-1], sequence[1:]], offsets)
        )

    log_count_sum = F.col("count_sum") + math.log10(model.ends + smoothing)
    log_total_count = math.log10(model.tokens + smoothing * (model.types + 1))
    return (
        classified.withColumn("n_tokens", F.length("classes").cast("long"))
        .withColumn("score", log_count_sum + sum_transition_scores("classes", "moves"))
        .select(
            "doc_id",
            "n_tokens",
            (F.col("known_words") + int(model.ends > 0)).alias("n_known"),
            "score",
            F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
            (log_count_sum - F.col("n_tokens") * log_total_count).alias(
                "unigram_score"
            ),
        )
    )


def _classify_tokens(
    docs: DataFrame, broadcast_vocab: BroadcastVocabulary, vocabulary: DataFrame
) -> DataFrame:
    """Replace ``text`` with ``known_words``, ``count_sum`` (summed log10 counts) and token classes.

    ``classes`` has one byte per token, based on the broadcast vocabulary alone. ``moves`` holds the
    position and correct class of each word whose class the full vocabulary overrides.
    """
    passthrough_cols = {
        field.name: field.dataType for field in docs.drop("text").schema
    }
    # Each row is either a text's partial result, or a non-broadcast word with its occurrences.
    partial_schema = make_schema(
        serial=LONG,
        **passthrough_cols,
        classes=BinaryType(),
        known_words=LONG,
        count_sum=DOUBLE,
        word=STRING,
        users=ArrayType(LONG),
        places=ArrayType(INT),
    )
    arrow_schema = to_arrow_schema(partial_schema)
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed_docs = with_small_arrow_batches(docs).select(row_id, "*")
    partial_results = materialize_as_table(
        indexed_docs.mapInArrow(
            lambda batches: _look_up_words(batches, broadcast_vocab, arrow_schema),
            partial_schema,
        )
    )

    packed_correction = F.col("places").cast("long") * MAX_CLASSES + F.col("word_class")
    rare_word_stats = (
        partial_results.select("word", "users", "places")
        .join(vocabulary.hint("merge"), "word")
        .select(
            F.inline(F.arrays_zip("users", "places")), "count", "word_class", "moved"
        )
        .groupBy(F.col("users").alias("serial"))
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("count") / broadcast_vocab.smoothing + 1)).alias(
                "more_counts"
            ),
            F.collect_list(F.when(F.col("moved"), packed_correction)).alias("moves"),
        )
    )
    text_stats = partial_results.where(F.col("serial").isNotNull())
    return text_stats.join(rare_word_stats.hint("merge"), "serial", "left").select(
        *passthrough_cols,
        (F.col("known_words") + F.coalesce("more_known", F.lit(0))).alias(
            "known_words"
        ),
        (F.col("count_sum") + F.coalesce("more_counts", F.lit(0))).alias("count_sum"),
        "classes",
        F.coalesce("moves", F.array()).alias("moves"),
    )


def _look_up_words(
    batches: Iterator[pa.RecordBatch],
    broadcast_vocab: BroadcastVocabulary,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield per-text results that treat non-broadcast words as unknown, and those words' occurrences."""

    def make_batch(num_rows: int, **values) -> pa.RecordBatch:
        columns = [
            values.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
        ]
        return pa.record_batch(columns, schema=schema)

    # Unmatched words have rank -1, which indexes the default appended to each lookup array.
    vocab_words = broadcast_vocab.entries["word"].combine_chunks()
    log_counts = np.log10(
        np.append(broadcast_vocab.entries["count"].to_numpy(), 0)
        + broadcast_vocab.smoothing
    )
    vocab_classes = np.append(
        broadcast_vocab.entries["word_class"].to_numpy(), 0
    ).astype(np.uint8)
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
            chunk, batch = batch[: len(texts)], batch[len(texts) :]
            words, text_indices = split_lowercase_words(texts)
            ranks = look_up_ranks(words, vocab_words)
            rare_words = words.filter(ranks < 0).dictionary_encode()
            codes, classes = rare_words.indices.to_numpy(), vocab_classes[ranks]
            classes[ranks < 0] = broadcast_vocab.item_classes.of(rare_words.dictionary)[
                codes
            ]
            text_offsets = lengths_to_offsets(
                np.bincount(text_indices, minlength=len(texts))
            )
            yield make_batch(
                len(texts),
                **{name: chunk[name] for name in chunk.schema.names if name != "text"},
                classes=[
                    text_classes.tobytes() + b"\0"
                    for text_classes in np.split(classes, text_offsets[1:-1])
                ],
                known_words=np.bincount(text_indices[ranks >= 0], minlength=len(texts)),
                count_sum=segment_sums(log_counts[ranks], text_offsets),
            )
            rare_positions = np.flatnonzero(ranks < 0)[np.argsort(codes)]
            rare_text_indices = text_indices[rare_positions]
            word_offsets = lengths_to_offsets(np.bincount(codes))
            yield make_batch(
                len(rare_words.dictionary),
                word=rare_words.dictionary,
                users=pa.ListArray.from_arrays(
                    word_offsets, chunk["serial"].take(rare_text_indices)
                ),
                places=pa.ListArray.from_arrays(
                    word_offsets,
                    (rare_positions - text_offsets[rare_text_indices]).astype(np.int32),
                ),
            )


def _build_class_sequence(
    classes: pa.Array, corrections: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corrected token classes, concatenated after one end token, and the text offsets."""
    offsets = lengths_to_offsets(pc.binary_length(classes).to_numpy())
    sequence = np.insert(
        np.frombuffer(join_strings(classes).as_buffer(), np.uint8), 0, 0
    )
    positions, corrected_classes = np.divmod(
        corrections.flatten().to_numpy(), MAX_CLASSES
    )
    sequence[1 + offsets[corrections.value_parent_indices().to_numpy()] + positions] = (
        corrected_classes
    )
    return sequence, offsets


def _count_class_bigrams(classified: DataFrame, num_classes: int) -> np.ndarray:
    """Return the matrix of class bigram counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_classes**2, dtype=np.int64)
        for batch in batches:
            sequence, _ = _build_class_sequence(batch["classes"], batch["moves"])
            np.add.at(counts, sequence[:-1] * np.uint16(num_classes) + sequence[1:], 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = classified.select("classes", "moves").mapInArrow(
        count_partition, "cell long, count long"
    )
    cells, counts = partial_counts.groupBy("cell").agg(F.sum("count")).toArrow().columns
    return np.bincount(cells.to_numpy(), counts.to_numpy(), num_classes**2).reshape(
        num_classes, num_classes
    )

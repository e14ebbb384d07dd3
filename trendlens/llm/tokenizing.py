"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trendlens.llm.arrow_text import lengths_to_offsets, iter_text_chunks, split_words

_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Splits a word into its leading Latin letters (the stem) and the rest. Matches only if the stem is
# followed by ASCII punctuation, a digit or the end of the word.
_STEM_AND_REST_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>(?:[!-@\[-`{-~].*)?)$"

# Synthetic text covering the whitespace, case, punctuation and scripts on which tokenizers differ.
_PROBE_TEXT = (
    " It's  WE'RE, naïve Ünḯcode x2 3.14\n\tΟΔΟΣ 漢字 (so)... a b <|endoftext|>end "
)


def read_vocabulary(name: str, directory: str | None = None) -> str:
    """Read a vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """A tokenizer that neither adds special tokens nor truncates.

    If the vocabulary has an end-of-word suffix, a word's token ids do not depend on its context.
    Each distinct word is then encoded once and the result reused, giving the same ids much faster.
    """

    def __init__(self, vocabulary: str) -> None:
        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        model = json.loads(vocabulary)["model"]
        probe = pa.array([_PROBE_TEXT])
        self._word_ends = None
        if suffix := model.get("end_of_word_suffix"):
            self._word_ends = [
                token_id
                for token, token_id in model["vocab"].items()
                if token.endswith(suffix)
            ]
            if not self._by_word(probe).equals(self._plainly(probe)):
                self._word_ends = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text gives an empty list."""
        if self._word_ends is None or not len(texts):
            return self._plainly(texts)
        return self._by_word(texts)

    def _plainly(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in iter_text_chunks(texts, 128 * 1024):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(parts)

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        dictionaries, occurrences = [], []
        for chunk in iter_text_chunks(texts):
            words, text_indices = split_words(chunk)
            encoded = words.dictionary_encode()
            dictionaries.append(encoded.dictionary)
            occurrences.append(
                (
                    encoded.indices,
                    np.searchsorted(text_indices, np.arange(len(chunk) + 1)),
                )
            )
        unified = pa.concat_arrays(dictionaries).dictionary_encode()
        word_token_ids = self._words(unified.dictionary)
        parts = []
        for dict_offset, (word_indices, text_offsets) in zip(
            lengths_to_offsets(list(map(len, dictionaries))), occurrences
        ):
            parts.append(
                _concat_lists(
                    word_token_ids.take(
                        unified.indices[dict_offset:].take(word_indices)
                    ),
                    text_offsets,
                )
            )
        return pa.concat_arrays(parts)

    def _words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, reusing stem ids across words that differ only in case or after the stem."""
        parts = pc.extract_regex(words, _STEM_AND_REST_PATTERN)
        stems = pc.utf8_lower(pc.struct_field(parts, "stem")).dictionary_encode()
        remainders = pc.coalesce(
            pc.struct_field(parts, "rest"), words
        ).dictionary_encode()
        empty_stem_ids = pa.array([[]], _TOKEN_IDS_TYPE)
        token_ids = [
            empty_stem_ids,
            self._stems(stems.dictionary),
            self._plainly(remainders.dictionary),
        ]
        stem_rows = 1 + stems.indices.fill_null(-1).to_numpy()
        remainder_rows = 1 + len(stems.dictionary) + remainders.indices.to_numpy()
        interleaved = pa.concat_arrays(token_ids).take(
            np.column_stack([stem_rows, remainder_rows]).ravel()
        )
        return _concat_lists(interleaved, np.arange(0, len(interleaved) + 1, 2))

    def _stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode many stems in one call, then split the ids at end-of-word tokens."""
        offsets = np.append(np.arange(0, len(stems), 256), len(stems))
        lines = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, stems.cast(pa.string())), " "
        )
        token_ids = self._plainly(lines).flatten()
        end_offsets = np.flatnonzero(np.isin(token_ids.to_numpy(), self._word_ends)) + 1
        if len(end_offsets) != len(stems):
            return self._plainly(stems)
        return pa.ListArray.from_arrays(np.append(0, end_offsets), token_ids)


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)

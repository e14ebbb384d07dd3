"""Tests for tokenization and first-fit decreasing sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import bag, rows
from tests.llm.samples import documents, make_documents, generate_text, read_rows
from trendlens.llm.packing import first_fit_decreasing, pack_sequences
from trendlens.llm.queries import VOCABULARY, packed_pieces
from trendlens.llm.sharding import MAX_BUCKET_TASKS
from trendlens.llm.tokenizing import Encoder, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(VOCABULARY)


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 20), max_size=60))
@settings(deadline=None)
def test_first_fit_decreasing_matches_linear_scan(sizes):
    free_space = [20] * len(sizes)
    expected = [None] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        expected[item] = next(
            i for i, free in enumerate(free_space) if free >= sizes[item]
        )
        free_space[expected[item]] -= sizes[item]
    assert first_fit_decreasing(sizes, 20).tolist() == expected


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    # Build synthetic texts from fragments that could make tokenization depend on adjacent words.
    parts = [*"aAéÉßÿÞ×µΣςİıǅ漢🙂'’<|>.,!_-09½ \t\n\x0b\x1c\x85\xa0 ̸́‍\x00"]
    parts += [
        "'s",
        "'RE",
        "'ll",
        "word",
        "Über",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        " ",
        " ",
    ]
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(parts, k=n % 25)) for n in range(6000))]
    texts += [f"x{chr(codepoint)} {chr(codepoint)}X" for codepoint in range(0x250)]
    vocabulary = read_vocabulary(name)
    encoder = Encoder(vocabulary)
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        vocabulary, texts
    )
    for batch in ([], [None], ["?"], ["word"]):
        assert encoder.encode(
            pa.array(batch, pa.string())
        ).to_pylist() == reference_token_ids(vocabulary, batch)


def test_groups_in_same_task_are_packed_independently(spark, vocabulary, configure):
    docs = documents(
        spark, make_documents(generate_text(seed, 5 + seed % 40) for seed in range(150))
    )
    expected = rows(pack_sequences(docs, vocabulary, 128, group_bytes=8_000))
    assert len({sequence_id >> 32 for sequence_id, *_ in expected}) > 2
    configure({MAX_BUCKET_TASKS.setting: "2"})
    assert rows(pack_sequences(docs, vocabulary, 128, group_bytes=8_000)) == expected


def test_edge_case_rows_round_trip_through_packing(odd_docs, odd_rows, vocabulary):
    sequences = rows(
        pack_sequences(odd_docs, vocabulary, 100, pad_id=7, group_bytes=400_000)
    )
    parts_by_doc = defaultdict(list)
    for _, n_tokens, content, pieces in sequences:
        ids, position = np.frombuffer(content, "<u4").tolist(), 0
        for doc_id, copy, doc_tokens, start, length, offset in pieces:
            assert offset == position and (
                length == 100 or start + length == doc_tokens
            )
            parts_by_doc[doc_id, copy].append((start, ids[offset : offset + length]))
            position += length
        assert position == n_tokens and ids[position:] == [7] * (100 - position)
    actual = [
        (key[0], *[n for _, ids in sorted(parts) for n in ids])
        for key, parts in parts_by_doc.items()
    ]
    expected = reference_token_ids(vocabulary, [row["text"] for row in odd_rows])
    assert Counter(actual) == Counter(
        (r["doc_id"], *ids, 1) for r, ids in zip(odd_rows, expected)
    )
    assert len({sequence[0] for sequence in sequences}) == len(sequences)


def test_packed_pieces_have_valid_checksums_and_minimal_padding(
    spark, sample_dir, vocabulary
):
    docs = read_rows(sample_dir)
    encoded = reference_token_ids(vocabulary, [row["text"] for row in docs])
    ids = {
        row["doc_id"]: np.array([*tokens, 1], "<u4")
        for row, tokens in zip(docs, encoded)
    }
    pieces = rows(packed_pieces(spark, sample_dir))
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        assert doc_tokens == len(ids[doc_id])
    total_tokens = sum(piece[2] for piece in pieces)
    assert total_tokens == sum(map(len, ids.values()))
    assert total_tokens > 0.995 * 2048 * len({piece[5] for piece in pieces})


def test_packing_depends_on_seed_not_partitioning(spark, vocabulary):
    docs = documents(spark, make_documents(generate_text(i, i % 9) for i in range(200)))
    packed = bag(pack_sequences(docs, vocabulary, 32, group_bytes=9000))
    assert (
        bag(pack_sequences(docs.repartition(5), vocabulary, 32, group_bytes=9000))
        == packed
    )
    assert bag(pack_sequences(docs, vocabulary, 32, seed=1, group_bytes=9000)) != packed


def test_empty_input(no_docs, vocabulary):
    assert rows(pack_sequences(no_docs, vocabulary)) == []

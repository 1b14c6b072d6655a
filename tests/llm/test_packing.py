"""Tests for Karmarkar-Karp partitioning and the round trip through packed sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm import packing, queries
from blotter.llm.tokens import TOKEN_ID_DTYPE, Encoder, get_vocabulary_path
from tests.llm.corpora import make_docs_df, generate_text, read_rows

VOCABULARY = "word_bpe_49k.json"


def encode_rows(rows):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(VOCABULARY))
    return [
        (i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
        for i, t in rows
    ]


def reference_karmarkar_karp(lengths, num_windows):
    """Return the window totals, storing each partial partition as a dense, sorted list."""
    partials = [
        (index, [0] * (num_windows - 1) + [length])
        for index, length in enumerate(lengths)
    ]
    while len(partials) > 1:
        partials.sort(key=lambda partial: (partial[1][0] - partial[1][-1], partial[0]))
        (index, a), (_, b), *partials = partials
        partials.append((index, sorted(x + y for x, y in zip(a, reversed(b)))))
    return [total for total in partials[0][1] if total]


@pytest.mark.parametrize("count", [1, 2, 3, 17, 80])
def test_karmarkar_karp_matches_reference(count):
    lengths = random.Random(count).choices(range(1, 300), k=60)
    windows = packing.karmarkar_karp_partition(dict(enumerate(lengths)), count)
    assert [total for total, _ in windows] == reference_karmarkar_karp(lengths, count)
    assert all(total == sum(lengths[n] for n in members) for total, members in windows)
    assert sorted(n for _, members in windows for n in members) == list(range(60))


def test_window_count_increases_until_all_fit_capacity():
    assert sorted(packing.pack_windows([6, 6, 6, 10], capacity=10)) == [
        [0],
        [1],
        [2],
        [3],
    ]
    assert packing.pack_windows([], capacity=10) == []
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack_windows([11], capacity=10)


def test_each_token_is_in_exactly_one_chunk_and_sequences_have_no_gaps(
    spark, any_corpus
):
    chunks = queries.packed_pieces(spark, any_corpus).collect()
    unmatched = Counter(
        (c.doc_id, c.doc_tokens, c.start, c.length, c.ids_crc32) for c in chunks
    )
    chunk_lengths = {(c.doc_id, c.doc_tokens, c.start): c.length for c in chunks}
    for doc_id, ids in encode_rows(read_rows(any_corpus)):
        start = 0
        while start < len(ids):
            length = chunk_lengths[doc_id, len(ids), start]
            checksum = zlib.crc32(
                np.array(ids[start : start + length], TOKEN_ID_DTYPE).tobytes()
            )
            unmatched[doc_id, len(ids), start, length, checksum] -= 1
            start += length
    assert not any(unmatched.values())

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert all(size <= 2048 for size in sequence_lengths.values())
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 2048 + 1


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark, as_on_a_cluster):
    rows = [(n, generate_text(n, 3 * n)) for n in range(60)]
    encoder = Encoder.from_file(get_vocabulary_path(VOCABULARY), end_id=1)
    chunks_df = packing.chunk_documents(
        make_docs_df(spark, rows), encoder, capacity=100, max_rest=30
    )
    packed_df = packing.pack(chunks_df, capacity=100, group_size=70)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 7, 100).collect()
    }
    ids_by_doc = dict(encode_rows(rows))
    for chunk in packed_df.collect():
        actual_ids = np.frombuffer(sequences[chunk.sequence_id].ids, TOKEN_ID_DTYPE)[
            chunk.offset :
        ][: chunk.length]
        assert (
            actual_ids.tolist()
            == ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        map(len, ids_by_doc.values())
    )


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    rows = [(n, 0, n, np.full(n, 9, TOKEN_ID_DTYPE).tobytes()) for n in (3, 4)]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    padded = (
        packing.assemble_sequences(packed_df, pad_id=300, capacity=6)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in padded] == [
        [9] * 3 + [300] * 3,
        [9] * 4,
    ]

"""Tests for piecewise tokenization, variable-length encoding and token file round trips."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models

from blotter.llm import queries, token_files
from blotter.llm.tokens import TOKEN_ID_DTYPE, Encoder, get_vocabulary_path
from tests.comparison import values
from tests.llm.corpora import (
    assert_same_rows,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"


def reference_encode(path, texts, end_id=0):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [
        np.array([*encoding.ids, end_id], TOKEN_ID_DTYPE).tobytes()
        for encoding in encodings
    ]


def assert_encoder_matches_reference(path, texts):
    encoder = Encoder.from_file(path, 0)
    cache = {}
    expected = reference_encode(path, texts)
    for _ in ("afresh", "from memory"):
        batches = encoder.encode([pa.record_batch({"text": texts})], cache)
        assert [
            ids for batch in batches for ids in batch["ids"].to_pylist()
        ] == expected


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name):
    fragments = [
        *"  \n\n\t\r.,'sA1é\u0301\xa0\x85\u2003\u3000\x1cΣЖ東😀<",
        "the",
        "<|endoftext|>",
    ]
    samples = np.random.default_rng(1).choice(fragments, (4_000, 12))
    assert Encoder.from_file(get_vocabulary_path(name), 0).style
    assert_encoder_matches_reference(
        get_vocabulary_path(name),
        [*map("".join, samples), *(text for _, text in make_edge_case_rows())],
    )


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_encoding_matches_reference_for_common_alphabets(name):
    characters = map(chr, range(0x500))
    assert_encoder_matches_reference(
        get_vocabulary_path(name), [f"{c} a{c} {c}b\n{c}{c}, z" for c in characters]
    )
    assert_encoder_matches_reference(
        get_vocabulary_path(name), ["x " * 2**19, "", None]
    )


def test_falls_back_to_full_text_encoding_when_tokens_span_words(tmp_path):
    vocabulary = {"q": 0, " ": 1, "q ": 2, "q q": 3}
    Tokenizer(models.BPE(vocabulary, [("q", " "), ("q ", "q")])).save(
        str(tmp_path / "own.json")
    )
    assert_encoder_matches_reference(str(tmp_path / "own.json"), ["q q q", "", "qq q"])


@settings(deadline=None, derandomize=True)
@given(
    strategies.lists(
        strategies.one_of(strategies.integers(0, 256**n - 1) for n in range(5))
    )
)
def test_rank_encoding_round_trips(ranks):
    control, data = token_files.encode_ranks(np.array(ranks, TOKEN_ID_DTYPE))
    assert token_files.decode_ranks(control, data, len(ranks)).tolist() == ranks


def test_control_bytes_are_stored_separately_from_data():
    control, data = token_files.encode_ranks(
        np.array([0xFF, 0x100, 0x30201, 0x7060504, 9])
    )
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [0xFF, 0, 1, 1, 2, 3, 4, 5, 6, 7, 9, 0, 0, 0]


def test_token_files_contain_all_documents_in_doc_id_order(spark, any_corpus):
    rows = read_rows(any_corpus)
    index_df = queries.token_file_index(spark, any_corpus)
    encoded_texts = reference_encode(
        get_vocabulary_path(BYTE_VOCABULARY), [text for _, text in rows]
    )
    expected = [
        (row[0], len(ids) // 4, zlib.crc32(ids))
        for row, ids in zip(rows, encoded_texts)
    ]
    assert_same_rows(index_df.drop("start"), expected)
    index_rows = values(index_df, "start", "doc_id", "n_tokens")
    assert [doc_id for _, doc_id, _ in index_rows] == values(index_df, "doc_id")
    assert [start for start, _, _ in index_rows] == [
        0,
        *(s + n for s, _, n in index_rows),
    ][:-1]


def test_many_small_files_sort_in_corpus_order(spark, tmp_path, as_on_a_cluster):
    path = get_vocabulary_path(BYTE_VOCABULARY)
    texts = [generate_text(n, 100) for n in range(120)]
    docs_df = make_docs_df(spark, list(enumerate(texts))[::-1])
    token_files.write_corpus(
        docs_df, Encoder.from_file(path, 0), str(tmp_path), ids_per_file=1_000
    )
    stored_rows = values(token_files.read_corpus(spark, str(tmp_path)), "start", "ids")
    assert [ids for _, ids in stored_rows] == reference_encode(path, texts)

    file_contents = [
        file.read_bytes() for file in sorted(Path(tmp_path).glob("blocks/*/part-*"))
    ]
    starts, _, sizes = zip(
        *(struct.unpack_from("<qqq", content, 8) for content in file_contents)
    )
    assert (
        len(file_contents) > 20 and list(starts) == np.cumsum([0, *sizes])[:-1].tolist()
    )
    # Nearly all frequency ranks fit in one byte, whereas most of the raw token IDs would need two.
    assert sum(map(len, file_contents)) < 1.4 * sum(sizes)
    counts = [
        n for _, n in values(spark.read.parquet(f"{tmp_path}/ranks"), "rank", "count")
    ]
    assert counts == sorted(counts, reverse=True) and sum(counts) == sum(sizes)

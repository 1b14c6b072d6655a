"""Tokenize texts using a vocabulary file from the ``tokenizers`` library.

Token ids are passed through Spark as binary (little-endian uint32), which the JVM copies in bulk.

Most words in a corpus repeat, so each task pre-tokenizes its texts at boundaries that no token can
span and encodes each distinct piece only once.
"""

import array
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from blotter.llm.arrays import lengths_to_offsets, concat_ranges
from blotter.llm.texts import MEGABYTE, to_binary_array, flatten, slice_batches

TOKEN_ID_DTYPE = np.dtype("<u4")

# Piece cache limits (entry count, bytes per piece): about 100 MB per worker.
_REMEMBERED_PIECES = 690_000
_LONGEST_REMEMBERED = 24
# True for all bytes except those that can start a control character, whitespace or a special token.
_IS_WORD_START_BYTE = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, *b"<["]
)
# Pre-tokenizer config used by vocabularies with end-of-word markers.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Latin and Cyrillic letters that are unaffected by normalization, apart from lowercasing.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def count_token_ids(ids: Column | str) -> Column:
    """Return the number of token ids in each value of a binary column."""
    return (octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


@dataclass(frozen=True)
class WordStyle:
    """Plain-word preprocessing options for a tokenizer that splits wherever `_pretokenize` does."""

    keeps_space: bool
    lowers: bool

    @classmethod
    def of(cls, definition: dict) -> "WordStyle | None":
        """Detect the style of the two common byte-level tokenizer types, else return ``None``."""
        for token in definition["added_tokens"]:
            is_bracketed = re.fullmatch(r"[<\[][^\s.,]+", token["content"])
            if not is_bracketed or token["lstrip"] or token["rstrip"]:
                return None
        normalizer = definition["normalizer"]
        pre_tokenizer = definition["pre_tokenizer"] or {}
        normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
        *split_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
        if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
            return None
        if last_step["use_regex"]:
            return (
                None
                if split_steps or normalizers
                else cls(keeps_space=True, lowers=False)
            )
        if split_steps == [_WORD_SPLIT] and all(
            step in _LOCAL_NORMALIZERS for step in normalizers
        ):
            return cls(keeps_space=False, lowers={"type": "Lowercase"} in normalizers)
        return None


@dataclass(frozen=True)
class Encoder:
    """A serializable tokenizer definition and its end-of-document token id.

    If ``style`` is ``None``, texts are passed to the tokenizer whole, without pre-tokenization.
    """

    definition: str
    end_id: int
    id_limit: int
    style: WordStyle | None

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Encoder":
        """Load a vocabulary file with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        id_limit = max(tokenizer.get_vocab_size(), end_id + 1)
        return cls(definition, end_id, id_limit, WordStyle.of(json.loads(definition)))

    def for_tasks(
        self, spark: SparkSession
    ) -> Callable[[Iterable], Iterator[pa.RecordBatch]]:
        """Return `encode` bound to a per-worker cache that is reused across tasks.

        Each worker holds its own copy of the broadcast value. Losing it only affects performance.
        """
        cache = spark.sparkContext.broadcast({})
        return lambda batches: self.encode(batches, cache.value)

    def encode(
        self, batches: Iterable[pa.RecordBatch], cache: dict
    ) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with ``ids``: the full text's token ids, then ``end_id``.

        ``cache`` starts empty and stores the loaded tokenizer and the ids of encoded pieces.
        """
        if not cache:
            cache.update(encoder=self._piece_encoder(), known={})
        for batch in slice_batches(batches, 32 * MEGABYTE):
            sub_batches = list(slice_batches([batch]))
            pieces, offsets_per_batch = zip(
                *(
                    _pretokenize(sub_batch["text"], bool(self.style))
                    for sub_batch in sub_batches
                )
            )
            dict_encoded = pa.chunked_array(pieces).dictionary_encode()
            ids, id_offsets = _encode_distinct_pieces(
                dict_encoded, cache["encoder"], cache["known"]
            )
            chunk_indices = (
                chunk.indices.to_numpy() for chunk in dict_encoded.chunks if len(chunk)
            )
            for sub_batch, text_offsets in zip(sub_batches, offsets_per_batch):
                indices = next(chunk_indices) if text_offsets[-1] else text_offsets[:0]
                starts = id_offsets[indices]
                lengths = id_offsets[indices + 1] - starts
                offsets = lengths_to_offsets(lengths)[text_offsets]
                terminated_ids = np.insert(
                    ids[concat_ranges(starts, lengths)], offsets[1:], self.end_id
                )
                column = to_binary_array(
                    terminated_ids, offsets + np.arange(len(offsets))
                )
                yield sub_batch.drop_columns("text").append_column("ids", column)

    def _piece_encoder(self) -> Callable[[str], list[int]]:
        """Build a piece encoder that skips costly normalization and splitting for plain words."""
        tokenizer = Tokenizer.from_str(self.definition)
        style = self.style
        tokenize_word = tokenizer.model.tokenize

        def encode_piece(piece: str) -> list[int]:
            if not (style and _PLAIN_WORD_PATTERN.fullmatch(piece)):
                return tokenizer.encode(piece, add_special_tokens=False).ids
            word = piece if style.keeps_space else piece.lstrip()
            byte_chars = (
                (word.lower() if style.lowers else word).encode().decode("latin-1")
            )
            return [
                token.id
                for token in tokenize_word(byte_chars.translate(_BYTE_TO_CODE_POINT))
            ]

        return encode_piece


def _encode_distinct_pieces(
    dict_encoded: pa.ChunkedArray,
    encode_piece: Callable[[str], list[int]],
    piece_cache: dict[bytes, bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the chunks' shared dictionary, returning flat token ids and per-piece offsets."""
    pieces = (
        dict_encoded.chunks[-1].dictionary.to_numpy(zero_copy_only=False)
        if len(dict_encoded)
        else []
    )
    encoded = list(map(piece_cache.get, pieces))
    for i in [i for i, ids in enumerate(encoded) if ids is None]:
        piece = pieces[i]
        encoded[i] = array.array(
            "I", encode_piece(piece.decode(errors="replace"))
        ).tobytes()
        if len(piece_cache) < _REMEMBERED_PIECES and len(piece) <= _LONGEST_REMEMBERED:
            piece_cache[piece] = encoded[i]
    data, offsets = flatten(pa.array(encoded, pa.large_binary()))
    return (
        data.view(np.uint32).astype(TOKEN_ID_DTYPE),
        offsets // TOKEN_ID_DTYPE.itemsize,
    )


def _pretokenize(texts: pa.Array, split_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning the pieces and the index of each text's first piece.

    A word keeps its leading space, but is split from a preceding newline and from a trailing
    period or comma.
    """
    data, offsets = flatten(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    if split_words:
        left = data[:-1]
        right = data[1:]
        in_same_text = ~is_boundary[1:-1]
        separators = np.flatnonzero(
            ((left == ord(" ")) | (left == ord("\n"))) & in_same_text
        )
        separators = separators[_IS_WORD_START_BYTE[right[separators]]]
        is_boundary[separators] = is_boundary[
            separators[left[separators] == ord("\n")] + 1
        ] = True
        is_boundary[1:-1] |= ((right == ord(".")) | (right == ord(","))) & (
            left - ord("a") < 26
        )
    piece_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, piece_offsets), np.searchsorted(piece_offsets, offsets)

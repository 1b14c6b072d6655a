"""Read and write a tokenized corpus as compact binary files, sorted by ``doc_id``.

Each token id is replaced by its frequency rank in the corpus, so the most frequent tokens take one
byte. Ranks are encoded with Stream VByte (Lemire, Kurz and Rupp, 2018): one to four data bytes
each, with the lengths stored separately in control bytes, two bits per rank. Decoding uses a lookup
table indexed by control byte.

A corpus directory contains the Parquet table ``ranks`` (``rank``, ``token_id``, ``count``) and,
under ``blocks/``, files whose paths sort in corpus order. The file layout is little-endian:

====================  ==========================================================================
``TOKVBYT1``          8-byte magic number
header                three int64: global token offset, document count, token count
documents             per document: int64 ``doc_id``, null flag byte (1 if null), uint32 length
control bytes         one per four ranks, with the first rank in the lowest two bits
data bytes            the encoded ranks
line feed             1 byte
====================  ==========================================================================
"""

import itertools
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from blotter.llm.arrays import lengths_to_offsets, find_run_starts
from blotter.llm.documents import document_id
from blotter.llm.texts import MEGABYTE, to_binary_array, flatten, slice_batches
from blotter.llm.tokens import TOKEN_ID_DTYPE, Encoder, count_token_ids
from blotter.scratch import materialize, eager_shuffle_cleanup, tidied_up

_MAGIC = b"TOKVBYT1"
_HEADER_FORMAT = "<8sqqq"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("length", "<u4")])
# Maps each control byte to a mask of which of its four ranks' 16 bytes are stored.
_STORED_BYTE_MASKS = np.array(
    [
        [b <= (control >> 2 * r) & 3 for r in range(4) for b in range(4)]
        for control in range(256)
    ]
)


def write_corpus(
    docs: DataFrame, encoder: Encoder, output_dir: str, ids_per_file: int = 2**22
) -> None:
    """Tokenize each text in full and write to ``output_dir``, which must not contain a corpus.

    All rows are written, including duplicates. Null ``doc_id`` values sort first, and ties are
    broken by text hash. A null or empty text produces only the end-of-document token. Documents are
    never split, so a file may exceed ``ids_per_file`` by one document. Empty input produces an
    empty corpus. Tokens with equal frequency are ranked by ascending token id.
    """
    spark = docs.sparkSession
    encode = encoder.for_tasks(spark)
    sort_keys = ["doc_id", xxhash64("text")]
    partitioned_df = docs.select(document_id(), "text").repartitionByRange(*sort_keys)
    with tidied_up(spark), eager_shuffle_cleanup(spark):
        # Materialize before counting so that a task retry cannot change a document's position.
        tokenized_df = materialize(
            partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
                lambda batches: _with_partition_offsets(encode(batches)),
                "doc_id long, ids binary, slice int, end long",
            ),
            compression="zstd",
        )
        ranks = _build_rank_table(tokenized_df, encoder.id_limit)
        token_to_rank = np.zeros(encoder.id_limit, TOKEN_ID_DTYPE)
        token_to_rank[ranks["token_id"].to_numpy()] = ranks["rank"].to_numpy()
        files_df = _with_global_offsets(tokenized_df).mapInArrow(
            lambda batches: _build_files(batches, token_to_rank, ids_per_file),
            "start string, content binary",
        )
        # The text sink passes bytes through unchanged, and commits only one attempt of each task.
        output_df = files_df.withColumn("content", col("content").cast("string"))
        output_df.write.partitionBy("start").text(
            f"{output_dir}/blocks", compression="none"
        )
    ranks_df = spark.createDataFrame(ranks, "rank long, token_id long, count long")
    ranks_df.coalesce(1).write.parquet(f"{output_dir}/ranks")


def read_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``) and token ``ids``."""
    ranks = spark.read.parquet(f"{corpus_dir}/ranks").toArrow().sort_by("rank")
    rank_to_token = ranks["token_id"].to_numpy().astype(TOKEN_ID_DTYPE)

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield _parse_file(content.as_buffer(), rank_to_token)

    files_df = spark.read.load(
        f"{corpus_dir}/blocks", "binaryFile", recursiveFileLookup=True
    )
    return files_df.select("content").mapInArrow(
        parse_files, "doc_id long, start long, ids binary"
    )


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit ranks as control and data bytes, zero-padding to a multiple of four ranks."""
    groups = np.concatenate(
        [ranks.astype(TOKEN_ID_DTYPE), np.zeros(-len(ranks) % 4, TOKEN_ID_DTYPE)]
    ).reshape(-1, 4)
    extra_bytes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        extra_bytes[:, 0]
        | extra_bytes[:, 1] << 2
        | extra_bytes[:, 2] << 4
        | extra_bytes[:, 3] << 6
    )
    return control, groups.view(np.uint8)[_STORED_BYTE_MASKS.take(control, axis=0)]


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` ranks from the output of `encode_ranks`."""
    groups = np.zeros((len(control), 16), np.uint8)
    groups[_STORED_BYTE_MASKS.take(control, axis=0)] = data
    return groups.view(TOKEN_ID_DTYPE).ravel()[:count]


def _with_partition_offsets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add the partition id (``slice``) and each document's ``end`` token offset within it."""
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for batch in batches:
        ends = offset + flatten(batch["ids"])[1][1:] // TOKEN_ID_DTYPE.itemsize
        offset = ends[-1]
        partition_ids = pa.array(np.full(len(batch), partition_id, np.int32))
        yield batch.append_column("slice", partition_ids).append_column(
            "end", pa.array(ends)
        )


def _with_global_offsets(tokenized_df: DataFrame) -> DataFrame:
    partition_offset = F.sum("size").over(Window.orderBy("slice")) - col("size")
    partition_sizes_df = tokenized_df.groupBy("slice").agg(F.max("end").alias("size"))
    partition_offsets_df = partition_sizes_df.select(
        "slice", partition_offset.alias("earlier")
    )
    start = col("earlier") + col("end") - count_token_ids("ids")
    joined_df = tokenized_df.join(broadcast(partition_offsets_df), "slice")
    return joined_df.select("doc_id", start.alias("start"), "ids")


def _build_rank_table(tokenized_df: DataFrame, id_limit: int) -> pa.Table:
    """Rank observed token ids by descending frequency. The vocabulary size bounds the result."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for batch in slice_batches(batches, 4 * MEGABYTE, "ids"):
            counts += np.bincount(
                flatten(batch["ids"])[0].view(TOKEN_ID_DTYPE), minlength=id_limit
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "count": counts[seen_ids]})

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_tokens, "token_id long, count long"
    )
    counts = (
        partial_counts_df.groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    ranked = counts.sort_by([("count", "descending"), ("token_id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(np.arange(len(ranked))))


def _build_files(
    batches: Iterable[pa.RecordBatch], token_to_rank: np.ndarray, ids_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Yield one serialized file per block of documents that are contiguous in the corpus."""
    for batch in slice_batches(batches, ids_per_file * TOKEN_ID_DTYPE.itemsize, "ids"):
        offset_deltas = (
            batch["start"].to_numpy()
            - flatten(batch["ids"])[1][:-1] // TOKEN_ID_DTYPE.itemsize
        )
        for start_row, end_row in itertools.pairwise(
            [*find_run_starts(offset_deltas), len(batch)]
        ):
            block = batch.slice(start_row, end_row - start_row)
            start = block["start"][0].as_py()
            content = _serialize_file(block, start, token_to_rank)
            yield pa.record_batch({"start": [f"{start:018d}"], "content": [content]})


def _serialize_file(
    block: pa.RecordBatch, start: int, token_to_rank: np.ndarray
) -> bytes:
    data, offsets = flatten(block["ids"])
    documents = np.zeros(len(block), _DOCUMENT_DTYPE)
    documents["doc_id"] = block["doc_id"].fill_null(0).to_numpy()
    documents["is_null"] = block["doc_id"].is_null().to_numpy(zero_copy_only=False)
    documents["length"] = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
    ranks = token_to_rank[data.view(TOKEN_ID_DTYPE)]
    header = struct.pack(_HEADER_FORMAT, _MAGIC, start, len(block), len(ranks))
    return b"".join(
        [header, *(section.tobytes() for section in (documents, *encode_ranks(ranks)))]
    )


def _parse_file(content: pa.Buffer, rank_to_token: np.ndarray) -> pa.RecordBatch:
    magic, start, n_documents, n_ids = struct.unpack_from(_HEADER_FORMAT, content)
    if magic != _MAGIC:
        raise ValueError("The corpus holds a file that is not a block of token ids.")
    section_sizes = [
        struct.calcsize(_HEADER_FORMAT),
        n_documents * _DOCUMENT_DTYPE.itemsize,
        (n_ids + 3) // 4,
    ]
    _, documents, control, data = np.split(
        np.frombuffer(content, np.uint8)[:-1], np.cumsum(section_sizes)
    )
    documents = documents.view(_DOCUMENT_DTYPE)
    offsets = lengths_to_offsets(documents["length"])
    return pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["is_null"].copy()
            ),
            "start": start + offsets[:-1],
            "ids": to_binary_array(
                rank_to_token[decode_ranks(control, data, n_ids)], offsets
            ),
        }
    )

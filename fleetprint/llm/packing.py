"""Build training sequences by power-of-two decomposition (Pouransari et al. 2024).

A document is split by the binary representation of its length: 4,501 tokens become pieces of 4,096,
256, 128, 16, 4 and 1. Each piece is a separate sequence, and sequences are bucketed by length. No
sequence crosses a document boundary, and a batch sampled from one bucket needs no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    spark_partition_id,
    struct,
)

from fleetprint.llm.tokenizing import make_encoder_factory
from fleetprint.llm.words import iter_chunk_slices, ranges
from fleetprint.session import BATCH_BYTES, configure_arrow_batch_size
from fleetprint.storage import materialize, materialize_parquet

# Caps the size of the broadcast table of bucket offsets (one row of about 300 bytes per task).
MAX_TASKS = 200_000

_PIECE_SCHEMA = """doc_id bigint, task int, start bigint, doc_tokens bigint, bucket bigint, rank bigint,
    ids binary"""


def pack_documents(
    docs_df: DataFrame, tokenizer_file: str, eos_token_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize documents and decompose them into sequences whose lengths are powers of two.

    Every row is packed, including duplicates and rows with a null ``doc_id``. A null or empty text
    becomes the single token ``eos_token_id``, and a long text yields as many full ``max_length``
    sequences as possible. Other columns are ignored, and empty input returns an empty result.

    Tokens are written once and never shuffled: each task ranks its own pieces, and only per-task
    counts are aggregated. The input is coalesced to at most ``MAX_TASKS`` partitions.

    Args:
        docs_df: Documents with ``doc_id`` and ``text`` columns.
        tokenizer_file: Path on the driver to a ``tokenizers`` JSON file.
        eos_token_id: The token id appended to each document.
        max_length: The maximum sequence length; must be a power of two.

    Returns:
        One row per piece: ``doc_id``; ``start``, its token offset in the document; ``length``;
        ``doc_tokens``; ``bucket``, the log2 of its length; ``bucket_position``, its zero-based
        index in the bucket; ``sequence_id``, its zero-based index across all buckets in ascending
        order; and ``ids``, its tokens as little-endian unsigned 32-bit integers. The order within
        a bucket follows the input partitions.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two.")
    n_buckets = max_length.bit_length()
    configure_arrow_batch_size(docs_df.sparkSession)
    get_encoder = make_encoder_factory(docs_df.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], 2 * BATCH_BYTES):
                ids, token_counts = get_encoder().encode(batch["text"][chunk])
                ids = np.insert(ids, np.cumsum(token_counts), eos_token_id).astype(
                    "<u4", copy=False
                )
                pieces = _split_into_pieces(
                    batch[chunk], ids, token_counts + 1, bucket_counts
                )
                bucket_counts += np.bincount(pieces["bucket"], minlength=n_buckets)
                yield pieces

    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text").coalesce(
        MAX_TASKS
    )
    pieces_df = materialize_parquet(
        texts_df.withColumn("task", spark_partition_id()).mapInArrow(
            tokenize_and_split, _PIECE_SCHEMA
        )
    )
    return _assign_sequence_ids(pieces_df, n_buckets).select(
        "doc_id",
        "start",
        expr("shiftleft(1L, int(bucket))").alias("length"),
        "doc_tokens",
        "bucket",
        "bucket_position",
        "sequence_id",
        "ids",
    )


def _split_into_pieces(
    docs: pa.RecordBatch,
    ids: np.ndarray,
    doc_tokens: np.ndarray,
    bucket_counts: np.ndarray,
) -> pa.RecordBatch:
    """Split concatenated ``ids`` into pieces, with per-bucket ranks starting at ``bucket_counts``."""
    n_buckets = len(bucket_counts)
    n_pieces = doc_tokens[:, None] >> np.arange(n_buckets)[::-1]
    n_pieces[:, 1:] &= 1
    first_ranks = bucket_counts[::-1] + np.cumsum(n_pieces, axis=0) - n_pieces
    flat_indices, ranks = ranges(first_ranks.ravel(), n_pieces.ravel())
    doc_indices = flat_indices // n_buckets
    buckets = n_buckets - 1 - flat_indices % n_buckets

    offsets = np.append(0, np.cumsum(1 << buckets))
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "task": docs["task"].take(doc_indices),
            "start": offsets[:-1] - (np.cumsum(doc_tokens) - doc_tokens)[doc_indices],
            "doc_tokens": doc_tokens[doc_indices],
            "bucket": buckets,
            "rank": ranks,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )


def _assign_sequence_ids(pieces_df: DataFrame, n_buckets: int) -> DataFrame:
    """Add ``bucket_position`` and ``sequence_id`` using the piece counts per bucket and task."""
    counts_df = materialize(pieces_df.groupBy("bucket", "task").count())
    bucket_sizes = dict(counts_df.groupBy("bucket").sum("count").collect())
    bucket_offsets = [
        sum(bucket_sizes.get(i, 0) for i in range(bucket))
        for bucket in range(n_buckets)
    ]
    task_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("task")
    ) - col("count")
    task_offsets_df = (
        counts_df.select("task", struct("bucket", task_offset).alias("entry"))
        .groupBy("task")
        .agg(map_from_entries(collect_list("entry")).alias("firsts"))
    )
    position = col("firsts")[col("bucket")] + col("rank")
    bucket_offset = get(lit(bucket_offsets), col("bucket").cast("int"))
    index_cols = {"bucket_position": position, "sequence_id": bucket_offset + position}
    return pieces_df.join(broadcast(task_offsets_df), "task").withColumns(index_cols)
